"""Strict parsers for text in deliveries. Each returns null for invalid input."""

from regvault.functions.sql import matches
from regvault.schemas import to_camel_case_ddl

# Data files store dates as 16-bit epoch days: 1880-04-14 to 2059-09-18.
FIRST_DAY = -(2**15)
LAST_DAY = 2**15 - 1

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def to_epoch_day(text: str) -> str:
    """Parse a valid yyyy-MM-dd date (year 0001 or later) into days since 1970-01-01."""
    is_date = matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return f"IF({is_date}, unix_date(try_cast({text} AS date)), NULL)"


def epoch_day_to_year(epoch_day: str) -> str:
    """Return the year of an epoch day as a string."""
    return f"CAST(year(date_from_unix_date({epoch_day})) AS string)"


def to_long(text: str) -> str:
    """Parse a signed 64-bit integer written in ASCII digits."""
    return f"IF({matches(text, '[+-]?[0-9]+')}, try_cast({text} AS bigint), NULL)"


def to_double(text: str) -> str:
    """Parse a finite decimal number with an optional fraction and exponent."""
    is_number = matches(text, "[+-]?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?")
    number = f"try_cast({text} AS double)"
    return f"IF({is_number} AND abs({number}) < double('inf'), {number}, NULL)"


def is_json_object(text: str) -> str:
    """Check whether `text` is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with a sentinel that must parse as the second and last element.
    The sentinel is the text's own digest, so the text cannot contain it.
    """
    sentinel = f"sha2({text}, 256)"
    json_array = f"""concat('[', {text}, ',{{"end_of_text":"', {sentinel}, '"}}]')"""
    items = f"from_json({json_array}, 'array<struct<end_of_text string>>', {_STRICT_JSON_OPTIONS})"
    starts_with_brace = rf"{text} RLIKE r'\A[ \t\r\n]*[{{]'"
    ends_with_sentinel = f"slice({items}.end_of_text, 2, 2) = array({sentinel})"
    return f"coalesce({starts_with_brace} AND {ends_with_sentinel}, false)"


def from_camel_case_json(text: str, schema: str) -> str:
    """Parse a JSON object with camelCase keys into the snake_case `schema`."""
    parsed = f"from_json({text}, '{to_camel_case_ddl(schema)}', {_STRICT_JSON_OPTIONS})"
    return f"IF({is_json_object(text)}, CAST({parsed} AS {schema}), NULL)"


def to_camel_case_json(value: str, schema: str, keep_nulls: bool = False) -> str:
    """Serialize a value with the snake_case `schema` to JSON with camelCase keys."""
    options = f"map('ignoreNullFields', '{str(not keep_nulls).lower()}')"
    return f"to_json(CAST({value} AS {to_camel_case_ddl(schema)}), {options})"
