"""SQL expressions for multilingual text, variables and value domains."""

from regvault.functions.sql import literal
from regvault.schemas import ENTRY_FIELDS

DEFAULT_LANGUAGE = "no"

# Struct of the columns that make up a catalog entry.
ENTRY_STRUCT = f"struct({', '.join(ENTRY_FIELDS)})"

# Maps descriptor data types to catalog type names.
DATA_TYPES = {"STRING": "String", "LONG": "Long", "DOUBLE": "Double", "DATE": "Instant"}


def localized_text(translations: str, language: str) -> str:
    """Return the first translation whose language code exactly matches `language`."""
    return f"get(filter({translations}, text -> text.language_code = {literal(language)}), 0).value"


def localized_text_or_placeholder(translations: str, language: str) -> str:
    """Return the localized text, falling back to the catalog placeholder 'N/A'."""
    return f"coalesce({localized_text(translations, language)}, 'N/A')"


def to_catalog_type(data_type: str) -> str:
    """Map a declared data type to its catalog name. Unknown types pass through unchanged."""
    cases = " ".join(
        f"WHEN '{declared}' THEN '{name}'" for declared, name in DATA_TYPES.items()
    )
    return f"CASE {data_type} {cases} ELSE {data_type} END"


def get_unit_type(identifiers: str = "identifier_variables") -> str:
    """Return a catalog entry's unit type, which is the key type of its first identifier."""
    return f"get({identifiers}.key_type.name, 0)"


def is_enumerated(domain: str) -> str:
    """Check whether a value domain has a code list but no description or unit of measure."""
    return f"""({domain}.code_list IS NOT NULL
        AND {domain}.description IS NULL AND {domain}.unit_of_measure IS NULL)"""


def is_described(domain: str) -> str:
    """Check whether a value domain has only a description and a unit of measure."""
    return f"""({domain}.description IS NOT NULL AND {domain}.unit_of_measure IS NOT NULL
        AND {domain}.code_list IS NULL AND {domain}.missing_values IS NULL)"""


def has_code_list(variable: str = "measure_variable") -> str:
    """Check whether a catalog variable is enumerated in at least one period."""
    enumerated = is_enumerated("period.value_domain")
    return f"exists({variable}.represented_variables, period -> {enumerated})"
