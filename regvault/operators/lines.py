"""Parse delivered lines into typed columns and apply row-level checks that need no shuffle."""

from pyspark.sql import DataFrame

from regvault.functions.parsing import (
    FIRST_DAY,
    LAST_DAY,
    to_epoch_day,
    to_double,
    to_long,
    epoch_day_to_year,
)
from regvault.functions.sql import evaluate_once, true_condition_names, is_in
from regvault.runtime.skew import (
    join_lookup,
    repartition_if_small,
    should_use_hash_join,
)
from regvault.sources.deliveries import split_lines

# The `faults` column is a bitmask with one bit set for each rule that the line violates.
ERROR_BITS = {
    "field_count": 1,
    "missing_id": 2,
    "missing_value": 4,
    "bad_value": 8,
    "bad_date": 16,
    "bad_period": 32,
}
IS_VALID_LINE = "faults = 0"
ERROR_NAMES = true_condition_names(
    {rule: f"faults & {bit} != 0" for rule, bit in ERROR_BITS.items()}
)

IS_PARTITIONED_BY_YEAR = is_in("temporality", ["STATUS", "ACCUMULATED"])
START_YEAR = f"IF({IS_PARTITIONED_BY_YEAR}, {epoch_day_to_year('start_day')}, NULL)"

# A unit's lines tend to be consecutive, so contiguous blocks of lines stay in the same partition.
_LINES_PER_BLOCK = 4096
_LINE_BLOCK = f"line_no DIV {_LINES_PER_BLOCK}"
# Salt the join key: AQE only splits heavily skewed partitions, and never one map task's output.
_SALTS_PER_DELIVERY = 16
_IS_VALID_PERIOD = """CASE temporality
    WHEN 'FIXED' THEN start_day IS NULL AND stop_day IS NOT NULL
    WHEN 'STATUS' THEN start_day = stop_day
    WHEN 'ACCUMULATED' THEN start_day <= stop_day
    WHEN 'EVENT' THEN start_day <= coalesce(stop_day, start_day)
    ELSE true END"""


def inspect_lines(
    lines: DataFrame,
    descriptors: DataFrame,
    *carried: str,
    n_descriptors: int | None = None,
) -> DataFrame:
    """Parse and validate the lines of the given deliveries, dropping all other lines.

    Returns the raw `unit_id` and `value`, `value_long` and `value_double` according to the declared
    type, `start_day`, `stop_day` and `faults`. `temporality`, `coded`, `value_type` and any
    `carried` columns are passed through from the descriptor. If `lines` has a delivery `kind`
    column, it is added to the join key. `n_descriptors` is an upper bound on the descriptor count.
    When the descriptors are too large to broadcast, it enables a salted shuffle hash join, which
    avoids sorting the lines and spreads a large delivery across several tasks.
    """
    typed_lines = _parse_fields(lines, descriptors, carried, n_descriptors).selectExpr(
        "*",
        f"""CASE value_type WHEN 'LONG' THEN {to_long("value")}
            WHEN 'DATE' THEN {to_epoch_day("value")} END AS value_long""",
        f"IF(value_type = 'DOUBLE', {to_double('value')}, NULL) AS value_double",
        f"{to_epoch_day('start')} AS start_day",
        f"{to_epoch_day('stop')} AS stop_day",
    )
    parsed_columns = [
        "unit_id",
        "value",
        "value_long",
        "value_double",
        "start_day",
        "stop_day",
    ]
    return typed_lines.selectExpr(
        f"* EXCEPT ({', '.join(parsed_columns)}, start, stop, extra, n_fields)",
        evaluate_once(
            **{name: name for name in parsed_columns}, faults=_error_bitmask_expr()
        ),
    )


def reread_lines(
    lines: DataFrame,
    valid_descriptors: DataFrame,
    *carried: str,
    n_descriptors: int | None = None,
) -> DataFrame:
    """Parse deliveries that already passed `inspect_lines`, using plain casts and no validation."""

    def cast_to_epoch_day(column: str) -> str:
        return f"unix_date(try_cast({column} AS date))"

    return _parse_fields(lines, valid_descriptors, carried, n_descriptors).selectExpr(
        "* EXCEPT (start, stop, extra, n_fields)",
        f"""CASE value_type WHEN 'LONG' THEN try_cast(value AS bigint)
            WHEN 'DATE' THEN {cast_to_epoch_day("value")} END AS value_long""",
        "IF(value_type = 'DOUBLE', try_cast(value AS double), NULL) AS value_double",
        f"{cast_to_epoch_day('start')} AS start_day",
        f"{cast_to_epoch_day('stop')} AS stop_day",
        "0 AS faults",
    )


def filter_valid_lines(inspected_lines: DataFrame) -> DataFrame:
    """Return the inspected lines that pass every validation rule."""
    return inspected_lines.where(IS_VALID_LINE)


def get_invalid_lines(inspected_lines: DataFrame) -> DataFrame:
    """Return the line number and violated `rules` of each invalid line, omitting its content."""
    return inspected_lines.where(f"NOT {IS_VALID_LINE}").selectExpr(
        "delivery_id", "line_no", f"{ERROR_NAMES} AS rules"
    )


def to_observations(inspected_lines: DataFrame) -> DataFrame:
    """Convert valid lines to observations with one typed value, 16-bit days and the start year."""
    return filter_valid_lines(inspected_lines).selectExpr(
        "delivery_id",
        "line_no",
        "unit_id",
        "IF(value_type = 'STRING', value, NULL) AS value_text",
        "value_long",
        "value_double",
        "CAST(start_day AS smallint) AS start_epoch_days",
        "CAST(stop_day AS smallint) AS stop_epoch_days",
        f"{START_YEAR} AS start_year",
    )


def _parse_fields(
    lines: DataFrame,
    descriptors: DataFrame,
    carried: tuple[str, ...],
    n_descriptors: int | None,
) -> DataFrame:
    join_keys = ["delivery_id", "kind"] if "kind" in lines.columns else ["delivery_id"]
    formats = descriptors.selectExpr(
        *join_keys, "temporality", "coded", "value_type", *carried
    )
    lines = repartition_if_small(lines, "delivery_id", _LINE_BLOCK)
    if n_descriptors and should_use_hash_join(
        formats, n_descriptors * _SALTS_PER_DELIVERY
    ):
        salted_lines = lines.selectExpr(
            "*", f"pmod(hash({_LINE_BLOCK}), {_SALTS_PER_DELIVERY}) AS salt"
        )
        salted_formats = formats.selectExpr(
            "*", f"explode(sequence(0, {_SALTS_PER_DELIVERY - 1})) AS salt"
        )
        joined = join_lookup(
            salted_lines, salted_formats.hint("shuffle_hash"), [*join_keys, "salt"]
        )
        return split_lines(joined.drop("salt"))
    return split_lines(join_lookup(lines, formats, join_keys))


def _error_bitmask_expr() -> str:
    def is_bad_date(field: str) -> str:
        in_range = f"coalesce({field}_day BETWEEN {FIRST_DAY} AND {LAST_DAY}, false)"
        return f"({field} IS NOT NULL AND NOT {in_range})"

    bits = ERROR_BITS
    return f"""IF(n_fields != 5, {bits["field_count"]},
        IF(unit_id IS NULL, {bits["missing_id"]}, 0)
        + CASE WHEN value IS NULL THEN {bits["missing_value"]}
            WHEN value_type != 'STRING' AND value_long IS NULL AND value_double IS NULL
                THEN {bits["bad_value"]}
            ELSE 0 END
        + CASE WHEN {is_bad_date("start")} OR {is_bad_date("stop")} THEN {bits["bad_date"]}
            WHEN {_IS_VALID_PERIOD} THEN 0
            ELSE {bits["bad_period"]} END)"""
