"""Profile a delivery's validation errors, codes, dates and numeric values.

`aggregate_lines` reduces the lines to a small table in one pass, pre-aggregating before the
shuffle. All checks and summaries needed by a build use that table instead of rescanning the lines.
"""

from pyspark.sql import DataFrame

from regvault.operators.code_lists import codes_expr
from regvault.operators.descriptor_checks import CODES, SENTINELS
from regvault.operators.lines import ERROR_NAMES, IS_VALID_LINE, filter_valid_lines
from regvault.runtime.frames import aggregate_by
from regvault.runtime.skew import join_lookup

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 1000

CODE_GROUP_KEY = f"IF({IS_VALID_LINE} AND coded, value, NULL)"
STATUS_DAY_GROUP_KEY = (
    f"IF({IS_VALID_LINE} AND temporality = 'STATUS', start_day, NULL)"
)
LINE_AGGREGATES = [
    "count(*) AS n_lines",
    "min(line_no) AS first_line_no",
    "min(least(start_day, stop_day)) AS first_day",
    "max(greatest(start_day, stop_day)) AS last_day",
]


def aggregate_lines(inspected_lines: DataFrame) -> DataFrame:
    """Aggregate lines by delivery, validation errors and, where applicable, code and status date."""
    group_keys = [
        "delivery_id",
        "faults",
        f"{CODE_GROUP_KEY} AS code",
        f"{STATUS_DAY_GROUP_KEY} AS status_day",
    ]
    return aggregate_by(inspected_lines, group_keys, *LINE_AGGREGATES)


def count_line_errors(line_stats: DataFrame) -> DataFrame:
    """Return counts (`n`) of lines violating each `rule`, possibly several per delivery and rule."""
    return line_stats.where(f"NOT {IS_VALID_LINE}").selectExpr(
        "delivery_id", f"explode({ERROR_NAMES}) AS rule", "n_lines AS n"
    )


def temporal_coverage(line_stats: DataFrame) -> DataFrame:
    """Return the date range and sorted `status_days` of each delivery's valid lines.

    Days are 16-bit values, which bounds the size of the collected array.
    """
    return aggregate_by(
        line_stats.where(IS_VALID_LINE),
        ["delivery_id"],
        "sum(n_lines) AS n_lines",
        "min(first_day) AS coverage_start",
        "max(last_day) AS coverage_stop",
        "IF(count(status_day) > 0, sort_array(collect_set(status_day)), NULL) AS status_days",
    )


def get_status_dates(line_stats: DataFrame) -> DataFrame:
    """Return one row per STATUS delivery and status date, ranked in ascending date order."""
    status_stats = line_stats.where("status_day IS NOT NULL")
    return aggregate_by(
        status_stats, ["delivery_id", "status_day"], "sum(n_lines) AS n_lines"
    ).selectExpr(
        "delivery_id",
        "status_day",
        "row_number() OVER (PARTITION BY delivery_id ORDER BY status_day) AS pos",
        "n_lines",
    )


def unknown_codes(line_stats: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Find values in coded deliveries that are neither a listed code nor a sentinel."""
    known_codes = descriptors.where("coded").selectExpr(
        "delivery_id",
        f"explode({CODES}.code || coalesce({SENTINELS}.code, array())) AS code",
    )
    return aggregate_by(
        line_stats.where("code IS NOT NULL").join(
            known_codes, ["delivery_id", "code"], "left_anti"
        ),
        ["delivery_id", "code AS value"],
        "sum(n_lines) AS n_lines",
        "min(first_line_no) AS first_line_no",
    )


def find_codes_outside_validity(
    inspected_lines: DataFrame, descriptors: DataFrame
) -> DataFrame:
    """Find listed codes that valid lines use outside all of the code's validity periods."""
    keys = ["delivery_id", "code"]
    daily_counts = aggregate_by(
        filter_valid_lines(inspected_lines),
        ["delivery_id", "value AS code", "coalesce(start_day, stop_day) AS day"],
        "count(*) AS n_lines",
    )
    listed_codes = (
        descriptors.selectExpr("*", f"{SENTINELS}.code AS sentinels")
        .selectExpr("delivery_id", "sentinels", f"inline({codes_expr()})")
        .where("sentinels IS NULL OR NOT array_contains(sentinels, code)")
    )
    validity_periods = aggregate_by(
        listed_codes, keys, "collect_set(struct(first_day, last_day)) AS spans"
    )
    out_of_range = join_lookup(daily_counts, validity_periods, keys).where(
        "NOT exists(spans, span -> day >= span.first_day AND day <= coalesce(span.last_day, day))"
    )
    return aggregate_by(
        out_of_range,
        keys,
        "sum(n_lines) AS n_lines",
        "min(day) AS first_day",
        "max(day) AS last_day",
    )


def compute_value_quantiles(inspected_lines: DataFrame) -> DataFrame:
    """Compute the exact range and approximate `QUANTILES` of each delivery's numeric values."""
    numeric_values = (
        filter_valid_lines(inspected_lines)
        .where("value_type IN ('LONG', 'DOUBLE')")
        .selectExpr(
            "delivery_id",
            "coalesce(value_double, CAST(value_long AS double)) AS number",
        )
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return aggregate_by(
        numeric_values,
        ["delivery_id"],
        "count(*) AS n_values",
        "min(number) AS min_value",
        "max(number) AS max_value",
        f"percentile_approx(number, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles",
    ).selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )
