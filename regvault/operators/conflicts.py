"""Detect conflicting lines: duplicate keys and overlapping periods for the same unit.

Both checks first aggregate to one row per unit and start day. Days are 16-bit values, so a unit's
window partition has at most 65,536 rows regardless of its line count.
"""

from pyspark.sql import DataFrame

from regvault.functions.parsing import LAST_DAY
from regvault.operators.lines import IS_VALID_LINE, filter_valid_lines
from regvault.operators.profile import (
    LINE_AGGREGATES,
    CODE_GROUP_KEY,
    STATUS_DAY_GROUP_KEY,
)
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup

HAS_UNIQUE_KEYS = "temporality IN ('FIXED', 'STATUS')"
HAS_PERIODS = "temporality IN ('ACCUMULATED', 'EVENT')"

_START_KEY = ["delivery_id", "unit_id", "start_day"]
_END_DAY = f"coalesce(stop_day, {LAST_DAY + 1})"
# Pack the stop day and line number into one number; a struct would force a sort-based aggregation.
_SORT_KEY = f"({_END_DAY} * {2**64}BD + line_no)"


def duplicate_keys(inspected_lines: DataFrame) -> DataFrame:
    """Find units duplicated within a FIXED delivery, or on the same date in a STATUS delivery."""
    key_counts = aggregate_by(
        filter_valid_lines(inspected_lines).where(HAS_UNIQUE_KEYS),
        _START_KEY,
        "count(*) AS n_lines",
        "min(line_no) AS first_line_no",
        "max(line_no) AS last_line_no",
    )
    return key_counts.where("n_lines > 1")


def overlapping_lines(inspected_lines: DataFrame) -> DataFrame:
    """Find lines that start on or before the stop day of an earlier line for the same unit.

    Lines are ordered by start day, stop day and line number. Among lines with the same start day,
    all but the first are overlaps; the first is reported only if an earlier period overlaps it.
    """
    lines = filter_valid_lines(inspected_lines).where(HAS_PERIODS)
    by_start_day = _group_by_start_day(lines, f"min({_SORT_KEY}) AS first_rank")
    conflicts = materialize(
        _filter_conflicts(by_start_day).selectExpr(
            *_START_KEY, "is_reached", "first_rank"
        )
    )
    return (
        join_lookup(lines, conflicts, _START_KEY)
        .where(f"is_reached OR {_SORT_KEY} > first_rank")
        .selectExpr("delivery_id", "line_no", "unit_id", "start_day", "stop_day")
    )


def aggregate_lines_with_conflicts(inspected_lines: DataFrame) -> DataFrame:
    """Compute `aggregate_lines` plus rows with null `faults` for `count_conflicts` in one pass.

    Each line is counted twice in the same aggregation: once by code and status day, and once by
    unit and start day.
    """
    stacked_lines = inspected_lines.selectExpr(
        "*",
        f"""stack(2, faults, {CODE_GROUP_KEY}, {STATUS_DAY_GROUP_KEY}, NULL, unit_id, start_day)
            AS (tallied, item, day)""",
    ).where(
        f"tallied IS NOT NULL OR {IS_VALID_LINE} AND ({HAS_UNIQUE_KEYS} OR {HAS_PERIODS})"
    )
    keys = ["delivery_id", "tallied", "item", "day", f"{HAS_PERIODS} AS has_periods"]
    counts = (
        aggregate_by(
            stacked_lines, keys, *LINE_AGGREGATES, f"max({_END_DAY}) AS end_day"
        )
        .where("tallied IS NOT NULL OR has_periods OR n_lines > 1")
        .selectExpr(
            "*", f"{_overlaps_earlier_period('tallied, item', 'day')} AS is_reached"
        )
    )
    return aggregate_by(
        counts,
        [
            "delivery_id",
            "has_periods",
            "tallied AS faults",
            "IF(tallied IS NULL, NULL, item) AS code",
            "IF(tallied IS NULL, NULL, day) AS status_day",
        ],
        "sum(n_lines) AS n_lines",
        "min(first_line_no) AS first_line_no",
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
        "sum(IF(has_periods, n_lines - IF(is_reached, 0, 1), 1)) AS n_conflicts",
    )


def count_conflicts(line_counts: DataFrame) -> DataFrame:
    """Return the number of rows (`n`) that `duplicate_keys` and `overlapping_lines` would yield."""
    return line_counts.where("faults IS NULL AND n_conflicts > 0").selectExpr(
        "delivery_id",
        "IF(has_periods, 'overlap', 'duplicate') AS rule",
        "n_conflicts AS n",
    )


def _group_by_start_day(lines: DataFrame, *aggregates: str) -> DataFrame:
    keys = [*_START_KEY, f"{HAS_PERIODS} AS has_periods"]
    return aggregate_by(
        lines, keys, "count(*) AS n_lines", f"max({_END_DAY}) AS end_day", *aggregates
    )


def _filter_conflicts(by_start_day: DataFrame) -> DataFrame:
    flagged = by_start_day.selectExpr(
        "*", f"{_overlaps_earlier_period('unit_id', 'start_day')} AS is_reached"
    )
    return flagged.where("is_reached OR n_lines > 1")


def _overlaps_earlier_period(unit_key: str, day: str) -> str:
    window_spec = f"""PARTITION BY delivery_id, {unit_key} ORDER BY {day}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return f"coalesce({day} <= max(end_day) OVER ({window_spec}), false)"
