"""Split a time-varying code list into periods in which the set of valid codes is constant.

Each code list is read from one descriptor and written to one catalog entry, so it is processed
within the row using array functions and needs no shuffle.
"""

from pyspark.sql import DataFrame

from regvault.functions.metadata import DEFAULT_LANGUAGE, localized_text
from regvault.functions.parsing import to_epoch_day
from regvault.functions.sql import evaluate_once, let, struct_expr
from regvault.operators.descriptor_checks import CODES, SENTINELS

PERIODS_PER_CHUNK = 64


def codes_expr(language: str = DEFAULT_LANGUAGE) -> str:
    """Build SQL for the measure's codes, each with its `category`, `first_day` and `last_day`."""
    item = struct_expr(
        category=localized_text("item.category_title", language),
        code="item.code",
        first_day=to_epoch_day("item.valid_from"),
        last_day=to_epoch_day("item.valid_until"),
    )
    return f"transform({CODES}, item -> {item})"


def sentinels_expr(language: str = DEFAULT_LANGUAGE) -> str:
    """Build SQL for the measure's sentinel values, each with its `category`."""
    item = struct_expr(
        category=localized_text("item.category_title", language), code="item.code"
    )
    return f"coalesce(transform({SENTINELS}, item -> {item}), array())"


def code_periods_expr(codes: str) -> str:
    """Build SQL for the validity periods of a `codes_expr` array, in chronological order.

    A period starts on a code's first day or the day after its last. Gaps between codes are also
    periods. The final, open-ended period is included only if some code has no end date.
    """
    days = (
        f"array_union({codes}.first_day, transform({codes}, item -> item.last_day + 1))"
    )
    period = struct_expr(start="day", stop="get(boundaries, i + 1) - 1")
    return let(
        f"""filter(transform(boundaries, (day, i) -> {period}),
            period -> period.stop IS NOT NULL OR exists({codes}, item -> item.last_day IS NULL))""",
        boundaries=f"sort_array(array_compact({days}))",
    )


def period_chunks_expr(codes: str) -> str:
    """Build SQL that splits `periods` into chunks, each with only the `codes` that overlap it.

    This avoids a full scan of a long list of short-lived codes for every period.
    """
    overlaps_chunk = """item.first_day <= try_element_at(periods, -1).start
        AND (item.last_day IS NULL OR item.last_day >= get(periods, 0).start)"""
    chunk = let(
        struct_expr(
            periods="periods", codes=f"filter({codes}, item -> {overlaps_chunk})"
        ),
        periods=f"slice(all_periods, era_start, {PERIODS_PER_CHUNK})",
    )
    starts = f"sequence(1, greatest(size(all_periods), 1), {PERIODS_PER_CHUNK})"
    return let(
        f"transform({starts}, era_start -> {chunk})",
        all_periods=code_periods_expr(codes),
    )


def period_code_list_expr(period: str, codes: str, sentinels: str) -> str:
    """Build SQL for the codes valid throughout a period, in input order, then the sentinels.

    The valid codes do not change within a period, so only its first day needs to be checked.
    """
    valid_codes = f"""filter({codes}, item -> item.first_day <= {period}.start
        AND (item.last_day IS NULL OR item.last_day >= {period}.start))"""
    label = struct_expr(category="item.category", code="item.code")
    return f"(transform({valid_codes}, item -> {label}) || {sentinels})"


def code_list_periods(
    descriptors: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return one row per valid coded delivery and period, with `code_list` and `missing_values`."""
    code_arrays = evaluate_once(
        codes=codes_expr(language), sentinels=sentinels_expr(language)
    )
    return (
        descriptors.where("coded")
        .selectExpr("delivery_id", code_arrays)
        .selectExpr(
            "* EXCEPT (codes)",
            f"posexplode({period_chunks_expr('codes')}) AS (era_no, era)",
        )
        .selectExpr(
            "* EXCEPT (era)", "era.codes", "posexplode(era.periods) AS (pos, period)"
        )
        .selectExpr(
            "delivery_id",
            f"era_no * {PERIODS_PER_CHUNK} + pos + 1 AS period_no",
            "period.start AS start_day",
            "period.stop AS stop_day",
            "sentinels.code AS missing_values",
            evaluate_once(
                code_list=period_code_list_expr("period", "codes", "sentinels")
            ),
        )
    )


def codes_per_period(periods: DataFrame) -> DataFrame:
    """Explode the output of `code_list_periods` into one row per code list item."""
    return periods.selectExpr(
        "delivery_id",
        "period_no",
        "start_day",
        "size(code_list) - size(missing_values) AS n_codes",
        "posexplode(code_list) AS (place, item)",
    ).selectExpr(
        "delivery_id",
        "period_no",
        "place + 1 AS pos",
        "start_day",
        "item.code",
        "item.category",
        "place >= n_codes AS is_missing",
    )
