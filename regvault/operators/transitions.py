"""Count status code transitions and score a new delivery's transitions against released data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regvault.functions.versions import FILE_KEY
from regvault.runtime.frames import aggregate_by
from regvault.runtime.skew import join_lookup


def count_transitions(statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count (`n`) the transitions between units' values on consecutive observation dates.

    `statuses` must include the `keys`, `unit_id`, `day` and `value`. A unit's first value has a
    null `from_value`. Rows are deduplicated to the minimum value per unit and day, which also
    limits each window partition to the 65,536 possible days.
    """
    unit_keys = [*keys, "unit_id"]
    daily_values = aggregate_by(statuses, [*unit_keys, "day"], "min(value) AS to_value")
    previous_value_expr = (
        f"lag(to_value) OVER (PARTITION BY {', '.join(unit_keys)} ORDER BY day)"
    )
    return aggregate_by(
        daily_values.selectExpr(
            *keys, f"{previous_value_expr} AS from_value", "to_value"
        ),
        [*keys, "from_value", "to_value"],
        "count(*) AS n",
    )


def learn_transitions(observations: DataFrame) -> DataFrame:
    """Return the transition counts for each data file."""
    statuses = observations.where("start_epoch_days IS NOT NULL AND value IS NOT NULL")
    return count_transitions(
        statuses.selectExpr("*", "start_epoch_days AS day"), FILE_KEY
    )


def score_transitions(
    delivered_counts: DataFrame, baseline_counts: DataFrame
) -> DataFrame:
    """Add each delivered transition's `probability`, based on the file at its `store` and `path`.

    Add-one smoothing over the file's values, plus one bucket for unseen values, keeps it above zero.
    """
    origin_keys = [*FILE_KEY, "from_value"]
    scored = delivered_counts.where("from_value IS NOT NULL").withColumnRenamed(
        "n", "n_delivered"
    )
    for counts, join_keys in [
        (baseline_counts, [*origin_keys, "to_value"]),
        (aggregate_by(baseline_counts, origin_keys, "sum(n) AS n_from"), origin_keys),
        (
            aggregate_by(
                baseline_counts, FILE_KEY, "count(DISTINCT to_value) AS n_values"
            ),
            FILE_KEY,
        ),
    ]:
        scored = join_lookup(scored, counts, join_keys, "left")
    return scored.selectExpr(
        "* EXCEPT (n, n_from, n_values)",
        "coalesce(n, 0) AS n_released",
        "(coalesce(n, 0) + 1) / (coalesce(n_from, 0) + coalesce(n_values, 0) + 1) AS probability",
    )
