"""Joins and running aggregates that preserve parallelism on skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regvault.runtime.frames import aggregate_by, estimate_size_in_bytes
from regvault.runtime.scratch import materialize

BLOCK_COLUMN = "order_block"
MAX_HASH_JOIN_ROWS = 500_000
MAX_IN_LIST_SIZE = 10_000
MAX_ROWS_PER_WINDOW = 1_000_000
MIN_SPLIT_BYTES = 4 * 2**20

_UNBOUNDED_TASK_COUNT = 10_000_000
_CARRY_TEMPLATES = {
    "sum": "{own} + coalesce({carry}, 0)",
    "max": "greatest({own}, {carry})",
}


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` to `lookup` so that adaptive execution can always split skewed partitions.

    Spark broadcasts `lookup` if it is below the broadcast threshold, and shuffles otherwise.
    It splits a skewed shuffle partition only if no adjacent operator depends on the partitioning.
    A join on delivery followed by a group-by on delivery and unit would depend on it, forcing
    an entire delivery through one task. A no-op `coalesce` discards the output partitioning
    while still allowing filters on the join keys to be pushed down to the scan of `df`.
    """
    return df.join(_wrap_keys_in_coalesce(lookup, keys), list(keys), how).coalesce(
        _UNBOUNDED_TASK_COUNT
    )


def join_on_derived_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_lookup`, for derived keys with no pushdown. Preserves whole-stage codegen."""
    return _wrap_keys_in_coalesce(
        df.join(_wrap_keys_in_coalesce(lookup, keys), list(keys), how), keys
    )


def should_use_hash_join(
    lookup: DataFrame, n_rows: int, n_partitions: int | None = None
) -> bool:
    """Return whether a lookup table of `n_rows` narrow rows should get a `shuffle_hash` hint.

    Above the broadcast threshold Spark uses a sort-merge join, so each task buffers all its input.
    With the hint, a task holds only one of the `n_partitions` partitions of `lookup` (default: the
    session's shuffle partitions). That partition cannot spill, and the hint prevents a broadcast.
    """
    spark = lookup.sparkSession
    n_partitions = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = n_rows <= n_partitions * MAX_HASH_JOIN_ROWS
    return fits_in_memory and estimate_size_in_bytes(lookup) > _get_broadcast_threshold(
        spark
    )


def listed(
    keys: DataFrame, expr: str, max_listed: int = MAX_IN_LIST_SIZE
) -> list | None:
    """Collect the sorted distinct non-null values of `expr`, or None if more than `max_listed`."""
    distinct_df = (
        keys.selectExpr(f"{expr} AS value").where("value IS NOT NULL").distinct()
    )
    values = sorted(row.value for row in distinct_df.limit(max_listed + 1).collect())
    return values if len(values) <= max_listed else None


def build_pushdown_filter(
    keys: DataFrame, column: str, max_listed: int = MAX_IN_LIST_SIZE
) -> str:
    """Build a pushdown predicate that matches every value in an integer column of `keys`.

    Uses an IN list for up to `max_listed` distinct values, and a BETWEEN range otherwise.
    """
    if (values := listed(keys, column, max_listed)) is None:
        min_value, max_value = keys.selectExpr(
            f"min({column})", f"max({column})"
        ).first()
        return f"{column} BETWEEN {min_value} AND {max_value}"
    return f"{column} IN ({', '.join(map(str, values))})" if values else "false"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the larger of the static and adaptive broadcast thresholds, in bytes."""
    static = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    adaptive = (
        spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) or "0"
    )
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return static if adaptive.startswith("-") else max(static, to_bytes(adaptive))


def _wrap_keys_in_coalesce(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"coalesce({key}, {key}) AS {key}" for key in keys),
        f"* EXCEPT ({', '.join(keys)})",
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` across all cores if it is too small to yield one input split per core.

    The shuffle pays off before expensive parsing. Larger inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_in_bytes(df) >= parallelism * MIN_SPLIT_BYTES // 2:
        return df
    return df.repartition(parallelism, *map(F.expr, keys))


def estimate_task_count(spark: SparkSession, total: int, per_task: int) -> int:
    """Return the number of tasks needed for `total` units of work, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(total / per_task))


def has_group_larger_than(df: DataFrame, keys: Sequence[str], n_rows: int) -> bool:
    """Return whether any group has more than `n_rows` rows."""
    return not aggregate_by(df, keys, "count(*) AS n").where(f"n > {n_rows}").isEmpty()


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Split groups into ordered blocks for `with_running_aggregate` if any exceeds `limit` rows."""
    if not has_group_larger_than(df, keys, limit):
        return df
    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(n_blocks, *keys, *order)
    # Range boundaries are sampled, so materialize to keep block ids stable across both reads.
    return materialize(
        partitioned.selectExpr("*", f"spark_partition_id() AS {BLOCK_COLUMN}")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    **exprs: str,
) -> DataFrame:
    """Add the running `sum` or `max` of each expression per group, including the current row.

    If `split_large_groups` split the input, each block is aggregated independently and then
    combined with the aggregate of the preceding blocks.
    """
    partition_cols = [*keys, BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else list(keys)
    window = f"""PARTITION BY {", ".join(partition_cols)} ORDER BY {", ".join(order)}
        ROWS UNBOUNDED PRECEDING"""
    windowed = df.selectExpr(
        "*",
        *(
            f"{agg_func}({expr}) OVER ({window}) AS {name}"
            for name, expr in exprs.items()
        ),
    )
    if BLOCK_COLUMN not in partition_cols:
        return windowed

    carry_window = f"""PARTITION BY {", ".join(keys)} ORDER BY {BLOCK_COLUMN}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    carry_df = aggregate_by(
        df,
        partition_cols,
        *(f"{agg_func}({expr}) AS {name}" for name, expr in exprs.items()),
    ).selectExpr(
        *partition_cols,
        *(
            f"{agg_func}({name}) OVER ({carry_window}) AS carry_{name}"
            for name in exprs
        ),
    )
    carry_template = _CARRY_TEMPLATES[agg_func] + " AS {own}"
    return windowed.join(carry_df, partition_cols).selectExpr(
        *df.columns,
        *(carry_template.format(own=name, carry=f"carry_{name}") for name in exprs),
    )
