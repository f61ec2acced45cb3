"""DataFrame helpers for limiting the size of samples, broadcasts and Arrow batches."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regvault.functions.sql import literal

MAX_BROADCAST_ROWS = 200_000
BATCH_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a size.

    Spark's default batches hold tens of megabytes of documents. Each task keeps several copies of a
    batch in off-heap memory, which cannot spill and is not released to the operating system.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def bounded_sample(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Sample up to `n_rows` rows with the smallest hashes of `key`, regardless of partitioning."""
    # Filter first so that only about `n_rows` rows need to be sorted.
    fraction = 1.2 * n_rows / max(df.count(), 1)
    return (
        df.where(f"{uniform_hash(key)} < {fraction}")
        .orderBy(F.expr(uniform_hash(key)))
        .limit(n_rows)
    )


def uniform_hash(*values: str) -> str:
    """Return SQL that deterministically hashes `values` to a uniform number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {2**53})"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    The check runs a count, so `df` should be materialized and have narrow, fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def numbers(values: Iterable[float], data_type: str) -> str:
    """Return SQL for a non-empty numeric array that parses fast and constant-folds to a literal."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{data_type}>)"


def string_array_literal(values: Iterable[str]) -> str:
    """Return SQL for an array of strings, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"column_{uuid4().hex}"
