"""Read and write bucketed Parquet directories, which Spark joins on their keys without a shuffle.

Spark stores bucketing metadata in its catalog. Directories are registered there as uniquely named
external tables only while being written or opened, so no persistent metastore is required.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.sql import literal


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write a new bucketed directory. Input partitioned by bucket yields one file per bucket."""
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.write.format("parquet").bucketBy(n_buckets, *keys).sortBy(*keys)
        writer.option("path", path).saveAsTable(table_name)


def read_buckets(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read sibling `write_buckets` directories with the same keys and bucket count as one table."""
    parent_dirs, dir_names = zip(*(path.rsplit("/", 1) for path in paths))
    pattern = (
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", parent_dirs[0])
        + "/{"
        + ",".join(dir_names)
        + "}"
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet
            CLUSTERED BY ({", ".join(keys)}) INTO {n_buckets} BUCKETS LOCATION {literal(pattern)}"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"regvault_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
