"""Helpers for common DataFrame operations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by `keys` and compute `aggregates`, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_column(df: DataFrame, column: str) -> int:
    """Return the sum of a column as a scalar, or 0 if the DataFrame is empty."""
    return df.selectExpr(f"coalesce(sum({column}), 0)").first()[0]


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a plain file scan, this is the file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_unknown_size(df: DataFrame) -> DataFrame:
    """Drop a DataFrame's size estimate while preserving its rows and partitions.

    Use this for work items whose output may be arbitrarily large. Spark assumes that a Python
    function's output is about as large as its input, and would otherwise broadcast all the rows
    read from a short list of files.
    """
    return df.sparkSession.createDataFrame(df.rdd, df.schema, verifySchema=False)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst prunes from any plan that uses it."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    return spark.sql(f"SELECT inline(CAST(NULL AS array<{row_type}>)) LIMIT 0")
