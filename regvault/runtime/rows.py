"""Stream each partition's rows through Python, for file formats that Spark does not support."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 10_000
MAX_BATCH_BYTES = 32 * 2**20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply a dict generator via `mapInArrow`, limiting output batches by row count and size."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            rows.append(row)
            n_bytes += sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if len(rows) >= MAX_BATCH_ROWS or n_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, output_schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    return df.mapInArrow(map_batches, schema)
