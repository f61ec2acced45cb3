"""Read and write large numbers of Parquet files with no per-file work on the driver.

Spark's writer moves each directory into place on the driver, and its reader holds the full file
listing there. Both also have a per-file overhead that dominates the cost of small files.
Here Spark only distributes the rows or files, and each task streams its partition through Arrow.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import batched, groupby, pairwise
from operator import attrgetter, itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from regvault.runtime.folders import open_in_task
from regvault.runtime.frames import with_unknown_size, sum_column
from regvault.runtime.rows import MAX_BATCH_ROWS, arrow_schema
from regvault.runtime.skew import estimate_task_count

# Tasks sort the rows they write and often count the rows they read, using about 200 bytes per row.
MAX_ROWS_PER_TASK = 1_000_000
PARTS_SCHEMA = "part string, n_rows bigint"

_PARQUET_WRITER_OPTIONS = {"store_schema": False, "write_page_checksum": True}
_ROW_GROUP_BYTES = 64 * 2**20
_PART_HASH_EXPR = "xxhash64(part)"
_LOCATION_COLUMNS = ["file", "row_group", "n_rows"]


def write_parts(df: DataFrame, root: str) -> DataFrame:
    """Write each row to the file `part` under `root` and return `n_rows` for each `part`.

    All rows of a part must be in the same partition. The write is lazy and runs when the result is
    evaluated. Files are renamed into place only once complete, so failed or retried tasks are safe.
    """
    # Sorting by the hash alone is much faster than sorting by part name, even as a secondary key.
    hashed_df = df.selectExpr("*", f"{_PART_HASH_EXPR} AS part_hash")
    return hashed_df.sortWithinPartitions("part_hash").mapInArrow(
        partial(_write_partition, root), PARTS_SCHEMA
    )


def read_parts(parts_df: DataFrame, columns: str) -> DataFrame:
    """Read `columns` from each `file` in `parts_df`, cast to their declared types.

    Each row of `parts_df` specifies a `row_group` (null for the whole file) and `n_rows`, which is
    used to size the tasks. Any other columns are passed through and precede `columns` in the result.
    """
    n_tasks = estimate_task_count(
        parts_df.sparkSession, sum_column(parts_df, "n_rows"), MAX_ROWS_PER_TASK
    )
    schema = (
        "".join(
            f"{name} {dtype}, "
            for name, dtype in parts_df.drop(*_LOCATION_COLUMNS).dtypes
        )
        + columns
    )
    repartitioned_df = with_unknown_size(
        parts_df.repartition(n_tasks, "file", "row_group")
    )
    return repartitioned_df.mapInArrow(
        partial(_read_partition, arrow_schema(columns), arrow_schema(schema)), schema
    )


def _write_partition(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row_counts in batched(_write_files(root, batches), MAX_BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "n_rows": n} for part, n in row_counts]
        )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int]]:
    """Write one file per part and yield each part with its row count.

    Only one file is open at a time, unless a hash collision interleaves the rows of several parts.
    """
    fs, root_path = open_in_task(root)
    for _, hash_group in groupby(_split_batches_by_part(batches), key=itemgetter(0)):
        writers, row_counts = {}, Counter()
        with ExitStack() as open_files:
            for _, part, batch in hash_group:
                if part not in writers:
                    writer = _open_buffered_writer(
                        fs, f"{root_path}/{part}", batch.schema
                    )
                    writers[part] = open_files.enter_context(writer)
                writers[part](batch)
                row_counts[part] += len(batch)
        yield from row_counts.items()


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["part"])
        data = batch.drop_columns(["part", "part_hash"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        hashes = batch["part_hash"].to_numpy()
        for part, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield hashes[start], part, data[start:end]


@contextmanager
def _open_buffered_writer(
    files: FileSystem, path: str, schema: pa.Schema
) -> Iterator[Callable[[pa.RecordBatch], None]]:
    """Yield a function that appends batches to a file, buffering at most one row group."""
    parent = path.rpartition("/")[0]
    temp_path, buffer, n_bytes = f"{parent}/.{uuid4().hex}", [], 0

    def write_batch(batch: pa.RecordBatch) -> None:
        nonlocal buffer, n_bytes
        if buffer and (n_bytes := n_bytes + buffer[-1].nbytes) >= _ROW_GROUP_BYTES:
            writer.write_table(pa.Table.from_batches(buffer))
            buffer, n_bytes = [], 0
        buffer.append(batch)

    files.create_dir(parent)
    with (
        files.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as file,
        pq.ParquetWriter(file, schema, **_PARQUET_WRITER_OPTIONS) as writer,
    ):
        yield write_batch
        writer.write_table(pa.Table.from_batches(buffer, schema))
    files.move(temp_path, path)


def _read_partition(
    columns: pa.Schema, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for parts in batches:
        passthrough = parts.drop_columns(_LOCATION_COLUMNS)
        for indexed_batches in _coalesce_batches(parts, columns):
            part_indices, data_batches = zip(*indexed_batches)
            repeated = passthrough.take(
                np.repeat(part_indices, [len(batch) for batch in data_batches])
            )
            tables = (
                pa.Table.from_batches(group)
                for _, group in groupby(data_batches, attrgetter("schema"))
            )
            cast_tables = [
                table.select(columns.names).cast(columns) for table in tables
            ]
            data = pa.concat_tables(cast_tables).combine_chunks()
            yield from pa.table(
                [*repeated.columns, *data.columns], schema=schema
            ).to_batches()


def _coalesce_batches(
    parts: pa.RecordBatch, columns: pa.Schema
) -> Iterator[list[tuple[int, pa.RecordBatch]]]:
    """Yield lists of (row index in `parts`, batch) pairs totaling about `MAX_BATCH_ROWS` rows each."""
    buffer, n_rows = [], 0
    for part_index, part in enumerate(parts.select(_LOCATION_COLUMNS).to_pylist()):
        for batch in _iter_record_batches(part["file"], part["row_group"], columns):
            buffer.append((part_index, batch))
            if (n_rows := n_rows + len(batch)) >= MAX_BATCH_ROWS:
                yield buffer
                buffer, n_rows = [], 0
    if buffer:
        yield buffer


def _iter_record_batches(
    file: str, row_group: int | None, columns: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, path = open_in_task(file)
    row_groups = None if row_group is None else [row_group]
    with fs.open_input_file(path) as source:
        reader = pq.ParquetFile(
            source, pre_buffer=False, page_checksum_verification=True
        )
        yield from reader.iter_batches(
            MAX_BATCH_ROWS, row_groups, columns.names, use_threads=False
        )
