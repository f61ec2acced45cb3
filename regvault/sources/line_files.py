"""Read text files as numbered lines, in parallel and without shuffling the lines.

A line's number depends on all preceding bytes, so a first pass counts the newlines in each file
split. A running sum over those counts gives each split its first line number. The `delivery_lines`
data source then reads the splits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from regvault.runtime.folders import open_in_task, read_range
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import new_scratch_path
from regvault.runtime.stretches import plan_file_splits, estimate_read_tasks

_SPLIT_SCHEMA = (
    "delivery_id bigint, file string, start bigint, stop bigint, n_lines bigint"
)
_LINES_PER_BATCH = 2**16


def read_numbered_lines(files_df: DataFrame, bytes_per_read: int) -> DataFrame:
    """Read numbered binary lines from a materialized file listing (`delivery_id`, `file`, `size`)."""
    spark = files_df.sparkSession
    n_tasks = estimate_read_tasks(files_df, bytes_per_read)
    splits_df = plan_file_splits(files_df, bytes_per_read, n_tasks)
    line_counts_df = map_rows(splits_df, _count_lines, _SPLIT_SCHEMA)
    numbered_splits_df = line_counts_df.where("n_lines > 0").selectExpr(
        "*",
        "sum(n_lines) OVER (PARTITION BY file ORDER BY start) - n_lines + 1 AS first_line_no",
    )
    splits_path = new_scratch_path(spark, "splits")
    numbered_splits_df.repartition(n_tasks, "file", "start").write.parquet(splits_path)
    spark.dataSource.register(DeliveryLines)
    return spark.read.format(DeliveryLines.name()).load(splits_path)


class DeliveryLines(DataSource):
    """Read lines from the splits listed in a Parquet directory, with one task per Parquet file."""

    @classmethod
    def name(cls) -> str:
        return "delivery_lines"

    def schema(self) -> str:
        return "delivery_id bigint, line_no bigint, line binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SplitReader(self.options["path"])


class _SplitReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        fs, path = open_in_task(self.folder)
        file_infos = fs.get_file_info(FileSelector(path))
        return [
            InputPartition(info.path)
            for info in file_infos
            if info.extension == "parquet"
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = open_in_task(self.folder)
        with pq.ParquetFile(partition.value, filesystem=fs) as splits_file:
            splits = splits_file.read().to_pylist()
        for split in splits:
            content = _read_split_lines(split["file"], split["start"], split["stop"])
            lines = pc.split_pattern(
                pa.array([content.removesuffix(b"\n")]), "\n"
            ).flatten()
            columns = {
                "delivery_id": pa.repeat(split["delivery_id"], len(lines)),
                "line_no": split["first_line_no"] + np.arange(len(lines)),
                "line": lines,
            }
            yield from pa.table(columns).to_batches(_LINES_PER_BATCH)


def _count_lines(stretches: Iterator[dict]) -> Iterator[dict]:
    """Count the lines that start in each split, either after a newline or at the start of the file."""
    for split in stretches:
        content = read_range(
            split["file"], max(split["start"] - 1, 0), split["stop"] - 1
        )
        yield split | {"n_lines": content.count(b"\n") + (split["start"] == 0)}


def _read_split_lines(qualified_path: str, start: int, stop: int) -> bytes:
    fs, path = open_in_task(qualified_path)
    with fs.open_input_file(path) as file:
        file.seek(max(start - 1, 0))
        chunks = [file.read(stop - file.tell())]
        if start:
            chunks[0] = chunks[0].partition(b"\n")[2]
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            chunks.append(b"".join(file.read(2**16).partition(b"\n")[:2]))
    return b"".join(chunks)
