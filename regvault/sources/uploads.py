"""Read deliveries uploaded as files: `STORE/DATASET.json` and, for data, `STORE/DATASET.csv`.

Spark's built-in readers skip empty files, names starting with `_` and byte order marks, any of
which would turn an invalid upload into a different, valid one. Instead, Spark distributes the
folders and file splits across tasks, which list and read them directly.
"""

from collections.abc import Iterator

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from regvault.functions.paths import from_folder_name
from regvault.runtime.folders import Location, open_in_task
from regvault.runtime.frames import aggregate_by
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import materialize
from regvault.sources.line_files import read_numbered_lines

BYTES_PER_READ = 64 * 2**20

_FILE_LISTING_SCHEMA = "file string, size bigint, received_at timestamp"
# The files of one delivery differ only in their extension.
_DELIVERY_ID_EXPR = "xxhash64(regexp_replace(file, '[.][a-z]+$', '')) AS delivery_id"


def read_delivery_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read `deliveries` and `delivery_lines`, ready to pass to `Tables` as keyword arguments."""
    return {
        "deliveries": read_descriptor_files(spark, folder),
        "delivery_lines": read_line_files(spark, folder),
    }


def read_descriptor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one `deliveries` row per JSON file. Its kind is 'plain' if a CSV exists, even empty."""
    files = aggregate_by(
        list_files(spark, folder),
        [_DELIVERY_ID_EXPR],
        "max(IF(endswith(file, '.json'), struct(file, received_at), NULL)) AS json",
        "IF(bool_or(endswith(file, '.csv')), 'plain', 'metadata') AS kind",
    )
    store = from_folder_name("element_at(split(json.file, '/'), -2)")
    dataset = from_folder_name("regexp_extract(json.file, '([^/]*)[.]json$')")
    deliveries = files.where("json IS NOT NULL").selectExpr(
        "delivery_id", f"{store} AS store", f"{dataset} AS dataset", "kind", "json.*"
    )
    schema = """delivery_id bigint, store string, dataset string, kind string,
        received_at timestamp, package_key binary, content binary"""
    repartitioned = deliveries.repartition(
        spark.sparkContext.defaultParallelism, "delivery_id"
    )
    return map_rows(repartitioned, _read_file_contents, schema).selectExpr(
        "* EXCEPT (content)", "string(content) AS descriptor"
    )


def read_line_files(
    spark: SparkSession, folder: str, bytes_per_read: int = BYTES_PER_READ
) -> DataFrame:
    """Read headerless UTF-8 CSV files as raw `delivery_lines`, numbered from 1 in file order.

    Large files are read and numbered in splits, avoiding a single-task bottleneck and a shuffle.
    """
    files = (
        list_files(spark, folder)
        .where("endswith(file, '.csv')")
        .selectExpr(_DELIVERY_ID_EXPR, "*")
    )
    lines = read_numbered_lines(files, bytes_per_read)
    return lines.selectExpr("delivery_id", "line_no", "string(line) AS line")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot listing of every `file` under `folder`, with `size` and `received_at`."""
    root = str(Location(spark, folder))
    top_level = map_rows(
        spark.range(1, numPartitions=1),
        lambda _: _entries(root, False),
        _FILE_LISTING_SCHEMA,
    )

    def expand_folders(entries: Iterator[dict]) -> Iterator[dict]:
        for entry in entries:
            yield from (
                _entries(entry["file"], True) if entry["size"] is None else [entry]
            )

    repartitioned = top_level.repartition(spark.sparkContext.defaultParallelism, "file")
    return materialize(
        map_rows(repartitioned, expand_folders, _FILE_LISTING_SCHEMA).where(
            "size IS NOT NULL"
        )
    )


def _entries(folder: str, recursive: bool) -> Iterator[dict]:
    fs, path = open_in_task(folder)
    for entry in fs.get_file_info(FileSelector(path, recursive=recursive)):
        file = folder + entry.path.removeprefix(path)
        yield {"file": file, "size": entry.size, "received_at": entry.mtime}


def _read_file_contents(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        fs, path = open_in_task(row["file"])
        with fs.open_input_file(path) as file:
            yield row | {"content": file.read()}
