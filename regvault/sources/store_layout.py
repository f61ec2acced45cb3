"""Write data files to self-contained store folders, and read specific files by name.

The layout is described in `sources.store_folders`. Spark's writer cannot produce its plain folder
names, so Spark partitions and sorts the rows and Arrow streams them to the files. Every location
is derived from a store, a name and a path, and no file records the root folder, so the whole tree
is relocatable.
"""

from collections.abc import Iterator

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame

from regvault.functions.paths import to_truncated_folder_name
from regvault.functions.sql import literal
from regvault.functions.versions import FILE_KEY, is_flat
from regvault.runtime.folders import open_in_task
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup
from regvault.sources.data_files import (
    SPLIT_THRESHOLD_ROWS,
    repartition_by_dataset,
    get_published_columns,
)
from regvault.sources.parquet_parts import write_parts
from regvault.sources.store_folders import YEAR_FROM_PATH_EXPR, read_document_files

DOCUMENT_FOLDER_EXPR = f"concat({to_truncated_folder_name('store')}, '/datastore')"

_DATA_PATH_EXPR = f"""concat_ws('/',
    {to_truncated_folder_name("store")}, 'data', {to_truncated_folder_name("name")}, {to_truncated_folder_name("path")})"""


def write_store_data(
    observations: DataFrame,
    files: DataFrame,
    root: str,
    split_threshold: int = SPLIT_THRESHOLD_ROWS,
) -> DataFrame:
    """Write `files` (`store`, `name`, `path`, `n_rows`) and return each `part` with its `n_rows`.

    An unpartitioned dataset is written to its path as a single Parquet file if small, or as a
    folder of part files if large. Nothing is written until the result is evaluated.
    """
    year_folder = f"IF({is_flat('path')}, NULL, 'start_year=' || start_year)"
    part_path = f"""IF({is_flat("path")} AND n_pieces = 1, place,
        concat_ws('/', place, {year_folder}, concat('part-', piece, '.parquet')))"""
    destinations = files.selectExpr(*FILE_KEY, "n_rows", f"{_DATA_PATH_EXPR} AS place")
    repartitioned = repartition_by_dataset(
        observations, destinations, FILE_KEY, split_threshold
    )
    return write_parts(
        repartitioned.selectExpr(
            f"{part_path} AS part", *get_published_columns(by_year=False)
        ),
        root,
    )


def resolve_written_parts(
    parts: DataFrame, files: DataFrame, root: str, *columns: str
) -> DataFrame:
    """Prepare `parts` from `write_store_data` for `read_parts`, adding `columns` from `files`."""
    part_files = parts.selectExpr(
        "substring_index(part, '/', 4) AS place",
        f"concat({literal(root)}, '/', part) AS file",
        "int(NULL) AS row_group",
        "n_rows",
    )
    destinations = files.where("name IS NOT NULL").selectExpr(
        *columns, f"{_DATA_PATH_EXPR} AS place"
    )
    return join_lookup(part_files, destinations, ["place"]).drop("place")


def list_existing_data_files(files: DataFrame, root: str) -> DataFrame:
    """List each `file` under each distinct `store`, `name` and `path`, scanning no other folder."""
    path_expr = f"concat({literal(root)}, '/', {_DATA_PATH_EXPR})"
    listing = _list_files_at_paths(
        files.selectExpr("store", "name", "path", f"{path_expr} AS file")
    )
    return listing.selectExpr("* EXCEPT (size)", f"{YEAR_FROM_PATH_EXPR} AS start_year")


def read_named_documents(documents: DataFrame, root: str) -> DataFrame:
    """Read each distinct `store` and `file_name` into `store_files`, skipping missing files."""
    path_expr = f"concat_ws('/', {literal(root)}, {DOCUMENT_FOLDER_EXPR}, {to_truncated_folder_name('file_name')})"
    listing = _list_files_at_paths(
        documents.selectExpr("store", "file_name", f"{path_expr} AS file")
    )
    return read_document_files(materialize(listing))


def _list_files_at_paths(paths: DataFrame) -> DataFrame:
    """List each `file` with its `size`, expanding folders to the completed files they contain."""

    def list_partition_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            fs, path = open_in_task(row["file"])
            entries = [fs.get_file_info(path)]
            if entries[0].type == FileType.Directory:
                entries = fs.get_file_info(FileSelector(path, recursive=True))
            for entry in entries:
                if entry.is_file and not entry.base_name.startswith((".", "_")):
                    file = row["file"] + entry.path.removeprefix(path)
                    yield row | {"file": file, "size": entry.size}

    repartitioned = paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, "file"
    )
    return map_rows(
        repartitioned,
        list_partition_files,
        "".join(f"{name} string, " for name in paths.columns) + "size bigint",
    )
