"""Import file-based stores with the following folder layout.

STORE/datastore/*.json                               JSON documents; `datastore/` is optional
STORE/data/NAME/PATH                                 an unpartitioned data file
STORE/data/NAME/PATH/start_year=YYYY/*.parquet       a data file partitioned by year
"""

from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from regvault.functions.paths import (
    from_folder_name,
    is_truncated,
    to_truncated_folder_name,
)
from regvault.functions.versions import draft_paths
from regvault.runtime.folders import Location, open_in_task, read_range
from regvault.runtime.frames import union_by_name
from regvault.runtime.rows import arrow_schema, map_rows
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup
from regvault.runtime.stretches import estimate_read_tasks
from regvault.schemas import TABLE_SCHEMAS
from regvault.sources import store_documents as documents
from regvault.sources.data_files import DAY_COLUMNS
from regvault.sources.json_pages import read_pages
from regvault.sources.parquet_parts import read_parts
from regvault.sources.uploads import list_files

BYTES_PER_PAGE = 8 * 2**20
BYTES_PER_TASK = 8 * 2**20
YEAR_FROM_PATH_EXPR = "nullif(regexp_extract(file, '/start_year=([^/]*)/[^/]*$'), '')"

# In-progress files and writers' internal folders, which Spark's readers also ignore.
_HIDDEN_PATH_PATTERN = r"(^|/)([.]|_[^/=]*(/|\z))|[.]_COPYING_/"


def read_stores(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the state of all stores under `folder` as tables to write or pass to `Tables`."""
    files = read_store_files(spark, folder)
    versions = documents.load_versions(files)
    changes = documents.extract_draft_changes(versions)
    pointers = documents.load_pointers(files).drop("file_name")
    draft_data_paths = changes.selectExpr(f"explode({draft_paths('name')}) AS path")
    return {
        "store_files": files,
        "releases": documents.extract_releases(versions),
        "draft_changes": changes,
        "catalog_entries": documents.load_catalogs(files).drop("file_name", "pos"),
        "data_pointers": pointers,
        "observations": read_store_data(
            spark, folder, union_by_name(pointers, draft_data_paths)
        ),
    }


def read_store_files(
    spark: SparkSession, folder: str, bytes_per_page: int = BYTES_PER_PAGE
) -> DataFrame:
    """Read all stores' JSON documents as the `store_files` table. See `read_document_files`."""
    return read_document_files(list_documents(spark, folder), bytes_per_page)


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized listing of each document's `store`, `file_name`, `file` and `size`."""
    name_expr = "regexp_replace(within_store, '^datastore/', '') AS file_name"
    return materialize(
        _files(spark, folder, ".json").selectExpr("store", name_expr, "file", "size")
    )


def read_whole_documents(files: DataFrame) -> DataFrame:
    """Return the `store`, `file_name` and full `body` of each file from `list_documents`."""
    repartitioned = files.repartition(
        estimate_read_tasks(files, BYTES_PER_TASK), "file"
    )
    bodies = map_rows(
        repartitioned, _read_file_bodies, "store string, file_name string, body binary"
    )
    return bodies.selectExpr("store", "file_name", "string(body) AS body")


def read_document_files(
    files: DataFrame, bytes_per_page: int = BYTES_PER_PAGE
) -> DataFrame:
    """Read the files from `list_documents` as the `store_files` table.

    A large catalog or ledger is split into one row per page (see `json_pages`), which the loaders
    reassemble. If any page is corrupt, the document becomes a single row with an unparseable body.
    """
    is_pageable = (
        f"(file_name = '{documents.LEDGER_FILE}' OR {documents.IS_CATALOG_FILE})"
    )
    needs_paging = f"{is_pageable} AND size > {bytes_per_page}"
    unpaged = read_whole_documents(files.where(f"NOT ({needs_paging})")).selectExpr(
        "*", "0 AS n_before"
    )
    if (large_files := files.where(needs_paging)).isEmpty():
        return unpaged
    join_keys = ["store", "file_name"]
    n_tasks = estimate_read_tasks(large_files, max(bytes_per_page, BYTES_PER_TASK))
    pages = read_pages(large_files, bytes_per_page, n_tasks).select(*unpaged.columns)
    corrupt_files = materialize(
        documents.find_unreadable_documents(pages, "true").distinct()
    )
    valid_pages = join_lookup(pages, corrupt_files, join_keys, "left_anti")
    return union_by_name(
        unpaged,
        valid_pages,
        corrupt_files.selectExpr(*join_keys, "'' AS body", "0 AS n_before"),
    )


def read_store_data(
    spark: SparkSession, folder: str, known_paths: DataFrame
) -> DataFrame:
    """Read all data files as the `observations` table.

    A `path` that was truncated to fit in a file name is resolved against `known_paths`.
    """
    path_lookup = known_paths.selectExpr(
        f"{to_truncated_folder_name('path')} AS spelled", "path"
    )
    listing = _files(spark, folder, ".parquet").selectExpr(
        "*", "regexp_extract(within_store, '^data/[^/]+/([^/]+)') AS spelled"
    )
    truncated_paths = path_lookup.where(is_truncated("spelled")).distinct()
    files = join_lookup(
        listing.where("spelled != ''"), truncated_paths, ["spelled"], "left"
    ).selectExpr(
        "file",
        "store",
        f"coalesce(path, {from_folder_name('spelled')}) AS path",
        f"{YEAR_FROM_PATH_EXPR} AS start_year",
    )
    return read_parquet_files(files).select(
        *arrow_schema(TABLE_SCHEMAS["observations"]).names
    )


def read_parquet_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Read each data `file`, passing through the other columns of `files`, which must be strings.

    The type of `value` varies between files, which a single Spark scan cannot handle. Instead,
    Spark distributes the row groups across tasks, and Arrow reads and casts each one.
    """
    passthrough_fields = "".join(
        f"{name} string, " for name in files.columns if name != "file"
    )
    row_group_schema = f"{passthrough_fields}file string, row_group int, n_rows bigint"
    row_groups = materialize(map_rows(files, _list_row_groups, row_group_schema))
    return read_parts(row_groups, f"unit_id {id_type}, value string, {DAY_COLUMNS}")


def _files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    relative_path = f"substr(file, {len(str(Location(spark, folder))) + 2})"
    listing = list_files(spark, folder).where(
        f"size > 0 AND endswith(file, '{extension}') AND NOT {relative_path} RLIKE r'{_HIDDEN_PATH_PATTERN}'"
    )
    return listing.selectExpr(
        "file", "size", f"split({relative_path}, '/', 2) AS names"
    ).selectExpr(
        "*", f"{from_folder_name('names[0]')} AS store", "get(names, 1) AS within_store"
    )


def _read_file_bodies(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        yield file | {"body": read_range(file["file"], 0, file["size"])}


def _list_row_groups(data_files: Iterator[dict]) -> Iterator[dict]:
    for data_file in data_files:
        fs, path = open_in_task(data_file["file"])
        footer = pq.read_metadata(path, filesystem=fs)
        for index in range(footer.num_row_groups):
            yield data_file | {
                "row_group": index,
                "n_rows": footer.row_group(index).num_rows,
            }
