"""Export each store as a self-contained folder that can be read without the tables.

An export adds two tables to an output folder:

    stores         STORE/datastore/*.json and STORE/data/NAME/PATH; see `sources.store_folders`
    store_index    one row per document and data file, including missing and rejected files
"""

from pyspark.sql import DataFrame

from regvault.functions.versions import FILE_KEY
from regvault.operators import catalog
from regvault.operators.releases import summarize_drafts
from regvault.runtime.folders import Location
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.session import run_concurrently
from regvault.sources import data_files, store_documents, store_export, store_layout
from regvault.sources.output import Output
from regvault.sources.parquet_parts import read_parts
from regvault.sources.store_folders import read_parquet_files
from regvault.sources.tables import Tables

INDEX_SCHEMA = """
    store string, folder string, file_name string, status string, n_items bigint, n_units bigint,
    n_pointers bigint"""

_DATA_FILE_KEY = ["store", "name", "path"]


def export_stores(
    tables: Tables, output: Output, store_info: DataFrame, draft_time: int = 0
) -> None:
    """Export all stores, overwriting any previous export, and build an index by reading them back.

    A dataset's folder gets one copy of each file referenced by any version, plus its staged file.
    Files that are missing ('lost') or rejected for a row without a year ('refused') are skipped
    without affecting the rest. Data is written first, then the documents, then the commit.
    """
    attempt = output.begin_afresh("export_stores")
    root = attempt.claim("stores")
    file_stats = materialize(
        data_files.summarize_data_files(
            data_files.count_rows_by_year(tables.observations)
        )
    )
    status_expr = f"""CASE WHEN n_rows IS NULL THEN 'lost'
        WHEN {data_files.IS_REJECTED} THEN 'refused' ELSE 'written' END AS status"""
    referenced_files = catalog.get_referenced_files(
        file_stats, tables.data_pointers, tables.draft_changes
    )
    file_no_expr = "monotonically_increasing_id() AS file_no"
    files = materialize(
        referenced_files.join(file_stats, FILE_KEY, "left").selectExpr(
            "*", status_expr, file_no_expr
        )
    )
    valid_files = files.where("status = 'written'")
    parts = materialize(
        store_layout.write_store_data(tables.observations, valid_files, root)
    )

    index_dfs = run_concurrently(
        tables.spark,
        lambda: _write_documents(
            build_document_fragments(tables, store_info, draft_time), root
        ),
        lambda: _build_data_index(
            files,
            store_layout.resolve_written_parts(parts, valid_files, root, "file_no"),
        ),
    )
    attempt.append("store_index", union_by_name(*index_dfs))
    attempt.commit()


def build_document_fragments(
    tables: Tables, store_info: DataFrame, draft_time: int
) -> DataFrame:
    """Build the fragments of all documents that describe the stored state."""
    return store_export.document_pieces(
        summarize_drafts(tables.draft_changes, tables.releases),
        tables.releases,
        tables.draft_changes,
        tables.catalog_entries,
        tables.data_pointers,
        store_info,
        draft_time,
    )


def get_export_folder(output: Output) -> str:
    """Return the root folder of the committed export, which has one subfolder per store."""
    (folder,) = output.folders("stores")
    return folder


def read_index(output: Output) -> DataFrame:
    """Read the file index of the committed export."""
    return output.read("store_index", INDEX_SCHEMA)


def read_versions(requests: DataFrame, folder: str) -> DataFrame:
    """Read the requested dataset versions from store folders, like `catalog.get_typed_rows`.

    `requests` has the columns `store`, `name` and `version`. Only the catalog and pointers of each
    requested version are read, followed by the data files they reference.
    """
    root = str(Location(requests.sparkSession, folder))
    file_name_expr = (
        f"explode({store_documents.version_file_names_expr('version')}) AS file_name"
    )
    documents = store_layout.read_named_documents(
        requests.selectExpr("store", file_name_expr).distinct(), root
    )
    entries = store_documents.load_catalogs(documents)
    pointers = store_documents.load_pointers(documents)
    resolved = materialize(catalog.resolve_requests(requests, entries, pointers))
    # Datasets that reference the same path each have their own copy, so read only one.
    files = aggregate_by(
        resolved.where("path IS NOT NULL"), FILE_KEY, "min(name) AS name"
    )
    parts = materialize(store_layout.list_existing_data_files(files, root).drop("name"))
    return catalog.get_typed_rows(
        resolved, parts, read_parquet_files(parts, id_type="string")
    )


def _write_documents(fragments: DataFrame, root: str) -> DataFrame:
    file_names = materialize(
        store_export.stream_documents(
            fragments, root, store_layout.DOCUMENT_FOLDER_EXPR
        )
    )
    pages = store_export.with_item_summary(
        store_layout.read_named_documents(file_names, root)
    )
    return aggregate_by(
        pages, ["store", "file_name"], "sum(n_items) AS n_items"
    ).selectExpr("*", "'datastore' AS folder", "'written' AS status")


def _build_data_index(files: DataFrame, parts: DataFrame) -> DataFrame:
    rows = read_parts(materialize(parts), "unit_id bigint")
    counts = aggregate_by(
        rows, ["file_no"], "count(*) AS n_items", "count(DISTINCT unit_id) AS n_units"
    )
    return files.join(materialize(counts), "file_no", "left").selectExpr(
        "store",
        "'data/' || name AS folder",
        "path AS file_name",
        "status",
        "n_items",
        "n_units",
        "n_pointers",
    )
