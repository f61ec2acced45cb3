"""Import and export stores between tables and the files used by external readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import get_unit_type
from regvault.functions.versions import DATASET_KEY, FILE_KEY
from regvault.operators.catalog import (
    build_changed_version_requests,
    current_pointers,
    join_observations,
)
from regvault.plans import store_import, whole_stores
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup
from regvault.sources import data_files, store_export
from regvault.sources import store_documents as documents
from regvault.sources.output import Output
from regvault.sources.store_folders import read_store_files
from regvault.sources.tables import Tables


def read_catalog_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Load catalog documents into `catalog_entries` and return a summary of each entry.

    Documents are read from `store_files`, or from the folders in `stores_dir` if given. Documents
    in `stores_dir` have no size limit.
    """
    files = _load_documents(spark, data_dir, stores_dir)
    output = Output.at(spark, output_dir)
    entries = documents.load_catalogs(files)
    unreadable = documents.find_unreadable_documents(files, documents.IS_CATALOG_FILE)
    output.replace(catalog_entries=entries, unreadable_catalogs=unreadable)
    periods_field = "measure_variable.represented_variables"
    return output.read("catalog_entries", entries.schema).selectExpr(
        "store",
        "file_name",
        "pos",
        "major",
        "minor",
        "patch",
        "name",
        "temporality",
        "temporal_coverage.start AS coverage_start",
        "temporal_coverage.stop AS coverage_stop",
        f"{get_unit_type()} AS unit_type",
        "measure_variable.label AS measure_label",
        f"array_size({periods_field}) AS n_periods",
        f"""coalesce(aggregate({periods_field}.value_domain.code_list, 0L,
            (total, codes) -> total + coalesce(array_size(codes), 0)), 0) AS n_codes""",
    )


def read_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Load ledger and draft documents into `releases` and `draft_changes`; return their changes."""
    files = _load_documents(spark, data_dir, stores_dir)
    versions = documents.load_versions(files)
    Output.at(spark, output_dir).replace(
        releases=documents.extract_releases(versions),
        draft_changes=documents.extract_draft_changes(versions),
        unreadable_ledgers=documents.find_unreadable_documents(
            files, documents.IS_VERSIONS_FILE
        ),
    )
    return versions.selectExpr(
        "*", "posexplode_outer(data_structure_updates) AS (place, change)"
    ).selectExpr(
        "store",
        "file_name",
        "version_pos",
        "coalesce(place + 1, 0) AS change_pos",
        "version",
        "release_time",
        "update_type",
        "change.*",
    )


def read_pointer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pointer documents into `data_pointers` and return the loaded pointers."""
    files = Tables(spark, data_dir).store_files
    output = Output.at(spark, output_dir)
    pointers = documents.load_pointers(files)
    unreadable = documents.find_unreadable_documents(files, documents.IS_POINTER_FILE)
    output.replace(data_pointers=pointers, unreadable_pointers=unreadable)
    return output.read("data_pointers", pointers.schema).selectExpr(
        "store", "file_name", "name", "major", "minor", "path"
    )


def read_store_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load store metadata from ledgers and catalogs into `store_info`.

    Returns one row per document and listed language.
    """
    files = Tables(spark, data_dir).store_files
    output = Output.at(spark, output_dir)
    info = documents.load_store_info(files)
    has_store_info = (
        f"file_name = '{documents.LEDGER_FILE}' OR {documents.IS_CATALOG_FILE}"
    )
    unreadable = documents.find_unreadable_documents(files, has_store_info)
    output.replace(store_info=info, unreadable_store_info=unreadable)
    return (
        output.read("store_info", info.schema)
        .selectExpr("*", "posexplode_outer(languages) AS (place, listed)")
        .selectExpr(
            "store",
            "file_name",
            "coalesce(place + 1, 0) AS language_pos",
            "name",
            "label",
            "description",
            "language_code",
            "listed.code AS listed_code",
            "listed.label AS listed_label",
        )
    )


def import_file_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import entire file-based stores into tables and report the outcome for each store."""
    output = Output.at(spark, output_dir)
    store_import.import_stores(Tables(spark, data_dir).store_files, output)
    return store_import.read_import_report(output)


def export_store_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draft_time: int = 0,
    store_info: DataFrame | None = None,
) -> DataFrame:
    """Write each store's ledger, draft, catalogs and pointers as JSON files and read them back.

    The tables do not record when a draft was last modified, so all drafts use `draft_time`.
    Store metadata comes from `store_info`, which is loaded from `store_files` by default.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    fragments = whole_stores.build_document_fragments(
        tables, _resolve_store_info(tables, store_info), draft_time
    )
    store_export.write_documents(fragments, output)
    return store_export.read_documents(output)


def export_whole_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draft_time: int = 0,
    store_info: DataFrame | None = None,
) -> DataFrame:
    """Export each store's data and documents to a single folder and return the file index.

    The documents are the same as those written by `export_store_documents`.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    whole_stores.export_stores(
        tables, output, _resolve_store_info(tables, store_info), draft_time
    )
    return whole_stores.read_index(output)


def read_exported_versions(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Read dataset versions like `read_dataset_version`, but from the folders in `stores_dir`.

    If `stores_dir` is omitted, the stores are first exported to scratch space. This can be used to
    verify that an export can serve every version of every dataset.
    """
    tables = Tables(spark, data_dir)
    if stores_dir is None:
        whole_stores.export_stores(
            tables, output := Output.at(spark, None), _resolve_store_info(tables, None)
        )
        stores_dir = whole_stores.get_export_folder(output)
    version_requests = (
        build_changed_version_requests(tables.releases)
        if requests is None
        else requests
    )
    return whole_stores.read_versions(version_requests, stores_dir)


def write_data_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all observations in the published layout and summarize each output folder."""
    output = Output.at(spark, output_dir)
    data_files.write_data_files(Tables(spark, data_dir).observations, output)
    return aggregate_by(
        data_files.read_data_files(output),
        [*FILE_KEY, "coalesce(start_year, '') AS start_year"],
        "count(*) AS n_rows",
        "count(DISTINCT unit_id) AS n_units",
        "min(start_epoch_days) AS first_day",
        "max(stop_epoch_days) AS last_day",
    )


def scan_years(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[str] = ("2017", "2018"),
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the given years of every released year-partitioned dataset, using partition pruning.

    `files_dir` holds the partitioned data and is an output folder of `write_data_files` or of this
    query. If omitted, all year partitions of the current files are first written to `output_dir`,
    which can then be reused to query other years.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, files_dir or output_dir)
    pointers = materialize(current_pointers(tables.releases, tables.data_pointers))
    if files_dir is None:
        current_rows = join_lookup(tables.observations, pointers, FILE_KEY, "left_semi")
        data_files.stage_years(current_rows, output)
    elif not output.folders("by_year"):
        raise ValueError(f"{files_dir} holds no committed data files")
    selected_rows = data_files.read_data_files(
        output, years, pointers if files_dir else None
    )
    return join_observations(pointers, selected_rows).selectExpr(
        *DATASET_KEY, "unit_id", "value", "start_epoch_days", "start_year"
    )


def _load_documents(
    spark: SparkSession, data_dir: str, stores_dir: str | None
) -> DataFrame:
    if stores_dir:
        return read_store_files(spark, stores_dir)
    return Tables(spark, data_dir).store_files


def _resolve_store_info(tables: Tables, store_info: DataFrame | None) -> DataFrame:
    return (
        documents.load_store_info(tables.store_files)
        if store_info is None
        else store_info
    )
