"""Audit stored data for integrity problems and identifier leaks."""

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import get_unit_type
from regvault.operators import audits, catalog, releases
from regvault.operators.ledger import find_misnumbered_releases
from regvault.operators.pseudonyms import find_pseudonym_collisions
from regvault.runtime.frames import union_by_name
from regvault.runtime.scratch import materialize
from regvault.sources.tables import Tables


def audit_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pseudonyms shared by multiple identifiers, which would merge distinct units."""
    return find_pseudonym_collisions(Tables(spark, data_dir).pseudonyms)


def audit_published_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, possibly raw, unit ids in each released pseudonymized dataset."""
    tables = Tables(spark, data_dir)
    datasets = _get_pseudonymized_datasets(tables, get_unit_type())
    return audits.find_unknown_published_ids(
        datasets, tables.observations, tables.pseudonyms
    )


def audit_published_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report link values that are not known pseudonyms, as links can also leak raw identifiers."""
    tables = Tables(spark, data_dir)
    return audits.find_unknown_published_ids(
        _get_pseudonymized_datasets(tables, "measure_variable.key_type.name"),
        tables.observations.where("value IS NOT NULL").selectExpr(
            "store", "path", "value AS unit_id"
        ),
        tables.pseudonyms.selectExpr("id_type", "string(pseudonym) AS pseudonym"),
    )


def audit_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases whose recorded version or update type is inconsistent with their changes."""
    return find_misnumbered_releases(Tables(spark, data_dir).releases)


def audit_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the ledger and a release's catalog, pointers or data files."""
    tables = Tables(spark, data_dir)
    return audits.find_store_inconsistencies(
        tables.releases,
        tables.catalog_entries,
        tables.data_pointers,
        tables.observations,
    )


def audit_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged changes missing a catalog entry or data file, and flag release blockers."""
    tables = Tables(spark, data_dir)
    changes = tables.draft_changes
    missing_entries = releases.find_changes_missing_entries(
        changes, catalog.get_draft_entries(tables.catalog_entries)
    )
    missing_files = releases.find_changes_missing_files(
        changes, catalog.get_draft_files(tables.observations)
    )
    return union_by_name(
        missing_entries.selectExpr(
            "*", "'entry_missing' AS problem", "true AS blocks_release"
        ),
        missing_files.selectExpr(
            "*", "'file_missing' AS problem", f"{releases.IS_PENDING} AS blocks_release"
        ),
    )


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each released entry's declared temporal coverage with the dates in its data."""
    tables = Tables(spark, data_dir)
    coverage_columns = ["temporality", "temporal_coverage", "temporal_status_dates"]
    datasets = catalog.get_current_datasets(
        tables.releases, tables.catalog_entries, tables.data_pointers, *coverage_columns
    )
    return audits.compare_coverage_with_data(materialize(datasets), tables.observations)


def unreferenced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreferenced data files and their sizes, without deleting them."""
    tables = Tables(spark, data_dir)
    return audits.find_unreferenced_files(
        tables.observations, tables.data_pointers, tables.draft_changes
    )


def _get_pseudonymized_datasets(tables: Tables, unit_type_expr: str) -> DataFrame:
    datasets = catalog.get_current_datasets(
        tables.releases,
        tables.catalog_entries,
        tables.data_pointers,
        f"{unit_type_expr} AS unit_type",
    )
    id_types = tables.unit_types.where("id_type IS NOT NULL").selectExpr(
        "unit_type", "id_type"
    )
    return materialize(datasets.join(id_types, "unit_type"))
