"""Queries that dry-run metadata deliveries as patches to released entries, without staging."""

from pyspark.sql import DataFrame, SparkSession

from regvault.operators import patches
from regvault.operators.catalog import current_entries
from regvault.operators.descriptor_checks import filter_valid_descriptors
from regvault.operators.entries import catalog_entries
from regvault.plans.validation import load_checked_descriptors
from regvault.sources.tables import Tables


def check_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations where a patch would change its released dataset's meaning."""
    pairs = _load_patch_pairs(Tables(spark, data_dir))
    return pairs.selectExpr("delivery_id", "explode(broken_rules) AS rule")


def apply_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that valid patches would produce, with one row per measure period."""
    return (
        patches.apply_patches(_load_patch_pairs(Tables(spark, data_dir)))
        .selectExpr(
            "delivery_id",
            "entry.population_description",
            "array_join(entry.subject_fields, '|') AS subject_fields",
            "entry.temporal_end",
            "entry.temporal_coverage",
            "entry.measure_variable.label AS measure_label",
            "entry.measure_variable.key_type.label AS key_label",
            "get(entry.identifier_variables, 0).label AS identifier_label",
            "posexplode(entry.measure_variable.represented_variables) AS (place, period)",
        )
        .selectExpr(
            "delivery_id",
            "place + 1 AS period_no",
            "population_description",
            "subject_fields",
            "temporal_end.description AS end_description",
            "array_join(temporal_end.successors, '|') AS successors",
            "measure_label",
            "key_label",
            "period.description",
            "period.value_domain.description AS domain_description",
            "period.value_domain.unit_of_measure",
            "period.valid_period.start AS start_day",
            "period.valid_period.stop AS stop_day",
            "temporal_coverage.start AS coverage_start",
            "temporal_coverage.stop AS coverage_stop",
            "identifier_label",
        )
    )


def patch_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new label of each code for every valid patch."""
    return patches.get_code_label_changes(
        patches.apply_patches(_load_patch_pairs(Tables(spark, data_dir)))
    )


def _load_patch_pairs(tables: Tables) -> DataFrame:
    patch_entries = catalog_entries(
        filter_valid_descriptors(load_checked_descriptors(tables, ["metadata"]))
    )
    return patches.join_patches_to_entries(
        patch_entries, current_entries(tables.releases, tables.catalog_entries)
    )
