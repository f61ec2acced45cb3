"""Queries that flatten the catalog entries built from deliveries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import DEFAULT_LANGUAGE
from regvault.operators import code_lists, profile
from regvault.operators.descriptor_checks import filter_valid_descriptors
from regvault.operators.entries import catalog_entries
from regvault.plans.validation import (
    ALL_KINDS,
    load_checked_descriptors,
    load_plain_lines,
)
from regvault.sources.tables import Tables


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest date in each plain delivery."""
    line_stats = profile.aggregate_lines(load_plain_lines(Tables(spark, data_dir)))
    return profile.temporal_coverage(line_stats).drop("status_days")


def status_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted measurement dates of each STATUS delivery."""
    lines = load_plain_lines(Tables(spark, data_dir), "temporality = 'STATUS'")
    return profile.get_status_dates(profile.aggregate_lines(lines))


def normalize_descriptors(
    spark: SparkSession, data_dir: str, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return each entry's dataset-level fields in `language`, with its temporal coverage."""
    return _build_entries_with_coverage(
        Tables(spark, data_dir), "true", language
    ).selectExpr(
        "delivery_id",
        "name",
        "language_code",
        "temporality",
        "sensitivity_level",
        "population_description",
        "array_join(subject_fields, '|') AS subject_fields",
        "temporal_coverage.start AS coverage_start",
        "temporal_coverage.stop AS coverage_stop",
        "array_join(CAST(temporal_status_dates AS array<string>), '|') AS status_days",
        "temporal_end.description AS end_description",
        "array_join(temporal_end.successors, '|') AS successors",
    )


def normalize_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's identifier and measure variables, with unit types expanded."""
    return (
        catalog_entries(_load_valid_descriptors(Tables(spark, data_dir)))
        .selectExpr(
            "delivery_id",
            "posexplode(array(measure_variable) || identifier_variables) AS (place, variable)",
        )
        .selectExpr(
            "delivery_id",
            "variable.variable_role AS role",
            "greatest(place, 1) AS pos",
            "variable.name",
            "variable.label",
            "get(variable.represented_variables, 0).description AS description",
            "variable.not_pseudonym",
            "variable.data_type",
            "variable.format",
            "variable.key_type.name AS key_type",
            "variable.key_type.label AS key_label",
            "variable.key_type.description AS key_description",
        )
    )


def select_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and stop attribute variables retained in each entry."""
    return (
        catalog_entries(_load_valid_descriptors(Tables(spark, data_dir)))
        .selectExpr(
            "delivery_id", "posexplode(attribute_variables) AS (place, variable)"
        )
        .selectExpr(
            "delivery_id",
            "variable.variable_role AS role",
            "place + 1 AS pos",
            "variable.name",
            "variable.label",
            "variable.data_type",
        )
    )


def described_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single validity period and value domain of each measure without a code list."""
    return (
        _build_entries_with_coverage(Tables(spark, data_dir), "NOT coded")
        .selectExpr("delivery_id", "inline(measure_variable.represented_variables)")
        .selectExpr(
            "delivery_id",
            "valid_period.start AS start_day",
            "valid_period.stop AS stop_day",
            "description",
            "value_domain.description AS domain_description",
            "value_domain.unit_of_measure",
        )
    )


def code_list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each delivered code list is unchanged."""
    return code_lists.code_list_periods(
        _load_valid_descriptors(Tables(spark, data_dir))
    ).selectExpr(
        "delivery_id",
        "period_no",
        "start_day",
        "stop_day",
        "size(code_list) - size(missing_values) AS n_codes",
        "array_join(missing_values, '|') AS missing_values",
    )


def codes_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and sentinel values of each code list period, in catalog order."""
    periods = code_lists.code_list_periods(
        _load_valid_descriptors(Tables(spark, data_dir))
    )
    return code_lists.codes_per_period(periods)


def _load_valid_descriptors(
    tables: Tables, kinds: Collection[str] = ALL_KINDS, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    return filter_valid_descriptors(load_checked_descriptors(tables, kinds, language))


def _build_entries_with_coverage(
    tables: Tables, condition: str, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    coverage = profile.temporal_coverage(
        profile.aggregate_lines(load_plain_lines(tables, condition))
    )
    descriptors = _load_valid_descriptors(
        tables, ["plain", "metadata"], language
    ).where(condition)
    return catalog_entries(descriptors, coverage, language)
