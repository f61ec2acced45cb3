"""Build datasets and catalog entries from deliveries."""

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.versions import FILE_KEY
from regvault.operators.catalog import current_pointers
from regvault.operators.diffs import DIFF_COUNTS, compare_rows
from regvault.operators.provider import Provider, digest_provider
from regvault.plans import build
from regvault.plans.mapping import Issuer
from regvault.plans.validation import DATA_KINDS, Scope
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup
from regvault.sources.output import Output
from regvault.sources.tables import Tables


def build_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all plain deliveries and return the rows of the written datasets."""
    return build.read_rows(
        _run_build(spark, data_dir, output_dir, Scope(["plain"]))
    ).drop("attempt")


def build_sealed_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decrypt and build all sealed deliveries and return the rows of the written datasets."""
    return build.read_rows(
        _run_build(spark, data_dir, output_dir, Scope(["sealed"]))
    ).drop("attempt")


def build_with_new_pseudonyms(
    spark: SparkSession,
    data_dir: str,
    provider: Provider = digest_provider,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Build all valid data deliveries, requesting missing pseudonyms from `provider`.

    New pseudonyms are added to the vault in `mapping_dir`, which must be stored separately from
    published data. Returns the written rows, with `n_new` counting how many of each row's id and
    value are newly issued pseudonyms.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    issuer = Issuer.from_provider(Output.at(spark, mapping_dir), provider)
    build.build_deliveries(tables, output, Scope(DATA_KINDS), issuer)
    return build.read_rows_with_new_counts(output).drop("attempt")


def build_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all metadata deliveries and return each outcome with a summary of its catalog entry."""
    output = _run_build(spark, data_dir, output_dir, Scope(["metadata"]))
    return (
        build.read_outcomes(output)
        .join(build.read_entries(output), "delivery_id", "left")
        .selectExpr(
            "delivery_id",
            "dataset AS name",
            "status",
            "IF(status = 'built', revision, NULL) AS description",
            "temporality",
            "measure_variable.label AS measure_label",
            "measure_variable.data_type AS measure_type",
            "array_size(identifier_variables) AS n_identifiers",
            "array_size(attribute_variables) AS n_attributes",
            "array_size(measure_variable.represented_variables) AS n_periods",
            "temporal_coverage.start AS coverage_start",
            "temporal_coverage.stop AS coverage_stop",
        )
    )


def status_register_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the plain STATUS deliveries and count observations and units per delivery and year."""
    status_scope = Scope(
        ["plain"], lambda descriptors: descriptors.where("temporality = 'STATUS'")
    )
    columns = ["delivery_id", "start_year", "unit_id", "start_epoch_days"]
    return aggregate_by(
        build.read_rows(
            _run_build(spark, data_dir, output_dir, status_scope), columns=columns
        ),
        ["delivery_id", "start_year"],
        "count(*) AS n_observations",
        "count(DISTINCT unit_id) AS n_units",
        "min(start_epoch_days) AS first_day",
        "max(start_epoch_days) AS last_day",
    )


def preview_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each buildable plain delivery against the released data, counting rows and units."""
    tables = Tables(spark, data_dir)
    join_keys = ["store", "dataset"]
    released = current_pointers(tables.releases, tables.data_pointers).selectExpr(
        *FILE_KEY, "name AS dataset"
    )
    replacement_scope = Scope(
        ["plain"], lambda df: df.join(released, join_keys, "left_semi")
    )
    prepared = build.prepare_build(tables, replacement_scope)
    comparisons = materialize(
        prepared.built.drop("path")
        .join(released, join_keys)
        .selectExpr("delivery_id", *FILE_KEY)
    )
    incoming_rows = join_lookup(prepared.rows, comparisons, ["delivery_id"]).selectExpr(
        "*",
        "coalesce(string(unit_id_pseudonym), plain_id) AS unit_id",
        "coalesce(string(value_long), value_text) AS value",
    )
    return (
        compare_rows(comparisons, ["delivery_id"], incoming_rows, tables.observations)
        .where("n_kept + n_dropped > 0")
        .selectExpr("delivery_id", *DIFF_COUNTS)
    )


def _run_build(
    spark: SparkSession, data_dir: str, output_dir: str | None, scope: Scope
) -> Output:
    output = Output.at(spark, output_dir)
    build.build_deliveries(Tables(spark, data_dir), output, scope)
    return output
