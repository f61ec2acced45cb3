"""Queries that plan pseudonymization, then obtain and apply pseudonyms.

When `vault_dir` is set, a query imports the `pseudonyms` table into that vault, unless already
imported, and reads from the vault. The result is the same, but a large mapping is not reshuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from regvault.operators import pseudonyms, unit_types
from regvault.operators.lines import inspect_lines, filter_valid_lines
from regvault.operators.provider import ProviderLimits, Provider, digest_provider
from regvault.operators.pseudonyms import ID_TYPE_COLUMNS
from regvault.plans.mapping import Issuer, fetch_pseudonyms
from regvault.plans.validation import (
    DATA_KINDS,
    load_plain_lines_with_id_types,
    load_typed_descriptors,
)
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.schemas import IDENTIFIER_KEY, TABLE_SCHEMAS
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from regvault.sources.vault import Vault

PROVIDER_RESULTS_SCHEMA = (
    "id_type string, identifier string, n_uses bigint, pseudonym bigint"
)
REJECTED_SCHEMA = "delivery_id bigint, n_unmapped bigint"


def pseudonym_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each data delivery needs pseudonyms for ids, values, both or neither."""
    plan = unit_types.plan_pseudonymization(
        load_typed_descriptors(Tables(spark, data_dir), DATA_KINDS)
    )
    return plan.selectExpr("delivery_id", *ID_TYPE_COLUMNS, "action")


def lookup_pseudonyms(
    spark: SparkSession,
    data_dir: str,
    provider: Provider = digest_provider,
    output_dir: str | None = None,
    limits: ProviderLimits = ProviderLimits(),
) -> DataFrame:
    """Look up each delivered identifier once via `provider` and write the results to `answers`.

    The table is published atomically. A rerun with the same `output_dir`, after a failure or with
    new deliveries, only requests identifiers that have no stored response.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    identifiers = materialize(
        pseudonyms.get_distinct_identifiers(load_plain_lines_with_id_types(tables))
    )
    output.replace(answers=fetch_pseudonyms(identifiers, provider, output, limits))
    return output.read("answers", PROVIDER_RESULTS_SCHEMA)


def unmapped_ids(
    spark: SparkSession, data_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Return delivered identifiers that have no pseudonym and would fail their delivery."""
    tables = Tables(spark, data_dir)
    mapping = _open_vault(tables, vault_dir).pairs() if vault_dir else tables.pseudonyms
    return pseudonyms.find_unmapped_ids(load_plain_lines_with_id_types(tables), mapping)


def extend_pseudonyms(
    spark: SparkSession,
    data_dir: str,
    secrets: DataFrame,
    output_dir: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Write the `pseudonyms` table: all existing mappings plus one per unmapped identifier.

    `secrets` has a binary `secret` per `id_type`. When `vault_dir` is set, new mappings are
    appended to the vault without rewriting existing ones. Otherwise the full table is written to
    `output_dir`. Keep either location separate from published data.
    """
    tables = Tables(spark, data_dir)
    identifiers = pseudonyms.get_distinct_identifiers(
        load_plain_lines_with_id_types(tables)
    )
    if vault_dir:
        extended_mapping = Issuer.from_secrets(
            Output(spark, vault_dir), secrets
        ).mapping_for(identifiers, tables)
    else:
        unmapped = identifiers.join(tables.pseudonyms, IDENTIFIER_KEY, "left_anti")
        new_mappings = pseudonyms.generate_pseudonyms(
            unmapped, tables.pseudonyms, secrets
        )
        output = Output.at(spark, output_dir)
        output.replace(
            pseudonyms=union_by_name(
                tables.pseudonyms.distinct().selectExpr("*", "false AS is_new"),
                new_mappings.selectExpr("*", "true AS is_new"),
            )
        )
        extended_mapping = output.read(
            "pseudonyms", f"{TABLE_SCHEMAS['pseudonyms']}, is_new boolean"
        )
    return extended_mapping.selectExpr(
        *IDENTIFIER_KEY,
        "is_new",
        "IF(is_new, NULL, pseudonym) AS old_pseudonym",
        "pseudonym",
    )


def pseudonymize_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Return each valid line with its unit's pseudonym, or its plain id if none is required.

    Deliveries with an unmapped identifier are excluded and recorded in the `refused` table.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    lines, *lookup_tables = _load_fully_mapped_lines(
        tables, "action != 'unregistered'", output, vault_dir
    )
    return pseudonyms.pseudonymize_ids(lines, *lookup_tables).selectExpr(
        "delivery_id",
        "line_no",
        "unit_id_pseudonym AS pseudonym",
        "IF(unit_id_type IS NULL, unit_id, NULL) AS plain_id",
        "smallint(start_day) AS start_epoch_days",
        "smallint(stop_day) AS stop_epoch_days",
    )


def pseudonymize_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Pseudonymize both ends of the link in each valid line whose value is an identifier.

    Deliveries with an unmapped identifier are excluded and recorded in the `refused` table.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    lines, *lookup_tables = _load_fully_mapped_lines(
        tables, "action IN ('both', 'value')", output, vault_dir
    )
    with_value_pseudonyms = pseudonyms.pseudonymize_values(lines, *lookup_tables)
    return pseudonyms.pseudonymize_ids(
        with_value_pseudonyms, *lookup_tables
    ).selectExpr(
        "delivery_id",
        "line_no",
        "IF(unit_id_type IS NULL, unit_id, string(unit_id_pseudonym)) AS unit_id",
        "value_id_type",
        "value_pseudonym AS linked_id",
    )


def pseudonymize_from_vault(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Pseudonymize each valid line's id and value as required for publication, using a vault.

    Without `vault_dir`, the vault is created in scratch space. Deliveries with an unmapped
    identifier are excluded and recorded in the `refused` table.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    vault_dir = Output.at(spark, vault_dir).root
    lines, *lookup_tables = _load_fully_mapped_lines(
        tables, "action != 'unregistered'", output, vault_dir
    )
    with_value_pseudonyms = pseudonyms.pseudonymize_values(lines, *lookup_tables)
    return pseudonyms.pseudonymize_ids(
        with_value_pseudonyms, *lookup_tables
    ).selectExpr(
        "delivery_id",
        "line_no",
        "IF(unit_id_type IS NULL, unit_id, string(unit_id_pseudonym)) AS unit_id",
        "IF(value_id_type IS NULL, value, string(value_pseudonym)) AS value",
        "smallint(start_day) AS start_epoch_days",
        "smallint(stop_day) AS stop_epoch_days",
    )


def approx_pseudonym_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct identifiers in the delivered data, per store and overall."""
    return pseudonyms.estimate_demand(
        load_plain_lines_with_id_types(Tables(spark, data_dir), "store")
    )


def _open_vault(tables: Tables, vault_dir: str) -> Vault:
    vault = Vault(Output(tables.spark, vault_dir))
    vault.take_over(tables)
    return vault


def _load_fully_mapped_lines(
    tables: Tables, condition: str, output: Output, vault_dir: str | None
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return valid lines of fully mapped deliveries, the mapping and any hot-key mappings."""
    plan = unit_types.plan_pseudonymization(
        load_typed_descriptors(tables, ["plain"])
    ).where(condition)
    plan = materialize(
        plan.selectExpr(
            "delivery_id", "temporality", "coded", "value_type", *ID_TYPE_COLUMNS
        )
    )
    lines = inspect_lines(tables.delivery_lines, plan, *ID_TYPE_COLUMNS)
    mapping = tables.pseudonyms
    hot_key_mappings = None
    if vault_dir:
        vault = _open_vault(tables, vault_dir)
        mapping = vault.pairs()
        hot_key_mappings = pseudonyms.get_hot_key_mappings(
            pseudonyms.get_distinct_identifiers(lines), mapping, vault.n_buckets
        )
    unmapped = pseudonyms.find_unmapped_ids(lines, mapping)
    output.replace(
        refused=aggregate_by(unmapped, ["delivery_id"], "count(*) AS n_unmapped")
    )
    mapped_deliveries = plan.join(
        output.read("refused", REJECTED_SCHEMA), "delivery_id", "left_anti"
    )
    return (
        filter_valid_lines(
            inspect_lines(tables.delivery_lines, mapped_deliveries, *ID_TYPE_COLUMNS)
        ),
        mapping,
        hot_key_mappings,
    )
