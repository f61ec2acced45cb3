"""Assign pseudonyms to new identifiers as delivery lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.operators.pseudonyms import PSEUDONYM_BITS, get_distinct_identifiers
from regvault.plans.mapping import Issuer
from regvault.plans.validation import load_plain_lines_with_id_types
from regvault.runtime.scratch import materialize
from regvault.schemas import IDENTIFIER_KEY
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables
from regvault.sources.vault import Vault
from regvault.streaming.batches import UpsertTable, start_stream

IDENTIFIER_USES_TABLE = UpsertTable(
    name="identifier_uses",
    schema="id_type string, identifier string, n_uses bigint",
    keys=IDENTIFIER_KEY,
    merge=["sum(n_uses) AS n_uses"],
)


def start(
    lines: DataFrame,
    tables: Tables,
    secrets: DataFrame,
    output: Output,
    interval: str | None = None,
    bits: int = PSEUDONYM_BITS,
) -> StreamingQuery:
    """Add a pseudonym to the stream's vault for each identifier not in it or the stored mapping.

    Batches neither shuffle the mapping nor scan it for pseudonyms in use, and a replayed batch
    reuses the pairs it already added. The output folder needs the same protection as the stored
    mapping.
    """
    issuer = Issuer.from_secrets(get_vault(output).output, secrets, bits)

    def assign_pseudonyms(batch: DataFrame, attempt: Attempt) -> None:
        batch_tables = tables.having(delivery_lines=batch)
        identifiers = materialize(
            get_distinct_identifiers(load_plain_lines_with_id_types(batch_tables))
        )
        issued_pairs = issuer.mapping_for(identifiers, batch_tables).where("is_new")
        IDENTIFIER_USES_TABLE.upsert(
            identifiers.join(issued_pairs, IDENTIFIER_KEY, "left_semi"), attempt
        )

    return start_stream(lines, output, assign_pseudonyms, interval)


def get_vault(output: Output) -> Vault:
    """Return the stream's full mapping, stored in the `vault` subfolder of its output."""
    return Vault(Output(output.spark, f"{output.root}/vault"))


def read_assigned_pseudonyms(output: Output) -> DataFrame:
    """Read the pairs added by the stream, with the `pseudonyms` schema."""
    return get_vault(output).pairs().where("is_new").drop("is_new")


def results(output: Output) -> DataFrame:
    """Return each new identifier with its cumulative usage count and its pseudonym."""
    return IDENTIFIER_USES_TABLE.read(output).join(
        read_assigned_pseudonyms(output), IDENTIFIER_KEY
    )
