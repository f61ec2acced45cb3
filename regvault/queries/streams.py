"""Streaming jobs that run until they have processed all available input.

A job rerun with the same `output_dir` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from regvault.operators.provider import Provider, digest_provider
from regvault.plans.mapping import Issuer
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from regvault.streaming import (
    draft_statuses,
    inbox,
    ingest,
    new_pseudonyms,
    release_status,
    row_checks,
)


def ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deliveries as they arrive and return the outcome of each."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    ingest.start(tables.stream("deliveries"), tables, output).awaitTermination()
    return ingest.results(output)


def ingest_package_inbox(
    spark: SparkSession,
    data_dir: str,
    provider: Provider = digest_provider,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest tar packages as they arrive in `delivery_archives`, or as files in `inbox_dir`.

    Missing pseudonyms are fetched from `provider` and stored in the vault at `mapping_dir`. Returns
    the rows written for each package that produced data, and the outcome of every other package.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    issuer = Issuer.from_provider(Output.at(spark, mapping_dir), provider)
    intake = inbox.IntakeContext(tables, output, issuer)
    if inbox_dir:
        intake.watch_folder(inbox_dir).awaitTermination()
    else:
        intake.watch_table(tables.stream("delivery_archives")).awaitTermination()
    return inbox.results(output)


def stream_draft_statuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply status requests as they arrive and return the resulting draft."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    draft_statuses.start(
        tables.stream("jobs"), tables.draft_changes, output
    ).awaitTermination()
    return draft_statuses.read_results(output).drop("pos", "description")


def stream_release_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ledger and return each dataset's latest released state."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    release_status.start(tables.stream("releases"), output).awaitTermination()
    return release_status.results(output)


def stream_row_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate lines as they arrive and return summary statistics for each delivery."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    row_checks.start(tables.stream("delivery_lines"), tables, output).awaitTermination()
    return row_checks.results(output)


def stream_new_pseudonyms(
    spark: SparkSession,
    data_dir: str,
    secrets: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign pseudonyms to unmapped identifiers as lines arrive and return those identifiers."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    lines = tables.stream("delivery_lines")
    new_pseudonyms.start(lines, tables, secrets, output).awaitTermination()
    return new_pseudonyms.results(output)
