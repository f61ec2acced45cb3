"""Build deliveries as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.plans.build import (
    compact_reports,
    prepare_build,
    read_outcomes,
    read_rows,
    write_build,
)
from regvault.plans.mapping import Issuer
from regvault.plans.validation import Scope
from regvault.runtime.frames import aggregate_by
from regvault.runtime.skew import build_pushdown_filter
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables
from regvault.streaming.batches import start_stream


def start(
    deliveries: DataFrame,
    tables: Tables,
    output: Output,
    interval: str | None = None,
    scope: Scope = Scope(),
    issuer: Issuer | None = None,
) -> StreamingQuery:
    """Build every delivery in a stream, recording failures without stopping the query.

    Each delivery is a single row that arrives after all its lines or chunks are in `tables`, so a
    delivery never spans micro-batches.
    """

    def build_batch(batch: DataFrame, attempt: Attempt) -> None:
        write_build(
            prepare_build(get_batch_tables(tables, batch), scope, issuer), attempt
        )
        compact_reports(attempt)

    return start_stream(deliveries, output, build_batch, interval)


def get_batch_tables(tables: Tables, deliveries: DataFrame) -> Tables:
    """Return refreshed tables with a pushdown filter that skips the data of other deliveries."""
    current_tables = tables.having(deliveries=deliveries)
    delivery_filter = build_pushdown_filter(deliveries, "delivery_id")
    return current_tables.having(
        delivery_lines=current_tables.delivery_lines.where(delivery_filter),
        sealed_chunks=current_tables.sealed_chunks.where(delivery_filter),
    )


def results(output: Output) -> DataFrame:
    """Return the outcome of each delivery so far, with row counts from its written data."""
    rows = read_rows(output, columns=["delivery_id", "path", "stop_epoch_days"])
    row_counts = aggregate_by(rows, ["delivery_id", "path"], "count(*) AS n_rows")
    outcomes = read_outcomes(output).selectExpr(
        "delivery_id", "kind", "status", "failed_step"
    )
    return outcomes.join(row_counts, "delivery_id", "left")
