"""Streaming validation of lines while their deliveries are still being uploaded."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.operators.lines import IS_VALID_LINE, get_invalid_lines
from regvault.plans.validation import load_plain_lines
from regvault.runtime.session import run_concurrently
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables
from regvault.streaming.batches import UpsertTable, start_stream

QUARANTINE_SCHEMA = "delivery_id bigint, line_no bigint, rules array<string>"

LINE_COUNTS_TABLE = UpsertTable(
    name="line_tally",
    schema="delivery_id bigint, n_lines bigint, n_bad_lines bigint, first_bad_line_no bigint",
    keys=["delivery_id"],
    merge=[
        "sum(n_lines) AS n_lines",
        "sum(n_bad_lines) AS n_bad_lines",
        "min(first_bad_line_no) AS first_bad_line_no",
    ],
)


def start(
    lines: DataFrame, tables: Tables, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Quarantine invalid lines of plain deliveries and maintain running counts per delivery."""

    def validate_batch(batch: DataFrame, attempt: Attempt) -> None:
        checked_lines = load_plain_lines(tables.having(delivery_lines=batch))
        counts = checked_lines.selectExpr(
            "delivery_id",
            "1 AS n_lines",
            f"IF({IS_VALID_LINE}, 0, 1) AS n_bad_lines",
            f"IF({IS_VALID_LINE}, NULL, line_no) AS first_bad_line_no",
        )
        run_concurrently(
            tables.spark,
            lambda: attempt.append("quarantine", get_invalid_lines(checked_lines)),
            lambda: LINE_COUNTS_TABLE.upsert(counts, attempt),
        )
        attempt.compact("quarantine", QUARANTINE_SCHEMA)

    return start_stream(lines, output, validate_batch, interval)


def results(output: Output) -> DataFrame:
    """Return the running counts of total and invalid lines for each delivery."""
    return LINE_COUNTS_TABLE.read(output)


def quarantine(output: Output) -> DataFrame:
    """Return the line number and violated rules of each line quarantined so far."""
    return output.read("quarantine", QUARANTINE_SCHEMA)
