"""Stream ledger changes to maintain the latest release status of each dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.functions.versions import DATASET_KEY, VERSION_TYPE, format_version
from regvault.operators.ledger import get_released_changes
from regvault.sources.output import Attempt, Output
from regvault.streaming.batches import UpsertTable, start_stream

STATUS = UpsertTable(
    name="release_status",
    schema=f"""
        store string, name string, first_version {VERSION_TYPE}, n_changes bigint,
        newest struct<version {VERSION_TYPE}, operation string, release_status string>""",
    keys=DATASET_KEY,
    merge=[
        "min(first_version) AS first_version",
        "sum(n_changes) AS n_changes",
        "max(newest) AS newest",
    ],
)


def start(
    releases: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Upsert each release's changes, picking the latest by version rather than arrival order."""

    def upsert_batch(batch: DataFrame, attempt: Attempt) -> None:
        STATUS.upsert(batch, attempt)

    changes = get_released_changes(releases).selectExpr(
        *DATASET_KEY,
        "version AS first_version",
        "1 AS n_changes",
        "struct(version, operation, release_status) AS newest",
    )
    return start_stream(changes, output, upsert_batch, interval)


def results(output: Output) -> DataFrame:
    """Return each dataset's latest change, first version and change count so far."""
    return STATUS.read(output).selectExpr(
        *DATASET_KEY,
        f"{format_version('newest.version')} AS version",
        "newest.operation",
        "newest.release_status",
        f"{format_version('first_version')} AS first_version",
        "n_changes",
    )
