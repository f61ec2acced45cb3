"""Update draft statuses from a stream of requests that may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.functions.sql import is_in
from regvault.functions.versions import DATASET_KEY
from regvault.operators.jobs import DRAFT_STATUSES, IS_WAITING
from regvault.operators.standing import CHANGE, is_status_allowed
from regvault.sources.output import Attempt, Output
from regvault.streaming.batches import UpsertTable, start_stream

DRAFT = UpsertTable(
    name="draft_statuses",
    schema=f"""
        store string, name string, staged {CHANGE},
        request struct<created_at timestamp, job_id bigint, release_status string>""",
    keys=DATASET_KEY,
    merge=["max(staged) AS staged", "max(request) AS request"],
)


def start(
    jobs: DataFrame,
    draft_changes: DataFrame,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Set each change's status from its latest valid request, regardless of arrival order."""
    changes = draft_changes.selectExpr(
        *DATASET_KEY, "struct(pos, description, operation, release_status) AS staged"
    )
    if not output.folders(DRAFT.name):
        output.replace(**{DRAFT.name: changes})

    def upsert_requests(batch: DataFrame, attempt: Attempt) -> None:
        valid_requests = batch.join(changes, DATASET_KEY).where(
            is_status_allowed("staged.operation", "request.release_status")
        )
        DRAFT.upsert(valid_requests, attempt)

    requests = jobs.where(
        f"operation = 'SET_STATUS' AND {IS_WAITING} AND {is_in('release_status', DRAFT_STATUSES)}"
    ).selectExpr(
        "store",
        "target AS name",
        "struct(created_at, job_id, release_status) AS request",
    )
    return start_stream(requests, output, upsert_requests, interval)


def read_results(output: Output) -> DataFrame:
    """Read the current draft, with the `job_id` of the request that set each status."""
    return DRAFT.read(output).selectExpr(
        *DATASET_KEY,
        "staged.pos",
        "staged.description",
        "staged.operation",
        "coalesce(request.release_status, staged.release_status) AS release_status",
        "request.job_id",
    )
