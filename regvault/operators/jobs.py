"""Job queue operations: parameter validation, batching and recovery of interrupted jobs."""

from pyspark.sql import DataFrame

from regvault.functions.sql import true_condition_names, is_in
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.skew import (
    BLOCK_COLUMN,
    MAX_ROWS_PER_WINDOW,
    split_large_groups,
    join_lookup,
    with_running_aggregate,
)

IMPORT_OPERATIONS = ["ADD", "CHANGE", "PATCH_METADATA"]
DRAFT_EDIT_OPERATIONS = ["REMOVE", "SET_STATUS", "DELETE_DRAFT", "ROLLBACK_REMOVE"]
MAINTENANCE_OPERATIONS = ["DELETE_ARCHIVE", "GENERATE_RSA_KEYS"]
OPERATIONS = [
    *IMPORT_OPERATIONS,
    *DRAFT_EDIT_OPERATIONS,
    "BUMP",
    *MAINTENANCE_OPERATIONS,
]
DRAFT_STATUSES = ["DRAFT", "PENDING_RELEASE", "PENDING_DELETE"]

JOB_ORDER = ["created_at", "job_id"]
IS_WAITING = "status IN ('queued', 'built')"
IS_INTERRUPTED = "status NOT IN ('queued', 'built', 'completed', 'failed')"

MAX_JOBS_PER_TARGET = 10_000

PARAMETER_RULES = {
    "operation": f"NOT {is_in('operation', OPERATIONS)}",
    "release_status": f"""(operation = 'SET_STATUS' OR release_status IS NOT NULL)
        AND NOT {is_in("release_status", DRAFT_STATUSES)}""",
    "description": "operation IN ('REMOVE', 'BUMP') AND description IS NULL",
    "manifest": "operation = 'BUMP' AND manifest IS NULL",
    "versions": "operation = 'BUMP' AND (bump_from_version IS NULL OR bump_to_version IS NULL)",
    "target": "operation = 'BUMP' AND target != 'DATASTORE'",
}
IS_INVALID = "(" + " OR ".join(f"({rule})" for rule in PARAMETER_RULES.values()) + ")"
IS_RELEASE_REQUEST = f"(operation = 'BUMP' AND NOT {IS_INVALID})"


def get_parameter_findings(jobs: DataFrame) -> DataFrame:
    """Return one row per job and violated parameter `rule`."""
    findings = jobs.where(IS_INVALID).selectExpr(
        "job_id", f"explode({true_condition_names(PARAMETER_RULES)}) AS rule"
    )
    return findings.distinct()


def build_recovery_plan(jobs: DataFrame) -> DataFrame:
    """Return the `new_status` and cleanup `action` for each interrupted job."""
    is_import = is_in("operation", IMPORT_OPERATIONS)
    cases = [
        (f"{is_import} AND status = 'importing'", "'built'", "undo_staging"),
        (is_import, "'failed'", "discard_build"),
        (is_in("operation", DRAFT_EDIT_OPERATIONS), "'queued'", "retry"),
        ("operation = 'BUMP' AND manifest IS NOT NULL", "'failed'", "undo_release"),
        ("operation = 'GENERATE_RSA_KEYS'", "'failed'", "discard_key"),
        ("true", "status", "needs_operator"),
    ]
    status_clauses = " ".join(
        f"WHEN {condition} THEN {status}" for condition, status, _ in cases
    )
    action_clauses = " ".join(
        f"WHEN {condition} THEN '{action}'" for condition, _, action in cases
    )
    return (
        jobs.where(IS_INTERRUPTED)
        .selectExpr(
            "job_id",
            "store",
            "operation",
            "target",
            "status AS old_status",
            f"CASE {status_clauses} END AS new_status",
            f"CASE {action_clauses} END AS action",
        )
        .distinct()
    )


def apply_status_updates(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate jobs and replace each status with the `new_status` from `updates`, if any."""
    status_expr = "coalesce(new_status, status) AS status"
    return (
        jobs.distinct()
        .join(updates.selectExpr("job_id", "new_status"), "job_id", "left")
        .selectExpr(
            *(status_expr if name == "status" else name for name in jobs.columns)
        )
    )


def match_packages_to_jobs(
    jobs: DataFrame, packages: DataFrame, rows_per_window: int = MAX_ROWS_PER_WINDOW
) -> DataFrame:
    """Find the `archive_id` and `delivery_id` for each waiting import job without a delivery.

    This is an as-of join: each job gets the latest package received for its dataset at or before
    the job's creation, with ties broken by the highest id. Jobs and uploads are unioned into one
    timeline per dataset to avoid joining every job to every upload.
    """
    needs_package = f"{IS_WAITING} AND {is_in('operation', IMPORT_OPERATIONS)} AND delivery_id IS NULL"
    requests = jobs.where(needs_package).selectExpr(
        "store", "target AS dataset", "created_at AS moment", "job_id"
    )
    package_expr = "struct(received_at, archive_id, delivery_id) AS package"
    uploads = packages.selectExpr(
        "store", "dataset", "received_at AS moment", package_expr
    )
    # Uploads have a null job id, so they sort before jobs with the same timestamp.
    dataset_key = ["store", "dataset"]
    order_by = ["moment", "job_id"]
    timeline = split_large_groups(
        union_by_name(uploads, requests.distinct()),
        dataset_key,
        order_by,
        rows_per_window,
    )
    return (
        with_running_aggregate(timeline, dataset_key, order_by, "max", newest="package")
        .where("job_id IS NOT NULL AND newest IS NOT NULL")
        .select("job_id", "newest.archive_id", "newest.delivery_id")
    )


def get_next_batch(
    waiting_jobs: DataFrame, limit: int = MAX_JOBS_PER_TARGET
) -> tuple[DataFrame, bool]:
    """Return the next batch from each store's queue, and whether any jobs remain after it.

    The batch is the longest prefix of the queue with at most `limit` jobs per target. Each job gets
    a `turn` (1-based position in job order) and an `epoch` (count of prior valid release requests).
    """
    queue = split_large_groups(waiting_jobs, ["store"], JOB_ORDER, limit)
    has_more = False
    if BLOCK_COLUMN in queue.columns:
        target_key = ["store", "target"]
        target_queues = split_large_groups(
            queue.selectExpr(*target_key, *JOB_ORDER), target_key, JOB_ORDER, limit
        )
        if has_more := BLOCK_COLUMN in target_queues.columns:
            sort_key = f"struct({', '.join(JOB_ORDER)})"
            excess_jobs = with_running_aggregate(
                target_queues, target_key, JOB_ORDER, "sum", rank="1"
            ).where(f"rank > {limit}")
            cutoffs = aggregate_by(excess_jobs, ["store"], f"min({sort_key}) AS cut")
            queue = join_lookup(queue, cutoffs, ["store"], "left")
            queue = queue.where(f"cut IS NULL OR {sort_key} < cut")

    release_flag = f"int({IS_RELEASE_REQUEST})"
    numbered_jobs = with_running_aggregate(
        queue, ["store"], JOB_ORDER, "sum", turn="1", n_requests=release_flag
    )
    epoch_expr = f"n_requests - {release_flag} AS epoch"
    return numbered_jobs.selectExpr(*waiting_jobs.columns, "turn", epoch_expr), has_more
