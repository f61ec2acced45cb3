"""Job log: the outcome of each executed job and its effect on the target dataset and store."""

from pyspark.sql import DataFrame

from regvault.functions.sql import evaluate_once
from regvault.functions.versions import VERSION_TYPE, format_version
from regvault.operators.jobs import JOB_ORDER
from regvault.operators.patches import SEMANTICS_TYPE, broken_rules
from regvault.operators.releases import summarize_drafts
from regvault.operators.standing import CHANGE, status_expr, is_successful
from regvault.runtime.skew import (
    split_large_groups,
    join_lookup,
    with_running_aggregate,
)
from regvault.sources.output import Output

REQUESTS_SCHEMA = (
    f"job_id bigint, verdict string, n_released bigint, release {VERSION_TYPE}"
)
JOB_LOG_SCHEMA = f"""
    job_id bigint, store string, operation string, target string, created_at timestamp,
    outcome string, status string, broken_rules array<string>, change_before {CHANGE},
    change_after {CHANGE}, target_status string, in_draft_catalog boolean, draft_path string,
    staged_rise bigint, release {VERSION_TYPE}, version string"""


def job_log(
    steps: DataFrame, release_requests: DataFrame, with_patches: bool
) -> DataFrame:
    """Build the job log, with one row per replayed job.

    `release_requests` holds the outcome of each valid release request.
    """
    jobs = steps.where("event.is_job")
    broken_rules_expr = "CAST(NULL AS array<string>)"
    if with_patches:
        entry_keys = {"old": "before.current_entry", "new": "event.entry"}
        semantics_exprs = {
            side: f"IF(outcome = 'illegal_change', from_json({key}.meaning, '{SEMANTICS_TYPE}'), NULL)"
            for side, key in entry_keys.items()
        }
        jobs = jobs.selectExpr("*", evaluate_once(**semantics_exprs))
        violations_expr = broken_rules(
            "old", "new", *(f"{key}.unit_type" for key in entry_keys.values())
        )
        broken_rules_expr = f"IF(outcome = 'illegal_change', {violations_expr}, NULL)"
    outcome_expr = "coalesce(verdict, outcome)"
    return (
        jobs.selectExpr("*", "event.job_id")
        .join(release_requests, "job_id", "left")
        .selectExpr(
            "job_id",
            "store",
            "event.operation",
            "name AS target",
            "event.created_at",
            f"{outcome_expr} AS outcome",
            f"IF({is_successful(outcome_expr)}, 'completed', 'failed') AS status",
            f"{broken_rules_expr} AS broken_rules",
            "before.change AS change_before",
            "after.change AS change_after",
            f"{status_expr('after')} AS target_status",
            "after.draft_entry IS NOT NULL AS in_draft_catalog",
            "after.draft_file.path AS draft_path",
            """int(after.change IS NOT NULL) - int(before.change IS NOT NULL)
                - coalesce(bigint(n_released), 0) AS staged_rise""",
            "release",
            f"{format_version('release')} AS version",
        )
    )


def read_job_log(output: Output) -> DataFrame:
    """Read the log of all jobs committed to an output directory."""
    return output.read("job_log", JOB_LOG_SCHEMA)


def with_store_progress(
    log: DataFrame, releases: DataFrame, draft_changes: DataFrame
) -> DataFrame:
    """Add the store's `latest_version` and `n_staged` after each job in a single run's log.

    `releases` and `draft_changes` must reflect the state before that run.
    """
    progress = split_large_groups(log, ["store"], JOB_ORDER)
    progress = with_running_aggregate(
        progress, ["store"], JOB_ORDER, "sum", staged_since="staged_rise"
    )
    progress = with_running_aggregate(
        progress, ["store"], JOB_ORDER, "max", newest="release"
    )
    initial_state = summarize_drafts(draft_changes, releases)
    return join_lookup(progress, initial_state, ["store"], "left").selectExpr(
        *log.columns,
        f"{format_version('coalesce(newest, latest)')} AS latest_version",
        "coalesce(n_pending + n_staying, 0) + staged_since AS n_staged",
    )
