"""Track each imported delivery through to the draft or a release."""

from pyspark.sql import DataFrame

from regvault.functions.versions import (
    DATASET_KEY,
    FILE_KEY,
    POINTER_SET_KEY,
    VERSION,
    has_data_file,
    format_version,
)
from regvault.operators.jobs import JOB_ORDER
from regvault.plans.build import BUILT_KEY, read_rows_with_new_counts
from regvault.plans.job_log import read_job_log
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.frames import union_by_name
from regvault.runtime.scratch import materialize


def get_import_outcomes(stores: StoreSnapshot) -> DataFrame:
    """Return the outcome (`fate`) and current `version` and `path` of each executed ADD or CHANGE job.

    The outcome is 'failed', 'staged', 'discarded' or 'released' (even if since superseded).
    A dataset can have only one staged change at a time, so the outcome of a completed job is
    determined by the next event on the dataset's draft.
    """
    job_log = read_job_log(stores.output).withColumnRenamed("target", "name")
    completed_jobs = job_log.where("outcome = 'completed'")
    is_import = has_data_file("operation")
    releases = stores.releases.selectExpr("store", f"{VERSION} AS release", "updates")
    release_events = completed_jobs.join(releases, ["store", "release"]).selectExpr(
        "store", *JOB_ORDER, "operation", "release", "explode(updates.name) AS name"
    )
    next_event_expr = f"""lead(struct(operation, release))
        OVER (PARTITION BY store, name ORDER BY {", ".join(JOB_ORDER)})"""
    completed_imports = (
        union_by_name(
            completed_jobs.where(f"{is_import} OR operation = 'DELETE_DRAFT'"),
            release_events,
        )
        .selectExpr(
            *DATASET_KEY,
            "job_id",
            "operation",
            "draft_path",
            f"{next_event_expr} AS sequel",
        )
        .where(is_import)
        .selectExpr("*", "sequel.release.major", "sequel.release.minor")
        .join(stores.data_pointers, [*POINTER_SET_KEY, "name"], "left")
    )
    job_columns = ["job_id", "store", "name AS target"]
    return union_by_name(
        completed_imports.selectExpr(
            *job_columns,
            """CASE sequel.operation WHEN 'BUMP' THEN 'released'
                WHEN 'DELETE_DRAFT' THEN 'discarded' ELSE 'staged' END AS fate""",
            f"IF(sequel IS NULL, '0.0.0.0', {format_version('sequel.release')}) AS version",
            "IF(sequel IS NULL, draft_path, path) AS path",
        ),
        job_log.where(f"{is_import} AND status = 'failed'").selectExpr(
            *job_columns, "'failed' AS fate"
        ),
    )


def get_import_row_counts(stores: StoreSnapshot) -> DataFrame:
    """Return `get_import_outcomes` joined to the rows currently at each path and their `n_new`."""
    outcomes = get_import_outcomes(stores)
    linked_outcomes = materialize(outcomes.join(stores.file_links, FILE_KEY, "left"))
    rows = read_rows_with_new_counts(stores.output, linked_outcomes.drop("stored_path"))
    return union_by_name(
        linked_outcomes.where("path IS NULL").select(outcomes.columns),
        rows.drop(*BUILT_KEY),
    )
