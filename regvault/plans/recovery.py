"""Crash recovery at startup: roll back interrupted releases and reset unfinished jobs.

This library's own commits are atomic. Recovery is only needed for state inherited from a
service that wrote its tables one at a time.
"""

from pyspark.sql import DataFrame

from regvault.functions.versions import RELEASE_KEY
from regvault.operators import rollback
from regvault.operators.jobs import build_recovery_plan, apply_status_updates
from regvault.plans.job_log import read_job_log
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.scratch import materialize
from regvault.sources.output import Output
from regvault.sources.tables import Tables


def roll_back_interrupted_releases(tables: Tables, output: Output) -> DataFrame:
    """Roll each affected store back to its previous version and return the restaged changes.

    The store's unfinished release requests are all marked failed in the same commit, so a rerun
    does not roll back another version. Releases in the job log are complete and are preserved.
    """
    stores = StoreSnapshot(tables, output)
    interrupted = materialize(
        rollback.find_interrupted_releases(stores.releases, stores.jobs).join(
            read_job_log(output), ["store", "version"], "left_anti"
        )
    )
    restaged = rollback.restage_changes(
        interrupted, stores.releases, stores.data_pointers, stores.files
    )
    if interrupted.isEmpty():
        return restaged.limit(0)

    restaged = materialize(restaged)
    failed_jobs = stores.jobs.where(rollback.IS_INTERRUPTED_REQUEST).join(
        interrupted, "store", "left_semi"
    )
    output.replace(
        releases=stores.releases.join(interrupted, RELEASE_KEY, "left_anti"),
        snapshots=stores.snapshots.join(interrupted, RELEASE_KEY, "left_anti"),
        data_pointers=rollback.restore_pointers(stores.data_pointers, interrupted),
        draft_changes=rollback.restore_draft(stores.draft_changes, restaged),
        file_links=stores.relinked(rollback.plan_file_renames(restaged)),
        jobs=apply_status_updates(
            stores.jobs,
            failed_jobs.selectExpr("job_id", "'failed' AS new_status").distinct(),
        ),
    )
    return restaged


def reset_interrupted_jobs(tables: Tables, output: Output) -> DataFrame:
    """Write the recovery plan's status updates to the jobs table and return the plan."""
    jobs = StoreSnapshot(tables, output).jobs
    plan = build_recovery_plan(jobs)
    output.replace(jobs=apply_status_updates(jobs, plan))
    return plan
