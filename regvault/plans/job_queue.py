"""Execute queued imports, draft edits and releases for all stores.

A run builds the deliveries its jobs need, replays the jobs (see `operators.replay`) and atomically
commits all changed tables with the job statuses. Uncommitted work from a crashed run has no
effect, and the next run skips jobs that were already committed.
"""

import time
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import DEFAULT_LANGUAGE
from regvault.functions.sql import is_in
from regvault.functions.versions import (
    DATASET_KEY,
    POINTER_SET_KEY,
    RELEASE_KEY,
    VERSION,
)
from regvault.operators import replay
from regvault.operators.catalog import get_draft_files
from regvault.operators.jobs import (
    IS_WAITING,
    MAX_JOBS_PER_TARGET,
    OPERATIONS,
    get_next_batch,
    apply_status_updates,
)
from regvault.operators.ledger import assign_versions
from regvault.operators.standing import ENTRY_KEY_TYPE
from regvault.plans.build import OUTCOMES_SCHEMA, Build, prepare_build, write_build
from regvault.plans.job_log import (
    JOB_LOG_SCHEMA,
    REQUESTS_SCHEMA,
    job_log,
    with_store_progress,
)
from regvault.plans.mapping import Issuer
from regvault.plans.next_state import NextState
from regvault.plans.recovery import (
    reset_interrupted_jobs,
    roll_back_interrupted_releases,
)
from regvault.plans.stores import StoreSnapshot, index_files
from regvault.plans.validation import DATA_KINDS, Scope
from regvault.runtime.frames import empty_dataframe, aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.session import run_concurrently
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables

DELIVERY_KINDS = {
    "ADD": DATA_KINDS,
    "CHANGE": DATA_KINDS,
    "PATCH_METADATA": ("metadata",),
}


@dataclass(frozen=True)
class QueueOptions:
    """Configuration for a job queue run.

    `operations` restricts the run to the given job types; only the tables they need are read.
    With an `issuer`, new identifiers get pseudonyms instead of failing their delivery.
    With `ignore_unused_status`, an invalid release status fails only jobs that could use it.
    `packages` maps `job_id` to `delivery_id` for jobs without one, and is committed with each job.
    """

    operations: Collection[str] | None = None
    release_time: int = field(default_factory=lambda: int(time.time()))
    language: str = DEFAULT_LANGUAGE
    issuer: Issuer | None = None
    ignore_unused_status: bool = False
    jobs_per_target: int = MAX_JOBS_PER_TARGET
    packages: DataFrame | None = None

    def runs(self, *operations: str) -> bool:
        return self.operations is None or bool(set(operations) & set(self.operations))


def run_job_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: QueueOptions | None = None,
) -> DataFrame:
    """Run crash recovery, then execute all waiting jobs.

    Reads the tables in `input_dir` and writes the new state to `output_dir`. Returns the log of
    the executed jobs, with each store's progress.
    """
    tables = Tables(spark, input_dir)
    output = Output.at(spark, output_dir)
    recover(tables, output)
    recovered = StoreSnapshot(tables, output)
    log = run_jobs(tables, output, options)
    return with_store_progress(log, recovered.releases, recovered.draft_changes)


def recover(tables: Tables, output: Output) -> None:
    """Roll back interrupted releases, and retry, resume or fail other interrupted jobs."""
    index_files(tables, output)
    roll_back_interrupted_releases(tables, output)
    reset_interrupted_jobs(tables, output)


def run_jobs(
    tables: Tables, output: Output, options: QueueOptions | None = None
) -> DataFrame:
    """Run the waiting jobs without recovery and return their persisted log."""
    options = options or QueueOptions()
    if _filter_waiting_jobs(StoreSnapshot(tables, output).jobs, options).isEmpty():
        return empty_dataframe(tables.spark, JOB_LOG_SCHEMA)
    if options.runs("BUMP"):
        index_files(tables, output)
    log_paths, has_more = [], True
    while has_more:
        stores = StoreSnapshot(tables, output)
        attempt = output.begin()
        waiting_jobs = _filter_waiting_jobs(stores.jobs, options).distinct()
        batch, has_more = get_next_batch(waiting_jobs, options.jobs_per_target)
        _JobBatch(stores, batch, options, attempt).write()
        attempt.commit()
        log_paths.append(output.folder("job_log", attempt.id))
    return tables.spark.read.schema(JOB_LOG_SCHEMA).parquet(*log_paths)


def _filter_waiting_jobs(jobs: DataFrame, options: QueueOptions) -> DataFrame:
    waiting_jobs = jobs.where(IS_WAITING)
    if options.operations is not None:
        waiting_jobs = waiting_jobs.where(is_in("operation", options.operations))
    if options.ignore_unused_status:
        waiting_jobs = waiting_jobs.selectExpr(
            "* EXCEPT (release_status)",
            "IF(operation IN ('SET_STATUS', 'BUMP'), release_status, NULL) AS release_status",
        )
    if options.packages is not None:
        assignments = options.packages.selectExpr("job_id", "delivery_id AS claimed")
        waiting_jobs = waiting_jobs.join(assignments, "job_id", "left").selectExpr(
            "* EXCEPT (delivery_id, claimed)",
            "coalesce(delivery_id, claimed) AS delivery_id",
        )
    return waiting_jobs


class _JobBatch:
    """Applies the next batch of every store's jobs to a snapshot, in a single write attempt."""

    def __init__(
        self,
        stores: StoreSnapshot,
        queue: DataFrame,
        options: QueueOptions,
        attempt: Attempt,
    ):
        self.stores = stores
        self.queue = queue
        self.options = options
        self.attempt = attempt
        self.spark = attempt.spark
        self.has_patches = options.runs("PATCH_METADATA")
        self.has_releases = options.runs("BUMP")
        self.uses_catalog = options.runs(*(set(OPERATIONS) - {"SET_STATUS"}))
        self.uses_files = options.runs("ADD", "CHANGE", "DELETE_DRAFT", "BUMP")

    def write(self) -> None:
        (build, events), initial_state = run_concurrently(
            self.spark, self._prepare_jobs, self._gather_facts
        )
        writes = [partial(self._replay_and_write, build, events, initial_state)]
        if build:
            writes.append(partial(write_build, build, self.attempt))
        if self.options.packages is not None:
            batch_packages = self.options.packages.join(
                self.queue.select("job_id"), "job_id", "left_semi"
            )
            writes.append(partial(self.attempt.append, "job_packages", batch_packages))
        run_concurrently(self.spark, *writes)

    def _build_deliveries(self) -> Build | None:
        import_ops = [
            operation for operation in DELIVERY_KINDS if self.options.runs(operation)
        ]
        if not import_ops:
            return None
        required_deliveries = self.queue.where(
            is_in("operation", import_ops)
        ).selectExpr("delivery_id", "store", "target AS dataset")
        scope = Scope(
            kinds={
                kind for operation in import_ops for kind in DELIVERY_KINDS[operation]
            },
            language=self.options.language,
            wanted=required_deliveries,
        )
        build = prepare_build(self.stores.tables, scope, self.options.issuer)
        return replace(build, entries=materialize(build.entries))

    def _gather_facts(self) -> DataFrame:
        stores = self.stores
        state_dfs = [replay.get_draft_change_state(stores.draft_changes)]
        if self.uses_catalog:
            current_key_expr = replay.entry_key_expr("'release'", self.has_patches)
            draft_key_expr = replay.entry_key_expr(
                "'draft'", self.has_patches and self.has_releases
            )
            state_dfs += [
                replay.get_ledger_state(stores.releases),
                stores.current_entries.selectExpr(
                    *DATASET_KEY, f"{current_key_expr} AS current_entry"
                ),
                stores.draft_catalog.selectExpr(
                    *DATASET_KEY, f"{draft_key_expr} AS draft_entry"
                ),
            ]
        if self.has_releases:
            state_dfs.append(replay.get_draft_file_state(get_draft_files(stores.files)))
        return materialize(union_by_name(*state_dfs))

    def _prepare_jobs(self) -> tuple[Build | None, DataFrame]:
        build = self._build_deliveries()
        if build is None:
            outcomes = empty_dataframe(
                self.spark, f"{OUTCOMES_SCHEMA}, entry {ENTRY_KEY_TYPE}"
            )
        else:
            key_expr = replay.entry_key_expr("string(delivery_id)", self.has_patches)
            entry_keys = build.entries.selectExpr("delivery_id", f"{key_expr} AS entry")
            outcomes = build.outcomes.join(entry_keys, "delivery_id", "left")
        return build, materialize(
            replay.build_job_events(self.queue, self.stores.draft_changes, outcomes)
        )

    def _replay_and_write(
        self, build: Build | None, events: DataFrame, initial_state: DataFrame
    ) -> None:
        if self.has_releases:
            steps, request_outcomes = replay.resolve_release_requests(
                initial_state, events
            )
            steps, plan = run_concurrently(
                self.spark,
                partial(materialize, steps),
                lambda: materialize(self._plan_releases(request_outcomes)),
            )
            accepted_requests = plan.selectExpr(
                "job_id", "n_listed AS n_released", f"{VERSION} AS release"
            )
            release_requests = request_outcomes.selectExpr(
                "job_id", "outcome AS verdict"
            ).join(accepted_requests, "job_id", "left")
        else:
            steps = materialize(replay.replay(initial_state, events))
            plan, release_requests = None, empty_dataframe(self.spark, REQUESTS_SCHEMA)

        next_state = NextState(
            self.stores, steps, plan, build and build.entries, self.has_patches
        )
        attempt = self.attempt
        writes = [
            lambda: self._write_jobs(
                job_log(steps, release_requests, self.has_patches)
            ),
            lambda: attempt.replace("draft_changes", next_state.draft_changes()),
        ]
        if self.uses_catalog:
            writes.append(
                lambda: attempt.replace("draft_catalog", next_state.draft_catalog())
            )
        if self.uses_files:
            writes.append(
                lambda: attempt.replace("file_links", next_state.file_links(attempt.id))
            )
        if self.has_releases:
            versions = plan.selectExpr(*RELEASE_KEY)
            pointer_sets = plan.where("update_type != 'PATCH'").selectExpr(
                *POINTER_SET_KEY
            )
            writes += [
                lambda: attempt.append(
                    "releases", next_state.new_releases(self.options.release_time)
                ),
                lambda: attempt.append("archived_drafts", next_state.archived_drafts()),
                lambda: self._add_versions(
                    "snapshots", versions, next_state.new_snapshots()
                ),
                lambda: self._add_versions(
                    "data_pointers", pointer_sets, next_state.new_pointers()
                ),
            ]
        run_concurrently(self.spark, *writes)

    def _plan_releases(self, request_outcomes: DataFrame) -> DataFrame:
        latest = aggregate_by(
            self.stores.releases, ["store"], f"max({VERSION}) AS latest"
        )
        accepted_requests = request_outcomes.where("outcome = 'completed'").join(
            latest, "store", "left"
        )
        return assign_versions(accepted_requests, "turn")

    def _write_jobs(self, log: DataFrame) -> None:
        if not self.uses_catalog:
            log = log.drop("target_status", "in_draft_catalog")
        jobs = apply_status_updates(
            self.stores.jobs, log.selectExpr("job_id", "status AS new_status")
        )
        self.attempt.write(replace={"jobs": jobs}, append={"job_log": log})

    def _add_versions(
        self, table: str, versions: DataFrame, new_rows: DataFrame
    ) -> None:
        """Append `new_rows`, or rewrite the table to drop any stale rows with the same versions."""
        existing_rows = getattr(self.stores, table)
        if existing_rows.join(versions, versions.columns, "left_semi").isEmpty():
            self.attempt.append(table, new_rows)
        else:
            retained_rows = existing_rows.join(versions, versions.columns, "left_anti")
            self.attempt.replace(table, union_by_name(retained_rows, new_rows))
