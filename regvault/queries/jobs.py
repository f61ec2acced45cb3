"""Run the job queue, in full or filtered by operation, and report on the resulting state."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.versions import (
    DATASET_KEY,
    FILE_KEY,
    IS_DRAFT_PATH,
    has_data_file,
    format_version,
)
from regvault.operators.catalog import get_draft_files, file_sizes
from regvault.operators.jobs import get_parameter_findings
from regvault.operators.provider import Provider, digest_provider
from regvault.plans import job_queue, recovery
from regvault.plans.import_fates import get_import_row_counts
from regvault.plans.mapping import Issuer
from regvault.plans.state_listing import build_state_listing
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.sources.output import Output
from regvault.sources.tables import Tables

_JOB_COLUMNS = ["job_id", "store", "target", "outcome"]


class _RunResult(NamedTuple):
    """A job log with store snapshots from before and after the run.

    The log's `name` column is the job's target if the job completed, and null otherwise.
    """

    log: DataFrame
    before: StoreSnapshot
    after: StoreSnapshot


def check_job_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with an unknown operation or a missing required parameter."""
    return get_parameter_findings(Tables(spark, data_dir).jobs)


def run_job_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run recovery, then all queued jobs in order, and return the state after each job."""
    return job_queue.run_job_queue(spark, data_dir, output_dir).selectExpr(
        "job_id",
        "store",
        "operation",
        "target",
        "status",
        "target_status",
        "latest_version",
        "n_staged",
    )


def run_job_queue_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run recovery, then all queued jobs in order, and return a listing of the final state."""
    output_root = Output.at(spark, output_dir).root
    job_queue.run_job_queue(spark, data_dir, output_root)
    return build_state_listing(
        StoreSnapshot(Tables(spark, data_dir), Output(spark, output_root))
    )


def import_and_release(
    spark: SparkSession,
    data_dir: str,
    provider: Provider = digest_provider,
    output_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Run the full queue, requesting missing pseudonyms from `provider`, and report on each import.

    New pseudonyms are added to the vault in `mapping_dir`, which must be stored separately from
    published data. Reports the rows of each delivery that is now staged or released, with a single
    result row for every other delivery.
    """
    output_root = Output.at(spark, output_dir).root
    issuer = Issuer.from_provider(Output.at(spark, mapping_dir), provider)
    job_queue.run_job_queue(
        spark, data_dir, output_root, job_queue.QueueOptions(issuer=issuer)
    )
    return get_import_row_counts(
        StoreSnapshot(Tables(spark, data_dir), Output(spark, output_root))
    )


def add_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued ADD jobs: build each delivery and stage it under an unused dataset name."""
    log, _, after = _run_operations(spark, data_dir, output_dir, "ADD", strict=True)
    return _join_staged_data(log, after)


def change_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued CHANGE jobs: stage replacements without modifying the released files."""
    log, _, after = _run_operations(spark, data_dir, output_dir, "CHANGE")
    staged = _join_staged_data(log, after)
    released = after.current_pointers.selectExpr(
        "store", "name AS target", "path AS released_path"
    )
    return staged.join(released, ["store", "target"], "left").selectExpr(
        *staged.columns, "released_path"
    )


def patch_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued PATCH_METADATA jobs: stage text edits and reject semantic changes."""
    log, _, after = _run_operations(spark, data_dir, output_dir, "PATCH_METADATA")
    report_fields = {
        "measure_label": "measure_variable.label",
        "population_description": "population_description",
        "coverage_start": "temporal_coverage.start",
    }
    entries = after.draft_catalog.selectExpr(
        *DATASET_KEY, *(f"{field} AS {name}" for name, field in report_fields.items())
    )
    return (
        log.join(after.draft_changes, DATASET_KEY, "left")
        .join(entries, DATASET_KEY, "left")
        .selectExpr(*_JOB_COLUMNS, "release_status", "description", *report_fields)
    )


def remove_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued REMOVE jobs: stage released datasets for removal in the next release."""
    return _run_operations(spark, data_dir, output_dir, "REMOVE").log.selectExpr(
        *_JOB_COLUMNS,
        "change_after.operation AS staged_operation",
        "change_after.release_status",
        "change_after.description",
        "in_draft_catalog",
    )


def set_release_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued SET_STATUS jobs: move staged changes between draft and pending status."""
    return _run_operations(spark, data_dir, output_dir, "SET_STATUS").log.selectExpr(
        *_JOB_COLUMNS,
        "change_before.release_status AS status_before",
        "change_after.release_status AS status_after",
    )


def discard_drafts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued DELETE_DRAFT and ROLLBACK_REMOVE jobs: discard staged changes."""
    log, before, after = _run_operations(
        spark, data_dir, output_dir, "DELETE_DRAFT", "ROLLBACK_REMOVE"
    )
    labels = after.draft_catalog.selectExpr(*DATASET_KEY, "measure_variable.label")
    sizes = file_sizes(before.observations.where(IS_DRAFT_PATH))
    return (
        log.join(labels, DATASET_KEY, "left")
        .join(get_draft_files(sizes).join(sizes, FILE_KEY), DATASET_KEY, "left")
        .selectExpr(
            *_JOB_COLUMNS,
            "IF(outcome = 'completed', change_before.operation, NULL) AS discarded_operation",
            "label AS restored_label",
            f"""CASE WHEN outcome != 'completed' THEN NULL
                WHEN {has_data_file("change_before.operation")} THEN coalesce(n_rows, 0)
                ELSE 0 END AS rows_deleted""",
        )
    )


def publish_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued BUMP jobs: publish each store's pending changes as its next version."""
    log, _, after = _run_operations(spark, data_dir, output_dir, "BUMP")
    release_key = ["store", "version"]
    version_expr = f"{format_version()} AS version"
    release_items = union_by_name(
        after.releases.selectExpr(
            "store",
            version_expr,
            "update_type",
            "explode(updates.release_status) AS item",
        ),
        after.snapshots.selectExpr("store", version_expr, "'entry' AS item"),
        after.data_pointers.selectExpr("*", "0 AS patch").selectExpr(
            "store", version_expr, "'pointer' AS item"
        ),
    )
    count_columns = {
        "n_released": "RELEASED",
        "n_deleted": "DELETED",
        "n_entries": "entry",
        "n_pointers": "pointer",
    }
    counts = aggregate_by(
        release_items,
        release_key,
        "max(update_type) AS update_type",
        *(
            f"count_if(item = '{item}') AS {name}"
            for name, item in count_columns.items()
        ),
    )
    return (
        log.join(counts, release_key, "left")
        .join(
            aggregate_by(after.draft_changes, ["store"], "count(*) AS n_staged"),
            "store",
            "left",
        )
        .selectExpr(
            "job_id",
            "store",
            "outcome",
            "version",
            "update_type",
            *count_columns,
            "IF(version IS NULL, NULL, coalesce(n_staged, 0)) AS n_staged",
        )
    )


def rollback_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll back interrupted releases and return the changes restored to pending status."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    return recovery.roll_back_interrupted_releases(tables, output).drop(
        "pos", "written_path"
    )


def recover_interrupted_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine whether to retry, resume or fail each interrupted job."""
    return recovery.reset_interrupted_jobs(
        Tables(spark, data_dir), Output.at(spark, output_dir)
    )


def _run_operations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *operations: str,
    strict=False,
) -> _RunResult:
    """Run the queued jobs for the given operations.

    Unless `strict` is set, an invalid release status fails only the jobs that could use it.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    before = StoreSnapshot(tables, output)
    options = job_queue.QueueOptions(operations, ignore_unused_status=not strict)
    log = job_queue.run_jobs(tables, output, options)
    name_expr = "IF(outcome = 'completed', target, NULL) AS name"
    return _RunResult(
        log.selectExpr("*", name_expr), before, StoreSnapshot(tables, output)
    )


def _join_staged_data(log: DataFrame, snapshot: StoreSnapshot) -> DataFrame:
    return (
        log.join(snapshot.draft_changes, DATASET_KEY, "left")
        .selectExpr("*", "IF(outcome = 'completed', draft_path, NULL) AS path")
        .join(snapshot.built_sizes, FILE_KEY, "left")
        .selectExpr(*_JOB_COLUMNS, "release_status", "description", "path", "n_rows")
    )
