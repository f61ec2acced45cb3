"""Run the job queue on tar packages that have not been extracted yet.

An import job without a `delivery_id` uses the latest package uploaded for its dataset. Only those
packages are opened. They are treated as deliveries while the queue runs, so a single run can load
an upload into the draft or a release. Each job's commit also records which package it used.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.operators.jobs import match_packages_to_jobs
from regvault.plans.job_log import read_job_log
from regvault.plans.job_queue import QueueOptions, recover, run_jobs
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.frames import union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import build_pushdown_filter
from regvault.sources import archives
from regvault.sources.key_wrap import UnwrapFn, unwrap_with_openssl
from regvault.sources.output import Output
from regvault.sources.tables import Tables

JOB_PACKAGES_SCHEMA = (
    "job_id bigint, delivery_id bigint, archive_id bigint, problem string"
)

# Negative to avoid collisions with regular delivery IDs. Re-uploading a file produces a new ID.
_DELIVERY_ID = f"xxhash64(store, dataset, archive_id, received_at) | {-(2**63)}L"


def run_package_jobs(
    tables: Tables,
    output: Output,
    options: QueueOptions | None = None,
    upload_dir: str | None = None,
    unwrap: UnwrapFn = unwrap_with_openssl,
) -> DataFrame:
    """Run recovery, then all waiting jobs, using packages from `upload_dir` or `delivery_archives`.

    Returns the log of the executed jobs. A package that cannot be extracted fails only its own
    jobs, with the extraction error as their outcome.
    """
    recover(tables, output)
    if upload_dir:
        uploads = archives.list_packages(tables.spark, upload_dir)
        opener = archives.open_archive_files
    else:
        uploads = tables.delivery_archives
        opener = archives.open_archive_table
    uploads = uploads.withColumn("delivery_id", F.expr(_DELIVERY_ID))
    assignments = materialize(
        match_packages_to_jobs(StoreSnapshot(tables, output).jobs, uploads)
    )
    matched_uploads = uploads.where(
        build_pushdown_filter(assignments, "archive_id")
    ).join(assignments, "delivery_id", "left_semi")

    with archives.unpacked(opener(matched_uploads), tables.store_keys, unwrap) as (
        report,
        valid_deliveries,
        chunks,
    ):
        extended_tables = tables.having(
            deliveries=union_by_name(
                tables.deliveries, valid_deliveries.select(tables.deliveries.columns)
            ),
            sealed_chunks=union_by_name(tables.sealed_chunks, chunks),
        )
        packages = materialize(
            assignments.join(report.select("delivery_id", "problem"), "delivery_id")
        )
        log = run_jobs(
            extended_tables,
            output,
            replace(options or QueueOptions(), packages=packages),
        )
    return _with_packages(log, packages)


def read_package_log(output: Output) -> DataFrame:
    """Read an output directory's job log, with the `archive_id` of each job's package, if any."""
    return _with_packages(
        read_job_log(output), output.read("job_packages", JOB_PACKAGES_SCHEMA)
    )


def _with_packages(log: DataFrame, packages: DataFrame) -> DataFrame:
    return log.join(packages.drop("delivery_id"), "job_id", "left").selectExpr(
        "* EXCEPT (outcome, problem)",
        "IF(outcome = 'no_delivery', coalesce(problem, outcome), outcome) AS outcome",
    )
