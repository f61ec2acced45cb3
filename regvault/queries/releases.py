"""Queries for each store's release history and the components of its next release."""

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import ENTRY_STRUCT
from regvault.functions.versions import DATASET_KEY, FILE_KEY, format_version
from regvault.operators import catalog, diffs, ledger, releases
from regvault.operators.jobs import IS_WAITING
from regvault.plans.stores import StoreSnapshot, index_files
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.sources.output import Output
from regvault.sources.tables import Tables


def dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's staged status, falling back to its latest released status."""
    tables = Tables(spark, data_dir)
    return ledger.get_dataset_status(tables.releases, tables.draft_changes)


def dataset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's released changes with their validity periods."""
    return ledger.dataset_history(Tables(spark, data_dir).releases)


def resolve_versions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Resolve each dataset's data file at every released version.

    `state_dir` is an output directory of the job queue or `index_data_files`. When set, its
    releases are included and its file index avoids a scan of the observations.
    """
    stores = StoreSnapshot(Tables(spark, data_dir), Output.at(spark, state_dir))
    return catalog.resolve_versions(
        stores.releases, stores.snapshots, stores.data_pointers, stores.sized_files
    )


def index_data_files(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Refresh the file index in `state_dir` and classify each indexed file by usage.

    `use` is the first match of: 'current' (in the latest release), 'superseded' (in an earlier
    release), 'staged' or 'unused'. `n_pointers` counts the pointers that reference the file.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, state_dir)
    index_files(tables, output)
    stores = StoreSnapshot(tables, output)
    file_metadata = union_by_name(
        stores.sized_files,
        catalog.get_referenced_files(
            stores.files, stores.data_pointers, stores.draft_changes
        ),
        stores.current_pointers.selectExpr(*FILE_KEY, "true AS is_current"),
    )
    return aggregate_by(
        file_metadata,
        FILE_KEY,
        "max(n_rows) AS n_rows",
        "coalesce(sum(n_pointers), 0) AS n_pointers",
        """CASE WHEN bool_or(is_current) THEN 'current' WHEN sum(n_pointers) > 0 THEN 'superseded'
            WHEN sum(n_pointers) = 0 THEN 'staged' ELSE 'unused' END AS use""",
    ).where("n_rows IS NOT NULL")


def approx_published_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's file count, row count and approximate distinct unit count."""
    tables = Tables(spark, data_dir)
    return catalog.estimate_published_units(
        tables.releases, tables.data_pointers, tables.observations
    )


def diff_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and units that each new data file added, retained and removed."""
    tables = Tables(spark, data_dir)
    return diffs.diff_data_files(tables.data_pointers, tables.observations)


def diff_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release notes: the entries that each release added, removed or modified."""
    tables = Tables(spark, data_dir)
    return diffs.diff_catalog_entries(tables.releases, tables.catalog_entries)


def plan_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's pending changes and the resulting update type and next version."""
    tables = Tables(spark, data_dir)
    summary = releases.summarize_drafts(tables.draft_changes, tables.releases)
    return ledger.assign_versions(summary, "store").selectExpr(
        "store",
        f"{format_version('latest')} AS latest_version",
        "n_pending",
        "n_staying",
        "IF(n_pending > 0, update_type, NULL) AS update_type",
        f"IF(n_pending > 0, {format_version()}, NULL) AS next_version",
    )


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each queued release request's manifest against its store's pending changes."""
    tables = Tables(spark, data_dir)
    requests = tables.jobs.where(
        f"operation = 'BUMP' AND {IS_WAITING} AND manifest IS NOT NULL"
    )
    return releases.diff_manifests(
        requests.selectExpr("job_id", "store", "manifest").distinct(),
        tables.draft_changes,
    )


def release_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each store's next release would record in its ledger, in staging order."""
    tables = Tables(spark, data_dir)
    plan = _get_next_release_plan(tables).selectExpr("*", "'' AS description")
    ledger_rows = releases.build_ledger_rows(
        plan, releases.get_pending_changes(tables.draft_changes), 0
    )
    return ledger_rows.selectExpr(
        "*", "posexplode(updates) AS (place, change)"
    ).selectExpr(
        "store",
        f"{format_version()} AS version",
        "update_type",
        "place + 1 AS pos",
        "change.*",
    )


def release_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each store's next catalog to `next_snapshots`, rejecting stores missing an entry."""
    tables = Tables(spark, data_dir)
    draft_entries = catalog.get_draft_entries(tables.catalog_entries)
    pending = releases.get_pending_changes(tables.draft_changes)
    entries = draft_entries.selectExpr(*DATASET_KEY, f"{ENTRY_STRUCT} AS entry")
    snapshots = releases.next_snapshots(
        _get_next_release_plan(tables),
        pending.join(entries, DATASET_KEY, "left"),
        catalog.current_entries(tables.releases, tables.catalog_entries),
    )
    rejected = releases.find_changes_missing_entries(pending, draft_entries)
    return _write_accepted_and_rejected(
        "next_snapshots", snapshots, rejected, output_dir
    ).selectExpr(
        *DATASET_KEY,
        f"{format_version()} AS version",
        "origin",
        "temporality",
        "population_description",
        "measure_variable.label AS measure_label",
        "temporal_coverage.stop AS coverage_stop",
    )


def release_pointers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each store's next pointers to `next_pointers`, rejecting stores missing a file."""
    tables = Tables(spark, data_dir)
    draft_files = materialize(catalog.get_draft_files(tables.observations))
    pending = releases.get_pending_changes(tables.draft_changes)
    pointers = releases.next_pointers(
        _get_next_release_plan(tables),
        pending.join(
            draft_files.withColumnRenamed("path", "draft_path"), DATASET_KEY, "left"
        ),
        catalog.current_pointers(tables.releases, tables.data_pointers),
    )
    rejected = releases.find_changes_missing_files(pending, draft_files)
    return _write_accepted_and_rejected(
        "next_pointers", pointers, rejected, output_dir
    ).selectExpr(*DATASET_KEY, "major", "minor", "path", "is_new")


def rebuild_draft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each draft catalog into `rebuilt_draft`, rejecting stores missing an entry."""
    tables = Tables(spark, data_dir)
    draft_entries = catalog.get_draft_entries(tables.catalog_entries)
    current_entries = catalog.current_entries(tables.releases, tables.catalog_entries)
    rebuilt_draft = releases.rebuild_draft(
        current_entries, draft_entries, tables.draft_changes
    )
    rejected = releases.find_changes_missing_entries(
        tables.draft_changes, draft_entries
    )
    return _write_accepted_and_rejected(
        "rebuilt_draft", rebuilt_draft, rejected, output_dir
    ).selectExpr(
        *DATASET_KEY,
        "origin",
        "measure_variable.label AS measure_label",
        "population_description",
        "repaired",
    )


def _get_next_release_plan(tables: Tables) -> DataFrame:
    return releases.plan_next_release(
        releases.summarize_drafts(tables.draft_changes, tables.releases)
    )


def _write_accepted_and_rejected(
    table_name: str, df: DataFrame, rejected: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write the accepted stores' rows and the `refused` table, then read the accepted rows back."""
    output = Output.at(df.sparkSession, output_dir)
    output.replace(
        **{table_name: df.join(rejected, "store", "left_anti"), "refused": rejected}
    )
    return output.read(table_name, df.schema)
