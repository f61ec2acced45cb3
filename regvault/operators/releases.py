"""Build release tables from pending changes.

A `plan` has one row per planned release: `store`, `release_no` (1, 2, ... for consecutive releases
of a store), `update_type`, `major`, `minor` and `patch`. `changes` lists the datasets changed by
each release, keyed by `store`, `name` and `release_no`.
"""

from pyspark.sql import DataFrame

from regvault.functions.metadata import ENTRY_STRUCT
from regvault.functions.sql import struct_expr
from regvault.functions.versions import (
    DATASET_KEY,
    RELEASE_KEY,
    VERSION,
    has_data_file,
    is_flat,
    released_path,
    change_severity,
    update_type,
)
from regvault.operators.ledger import assign_versions
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.skew import join_lookup

IS_PENDING = "NOT release_status <=> 'DRAFT'"
PLAN_KEY = ["store", "release_no"]
CHANGE_FIELDS = ["name", "description", "operation", "release_status"]

# Projects `store` and `entry` to a draft catalog row.
DRAFT_ENTRY_COLUMNS = ["store", "0 AS major", "0 AS minor", "0 AS patch", "entry.*"]


def released_status(operation: str) -> str:
    """Build an expression for a dataset's status once its change is released."""
    return f"IF({operation} = 'REMOVE', 'DELETED', 'RELEASED')"


def expected_draft_entry_expr(
    operation: str, current_entry: str, draft_entry: str
) -> str:
    """Build an expression for a dataset's expected draft entry, given its staged change, if any."""
    return f"""CASE WHEN {operation} IS NULL THEN {current_entry}
        WHEN {operation} != 'REMOVE' THEN {draft_entry} END"""


def summarize_drafts(draft_changes: DataFrame, releases: DataFrame) -> DataFrame:
    """Return each store's `latest` version, change counts and pending update type.

    `n_pending` counts changes awaiting release, and `n_staying` those still in DRAFT status.
    """
    combined = union_by_name(
        draft_changes.selectExpr("store", f"{IS_PENDING} AS is_pending", "operation"),
        releases.selectExpr("store", f"{VERSION} AS version"),
    )
    max_severity = f"max(IF(is_pending, {change_severity('operation')}, NULL))"
    return aggregate_by(
        combined,
        ["store"],
        "max(version) AS latest",
        "count_if(is_pending) AS n_pending",
        "count_if(NOT is_pending) AS n_staying",
        f"{update_type(max_severity)} AS update_type",
    )


def plan_next_release(summary: DataFrame) -> DataFrame:
    """Plan one release of all pending changes per store, from the output of `summarize_drafts`."""
    return assign_versions(summary.where("n_pending > 0"), "store")


def get_pending_changes(draft_changes: DataFrame) -> DataFrame:
    """Return the changes included in the releases planned by `plan_next_release`."""
    return draft_changes.where(IS_PENDING).selectExpr("*", "1 AS release_no")


def diff_manifests(requests: DataFrame, draft_changes: DataFrame) -> DataFrame:
    """Find changes whose count in a release request's manifest differs from their pending count."""
    approved = requests.selectExpr("job_id", "true AS is_approved", "inline(manifest)")
    staged = join_lookup(
        draft_changes, requests.selectExpr("store", "job_id"), ["store"]
    )
    combined = union_by_name(
        approved, staged.selectExpr("job_id", "false AS is_approved", *CHANGE_FIELDS)
    )
    return aggregate_by(
        combined.where(IS_PENDING),
        ["job_id", *CHANGE_FIELDS],
        "count_if(is_approved) AS n_manifest",
        "count_if(NOT is_approved) AS n_pending",
    ).where("n_manifest != n_pending")


def build_ledger_rows(
    plan: DataFrame, changes: DataFrame, release_time: int
) -> DataFrame:
    """Build a `releases` table row for each planned release. `plan` must have a `description`."""
    update_struct = struct_expr(
        name="change.name",
        description="change.description",
        operation="change.operation",
        release_status=released_status("change.operation"),
    )
    sorted_changes = (
        "sort_array(collect_list(struct(pos, name, description, operation)))"
    )
    updates = aggregate_by(
        changes,
        PLAN_KEY,
        f"transform({sorted_changes}, change -> {update_struct}) AS updates",
    )
    return plan.join(updates, PLAN_KEY).selectExpr(
        *RELEASE_KEY,
        f"bigint({int(release_time)}) AS release_time",
        "update_type",
        "description",
        "updates",
    )


def next_snapshots(
    plan: DataFrame, changes: DataFrame, current_entries: DataFrame
) -> DataFrame:
    """Build the full catalog snapshot for each planned release, with every entry's `origin`.

    Every change except a removal must provide its new `entry`.
    """
    existing = current_entries.selectExpr(*DATASET_KEY, f"{ENTRY_STRUCT} AS entry")
    updates = changes.selectExpr(
        *PLAN_KEY, "name", "IF(operation = 'REMOVE', NULL, entry) AS entry"
    )
    return carry_forward(plan, existing, updates, "entry").selectExpr(
        *RELEASE_KEY, "entry.*", "IF(is_new, 'draft', 'release') AS origin"
    )


def next_pointers(
    plan: DataFrame, changes: DataFrame, current_pointers: DataFrame
) -> DataFrame:
    """Build the full pointer set for each planned non-PATCH release.

    A PATCH release reuses the previous set. Changes that include data must provide a `draft_path`.
    All other datasets keep their path, so no data is copied.
    """
    path = released_path("name", is_flat("draft_path"))
    pointer_updates = (
        changes.where("operation != 'PATCH_METADATA'")
        .join(plan.selectExpr(*RELEASE_KEY, "release_no"), PLAN_KEY)
        .selectExpr(
            *PLAN_KEY, "name", f"IF({has_data_file('operation')}, {path}, NULL) AS path"
        )
    )
    return carry_forward(
        plan.where("update_type != 'PATCH'"), current_pointers, pointer_updates, "path"
    ).selectExpr("store", "major", "minor", "name", "path", "is_new")


def rebuild_draft(
    current_entries: DataFrame, draft_entries: DataFrame, draft_changes: DataFrame
) -> DataFrame:
    """Rebuild the draft catalog by applying the staged changes to the latest release.

    `origin` records each entry's source, and `repaired` whether it differs from the stored draft.
    """

    def select_entries(catalog: DataFrame, alias: str) -> DataFrame:
        return catalog.selectExpr(*DATASET_KEY, f"{ENTRY_STRUCT} AS {alias}")

    datasets = (
        select_entries(current_entries, "released")
        .join(draft_changes.selectExpr(*DATASET_KEY, "operation"), DATASET_KEY, "full")
        .join(select_entries(draft_entries, "drafted"), DATASET_KEY, "left")
        .selectExpr(
            "*",
            f"{expected_draft_entry_expr('operation', 'released', 'drafted')} AS entry",
        )
    )
    return datasets.where("entry IS NOT NULL").selectExpr(
        *DRAFT_ENTRY_COLUMNS,
        "IF(operation IS NULL, 'release', 'draft') AS origin",
        "NOT entry <=> drafted AS repaired",
    )


def find_changes_missing_entries(
    changes: DataFrame, draft_entries: DataFrame
) -> DataFrame:
    """Find changes that require a draft catalog entry but have none."""
    requiring_entry = changes.where("operation != 'REMOVE'").drop(
        "pos", "description", "release_no"
    )
    return requiring_entry.join(draft_entries, DATASET_KEY, "left_anti")


def find_changes_missing_files(changes: DataFrame, draft_files: DataFrame) -> DataFrame:
    """Find changes that require a draft file but have none."""
    requiring_file = changes.where(has_data_file("operation")).drop(
        "pos", "description", "release_no"
    )
    return requiring_file.join(draft_files, DATASET_KEY, "left_anti")


def explode_spans_by_release(spans: DataFrame, plan: DataFrame) -> DataFrame:
    """Explode each span into one versioned row per planned release in [`since`, `replaced_in`).

    An open-ended span extends through its store's `n_releases`.
    """
    first = "greatest(since, 1)"
    last = "least(replaced_in - 1, n_releases)"
    exploded = spans.selectExpr(
        "*",
        f"explode(IF({first} <= {last}, sequence({first}, {last}), array())) AS release_no",
    )
    return join_lookup(exploded, plan.selectExpr(*RELEASE_KEY, "release_no"), PLAN_KEY)


def carry_forward(
    plan: DataFrame, existing: DataFrame, changes: DataFrame, value_col: str
) -> DataFrame:
    """Carry each dataset's `value_col` forward across planned releases until its next change."""
    spans = union_by_name(
        existing.selectExpr(*DATASET_KEY, "0 AS since", value_col),
        changes.selectExpr(*DATASET_KEY, "release_no AS since", value_col),
    ).selectExpr(
        "*", "lead(since) OVER (PARTITION BY store, name ORDER BY since) AS replaced_in"
    )
    release_counts = aggregate_by(plan, ["store"], "max(release_no) AS n_releases")
    spans = join_lookup(
        spans.where(f"{value_col} IS NOT NULL"), release_counts, ["store"]
    )
    return explode_spans_by_release(spans, plan).selectExpr(
        "*", "release_no = since AS is_new"
    )
