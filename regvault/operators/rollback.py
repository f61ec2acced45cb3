"""Detect interrupted releases and compute the changes needed to roll them back."""

from pyspark.sql import DataFrame

from regvault.functions.versions import (
    DATASET_KEY,
    FILE_KEY,
    POINTER_SET_KEY,
    RELEASE_KEY,
    VERSION,
    has_data_file,
    draft_path,
    draft_paths,
    is_flat,
    released_path,
    format_version,
)
from regvault.operators.catalog import get_latest_releases
from regvault.operators.jobs import IS_INTERRUPTED
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.skew import join_lookup

IS_INTERRUPTED_REQUEST = f"operation = 'BUMP' AND {IS_INTERRUPTED}"


def find_interrupted_releases(releases: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return latest releases whose request was interrupted, with the prior version as `restored`."""
    requested_versions = jobs.where(IS_INTERRUPTED_REQUEST).selectExpr(
        "store", "bump_to_version AS version"
    )
    interrupted_releases = (
        get_latest_releases(releases)
        .selectExpr("*", f"{format_version()} AS version")
        .join(requested_versions, ["store", "version"], "left_semi")
    )
    return aggregate_by(
        join_lookup(
            releases.selectExpr("store", f"{VERSION} AS other"),
            interrupted_releases,
            ["store"],
        ),
        [*RELEASE_KEY, "version"],
        f"max(IF(other < {VERSION}, other, NULL)) AS restored",
    )


def restage_changes(
    interrupted_releases: DataFrame,
    releases: DataFrame,
    pointers: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Return the changes in `interrupted_releases` with their status reset to pending.

    `written_path` is the data file the release wrote for a change, if any, and `draft_path` is
    the path to rename it to. `released_path` is the path that readers fall back to.
    """
    changes = (
        releases.selectExpr(*RELEASE_KEY, "updates")
        .join(interrupted_releases, RELEASE_KEY)
        .selectExpr("*", "posexplode(updates) AS (pos, change)")
        .selectExpr(*RELEASE_KEY, "version", "restored", "pos", "change.*")
    )
    path_variants = (
        f"array({released_path('name', 'false')}, {released_path('name', 'true')})"
    )
    candidate_paths = changes.where(has_data_file("operation")).selectExpr(
        *DATASET_KEY, f"explode({path_variants}) AS path"
    )
    written_files = aggregate_by(
        candidate_paths.join(files, FILE_KEY, "left_semi"),
        DATASET_KEY,
        "min(path) AS written_path",
    )
    return (
        changes.join(written_files, DATASET_KEY, "left")
        .selectExpr(
            *DATASET_KEY,
            "pos",
            "operation",
            "description",
            "IF(operation = 'REMOVE', 'PENDING_DELETE', 'PENDING_RELEASE') AS release_status",
            "version AS undone_version",
            f"{format_version('restored')} AS restored_version",
            "written_path",
            f"""IF(written_path IS NULL, NULL, {draft_path("name", is_flat("written_path"))})
                AS draft_path""",
            "restored.major",
            "restored.minor",
        )
        .join(pointers, [*POINTER_SET_KEY, "name"], "left")
        .selectExpr("* EXCEPT (major, minor, path)", "path AS released_path")
    )


def restore_draft(draft_changes: DataFrame, restaged_changes: DataFrame) -> DataFrame:
    """Append the restaged changes to the draft, replacing existing changes to the same datasets."""
    last_positions = aggregate_by(draft_changes, ["store"], "max(pos) AS last_pos")
    appended_changes = join_lookup(
        restaged_changes, last_positions, ["store"], "left"
    ).selectExpr("* EXCEPT (pos)", "coalesce(last_pos, 0) + pos + 1 AS pos")
    unaffected_changes = draft_changes.join(restaged_changes, DATASET_KEY, "left_anti")
    return union_by_name(
        unaffected_changes, appended_changes.selectExpr(*draft_changes.columns)
    )


def restore_pointers(pointers: DataFrame, interrupted_releases: DataFrame) -> DataFrame:
    """Drop the pointer sets used only by an interrupted release."""
    obsolete_sets = interrupted_releases.where(
        "NOT (restored.major <=> major AND restored.minor <=> minor)"
    )
    return pointers.join(obsolete_sets, POINTER_SET_KEY, "left_anti")


def plan_file_renames(restaged_changes: DataFrame) -> DataFrame:
    """Plan renames of written files back to draft files, replacing any draft of either layout."""
    return (
        restaged_changes.where("written_path IS NOT NULL")
        .selectExpr(
            "*", f"explode(array(written_path) || {draft_paths('name')}) AS path"
        )
        .selectExpr(*FILE_KEY, "IF(path = draft_path, written_path, NULL) AS old_path")
    )
