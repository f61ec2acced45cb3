"""Derive dataset status, change history and version numbers from the release ledger."""

from pyspark.sql import DataFrame

from regvault.functions.versions import (
    DATASET_KEY,
    RELEASE_KEY,
    VERSION,
    VERSION_COLUMNS,
    VERSION_TYPE,
    has_data_file,
    change_severity,
    update_type,
    format_version,
)
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.skew import (
    BLOCK_COLUMN,
    split_large_groups,
    with_running_aggregate,
)


def get_released_changes(releases: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per released change, with its `version` as a struct."""
    return releases.selectExpr(
        "store", f"{VERSION} AS version", *extra_columns, "inline(updates)"
    )


def get_dataset_status(releases: DataFrame, draft_changes: DataFrame) -> DataFrame:
    """Return each dataset's `status` from its staged change, or else its latest released change."""
    changes = union_by_name(
        get_released_changes(releases).selectExpr(
            *DATASET_KEY, "struct(version, release_status) AS released"
        ),
        draft_changes.selectExpr(
            *DATASET_KEY, "struct(operation, release_status) AS staged"
        ),
    )
    return aggregate_by(
        changes, DATASET_KEY, "max(released) AS released", "max(staged) AS staged"
    ).selectExpr(
        *DATASET_KEY,
        f"{format_version('released.version')} AS released_version",
        "released.release_status AS released_status",
        "staged.operation AS draft_operation",
        "coalesce(staged.release_status, released.release_status) AS status",
    )


def dataset_history(releases: DataFrame) -> DataFrame:
    """Return each dataset change with its effective data version and the next version and time."""
    over_clause = "OVER (PARTITION BY store, name ORDER BY version)"
    data_change = f"""IF(operation = 'PATCH_METADATA', NULL,
        struct(IF({has_data_file("operation")}, version, NULL) AS version))"""
    history = get_released_changes(releases, "release_time").selectExpr(
        "*",
        f"row_number() {over_clause} AS change_no",
        f"lead(version) {over_clause} AS next_version",
        f"lead(release_time) {over_clause} AS next_time",
        f"last({data_change}, true) {over_clause} AS last_data_change",
    )
    return history.selectExpr(
        *DATASET_KEY,
        f"{format_version('version')} AS version",
        "change_no",
        "operation",
        "release_status",
        "release_time",
        f"{format_version('next_version')} AS next_version",
        "next_time",
        f"{format_version('last_data_change.version')} AS data_version",
    )


def with_release_numbers(releases: DataFrame, *extra_columns: str) -> DataFrame:
    """Number each store's releases in version order, with `release_no` starting at 1."""
    partitioned = split_large_groups(
        releases.selectExpr(*RELEASE_KEY, *extra_columns), ["store"], VERSION_COLUMNS
    )
    return with_running_aggregate(
        partitioned, ["store"], VERSION_COLUMNS, "sum", release_no="1"
    ).drop(BLOCK_COLUMN)


def assign_versions(releases: DataFrame, order_by: str) -> DataFrame:
    """Assign `release_no`, `major`, `minor` and `patch` to each store's sequence of releases.

    Each row has an `update_type` and a `latest` struct holding the base version of the sequence.
    A release increments the version component for its update type and resets the lower ones to
    zero. If `latest` is null, the first release is forced to MAJOR and becomes 1.0.0.
    """

    def accumulate(df: DataFrame, agg_function: str, **expressions: str) -> DataFrame:
        return with_running_aggregate(
            df, ["store"], [order_by], agg_function, **expressions
        )

    numbered_releases = accumulate(releases, "sum", release_no="1").selectExpr(
        "* EXCEPT (update_type)",
        "IF(latest IS NULL AND release_no = 1, 'MAJOR', update_type) AS update_type",
    )
    with_bump_counts = accumulate(
        numbered_releases,
        "sum",
        n_major="int(update_type = 'MAJOR')",
        n_minor="int(update_type = 'MINOR')",
    )
    with_reset_offsets = accumulate(
        with_bump_counts,
        "max",
        minor_reset="IF(update_type = 'MAJOR', n_minor, NULL)",
        patch_reset="IF(update_type = 'PATCH', NULL, release_no)",
    )
    return with_reset_offsets.drop(BLOCK_COLUMN).selectExpr(
        "* EXCEPT (n_major, n_minor, minor_reset, patch_reset)",
        "int(coalesce(latest.major, 0) + n_major) AS major",
        "int(coalesce(n_minor - minor_reset, latest.minor + n_minor)) AS minor",
        "int(coalesce(release_no - patch_reset, latest.patch + release_no)) AS patch",
    )


def find_misnumbered_releases(releases: DataFrame) -> DataFrame:
    """Return releases whose recorded version or update type is inconsistent with their changes."""
    max_severity = f"array_max(transform(updates, change -> {change_severity('change.operation')}))"
    recorded_versions = releases.selectExpr(
        "store",
        f"{VERSION} AS recorded",
        "update_type AS recorded_type",
        f"coalesce({update_type(max_severity)}, 'PATCH') AS update_type",
        f"CAST(NULL AS {VERSION_TYPE}) AS latest",
    )
    return (
        assign_versions(
            split_large_groups(recorded_versions, ["store"], ["recorded"]), "recorded"
        )
        .where(f"recorded != {VERSION} OR NOT recorded_type <=> update_type")
        .selectExpr(
            "store",
            f"{format_version('recorded')} AS version",
            "recorded_type AS update_type",
            f"{format_version()} AS expected_version",
            "update_type AS expected_type",
        )
    )
