"""Query a store's published releases and their catalog entries, pointers and rows."""

from pyspark.sql import DataFrame

from regvault.functions.parsing import to_double, to_long
from regvault.functions.sketches import distinct_sketch, merged_estimate
from regvault.functions.sql import zero_if_null
from regvault.functions.versions import (
    DATASET_KEY,
    DRAFT_SUFFIX,
    FILE_KEY,
    FLAT_SUFFIX,
    IS_DRAFT_PATH,
    IS_DRAFT_VERSION,
    POINTER_SET_KEY,
    RELEASE_KEY,
    VERSION,
    has_data_file,
    draft_path,
    is_flat,
    format_version,
)
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.skew import join_lookup


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return the `major`, `minor` and `patch` of each store's highest version."""
    return aggregate_by(releases, ["store"], f"max({VERSION}) AS latest").selectExpr(
        "store", "latest.*"
    )


def current_entries(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog entries of each store's latest release."""
    return catalog.join(get_latest_releases(releases), RELEASE_KEY, "left_semi")


def get_draft_entries(catalog: DataFrame) -> DataFrame:
    """Return the draft catalog, which is stored as version 0.0.0."""
    return catalog.where(IS_DRAFT_VERSION)


def current_pointers(releases: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return the data pointers of each store's latest release."""
    return pointers.join(get_latest_releases(releases), POINTER_SET_KEY, "left_semi")


def get_current_datasets(
    releases: DataFrame, catalog: DataFrame, pointers: DataFrame, *entry_columns: str
) -> DataFrame:
    """Return the `store`, `name`, `path` and `entry_columns` of each currently released dataset."""
    return (
        current_entries(
            releases, catalog.selectExpr(*RELEASE_KEY, "name", *entry_columns)
        )
        .join(pointers, [*POINTER_SET_KEY, "name"])
        .selectExpr("* EXCEPT (major, minor, patch)")
    )


def join_observations(datasets: DataFrame, observations: DataFrame) -> DataFrame:
    """Join observations to datasets on `store` and `path`."""
    return join_lookup(observations, datasets, FILE_KEY)


def file_sizes(observations: DataFrame) -> DataFrame:
    """Return the row count (`n_rows`) of each data file."""
    return aggregate_by(observations, FILE_KEY, "count(*) AS n_rows")


def get_draft_files(files: DataFrame) -> DataFrame:
    """Return the `path` of each dataset's staged data, given rows with a `store` and `path`.

    Data partitioned by year takes precedence over a flat file.
    """
    suffix_length = (
        f"({len(DRAFT_SUFFIX)} + IF({is_flat('path')}, {len(FLAT_SUFFIX)}, 0))"
    )
    return aggregate_by(
        files.where(IS_DRAFT_PATH),
        ["store", f"left(path, length(path) - {suffix_length}) AS name"],
        f"bool_and({is_flat('path')}) AS is_flat",
    ).selectExpr(*DATASET_KEY, f"{draft_path('name', 'is_flat')} AS path")


def resolve_versions(
    releases: DataFrame, catalog: DataFrame, pointers: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each dataset's file per release, with its row count from `files` (0 if missing)."""
    version = f"{format_version()} AS version"
    return (
        catalog.selectExpr(*RELEASE_KEY, "name")
        .join(releases, RELEASE_KEY, "left_semi")
        .join(pointers, [*POINTER_SET_KEY, "name"], "left")
        .join(files, FILE_KEY, "left")
        .selectExpr("store", version, "name", "path", *zero_if_null("n_rows"))
    )


def build_changed_version_requests(releases: DataFrame) -> DataFrame:
    """Build a request for each dataset at every release that changed it."""
    return releases.selectExpr(
        "store", f"{format_version()} AS version", "explode(updates.name) AS name"
    )


def get_referenced_files(
    files: DataFrame, pointers: DataFrame, draft_changes: DataFrame
) -> DataFrame:
    """Return each path that a dataset points to or has staged, with its pointer set count.

    `files` lists every existing `store` and `path`. A pointer counts even if its file is missing.
    """
    staged_changes = draft_changes.where(has_data_file("operation"))
    draft_files = get_draft_files(files).join(staged_changes, DATASET_KEY, "left_semi")
    references = union_by_name(
        pointers.selectExpr(*DATASET_KEY, "path", "major"), draft_files
    )
    return aggregate_by(
        references, [*DATASET_KEY, "path"], "count(major) AS n_pointers"
    )


def resolve_requests(
    requests: DataFrame, catalog: DataFrame, pointers: DataFrame
) -> DataFrame:
    """Look up the `data_type` and `path` for each request (`store`, `name`, `version`).

    Both are null if the release has no matching entry. `path` is also null if there is no pointer.
    """
    entries = catalog.where(f"NOT {IS_DRAFT_VERSION}").selectExpr(
        *POINTER_SET_KEY,
        "name",
        f"{format_version()} AS version",
        "measure_variable.data_type",
    )
    return (
        requests.select(*DATASET_KEY, "version")
        .join(entries, [*DATASET_KEY, "version"], "left")
        .join(pointers, [*POINTER_SET_KEY, "name"], "left")
        .select(*DATASET_KEY, "version", "data_type", "path")
    )


def get_typed_rows(
    resolved: DataFrame, files: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each resolved request's rows cast to their declared type, or one error status row."""
    typed_rows = join_observations(resolved, observations).selectExpr(
        "*",
        f"IF(data_type IN ('Long', 'Instant'), {to_long('value')}, NULL) AS value_long",
        f"IF(data_type = 'Double', {to_double('value')}, NULL) AS value_double",
    )
    data_rows = typed_rows.selectExpr(
        *DATASET_KEY,
        "version",
        "'ok' AS status",
        "data_type",
        "unit_id",
        "IF(value_long IS NULL AND value_double IS NULL, value, NULL) AS value_text",
        "value_long",
        "value_double",
        "start_epoch_days",
        "stop_epoch_days",
    )
    error_rows = resolved.join(files, FILE_KEY, "left_anti").selectExpr(
        *DATASET_KEY,
        "version",
        "IF(data_type IS NULL, 'no_entry', 'no_file') AS status",
    )
    return union_by_name(data_rows, error_rows)


def get_pointers_as_of(
    releases: DataFrame, pointers: DataFrame, epoch_second: int
) -> DataFrame:
    """Return each store's published pointers and their `version` as of `epoch_second`."""
    published = get_latest_releases(
        releases.where(f"release_time <= {int(epoch_second)}")
    )
    return pointers.join(published, POINTER_SET_KEY).selectExpr(
        *DATASET_KEY, "path", f"{format_version()} AS version"
    )


def estimate_published_units(
    releases: DataFrame, pointers: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the file count, row count and approximate distinct unit count of each release.

    Each file's sketch is computed once, regardless of how many releases share the file.
    """
    files = aggregate_by(
        observations,
        FILE_KEY,
        "count(*) AS n_rows",
        f"{distinct_sketch('unit_id')} AS sketch",
    )
    pointer_sets = aggregate_by(
        pointers.selectExpr(*POINTER_SET_KEY, "path").distinct().join(files, FILE_KEY),
        POINTER_SET_KEY,
        "count(*) AS n_files",
        "sum(n_rows) AS n_rows",
        f"{merged_estimate('sketch')} AS approx_units",
    )
    return releases.join(pointer_sets, POINTER_SET_KEY, "left").selectExpr(
        "store",
        f"{format_version()} AS version",
        *zero_if_null("n_files", "n_rows", "approx_units"),
    )
