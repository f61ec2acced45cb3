"""Audit a store's ledger, catalog, pointers and data for inconsistencies and leaked raw ids."""

from pyspark.sql import DataFrame

from regvault.functions.sql import true_condition_names
from regvault.functions.versions import (
    DATASET_KEY,
    FILE_KEY,
    POINTER_SET_KEY,
    RELEASE_KEY,
    has_data_file,
    draft_paths,
    format_version,
)
from regvault.operators.catalog import file_sizes, join_observations
from regvault.operators.ledger import with_release_numbers, get_released_changes
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup


def find_store_inconsistencies(
    releases: DataFrame,
    catalog: DataFrame,
    pointers: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Return one row per release, dataset and type of mismatch between a store and its ledger."""
    numbered_releases = materialize(with_release_numbers(releases, "updates"))
    versions = numbered_releases.selectExpr(*RELEASE_KEY, "release_no")
    key = ["store", "release_no", "name"]
    flags_df = union_by_name(
        _get_released_datasets(numbered_releases).selectExpr(*key, "true AS is_live"),
        catalog.join(versions, RELEASE_KEY).selectExpr(*key, "true AS has_entry"),
        pointers.join(file_sizes(observations), FILE_KEY, "left")
        .join(versions, POINTER_SET_KEY)
        .selectExpr(*key, "true AS has_pointer", "n_rows IS NULL AS lost_file"),
    )
    flags = ["is_live", "has_entry", "has_pointer", "lost_file"]
    problems = {
        "entry_missing": "is_live AND NOT has_entry",
        "entry_stale": "has_entry AND NOT is_live",
        "pointer_missing": "is_live AND NOT has_pointer",
        "pointer_stale": "has_pointer AND NOT is_live",
        "file_missing": "lost_file",
    }
    return (
        aggregate_by(
            flags_df, key, *(f"count_if({flag}) > 0 AS {flag}" for flag in flags)
        )
        .selectExpr(*key, f"explode({true_condition_names(problems)}) AS problem")
        .join(versions, ["store", "release_no"])
        .selectExpr("store", f"{format_version()} AS version", "name", "problem")
    )


def find_unreferenced_files(
    observations: DataFrame, pointers: DataFrame, draft_changes: DataFrame
) -> DataFrame:
    """Count the rows and units of each data file that no pointer or staged change references."""
    referenced_files = union_by_name(
        pointers.selectExpr(*FILE_KEY),
        draft_changes.where(has_data_file("operation")).selectExpr(
            "store", f"explode({draft_paths('name')}) AS path"
        ),
    )
    return aggregate_by(
        join_lookup(observations, referenced_files.distinct(), FILE_KEY, "left_anti"),
        FILE_KEY,
        "count(*) AS n_rows",
        "count(DISTINCT unit_id) AS n_units",
    )


def find_unknown_published_ids(
    datasets: DataFrame, observations: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Count each dataset's rows whose unit id is not a known pseudonym of its `id_type`."""
    units = aggregate_by(
        join_observations(datasets, observations),
        [*DATASET_KEY, "id_type", "unit_id"],
        "count(*) AS n_rows",
    )
    known_ids = aggregate_by(
        mapping, ["id_type", "pseudonym AS unit_id"], "true AS is_known"
    )
    return aggregate_by(
        units.join(known_ids, ["id_type", "unit_id"], "left"),
        [*DATASET_KEY, "id_type"],
        "sum(n_rows) AS n_rows",
        "sum(IF(is_known, 0, n_rows)) AS n_unknown_rows",
        "count_if(is_known IS NULL) AS n_unknown_units",
    )


def compare_coverage_with_data(
    datasets: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare each dataset's `temporal_coverage` and `temporal_status_dates` with its data.

    Rows are pre-aggregated by start day to keep each file's collected list of days small.
    """
    by_start_day = aggregate_by(
        join_observations(datasets.selectExpr(*FILE_KEY, "name"), observations),
        [*DATASET_KEY, "int(start_epoch_days) AS day"],
        "int(min(least(start_epoch_days, stop_epoch_days))) AS first_day",
        "int(max(greatest(start_epoch_days, stop_epoch_days))) AS last_day",
    )
    actual_coverage = aggregate_by(
        by_start_day,
        DATASET_KEY,
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
        "collect_set(day) AS days",
    )
    declared_dates = "coalesce(temporal_status_dates, array())"
    is_status = "temporality = 'STATUS'"
    return (
        datasets.join(actual_coverage, DATASET_KEY)
        .selectExpr(
            *DATASET_KEY,
            "temporal_coverage.start AS stated_start",
            "temporal_coverage.stop AS stated_stop",
            "first_day",
            "last_day",
            f"IF({is_status}, size(array_except(days, {declared_dates})), 0) AS n_unlisted_dates",
            f"IF({is_status}, size(array_except({declared_dates}, days)), 0) AS n_empty_dates",
        )
        .selectExpr(
            "*",
            """stated_start <=> first_day AND stated_stop <=> last_day
                AND n_unlisted_dates + n_empty_dates = 0 AS is_accurate""",
        )
    )


def _get_released_datasets(numbered_releases: DataFrame) -> DataFrame:
    """Return one row per release and dataset whose ledger status is RELEASED as of that release."""
    next_release_no = (
        "lead(release_no) OVER (PARTITION BY store, name ORDER BY release_no)"
    )
    totals = aggregate_by(numbered_releases, ["store"], "max(release_no) AS n_releases")
    return (
        join_lookup(
            get_released_changes(numbered_releases, "release_no"), totals, ["store"]
        )
        .selectExpr("*", f"{next_release_no} - 1 AS last_no")
        .where("release_status = 'RELEASED'")
        .selectExpr(
            *DATASET_KEY,
            "explode(sequence(release_no, coalesce(last_no, n_releases))) AS release_no",
        )
    )
