"""Diff two versions of a dataset's rows or of a store's catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regvault.functions.sql import true_condition_names, zero_if_null
from regvault.functions.versions import (
    FILE_KEY,
    POINTER_SET_KEY,
    RELEASE_KEY,
    format_version,
)
from regvault.operators.catalog import join_observations
from regvault.operators.ledger import with_release_numbers
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup, estimate_task_count
from regvault.schemas import ENTRY_FIELDS

DIFF_COUNTS = ["n_kept", "n_added", "n_dropped", "n_new_units", "n_lost_units"]
ROWS_PER_COUNT = 500_000


def compare_rows(
    comparisons: DataFrame,
    keys: Sequence[str],
    new_rows: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Compare new rows with an old file and add the `DIFF_COUNTS` columns to each comparison.

    Each comparison is identified by `keys` and holds the `store` and `path` of the old file.
    `new_rows` has the same columns plus the four observation columns. Both sides are treated as
    multisets. Each old file is aggregated once, however many comparisons use it, and only the
    counts are joined, so duplicate rows and units with many rows cause no join fan-out.
    """
    old_rows = join_lookup(observations, comparisons, FILE_KEY, "left_semi").selectExpr(
        "* EXCEPT (unit_id)",
        f"CAST(unit_id AS {dict(new_rows.dtypes)['unit_id']}) AS unit_id",
    )
    old_counts = _count_items(old_rows, FILE_KEY, "n_old")
    new_counts = _count_items(
        new_rows, list(dict.fromkeys([*keys, *FILE_KEY])), "n_new"
    )
    new_totals = aggregate_by(
        new_counts.join(old_counts, [*FILE_KEY, "item"], "left"),
        keys,
        "sum(IF(item.is_row, n_new, 0)) AS new_rows",
        "sum(IF(item.is_row, least(n_new, coalesce(n_old, 0)), 0)) AS shared_rows",
        "count_if(NOT item.is_row) AS new_units",
        "count_if(NOT item.is_row AND n_old IS NOT NULL) AS shared_units",
    )
    old_totals = aggregate_by(
        old_counts,
        FILE_KEY,
        "sum(IF(item.is_row, n_old, 0)) AS old_rows",
        "count_if(NOT item.is_row) AS old_units",
    )
    totals = [
        f"{side}_{metric}"
        for side in ("new", "old", "shared")
        for metric in ("rows", "units")
    ]
    return (
        comparisons.join(new_totals, list(keys), "left")
        .join(old_totals, FILE_KEY, "left")
        .selectExpr(*comparisons.columns, *zero_if_null(*totals))
        .selectExpr(
            *comparisons.columns,
            "shared_rows AS n_kept",
            "new_rows - shared_rows AS n_added",
            "old_rows - shared_rows AS n_dropped",
            "new_units - shared_units AS n_new_units",
            "old_units - shared_units AS n_lost_units",
        )
    )


def diff_data_files(pointers: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the row and unit changes between each new data file and the file it replaced."""
    key_columns = [*POINTER_SET_KEY, "name"]
    pointer_sets = with_release_numbers(
        pointers.selectExpr(*POINTER_SET_KEY, "0 AS patch").distinct()
    )
    over_clause = "OVER (PARTITION BY store, name ORDER BY release_no)"
    replacements = materialize(
        pointers.join(pointer_sets, POINTER_SET_KEY)
        .selectExpr("*", f"lag(struct(release_no, path)) {over_clause} AS old")
        .where("old.release_no = release_no - 1 AND old.path != path")
        .selectExpr(*key_columns, "old.path AS old_path", "path AS new_path")
    )
    new_rows = join_observations(
        replacements.selectExpr(*key_columns, "old_path", "new_path AS path"),
        observations,
    )
    return compare_rows(
        replacements.selectExpr("*", "old_path AS path"),
        key_columns,
        new_rows.selectExpr("* EXCEPT (path)", "old_path AS path"),
        observations,
    ).selectExpr(*key_columns, "old_path", "new_path", *DIFF_COUNTS)


def diff_catalog_entries(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the entries that each release added, removed or altered, with the changed `fields`."""
    fields = [field for field in ENTRY_FIELDS if field != "name"]
    versions = with_release_numbers(releases)
    over_clause = "OVER (PARTITION BY store, name ORDER BY release_no)"
    change_flags = catalog.join(versions, RELEASE_KEY).selectExpr(
        "store",
        "name",
        "release_no",
        f"lag(release_no) {over_clause} <=> release_no - 1 AS was_there",
        f"lead(release_no) {over_clause} <=> release_no + 1 AS stays",
        *(f"NOT lag({field}) {over_clause} <=> {field} AS {field}" for field in fields),
    )
    changed_fields = (
        f"array_join({true_condition_names({field: field for field in fields})}, '|')"
    )
    return (
        change_flags.selectExpr(
            "*", f"IF(was_there, {changed_fields}, NULL) AS altered"
        )
        .selectExpr(
            "store",
            "name",
            """stack(2,
                release_no,
                    CASE WHEN NOT was_there THEN 'added' WHEN altered != '' THEN 'altered' END,
                    altered,
                release_no + 1, IF(stays, NULL, 'removed'), NULL
            ) AS (release_no, difference, fields)""",
        )
        .where("difference IS NOT NULL")
        .join(versions, ["store", "release_no"])
        .selectExpr(
            "store", f"{format_version()} AS version", "name", "difference", "fields"
        )
    )


def _count_items(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count the occurrences of each distinct row and unit in one aggregation, keyed by `item`.

    Each task holds its items in memory, and one split of a highly compressed file can contain tens
    of millions, so the input is first repartitioned based on its row count. The hash includes the
    source partition id, so duplicates from different splits stay spread across tasks.
    """
    content = "struct(value, start_epoch_days, stop_epoch_days)"
    n_tasks = estimate_task_count(df.sparkSession, df.count(), ROWS_PER_COUNT)
    partition_hash = (
        f"xxhash64({', '.join(keys)}, unit_id, {content}, spark_partition_id()) AS lot"
    )
    repartitioned = df.selectExpr("*", partition_hash).repartition(n_tasks, "lot")
    items = repartitioned.selectExpr(
        "*", "explode(array(true, false)) AS is_row"
    ).selectExpr(
        *keys,
        f"struct(is_row, unit_id, IF(is_row, {content}, NULL) AS content) AS item",
    )
    return aggregate_by(items, [*keys, "item"], f"count(*) AS {name}")
