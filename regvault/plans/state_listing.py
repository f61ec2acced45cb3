"""Denormalized view of the full state of all stores, for review and for comparing runs."""

from pyspark.sql import DataFrame

from regvault.functions.sql import zero_if_null
from regvault.functions.versions import (
    DATASET_KEY,
    FILE_KEY,
    IS_DRAFT_VERSION,
    POINTER_SET_KEY,
    RELEASE_KEY,
    has_data_file,
    format_version,
)
from regvault.operators.catalog import get_draft_files
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup

_CHANGE_COLUMNS = ["operation", "description", "release_status"]
_ENTRY_COLUMNS = {
    "temporality": "temporality",
    "measure_label": "measure_variable.label",
    "population_description": "population_description",
    "coverage_stop": "temporal_coverage.stop",
}


def build_state_listing(stores: StoreSnapshot) -> DataFrame:
    """List each dataset's change, catalog entry and data file per release and draft (0.0.0.0)."""
    file_stats = materialize(stores.counted_files)
    staged_changes = stores.draft_changes.join(
        get_draft_files(file_stats), DATASET_KEY, "left"
    ).selectExpr(
        *DATASET_KEY,
        *(f"0 AS {part}" for part in RELEASE_KEY[1:]),
        *_CHANGE_COLUMNS,
        f"IF({has_data_file('operation')}, path, NULL) AS path",
    )
    combined = union_by_name(
        staged_changes,
        stores.releases.selectExpr(*RELEASE_KEY, "inline(updates)"),
        stores.catalog_entries.selectExpr(
            *RELEASE_KEY,
            "name",
            *(f"{field} AS {name}" for name, field in _ENTRY_COLUMNS.items()),
        ),
        join_lookup(
            stores.data_pointers, stores.releases.select(*RELEASE_KEY), POINTER_SET_KEY
        ),
    )
    value_cols = [*_CHANGE_COLUMNS, *_ENTRY_COLUMNS, "path"]
    datasets = aggregate_by(
        combined,
        [*RELEASE_KEY, "name"],
        *(f"max({name}) AS {name}" for name in value_cols),
    )
    ledger = stores.releases.selectExpr(
        *RELEASE_KEY,
        "update_type",
        "description AS release_description",
        "true AS is_released",
    )
    return (
        join_lookup(datasets, ledger, RELEASE_KEY, "left")
        .where(f"is_released OR {IS_DRAFT_VERSION}")
        .join(file_stats, FILE_KEY, "left")
        .selectExpr(
            "store",
            f"{format_version()} AS version",
            "name",
            "update_type",
            "release_description",
            *value_cols,
            *zero_if_null("n_rows", "n_units"),
        )
    )
