"""Queries that read and combine released data."""

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import has_code_list, get_unit_type
from regvault.operators import catalog, episodes, graphs, overlap, research
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.scratch import materialize
from regvault.sources.output import Output
from regvault.sources.tables import Tables

START_OF_2024_IN_SECONDS = 1_704_067_200
START_OF_2018_IN_DAYS = 17_532

_UNIT_TYPE = f"{get_unit_type()} AS unit_type"
_LINKED_TYPE = "measure_variable.key_type.name AS linked_type"
_CODED = f"{has_code_list()} AS coded"


def read_store_as_of(
    spark: SparkSession, data_dir: str, epoch_second: int = START_OF_2024_IN_SECONDS
) -> DataFrame:
    """Read every store's published data as of `epoch_second`."""
    tables = Tables(spark, data_dir)
    pointers = catalog.get_pointers_as_of(
        tables.releases, tables.data_pointers, epoch_second
    )
    return catalog.join_observations(
        materialize(pointers), tables.observations
    ).selectExpr(
        "store",
        "version",
        "name",
        "unit_id",
        "value",
        "start_epoch_days",
        "stop_epoch_days",
    )


def read_dataset_version(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Read datasets as published at the requested versions, with typed values and string ids.

    `requests` has `store`, `name` and `version`; by default each dataset is read at every release
    that changed it. `state_dir` is a job queue output directory whose releases are also included.
    """
    stores = StoreSnapshot(Tables(spark, data_dir), Output.at(spark, state_dir))
    if requests is None:
        requests = catalog.build_changed_version_requests(stores.releases)
    resolved_requests = materialize(
        catalog.resolve_requests(requests, stores.snapshots, stores.data_pointers)
    )
    return catalog.get_typed_rows(
        resolved_requests, stores.files, stores.rows_under(resolved_requests)
    )


def values_on_date(
    spark: SparkSession, data_dir: str, day: int = START_OF_2018_IN_DAYS
) -> DataFrame:
    """Return a cross-section of all released datasets with each unit's value on `day`."""
    tables = Tables(spark, data_dir)
    pointers = catalog.current_pointers(tables.releases, tables.data_pointers)
    return research.get_values_on_day(pointers, tables.observations, day)


def label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released coded observations by value, using the label that was valid at the time."""
    tables = Tables(spark, data_dir)
    datasets = _released(
        tables, _CODED, "measure_variable.represented_variables AS periods"
    )
    return research.count_by_label(datasets.where("coded"), tables.observations)


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link between units to the fixed properties of its target unit."""
    tables = Tables(spark, data_dir)
    datasets = materialize(_released(tables, "temporality", _UNIT_TYPE, _LINKED_TYPE))
    return research.follow_links(datasets, tables.observations)


def linked_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of units, such as families, in released link datasets."""
    tables = Tables(spark, data_dir)
    datasets = materialize(_released(tables, _UNIT_TYPE, _LINKED_TYPE))
    return research.find_linked_groups(datasets, tables.observations)


def status_by_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate coded status registers against the coded spells of the same units."""
    tables = Tables(spark, data_dir)
    datasets = materialize(
        _released(tables, "temporality", _UNIT_TYPE, _CODED).where("coded")
    )
    return research.status_by_spell(datasets, tables.observations)


def merge_event_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each unit's released spells into episodes during which all its values are constant.

    Returns one row per episode and dataset that has a value for the unit during that episode.
    """
    tables = Tables(spark, data_dir)
    datasets = _released(tables, "temporality", _UNIT_TYPE)
    spell_files = materialize(
        datasets.where("temporality = 'EVENT' AND unit_type IS NOT NULL")
    )
    spells = catalog.join_observations(spell_files, tables.observations)
    return episodes.merge_histories(spells, ["store", "unit_type", "unit_id"])


def population_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit overlap between a store's released datasets to assess their linkability."""
    tables = Tables(spark, data_dir)
    datasets = materialize(_released(tables, _UNIT_TYPE))
    return overlap.compute_population_overlap(datasets, tables.observations)


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive successors of each discontinued dataset."""
    tables = Tables(spark, data_dir)
    return graphs.compute_successor_chains(
        catalog.current_entries(tables.releases, tables.catalog_entries)
    )


def _released(tables: Tables, *column_exprs: str) -> DataFrame:
    return catalog.get_current_datasets(
        tables.releases, tables.catalog_entries, tables.data_pointers, *column_exprs
    )
