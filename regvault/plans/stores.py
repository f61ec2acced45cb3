"""The state of all stores: the input tables overlaid with subsequent commits.

Data files are never copied, moved or deleted. Instead, the `file_links` table redirects a logical
path to another input path (`stored_path`) or to a built delivery (`attempt` and `delivery_id`).
A link with neither is a tombstone. Staging, releasing and discarding data only rewrite links.
The `file_index` table lists the input files with their row counts. Once it is written, releases
and requests no longer need to scan observations to discover files.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from regvault.functions.versions import FILE_KEY, IS_DRAFT_VERSION
from regvault.operators.catalog import (
    current_entries,
    current_pointers,
    get_draft_entries,
    file_sizes,
)
from regvault.plans.build import BUILT_KEY, read_outcomes, read_rows
from regvault.runtime.frames import empty_dataframe, aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.session import run_concurrently
from regvault.runtime.skew import join_lookup
from regvault.schemas import TABLE_SCHEMAS
from regvault.sources.output import Output
from regvault.sources.tables import Tables

STATE_TABLES = [
    "jobs",
    "releases",
    "draft_changes",
    "catalog_entries",
    "data_pointers",
    "observations",
]
FILE_LINKS_SCHEMA = """
    store string, path string, stored_path string, attempt string, delivery_id bigint"""
FILE_INDEX_SCHEMA = "store string, path string, n_rows bigint"


def index_files(tables: Tables, output: Output) -> None:
    """Build and commit `file_index` if it is missing or the input files have changed."""
    fingerprint = tables.edition("observations")
    if fingerprint not in (None, output.note("indexed")):
        attempt = output.begin()
        attempt.replace("file_index", file_sizes(tables.observations))
        attempt.note(indexed=fingerprint)
        attempt.commit()


class StoreSnapshot:
    """A view of the state as of one commit. Create a new snapshot to see later commits."""

    def __init__(self, tables: Tables, output: Output):
        self.tables = tables
        self.output = output.snapshot()

    @cached_property
    def jobs(self) -> DataFrame:
        """The jobs with their committed status, plus any newly submitted jobs."""
        if not self.output.folders("jobs"):
            return self.tables.jobs
        committed_jobs = self.output.read("jobs", TABLE_SCHEMAS["jobs"])
        return union_by_name(
            committed_jobs, self.tables.jobs.join(committed_jobs, "job_id", "left_anti")
        )

    @cached_property
    def releases(self) -> DataFrame:
        return self._table("releases")

    @cached_property
    def draft_changes(self) -> DataFrame:
        return self._table("draft_changes")

    @cached_property
    def data_pointers(self) -> DataFrame:
        return self._table("data_pointers")

    @cached_property
    def snapshots(self) -> DataFrame:
        """The catalog entries of all releases."""
        input_entries = self.tables.catalog_entries.where(f"NOT {IS_DRAFT_VERSION}")
        return self.output.read_over(
            "snapshots", TABLE_SCHEMAS["catalog_entries"], input_entries
        )

    @cached_property
    def draft_catalog(self) -> DataFrame:
        input_entries = get_draft_entries(self.tables.catalog_entries)
        return self.output.read_over(
            "draft_catalog", TABLE_SCHEMAS["catalog_entries"], input_entries
        )

    @cached_property
    def catalog_entries(self) -> DataFrame:
        return union_by_name(self.snapshots, self.draft_catalog)

    @cached_property
    def current_entries(self) -> DataFrame:
        return current_entries(self.releases, self.snapshots)

    @cached_property
    def current_pointers(self) -> DataFrame:
        return current_pointers(self.releases, self.data_pointers)

    @cached_property
    def file_links(self) -> DataFrame:
        return self.output.read("file_links", FILE_LINKS_SCHEMA)

    @cached_property
    def files(self) -> DataFrame:
        """The `store` and `path` of every data file, listed without reading any built dataset."""
        linked = self.file_links.where(
            "stored_path IS NOT NULL OR delivery_id IS NOT NULL"
        )
        in_place = self._stored_files.join(self.file_links, FILE_KEY, "left_anti")
        return union_by_name(
            in_place.selectExpr(*FILE_KEY), linked.selectExpr(*FILE_KEY)
        )

    @cached_property
    def sized_files(self) -> DataFrame:
        """The `store`, `path` and `n_rows` of every data file, without reading any built dataset."""
        if not self.output.folders("file_links"):
            return self._stored_files
        built_counts = aggregate_by(
            read_outcomes(self.output), ["delivery_id"], "max(n_rows) AS n_rows"
        )
        return union_by_name(
            self._as_linked(self._stored_files),
            self.file_links.join(built_counts, "delivery_id"),
        ).selectExpr(*FILE_KEY, "n_rows")

    @cached_property
    def counted_files(self) -> DataFrame:
        """Every data file with its `n_rows` and `n_units`, computed by scanning the data.

        Rows are aggregated at their physical location, and only the counts are joined to the links.
        """
        count_exprs = ["count(*) AS n_rows", "count(DISTINCT unit_id) AS n_units"]

        def count_stored() -> DataFrame:
            return self._as_linked(
                materialize(
                    aggregate_by(self.tables.observations, FILE_KEY, *count_exprs)
                )
            )

        def count_built() -> DataFrame:
            links_with_id = self.file_links.selectExpr(
                "*", "monotonically_increasing_id() AS link_no"
            )
            links = materialize(links_with_id)
            rows = read_rows(
                self.output, links.select(*BUILT_KEY, "link_no"), columns=["unit_id"]
            )
            return links.join(
                materialize(aggregate_by(rows, ["link_no"], *count_exprs)), "link_no"
            )

        counts = run_concurrently(self.output.spark, count_stored, count_built)
        return union_by_name(*counts).select(*FILE_KEY, "n_rows", "n_units")

    @cached_property
    def observations(self) -> DataFrame:
        """The rows of all data files, under their current logical paths.

        Unit IDs in this table are numeric. A plaintext ID that is not a canonical integer, such as
        '0301' or 'K-1', is replaced with a negative hash so that distinct units stay distinct.
        Use `rows_under` to get the original IDs.
        """
        cast_expr = "try_cast(unit_id AS bigint)"
        unit_id_expr = f"IF(string({cast_expr}) = unit_id, {cast_expr}, xxhash64(unit_id) | {-(2**63)}L)"
        built_rows = self.built_observations.selectExpr(
            "* EXCEPT (unit_id)", f"{unit_id_expr} AS unit_id"
        )
        return union_by_name(self._stored_observations, built_rows)

    @cached_property
    def built_observations(self) -> DataFrame:
        """The rows of the deliveries built into this output, with string IDs."""
        return self._built_rows()

    @cached_property
    def built_sizes(self) -> DataFrame:
        """The `n_rows` of each file in `built_observations`, counted by scanning one narrow column."""
        links = self.file_links.drop("stored_path")
        return file_sizes(read_rows(self.output, links, columns=["stop_epoch_days"]))

    def rows_under(self, files: DataFrame | None = None) -> DataFrame:
        """Return `observations` with string IDs. If given, `files` filters only the built datasets."""
        links = None
        if files is not None and self.output.folders("file_links"):
            links = self.file_links.join(files, FILE_KEY, "left_semi")
        select_exprs = ["* EXCEPT (unit_id)", "string(unit_id) AS unit_id"]
        return union_by_name(
            self._stored_observations.selectExpr(*select_exprs), self._built_rows(links)
        )

    def as_tables(self) -> Tables:
        """Return this snapshot as `Tables`, so any query can use it in place of the input tables."""
        return self.tables.having(
            **{name: getattr(self, name) for name in STATE_TABLES}
        )

    def relinked(self, changes: DataFrame) -> DataFrame:
        """Return `file_links` with `changes` upserted by `store` and `path`.

        Each change links its path to a built delivery (`attempt` and `delivery_id`) or to the data
        currently at `old_path`. A change with neither is a tombstone.
        """
        target_schema = "old_path string, attempt string, delivery_id bigint"
        changes = union_by_name(
            changes, empty_dataframe(self.output.spark, target_schema)
        )
        existing_links = self.file_links.selectExpr(
            "store",
            "path AS old_path",
            "struct(stored_path, attempt, delivery_id) AS inherited",
        )
        direct_link_expr = "struct(old_path AS stored_path, attempt, delivery_id)"
        new_links = (
            changes.join(existing_links, ["store", "old_path"], "left")
            .selectExpr(*FILE_KEY, f"coalesce(inherited, {direct_link_expr}) AS link")
            .selectExpr(*FILE_KEY, "link.*")
        )
        return union_by_name(
            self.file_links.join(changes, FILE_KEY, "left_anti"), new_links
        )

    @cached_property
    def _stored_observations(self) -> DataFrame:
        input_rows = self.tables.observations
        if not self.output.folders("file_links"):
            return input_rows
        renamed = join_lookup(
            input_rows.withColumnRenamed("path", "stored_path"),
            self.file_links.selectExpr(*FILE_KEY, "stored_path"),
            ["store", "stored_path"],
        )
        in_place = join_lookup(input_rows, self.file_links, FILE_KEY, "left_anti")
        return union_by_name(in_place, renamed.drop("stored_path"))

    @cached_property
    def _stored_files(self) -> DataFrame:
        indexed_fingerprint = self.output.note("indexed")
        if indexed_fingerprint and indexed_fingerprint == self.tables.edition(
            "observations"
        ):
            return self.output.read("file_index", FILE_INDEX_SCHEMA)
        return file_sizes(self.tables.observations)

    def _as_linked(self, file_stats: DataFrame) -> DataFrame:
        """Map input file statistics from physical paths to current logical paths."""
        links = self.file_links
        physical_stats = file_stats.withColumnRenamed("path", "stored_path")
        return union_by_name(
            file_stats.join(links, FILE_KEY, "left_anti"),
            links.join(physical_stats, ["store", "stored_path"]),
        )

    def _built_rows(self, links: DataFrame | None = None) -> DataFrame:
        links = self.file_links if links is None else links
        return read_rows(self.output, links.drop("stored_path")).selectExpr(
            *FILE_KEY,
            "unit_id",
            "coalesce(value_text, string(value_long), string(value_double)) AS value",
            "start_epoch_days",
            "stop_epoch_days",
            "start_year",
        )

    def _table(self, name: str) -> DataFrame:
        return self.output.read_over(
            name, TABLE_SCHEMAS[name], getattr(self.tables, name)
        )
