"""Derive the updated state tables from a replayed job queue."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from regvault.functions.versions import (
    DATASET_KEY,
    RELEASE_KEY,
    VERSION,
    has_data_file,
    draft_paths,
    is_flat,
    released_path,
)
from regvault.operators import releases
from regvault.operators.releases import PLAN_KEY
from regvault.operators.replay import (
    IS_RELEASED_CLAIM,
    REQUEST_COUNT_TEMPLATE,
    resolve_entries,
)
from regvault.plans.stores import StoreSnapshot
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.skew import join_lookup


@dataclass(frozen=True)
class NextState:
    """Derives the next state from the prior snapshot (`stores`) and dataset transitions (`steps`).

    `plan` lists the accepted releases and `built_entries` holds the catalog entries of the built
    deliveries. Each is None if the run excludes those job types. `has_patches` indicates whether
    the deliveries may include metadata patches.
    """

    stores: StoreSnapshot
    steps: DataFrame
    plan: DataFrame | None
    built_entries: DataFrame | None
    has_patches: bool

    def draft_changes(self) -> DataFrame:
        return self._final.where("change IS NOT NULL").selectExpr(
            *DATASET_KEY, "change.*"
        )

    def draft_catalog(self) -> DataFrame:
        """Return the updated draft catalog.

        A release rebuilds its store's draft catalog, so only later jobs override the rebuilt entries.
        """
        final_state, key_expr = self._final, "draft_entry"
        if self.plan is not None:
            rebuilt_expr = releases.expected_draft_entry_expr(
                "change.operation", "current_entry", "draft_entry"
            )
            last_releases = aggregate_by(
                self.plan, ["store"], "max(turn) AS released_at"
            )
            final_state = join_lookup(final_state, last_releases, ["store"], "left")
            key_expr = f"IF(released_at > coalesce(drafted_at, 0), {rebuilt_expr}, draft_entry)"
        entry_keys = final_state.selectExpr(*DATASET_KEY, f"{key_expr} AS key").where(
            "key IS NOT NULL"
        )
        return self._with_entries(entry_keys).selectExpr(*releases.DRAFT_ENTRY_COLUMNS)

    def file_links(self, attempt_id: str) -> DataFrame:
        """Return the file links, updated for staged and released data.

        `attempt_id` identifies the attempt that built the deliveries. Stale draft files are unlinked
        for any dataset whose data was staged, discarded or released.
        """
        data_changes = self.steps.where(
            "event IS NOT NULL AND NOT before.change.operation <=> after.change.operation"
        ).where(
            has_data_file("coalesce(before.change.operation, after.change.operation)")
        )
        links = (
            self._final.join(data_changes, DATASET_KEY, "left_semi")
            .selectExpr(
                "store", "draft_file", f"explode({draft_paths('name')}) AS path"
            )
            .selectExpr(
                "store",
                "path",
                "IF(path = draft_file.path, draft_file.delivery_id, NULL) AS delivery_id",
            )
        )
        if self.plan is not None:
            released_links = self._released.where(
                has_data_file("operation")
            ).selectExpr(
                "store",
                f"{released_path('name', is_flat('draft_path'), 'version')} AS path",
                "delivery_id",
                "IF(delivery_id IS NULL, draft_path, NULL) AS old_path",
            )
            links = union_by_name(links, released_links)
        return self.stores.relinked(
            links.selectExpr(
                "*", f"IF(delivery_id IS NULL, NULL, '{attempt_id}') AS attempt"
            )
        )

    def new_releases(self, release_time: int) -> DataFrame:
        return releases.build_ledger_rows(self.plan, self._released, release_time)

    def new_snapshots(self) -> DataFrame:
        """Return the catalog snapshot for each new release.

        Only keys are carried forward between releases; the wide entries are joined in last.
        """
        initial_keys = self.steps.where("event IS NULL").selectExpr(
            *DATASET_KEY, "after.current_entry AS key"
        )
        entry_keys = releases.carry_forward(
            self.plan, initial_keys, self._released, "key"
        )
        return self._with_entries(entry_keys).selectExpr(*RELEASE_KEY, "entry.*")

    def new_pointers(self) -> DataFrame:
        pointers = releases.next_pointers(
            self.plan, self._released, self.stores.current_pointers
        )
        return pointers.drop("is_new")

    def archived_drafts(self) -> DataFrame:
        """Return the draft changes as they were immediately before each new release."""
        store_window = "OVER (PARTITION BY store ORDER BY release_no)"
        release_epochs = self.plan.selectExpr(
            "*",
            f"lag(epoch + 1, 1, 0) {store_window} AS first_epoch",
            "count(*) OVER (PARTITION BY store) AS n_releases",
        ).selectExpr(
            *PLAN_KEY, "n_releases", "explode(sequence(first_epoch, epoch)) AS epoch"
        )
        span_ends = release_epochs.selectExpr(
            "store", "epoch AS next_epoch", "release_no AS replaced_in"
        )
        staged_changes = self.steps.where("after.change IS NOT NULL").selectExpr(
            *DATASET_KEY,
            "after.change",
            f"coalesce({REQUEST_COUNT_TEMPLATE.format('event')}, 0) AS epoch",
            "next_epoch",
        )
        spans = join_lookup(staged_changes, release_epochs, ["store", "epoch"])
        spans = join_lookup(spans, span_ends, ["store", "next_epoch"], "left")
        drafts = releases.explode_spans_by_release(
            spans.withColumnRenamed("release_no", "since"), self.plan
        )
        return drafts.selectExpr(*RELEASE_KEY, "name", "change.*")

    @cached_property
    def _final(self) -> DataFrame:
        """The state of each dataset after the last job."""
        return self.steps.where("next_turn IS NULL").selectExpr(*DATASET_KEY, "after.*")

    @cached_property
    def _released(self) -> DataFrame:
        """The changes published by the planned releases."""
        released_changes = self.steps.where(IS_RELEASED_CLAIM).selectExpr(
            *DATASET_KEY,
            "event.job_id",
            "before.change.*",
            "before.draft_file.path AS draft_path",
            "before.draft_file.delivery_id",
            "after.current_entry AS key",
        )
        versions = self.plan.selectExpr("job_id", "release_no", f"{VERSION} AS version")
        return released_changes.join(versions, "job_id")

    def _with_entries(self, entry_keys: DataFrame) -> DataFrame:
        catalogs = [
            self.stores.current_entries.selectExpr("*", "'release' AS source"),
            self.stores.draft_catalog.selectExpr("*", "'draft' AS source"),
        ]
        if self.built_entries is not None:
            catalogs.append(
                self.built_entries.selectExpr("*", "string(delivery_id) AS source")
            )
        return resolve_entries(
            entry_keys, catalogs, self.built_entries if self.has_patches else None
        )
