"""Parallel replay produces the same log and state as running the jobs sequentially."""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from unittest.mock import Mock

import pytest

from regvault.operators import replay
from regvault.plans.job_log import read_job_log
from regvault.plans.job_queue import QueueOptions, run_job_queue, run_jobs
from regvault.plans.recovery import (
    reset_interrupted_jobs,
    roll_back_interrupted_releases,
)
from regvault.plans.stores import StoreSnapshot
from regvault.queries import jobs
from regvault.runtime.frames import aggregate_by
from regvault.runtime.session import run_concurrently
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.one_by_one import DRAFT, JobQueueModel
from tests.support.samples import CHANGE_FIELDS, change, job
from tests.support.tables import assert_same_rows, to_multiset, dicts

LOG_COLUMNS = [
    "job_id",
    "outcome",
    "status",
    "target_status",
    "latest_version",
    "n_staged",
]
RELEASE_KEY = ["store", "major", "minor", "patch"]
RELEASE_TIME = 1_800_000_000


@dataclass
class QueueRun:
    log: list[dict]
    expected_log: list[dict]
    model: JobQueueModel
    target: str


def load_state(spark, source: str, output_dir: str) -> StoreSnapshot:
    return StoreSnapshot(Tables(spark, source), Output(spark, output_dir))


def assert_state_matches_model(snapshot: StoreSnapshot, model: JobQueueModel) -> None:
    text_cols = ["measure_variable.label", "population_description"]
    state_dfs = [
        snapshot.releases.select(*RELEASE_KEY, "updates"),
        snapshot.draft_changes.orderBy("pos", "name").select("store", *CHANGE_FIELDS),
        snapshot.catalog_entries.select(
            *RELEASE_KEY, "name", *text_cols, "temporal_coverage.start"
        ),
        snapshot.data_pointers.select("store", "major", "minor", "name", "path"),
        aggregate_by(snapshot.observations, ["store", "path"], "count(*) AS n"),
    ]
    releases, draft, catalog, pointers, files = run_concurrently(
        snapshot.output.spark, *(partial(dicts, df) for df in state_dfs)
    )
    for name, store in model.stores.items():

        def filter_by_store(rows: list[dict]) -> list[tuple]:
            return [tuple(row.values())[1:] for row in rows if row["store"] == name]

        def to_change_multiset(changes: list[dict]) -> Counter:
            return to_multiset(changes, *CHANGE_FIELDS)

        assert {
            row[:3]: to_change_multiset(row[3]) for row in filter_by_store(releases)
        } == {
            version: to_change_multiset(updates)
            for version, updates in store.ledger.items()
        }
        assert filter_by_store(draft) == [
            tuple(staged.values()) for staged in store.draft.values()
        ]
        assert_same_rows(
            Counter(filter_by_store(catalog)),
            [
                (*version, dataset, entry.label, entry.population, entry.coverage_start)
                for version, entries in store.catalogs.items()
                for dataset, entry in entries.items()
            ],
        )
        assert_same_rows(
            Counter(filter_by_store(pointers)),
            [
                (*key, *pair)
                for key, paths in store.pointers.items()
                for pair in paths.items()
            ],
        )
        assert dict(filter_by_store(files)) == store.files


def test_target_with_many_jobs_is_processed_in_batches(spark, make_tables, tmp_path):
    statuses = ["PENDING_RELEASE", "DRAFT"] * 4 + ["PENDING_RELEASE"]
    source = make_tables(
        draft_changes=[
            (store, "A", 1, "why", "PATCH_METADATA", "DRAFT") for store in ("s", "t")
        ],
        catalog_entries=[samples.entry("A", (0, 0, 0))],
        jobs=[
            *(
                job(n, "SET_STATUS", "A", release_status=s)
                for n, s in enumerate(statuses)
            ),
            job(
                20, "BUMP", manifest=[change("A", "PATCH_METADATA", "PENDING_RELEASE")]
            ),
            job(21, "SET_STATUS", "A", release_status="DRAFT"),
            job(22, "SET_STATUS", "A", release_status="PENDING_RELEASE", store="t"),
        ],
    )
    output = Output(spark, tmp_path / "state")
    options = QueueOptions(["SET_STATUS", "BUMP"], jobs_per_target=6)
    log = run_jobs(Tables(spark, source), output, options)

    model = JobQueueModel(source, {})
    expected = [model.run(queued_job) for queued_job in model.waiting()]
    assert_same_rows(
        to_multiset(log, "job_id", "outcome"),
        to_multiset(expected, "job_id", "outcome"),
    )
    assert len(output.folders("job_log")) == 2
    assert_state_matches_model(StoreSnapshot(Tables(spark, source), output), model)


def test_many_releases_in_one_store_take_one_pass(
    spark, make_tables, tmp_path, monkeypatch
):
    names, queue = [f"D{i}" for i in range(100)], []
    for pair_index, (first, second) in enumerate(zip(names[::2], names[1::2])):
        approved = [
            change(name, "PATCH_METADATA", "PENDING_RELEASE")
            for name in (first, second)
        ]
        for name in (first, second):
            queue.append(
                job(len(queue), "SET_STATUS", name, release_status="PENDING_RELEASE")
            )
        unstaged = change("STRAY", "ADD", "PENDING_RELEASE")
        mismatched = [approved[:1], [*approved, unstaged], [approved[0], unstaged]][
            pair_index % 3
        ]
        for manifest in (mismatched, approved):
            queue.append(job(len(queue), "BUMP", manifest=manifest))
    source = make_tables(
        draft_changes=[
            ("s", name, 1, "why", "PATCH_METADATA", "DRAFT") for name in names
        ],
        catalog_entries=[samples.entry(name, (0, 0, 0)) for name in names],
        jobs=[*queue, job(999, "BUMP", manifest=[], store="settled at once")],
    )
    monkeypatch.setattr(replay, "replay", Mock(wraps=replay.replay))
    options = QueueOptions(["SET_STATUS", "BUMP"])
    log = run_jobs(Tables(spark, source), Output(spark, tmp_path / "state"), options)

    versions = to_multiset(log.where("operation = 'BUMP'"), "version")
    assert_same_rows(
        versions, [(None,)] * 51 + [(f"1.0.{patch}.0",) for patch in range(50)]
    )
    assert replay.replay.call_count == 1


def test_retries_of_blocked_release_take_one_pass(
    spark, make_tables, tmp_path, monkeypatch
):
    names = ["WHOLE", "LOST"]
    approved = [change(name, "PATCH_METADATA", "PENDING_RELEASE") for name in names]
    source = make_tables(
        releases=[samples.release((1, 0, 0), dict.fromkeys(names, "ADD"))],
        draft_changes=[
            ("s", n, 1, "why", "PATCH_METADATA", "PENDING_RELEASE") for n in names
        ],
        catalog_entries=[*map(samples.entry, names), samples.entry("WHOLE", (0, 0, 0))],
        jobs=[
            *(job(job_id, "BUMP", manifest=approved) for job_id in range(50)),
            job(50, "DELETE_DRAFT", "LOST"),
            job(51, "BUMP", manifest=approved[:1]),
        ],
    )
    monkeypatch.setattr(replay, "replay", Mock(wraps=replay.replay))
    options = QueueOptions(["DELETE_DRAFT", "BUMP"])
    log = run_jobs(Tables(spark, source), Output(spark, tmp_path / "state"), options)

    bump_outcomes = to_multiset(log.where("operation = 'BUMP'"), "outcome", "version")
    assert_same_rows(
        bump_outcomes, [("incomplete", None)] * 50 + [("completed", "1.0.1.0")]
    )
    assert replay.replay.call_count == 1


@pytest.mark.parametrize("jobs_per_target", [1, 10_000])
def test_release_rebuilds_draft_catalog_regardless_of_batch_size(
    spark, make_tables, tmp_path, jobs_per_target
):
    source = make_tables(
        releases=[samples.release((1, 0, 0), {"B": "ADD", "C": "ADD"})],
        draft_changes=[
            ("s", "A", 1, "why", "ADD", "DRAFT"),
            ("s", "B", 2, "why", "PATCH_METADATA", "PENDING_RELEASE"),
        ],
        catalog_entries=[
            *map(samples.entry, "ABC"),
            *(samples.entry(n, (0, 0, 0)) for n in "AB"),
        ],
        jobs=[
            job(1, "SET_STATUS", "A", release_status="DRAFT"),
            job(2, "BUMP", manifest=[change("B", "PATCH_METADATA", "PENDING_RELEASE")]),
            job(3, "DELETE_DRAFT", "A"),
        ],
    )
    tables = Tables(spark, source)
    output = Output(spark, tmp_path / "state")
    options = QueueOptions(
        ["SET_STATUS", "BUMP", "DELETE_DRAFT"], jobs_per_target=jobs_per_target
    )
    run_jobs(tables, output, options)
    assert_same_rows(
        to_multiset(StoreSnapshot(tables, output).draft_catalog, "name"),
        [("B",), ("C",)],
    )


def test_failure_before_commit_leaves_state_unchanged(
    spark, make_tables, tmp_path, monkeypatch
):
    source = make_tables(
        draft_changes=[("s", "A", 1, "why", "ADD", "DRAFT")],
        jobs=[job(1, "SET_STATUS", "A", release_status="PENDING_RELEASE")],
    )
    output_dir = str(tmp_path / "state")
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Attempt, "commit", lambda attempt: 1 / 0)
        jobs.set_release_status(spark, source, output_dir)
    assert (
        load_state(spark, source, output_dir).draft_changes.first().release_status
        == "DRAFT"
    )

    assert (
        jobs.set_release_status(spark, source, output_dir).first().outcome
        == "completed"
    )
    make_tables(jobs=[job(2, "SET_STATUS", "A", release_status="PENDING_RELEASE")])
    jobs.set_release_status(spark, source, output_dir)
    log = read_job_log(Output(spark, output_dir))
    assert_same_rows(
        to_multiset(log, "job_id", "outcome"), [(1, "completed"), (2, "unchanged")]
    )


def test_recovery_rolls_back_one_release_and_is_idempotent(
    spark, make_tables, tmp_path
):
    source = make_tables(
        releases=[
            samples.release((1, 0, n), {"A": "PATCH_METADATA"}) for n in range(3)
        ],
        data_pointers=[("s", 1, 0, "A", "A__1_0")],
        jobs=[
            job(1, "BUMP", status="initiated", bump_to_version="1.0.2.0"),
            job(2, "BUMP", status="initiated", bump_to_version="1.0.1.0"),
            job(3, "DELETE_ARCHIVE", status="initiated"),
            job(4, "REMOVE", "A", status="initiated"),
        ],
    )
    tables = Tables(spark, source)
    output = Output(spark, tmp_path / "state")
    assert roll_back_interrupted_releases(tables, output).count() == 1
    assert roll_back_interrupted_releases(tables, output).count() == 0
    assert StoreSnapshot(tables, output).releases.count() == 2
    assert StoreSnapshot(tables, output).data_pointers.count() == 1

    assert_same_rows(
        to_multiset(reset_interrupted_jobs(tables, output), "job_id"), [(3,), (4,)]
    )
    assert_same_rows(
        to_multiset(reset_interrupted_jobs(tables, output), "action"),
        [("needs_operator",)],
    )
