"""Release requests are evaluated in a single pass, even when they depend on earlier requests."""

import random
from unittest.mock import Mock

import pytest

from regvault.operators import admission, replay
from regvault.plans.job_queue import QueueOptions, run_jobs
from regvault.plans.stores import StoreSnapshot
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.one_by_one import JobQueueModel
from tests.support.samples import change, job
from tests.support.tables import assert_same_rows, to_multiset, dicts
from tests.test_job_queue import assert_state_matches_model


@pytest.fixture
def run_once(spark, tmp_path, monkeypatch):
    """Run a queue, check it against the sequential model, and return its log and scan input."""
    monkeypatch.setattr(replay, "replay", Mock(wraps=replay.replay))
    monkeypatch.setattr(replay, "judge_requests", Mock(wraps=replay.judge_requests))

    def run(
        source: str, operations: list[str] | None = None
    ) -> tuple[list[dict], list[dict]]:
        tables = Tables(spark, source)
        output = Output(spark, tmp_path / "state")
        log = dicts(run_jobs(tables, output, QueueOptions(operations)))
        model = JobQueueModel(source, {})
        expected = [model.run(queued_job) for queued_job in model.waiting()]
        assert_same_rows(
            to_multiset(log, "job_id", "outcome"),
            to_multiset(expected, "job_id", "outcome"),
        )
        assert_state_matches_model(StoreSnapshot(tables, output), model)
        assert replay.replay.call_count == replay.judge_requests.call_count == 1
        return log, dicts(
            admission.summarize_release_requests(*replay.judge_requests.call_args.args)
        )

    return run


def make_staged_patches(names: list[str], status: str) -> dict[str, list]:
    return {
        "draft_changes": [
            ("s", name, 1, "why", "PATCH_METADATA", status) for name in names
        ],
        "catalog_entries": [samples.entry(name, (0, 0, 0)) for name in names],
    }


def approved(*names: str) -> list[dict]:
    return [change(name, "PATCH_METADATA", "PENDING_RELEASE") for name in names]


def test_resolves_200_chained_rejections_in_one_pass(make_tables, run_once):
    names = [f"D{i}" for i in range(201)]
    queue = [job(0, "SET_STATUS", names[0], release_status="PENDING_RELEASE")]
    for previous_name, name in zip(names, names[1:]):
        queue.append(
            job(len(queue), "SET_STATUS", name, release_status="PENDING_RELEASE")
        )
        queue.append(job(len(queue), "BUMP", manifest=approved(name)))
        queue.append(
            job(len(queue), "SET_STATUS", previous_name, release_status="DRAFT")
        )
    queue.append(job(len(queue), "BUMP", manifest=approved(names[-1])))

    source = make_tables(jobs=queue, **make_staged_patches(names, "DRAFT"))
    log, _ = run_once(source, ["SET_STATUS", "BUMP"])
    bump_outcomes = to_multiset(
        [row for row in log if row["operation"] == "BUMP"], "outcome"
    )
    assert bump_outcomes == {("manifest_mismatch",): 200, ("completed",): 1}


def test_scan_input_does_not_grow_with_repeated_manifest_size(make_tables, run_once):
    names = [f"D{i}" for i in range(1000)]
    queue = [
        job(1, "BUMP", manifest=approved(*names[1:])),
        job(2, "SET_STATUS", names[0], release_status="DRAFT"),
        job(3, "BUMP", manifest=approved(*names[1:])),
        job(4, "BUMP", manifest=approved(*names[1:])),
    ]
    source = make_tables(jobs=queue, **make_staged_patches(names, "PENDING_RELEASE"))
    log, scan_rows = run_once(source, ["SET_STATUS", "BUMP"])
    assert [row["job_id"] for row in log if row["version"]] == [3]
    assert_same_rows(to_multiset(scan_rows, "is_summary"), [(True,), (False,)] * 3)


def test_candidate_states_stay_bounded_across_many_releases_of_one_dataset(
    make_tables, run_once
):
    deliveries, lines, queue = [], [], []
    for i in range(60):
        operation = "ADD" if i == 0 else ["CHANGE", "PATCH_METADATA"][i % 2]
        codes = [samples.code(value, "2000-01-01") for value in ("x", f"code {i // 2}")]
        descriptor = samples.descriptor(
            measure=samples.make_coded_measure(codes), revision=f"no. {i}"
        )
        kind = "metadata" if operation == "PATCH_METADATA" else "plain"
        deliveries.append(samples.delivery(i, descriptor, kind, dataset="A"))
        lines += samples.lines(i, "1;x;;2020-01-01;")
        manifest = [change("A", operation, "PENDING_RELEASE", f"no. {i}")]
        queue.append(job(len(queue), operation, "A", delivery_id=i))
        queue.append(
            job(len(queue), "SET_STATUS", "A", release_status="PENDING_RELEASE")
        )
        queue.append(job(len(queue), "BUMP", manifest=manifest))

    log, scan_rows = run_once(
        make_tables(
            unit_types=samples.UNIT_TYPES,
            pseudonyms=[("1", "PERSON_NO", 7)],
            deliveries=deliveries,
            delivery_lines=lines,
            jobs=queue,
        )
    )
    assert {row["outcome"] for row in log} == {"completed"}
    assert max(len(row["moves"] or []) for row in scan_rows) <= 8


def test_random_interdependent_jobs_match_sequential_model(make_tables, run_once):
    """Deliveries share a description but differ in data type, so it matters which was staged."""
    rng = random.Random(3)
    stores = [f"store {i}" for i in range(12)]
    names = ["A", "DATASTORE", "C"]
    deliveries = []
    lines = []
    for store, name in ((store, name) for store in stores for name in names):
        for kind, data_type in (
            (k, t) for k in ("plain", "metadata") for t in ("STRING", "LONG")
        ):
            descriptor = samples.descriptor(
                measure=samples.make_described_measure(data_type),
                unit="TOWN",
                revision="why",
            )
            lines += samples.lines(len(deliveries), "1;5;;2020-01-01;")
            deliveries.append(
                samples.delivery(
                    len(deliveries), descriptor, kind, store=store, dataset=name
                )
            )
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=deliveries,
        delivery_lines=lines,
        draft_changes=[
            (store, "C", 1, "why", "ADD", "PENDING_RELEASE") for store in stores[:4]
        ],
    )

    model = JobQueueModel(source, {})
    queue = []
    manifests = [[]]
    operations = [
        "ADD",
        "CHANGE",
        "PATCH_METADATA",
        "REMOVE",
        "DELETE_DRAFT",
        "ROLLBACK_REMOVE",
    ]
    for job_id in range(2400):
        store, name = rng.choice(stores), rng.choice(names)
        (operation,) = rng.choices(
            [*operations, "SET_STATUS", "BUMP"], [2, 3, 3, 1, 1, 1, 6, 6]
        )
        job_kwargs = {"store": store, "target": name, "description": "why"}
        if operation == "BUMP":
            manifests.append(model.stores[store].pending)
            manifest = rng.choice(
                [manifests[-1], manifests[-1][1:], rng.choice(manifests)]
            )
            job_kwargs |= {"target": "DATASTORE", "manifest": manifest}
        elif operation == "SET_STATUS":
            job_kwargs["release_status"] = rng.choice(
                ["DRAFT", *["PENDING_RELEASE"] * 3]
            )
        else:
            lookup_key = store, name, operation == "PATCH_METADATA"
            candidates = model.deliveries.items()
            job_kwargs["delivery_id"] = rng.choice(
                [
                    key
                    for key, d in candidates
                    if (d.store, d.dataset, d.is_patch) == lookup_key
                ]
            )
        queue.append(job(job_id, operation, **job_kwargs))
        model.run(queue[-1])

    log, _ = run_once(make_tables(jobs=queue))
    outcomes = to_multiset(log, "operation", "outcome")
    for outcome in ("completed", "manifest_mismatch", "nothing_pending", "incomplete"):
        assert outcomes["BUMP", outcome] > 5
    assert outcomes["PATCH_METADATA", "illegal_change"] > 5
