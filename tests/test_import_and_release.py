"""Tests for imports that request pseudonyms from a provider. All identifiers are synthetic."""

import pytest

from regvault.plans.mapping import ProviderError
from regvault.plans.stores import StoreSnapshot
from regvault.queries.builds import build_with_new_pseudonyms
from regvault.queries.jobs import import_and_release
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.one_by_one import JobQueueModel
from tests.support.samples import change, delivery, descriptor, job, lines
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    read_table,
    select,
)


def reference_outcomes(model: JobQueueModel) -> list[dict]:
    outcomes, staged = [], {}
    for queued_job in model.waiting():
        row = model.run(queued_job)
        store, dataset_key = model.stores[row["store"]], (row["store"], row["target"])
        if row["operation"] in ("ADD", "CHANGE"):
            outcomes.append(row | {"fate": "failed", "version": None, "path": None})
        if row["outcome"] != "completed":
            continue
        if row["operation"] in ("ADD", "CHANGE"):
            staged[dataset_key] = outcomes[-1]
            outcomes[-1].update(
                fate="staged", version="0.0.0.0", path=store.file_of(row["target"])
            )
        elif row["operation"] == "DELETE_DRAFT":
            staged.pop(dataset_key, {}).update(
                fate="discarded", version=None, path=None
            )
        elif row["operation"] == "BUMP":
            for name in (update["name"] for update in store.ledger[store.latest]):
                path = store.current_pointers.get(name)
                version = row["latest_version"]
                outcome = staged.pop((row["store"], name), {})
                outcome.update(fate="released", version=version, path=path)
    return outcomes


def test_provider_error_stages_nothing_and_rerun_is_idempotent(
    spark, make_tables, tmp_path
):
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[
            delivery(n, descriptor(revision="why"), dataset="A") for n in (1, 2, 3, 4)
        ],
        delivery_lines=[
            *(lines(n, f"{n};x;;2020-01-01;")[0] for n in (1, 2, 3)),
            *lines(4, "never asked for;x;;2020-01-01;", "malformed"),
        ],
        jobs=[
            job(1, "ADD", "A", delivery_id=1),
            job(2, "DELETE_DRAFT", "A"),
            job(3, "ADD", "A", delivery_id=2),
            job(4, "SET_STATUS", "A", release_status="PENDING_RELEASE"),
            job(5, "BUMP", manifest=[change("A", "ADD", "PENDING_RELEASE")]),
            job(6, "CHANGE", "A", delivery_id=4),
            job(7, "CHANGE", "A", delivery_id=3),
        ],
    )
    output_dirs = str(tmp_path / "state"), str(tmp_path / "vault")
    with pytest.raises(ProviderError):
        import_and_release(spark, source, lambda id_type, ids: {"2": 200}, *output_dirs)
    snapshot = StoreSnapshot(Tables(spark, source), Output(spark, output_dirs[0]))
    assert snapshot.files.isEmpty() and to_multiset(snapshot.jobs, "status") == {
        ("queued",): 7
    }

    for provider in (
        lambda id_type, ids: {raw_id: 10 * int(raw_id) for raw_id in ids},
        None,
    ):
        result = import_and_release(spark, source, provider, *output_dirs)
        assert_same_rows(
            to_multiset(
                result, "job_id", "fate", "version", "path", "unit_id", "n_new"
            ),
            [
                (1, "discarded", None, None, None, None),
                (3, "released", "1.0.0.0", "A__1_0.parquet", "200", 1),
                (6, "failed", None, None, None, None),
                (7, "staged", "0.0.0.0", "A__DRAFT.parquet", "30", 1),
            ],
        )


def test_pseudonym_collision_does_not_count_existing_identifiers_as_new(
    spark, make_tables
):
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        pseudonyms=[("old", "PERSON_NO", 7), ("older", "PERSON_NO", 7)],
        deliveries=[
            delivery(1, descriptor(measure=samples.make_keyed_measure("PERSON"))),
            delivery(2, descriptor(measure=samples.make_described_measure("DOUBLE"))),
        ],
        delivery_lines=[
            *lines(
                1,
                *(
                    f"{pair};;2020-01-01;"
                    for pair in ("old;old", "older;new", "new;new")
                ),
            ),
            *lines(2, "old;0.0;;2020-01-01;", "new;-0.0;;2020-01-01;"),
        ],
    )
    result = build_with_new_pseudonyms(
        spark, source, lambda id_type, ids: dict.fromkeys(ids, 7)
    )
    assert_same_rows(
        to_multiset(result.selectExpr("unit_id", "string(value_double)", "n_new")),
        [
            ("7", None, 0),
            ("7", None, 1),
            ("7", None, 2),
            ("7", "0.0", 0),
            ("7", "-0.0", 1),
        ],
    )
