"""End-to-end test of a store, from first delivery to dataset removal, in a single job queue."""

import pytest

from regvault.cli import main
from regvault.plans.stores import StoreSnapshot
from regvault.queries import audits, releases, research
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.samples import (
    change,
    delivery,
    make_described_measure,
    descriptor,
    job,
    lines,
)
from tests.support.tables import assert_same_rows, to_multiset, write_tables


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    imports = [("ADD", "A"), ("PATCH_METADATA", "A"), ("ADD", "B"), ("CHANGE", "A")]
    queue = []
    for delivery_id, (operation, name) in enumerate(imports, 1):
        approved_change = change(name, operation, "PENDING_RELEASE", "first")
        queue += [
            job(10 * delivery_id, operation, name, delivery_id=delivery_id),
            job(
                10 * delivery_id + 1,
                "SET_STATUS",
                name,
                release_status="PENDING_RELEASE",
            ),
            job(10 * delivery_id + 2, "BUMP", manifest=[approved_change]),
        ]
    queue += [
        job(50, "REMOVE", "A", description="why"),
        job(51, "BUMP", manifest=[change("A", "REMOVE", "PENDING_DELETE")]),
    ]
    patch_descriptor = descriptor(measure=make_described_measure(label="New"))
    source = write_tables(
        tmp_path_factory.mktemp("tables"),
        unit_types=samples.UNIT_TYPES,
        pseudonyms=[("001", "PERSON_NO", 11), ("002", "PERSON_NO", 22)],
        deliveries=[
            delivery(1, descriptor(), dataset="A"),
            delivery(2, patch_descriptor, "metadata", dataset="A"),
            delivery(3, descriptor("STATUS"), dataset="B"),
            delivery(4, descriptor(), dataset="A"),
        ],
        delivery_lines=[
            *lines(1, "001;x;;2020-01-01;"),
            *lines(3, "002;b;2018-01-01;2018-01-01;"),
            *lines(4, "001;y;;2021-01-01;", "002;z;;2021-01-01;"),
        ],
        jobs=queue,
    )
    target = str(tmp_path_factory.mktemp("state"))
    main(["run-queue", source, target])
    return source, target


@pytest.fixture(scope="module")
def state(spark, folders) -> Tables:
    return StoreSnapshot(
        Tables(spark, folders[0]), Output(spark, folders[1])
    ).as_tables()


def test_all_versions_resolve_and_reuse_unchanged_files(spark, folders, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "query",
            folders[0],
            "resolve_versions",
            "--state",
            folders[1],
            "--save",
            result_path,
        ]
    )
    assert_same_rows(
        to_multiset(spark.read.parquet(result_path), "version", "path", "n_rows"),
        [
            ("1.0.0.0", "A__1_0.parquet", 1),
            ("1.0.1.0", "A__1_0.parquet", 1),
            ("1.1.0.0", "A__1_0.parquet", 1),
            ("1.1.0.0", "B__1_1", 1),
            ("2.0.0.0", "A__2_0.parquet", 2),
            ("2.0.0.0", "B__1_1", 1),
            ("3.0.0.0", "B__1_1", 1),
        ],
    )


def test_catalog_diff_reflects_applied_jobs(spark, state):
    diff_df = releases.diff_catalog_versions(spark, state)
    changed_fields = (
        "temporal_coverage|measure_variable|identifier_variables|attribute_variables"
    )
    assert_same_rows(
        to_multiset(diff_df, "version", "name", "difference", "fields"),
        [
            ("1.0.0.0", "A", "added", None),
            ("1.0.1.0", "A", "altered", "measure_variable"),
            ("1.1.0.0", "B", "added", None),
            ("2.0.0.0", "A", "altered", changed_fields),
            ("3.0.0.0", "A", "removed", None),
        ],
    )


def test_values_on_date_returns_pseudonyms_from_latest_release(spark, state):
    assert_same_rows(
        to_multiset(research.values_on_date(spark, state), "name", "unit_id"),
        [("B", 22)],
    )


@pytest.mark.parametrize(
    "audit",
    [audits.audit_stores, audits.audit_version_numbers, audits.unreferenced_files],
)
def test_audits_report_no_violations(spark, state, audit):
    assert audit(spark, state).isEmpty()
