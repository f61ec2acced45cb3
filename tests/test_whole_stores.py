"""Tests for store import, export, rejection and versioned reads. All test data is synthetic."""

import json
from pathlib import Path

import pytest

from regvault.plans.stores import StoreSnapshot
from regvault.queries import builds, files, jobs, releases, research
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
from tests.support.tables import assert_same_rows, to_multiset, create_df

STORE_METADATA = {"name": "no.test", "label": "Blå", "description": 'a "store"'}
LANGUAGES = [{"code": "no", "label": "Norsk"}, {"code": "en", "label": "English"}]
HEADER = {"dataStore": STORE_METADATA | {"languageCode": "en"}, "languages": LANGUAGES}
DOCUMENTS = {
    "datastore_versions.json": STORE_METADATA | {"versions": [{"version": "1.0.0.0"}]},
    "draft_version.json": {},
    "metadata_all__DRAFT.json": HEADER,
    "metadata_all__1_0_0.json": {
        "dataStore": {"label": "Old"},
        "dataStructures": [{"name": "A"}],
    },
    "data_versions__1_0.json": {"A": "A__1_0"},
    "data_versions__9_0.json": {"STRAY": "STRAY__9_0"},
}
VALID_FILES = [
    ("s", name, json.dumps(document)) for name, document in DOCUMENTS.items()
]
TRUNCATED_FILES = [("cut", name, body[:-1]) for _, name, body in VALID_FILES]


def written(spark, output_dir: Path, table: str):
    return spark.read.parquet(*Output(spark, output_dir).folders(table))


def test_store_is_fully_imported_or_rejected_with_errors(spark, make_tables, tmp_path):
    incomplete_files = [
        ("lost", *row[1:]) for row in VALID_FILES if row[1] != "data_versions__1_0.json"
    ]
    interrupted_files = [("halted", *row[1:]) for row in VALID_FILES] + [
        ("halted", "tmp/draft_version.json", "{}")
    ]
    source = make_tables(
        store_files=VALID_FILES + TRUNCATED_FILES + incomplete_files + interrupted_files
    )
    target = tmp_path / "out"
    assert_same_rows(
        to_multiset(files.import_file_stores(spark, source, str(target))),
        [
            ("s", "imported", 0, 0, "Blå", "1.0.0.0", 1, 0, 0, 1, 1),
            ("cut", "incomplete", 0, 3, *[None] * 7),
            ("lost", "incomplete", 1, 0, *[None] * 7),
            ("halted", "interrupted", 0, 0, *[None] * 7),
        ],
    )
    assert ("lost", "data_versions__1_0.json", "missing") in to_multiset(
        written(spark, target, "refused")
    )
    assert set(to_multiset(written(spark, target, "releases"), "store")) == {("s",)}


def test_store_metadata_round_trips_through_import_and_export(
    spark, make_tables, tmp_path
):
    source = make_tables(
        store_files=VALID_FILES,
        releases=[samples.release((1, 0, 0), {})],
        catalog_entries=[samples.entry("A"), samples.entry("A", (1, 1, 0))],
    )
    files.read_store_info(spark, source, str(tmp_path / "info"))
    store_info_df = written(spark, tmp_path / "info", "store_info")
    exported_rows = files.export_store_documents(
        spark, source, store_info=store_info_df
    ).collect()
    documents = {row.file_name: json.loads(row.body) for row in exported_rows}
    assert STORE_METADATA.items() <= documents["datastore_versions.json"].items()
    assert documents["metadata_all__1_0_0.json"]["dataStore"] == {"label": "Old"}
    assert HEADER.items() <= documents["metadata_all__1_1_0.json"].items()


@pytest.mark.parametrize(
    ("query", "table", "prefixes"),
    [
        (files.read_catalog_files, "unreadable_catalogs", "metadata"),
        (files.read_ledger_files, "unreadable_ledgers", ("datastore", "draft")),
        (files.read_pointer_files, "unreadable_pointers", "data_"),
        (files.read_store_info, "unreadable_store_info", ("metadata", "datastore")),
    ],
)
def test_malformed_documents_are_quarantined(
    spark, make_tables, tmp_path, query, table, prefixes
):
    query(
        spark,
        make_tables(store_files=VALID_FILES + TRUNCATED_FILES),
        str(tmp_path / "out"),
    )
    expected = [row[:2] for row in TRUNCATED_FILES if row[1].startswith(prefixes)]
    assert_same_rows(to_multiset(written(spark, tmp_path / "out", table)), expected)


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (releases.release_catalog, "A"),
        (releases.release_pointers, "AB"),
        (releases.rebuild_draft, "AC"),
    ],
)
def test_rejected_store_is_reported_with_failing_datasets(
    spark, make_tables, tmp_path, query, names
):
    statuses = {"A": "PENDING_RELEASE", "B": "PENDING_RELEASE", "C": "DRAFT"}
    source = make_tables(
        draft_changes=[
            ("s", name, 1, "why", "ADD", status) for name, status in statuses.items()
        ],
        catalog_entries=[samples.entry("B", (0, 0, 0))],
    )
    assert query(spark, source, str(tmp_path / "out")).isEmpty()
    rejected_df = written(spark, tmp_path / "out", "refused")
    assert_same_rows(
        to_multiset(rejected_df, "store", "name"), [("s", name) for name in names]
    )


def test_versioned_read_preserves_plain_ids_and_skips_unrelated_files(
    spark, make_tables, tmp_path
):
    unit_ids = ["0301", "301", "K-1", "K-2"]
    metadata = descriptor(measure=make_described_measure("LONG"), unit="TOWN")
    pending_changes = [
        change(name, "ADD", "PENDING_RELEASE", "first") for name in ("D1", "D2")
    ]
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[delivery(1, metadata), delivery(2, metadata)],
        delivery_lines=[
            row
            for n in (1, 2)
            for row in lines(n, *(f"{unit_id};7;;2020-01-01;" for unit_id in unit_ids))
        ],
        jobs=[
            *(job(n, "ADD", f"D{n}", delivery_id=n) for n in (1, 2)),
            *(
                job(2 + n, "SET_STATUS", f"D{n}", release_status="PENDING_RELEASE")
                for n in (1, 2)
            ),
            job(5, "BUMP", manifest=pending_changes),
        ],
    )
    target = str(tmp_path / "state")
    released_df = jobs.run_job_queue_state(spark, source, target).where(
        "version = '1.0.0.0'"
    )
    assert_same_rows(
        to_multiset(
            released_df,
            "name",
            "update_type",
            "release_description",
            "coverage_stop",
            "n_units",
        ),
        [(name, "MAJOR", "job 5", 18262, 4) for name in ("D1", "D2")],
    )
    snapshot_tables = StoreSnapshot(
        Tables(spark, source), Output(spark, target)
    ).as_tables()
    assert (
        research.values_on_date(spark, snapshot_tables).where("name = 'D1'").count()
        == 4
    )

    (unrelated_file,) = Path(target).rglob("delivery_id=2/*/*.parquet")
    unrelated_file.write_bytes(b"corrupted for the test, and never to be opened")
    requests = [("s", "D1", "1.0.0.0"), ("s", "D1", "2.0.0.0")]
    requests = create_df(spark, "store string, name string, version string", requests)
    result_df = research.read_dataset_version(spark, source, requests, target)
    assert_same_rows(
        to_multiset(result_df, "status", "unit_id", "value_long"),
        [("no_entry", None, None), *(("ok", unit_id, 7) for unit_id in unit_ids)],
    )


def test_build_requests_pseudonyms_for_unmapped_ids_in_valid_deliveries(
    spark, make_tables, tmp_path
):
    metadata = descriptor(measure=samples.make_keyed_measure("PERSON"))
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        pseudonyms=[("1", "PERSON_NO", 11)] * 2,
        deliveries=[delivery(1, metadata), delivery(2, metadata)],
        delivery_lines=lines(
            1, *(f"{pair};;2020-01-01;" for pair in ("1;1", "2;1", "3;2"))
        )
        + lines(2, "4;4;;2020-01-01;", "malformed"),
    )

    def provider(id_type: str, identifiers: list[str]) -> dict[str, int]:
        return {identifier: 100 + int(identifier) for identifier in identifiers}

    mapping_dir = tmp_path / "mapping"
    result_df = builds.build_with_new_pseudonyms(
        spark, source, provider, mapping_dir=str(mapping_dir)
    )
    expected = [("11", 11, 0), ("102", 11, 1), ("103", 102, 2)]
    assert_same_rows(to_multiset(result_df, "unit_id", "value_long", "n_new"), expected)
    updated_mapping = to_multiset(
        written(spark, mapping_dir, "pseudonyms"), "identifier", "is_new"
    )
    assert_same_rows(updated_mapping, [("1", False), ("2", True), ("3", True)])
