"""Tests for exporting stores as self-contained folders and reading them via their metadata."""

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regvault.plans import whole_stores
from regvault.queries import files
from regvault.sources import store_export, store_layout
from regvault.sources.output import Output
from regvault.sources.store_folders import read_stores
from tests.support import samples
from tests.support.tables import assert_same_rows, to_multiset, create_df, write_tables

LONG = "Ж" * 200
POINTERS = {"A": "A__1_0", "../B": "../B__1_0.parquet", LONG: f"{LONG}__1_0.parquet"}
POINTERS |= {"LOST": "LOST__1_0", "BAD": "BAD__1_0"}
RETAINED_ROWS = [
    ("a/store", "A__1_0", 1, "x", 0, 0, "2019"),
    ("a/store", "A__1_0", 1, None, 0, 0, "2020"),
    ("a/store", "A__DRAFT.parquet", 4, "y", None, 0, None),
    *[("a/store", POINTERS["../B"], 2, "z", None, 0, None)] * 2,
    ("a/store", POINTERS[LONG], 3, "z", None, 0, None),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    store = "a/store"
    versions = [(1, 0, 0), (1, 1, 0)]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        releases=[
            samples.release(v, dict.fromkeys(POINTERS, "ADD"), store) for v in versions
        ],
        catalog_entries=[
            samples.entry(name, v, store) for name in POINTERS for v in versions
        ],
        data_pointers=[
            (store, *v[:2], *pointer) for pointer in POINTERS.items() for v in versions
        ],
        draft_changes=[
            (store, "A", 1, "why", "CHANGE", "DRAFT"),
            (store, "BAD", 2, "why", "PATCH_METADATA", "DRAFT"),
        ],
        observations=[
            *RETAINED_ROWS,
            *((store, "BAD__1_0", 5, "x", 0, 0, year) for year in ("2020", "20")),
            (store, "BAD__DRAFT.parquet", 6),
            (store, "STRAY__1_0.parquet", 7),
        ],
    )


@pytest.fixture(scope="module")
def output(spark, source, tmp_path_factory) -> Output:
    target = str(tmp_path_factory.mktemp("with space+%41"))
    for _ in range(2):
        files.export_whole_stores(spark, source, target)
    return Output(spark, target)


def get_export_root(output: Output) -> Path:
    return Path(whole_stores.get_export_folder(output).removeprefix("file:"))


def test_index_lists_each_file_once_after_rerun(output):
    assert_same_rows(
        to_multiset(
            whole_stores.read_index(output).where("folder != 'datastore'").drop("store")
        ),
        [
            ("data/A", "A__1_0", "written", 2, 1, 2),
            ("data/A", "A__DRAFT.parquet", "written", 1, 1, 0),
            ("data/../B", POINTERS["../B"], "written", 2, 1, 2),
            (f"data/{LONG}", POINTERS[LONG], "written", 1, 1, 2),
            ("data/LOST", "LOST__1_0", "lost", None, None, 2),
            ("data/BAD", "BAD__1_0", "refused", None, None, 2),
        ],
    )


def test_export_is_readable_via_metadata_without_spark(output):
    (store_dir,) = get_export_root(output).iterdir()
    path = json.loads((store_dir / "datastore/data_versions__1_1.json").read_text())[
        "A"
    ]
    partitioned_rows = pq.read_table(store_dir / "data/A" / path).to_pylist()
    assert_same_rows(
        to_multiset(partitioned_rows, "value", "start_year"),
        [("x", 2019), (None, 2020)],
    )
    unpartitioned_schema = pq.ParquetFile(
        store_dir / "data/A/A__DRAFT.parquet"
    ).schema_arrow
    assert unpartitioned_schema.types == [
        pa.int64(),
        pa.string(),
        pa.int16(),
        pa.int16(),
    ]
    assert sum(file.is_file() for file in (store_dir / "data").rglob("*")) == 5


def test_exported_versions_are_readable_after_relocation(
    spark, source, output, tmp_path
):
    copied_dir = str(shutil.copytree(get_export_root(output), tmp_path / "elsewhere"))
    versions_df = files.read_exported_versions(spark, source, stores_dir=copied_dir)
    assert_same_rows(
        to_multiset(
            versions_df.where("version = '1.1.0.0'"), "name", "status", "unit_id"
        ),
        [("A", "ok", "1"), ("../B", "ok", "2")] * 2
        + [(LONG, "ok", "3"), ("LOST", "no_file", None), ("BAD", "no_file", None)],
    )


def test_exported_store_can_be_reimported(spark, output):
    tables = read_stores(spark, str(get_export_root(output)))
    assert_same_rows(to_multiset(tables["observations"]), RETAINED_ROWS)
    assert_same_rows(
        to_multiset(tables["data_pointers"], "name", "path"), [*POINTERS.items()] * 2
    )


def test_export_writes_data_before_metadata_and_commits_atomically(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_export, "stream_documents", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        files.export_whole_stores(spark, source, str(tmp_path))
    assert list(tmp_path.rglob("A__DRAFT.parquet")) and not list(
        tmp_path.rglob("*.json")
    )
    assert Output(spark, tmp_path).table_names == []


def test_large_file_is_split_into_parts_and_overwritten_on_rerun(spark, tmp_path):
    observations_df = spark.range(2000, numPartitions=8).selectExpr(
        "'s' AS store",
        "'A__1_0.parquet' AS path",
        "1L AS unit_id",
        "string(id) AS value",
        "0 AS start_epoch_days",
        "0 AS stop_epoch_days",
        "string(NULL) AS start_year",
    )
    schema = "store string, name string, path string, n_rows long"
    files_df = create_df(spark, schema, [("s", "A", "A__1_0.parquet", 2000)])
    for _ in range(2):
        parts = store_layout.write_store_data(
            observations_df, files_df, f"file:{tmp_path}", 100
        ).collect()
    assert len(parts) > 2
    assert pq.read_table(tmp_path / "s/data/A/A__1_0.parquet").num_rows == 2000
