"""Tests for output directories, data files and store documents."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from regvault.cli import main
from regvault.functions.paths import from_folder_name, to_folder_name
from regvault.queries import files
from regvault.runtime.scratch import materialize
from regvault.schemas import TABLE_SCHEMAS
from regvault.sources import data_files
from regvault.sources.output import Output
from regvault.sources.store_export import write_pieces
from regvault.sources.store_folders import read_store_files
from regvault.sources.tables import Tables
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    dicts,
    create_df,
    get_physical_plan,
    select,
    settings,
)


def test_commit_publishes_tables_atomically(spark, tmp_path):
    def read_ids(table: str) -> list[int]:
        return sorted(
            row["id"] for row in dicts(Output(spark, tmp_path).read(table, "id bigint"))
        )

    output = Output(spark, tmp_path)
    output.replace(a=spark.range(1), b=spark.range(1))
    attempt = output.begin()
    attempt.write(replace={"a": spark.range(5, 6)}, append={"b": spark.range(5, 6)})
    assert (read_ids("a"), read_ids("b"), read_ids("c")) == ([0], [0], [])
    attempt.commit()
    assert (read_ids("a"), read_ids("b")) == ([5], [0, 5])


def test_finds_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    stale_output = Output(spark, tmp_path)
    for batch_id in range(11):
        output = Output(spark, tmp_path)
        assert not output.has_batch(batch_id)
        assert batch_id == 0 or output.has_batch(batch_id - 1)
        output.begin().commit(batch_id)
    with pytest.raises(FileExistsError):
        stale_output.begin().commit()


def test_full_refresh_cannot_overwrite_tables_of_another_job(spark, tmp_path):
    for _ in range(2):
        Output(spark, tmp_path).begin_afresh("build").commit()
    Output(spark, tmp_path).begin().commit()
    with pytest.raises(ValueError, match="another job"):
        Output(spark, tmp_path).begin_afresh("build")


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_folder_name_encoding_is_path_safe_and_round_trips(spark):
    names = [
        "",
        ".",
        "..",
        "_x",
        "a/b",
        "%",
        "%41",
        "a+b c",
        "*?[{",
        "blå\n",
        "A.b-c_1",
    ]
    encoded_df = create_df(
        spark, "name string", [(name,) for name in names]
    ).selectExpr("name", f"{to_folder_name('name')} AS folder")
    for row in dicts(
        encoded_df.selectExpr("*", f"{from_folder_name('folder')} AS back")
    ):
        assert row["back"] == row["name"]
        assert row["folder"][0] not in "._" and row["folder"].isascii()
        assert not set(row["folder"]) & set("/*?[{ ")


def test_read_prunes_partitions_by_year(spark, tmp_path):
    rows = [("s", "A__1_0", 1, year, 0, 0, year) for year in ("0999", "2017", "2018")]
    rows += [("s", "B__1_0", 1, "x", 0, 0, year) for year in ("2017", None)]
    observations_df = create_df(spark, TABLE_SCHEMAS["observations"], rows)
    output = Output(spark, tmp_path)
    for _ in range(2):
        data_files.write_data_files(observations_df, output)
    assert_same_rows(to_multiset(data_files.read_data_files(output)), rows[:3])
    assert_same_rows(
        to_multiset(output.read("refused", data_files.REJECTED_FILES_SCHEMA)),
        [("s", "B__1_0", 2, 1)],
    )

    for file in tmp_path.glob("by_year/**/start_year=2018/*.parquet"):
        file.write_bytes(b"corrupted for the test, and never to be opened")
    pruned_df = data_files.read_data_files(output, ["0999", "2017"]).select(
        "value", "start_year"
    )
    assert_same_rows(to_multiset(pruned_df), [("0999", "0999"), ("2017", "2017")])
    assert "ReadSchema: struct<value:string>" in get_physical_plan(pruned_df)


def write_sized_datasets(
    spark, output_dir: Path, row_counts: dict[str, int], day: int = 0
) -> None:
    schema = "name string, unit_id bigint, value string, start_epoch_days int, stop_epoch_days int"
    rows = [
        (name, 1, "x", day, None)
        for name, n_rows in row_counts.items()
        for _ in range(n_rows)
    ]
    data_files.write_datasets(
        create_df(spark, schema, rows).repartition(16),
        create_df(spark, "name string, n_rows bigint", list(row_counts.items())),
        ["name"],
        str(output_dir),
        folder_names={"name": "name"},
        by_year=False,
        split_above=100,
    )


def test_large_dataset_of_identical_rows_is_split_across_tasks(spark, tmp_path):
    write_sized_datasets(spark, tmp_path / "out", {"large": 1000, "small": 50})
    assert len(list(tmp_path.glob("out/name=large/*.parquet"))) > 3
    assert len(list(tmp_path.glob("out/name=small/*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1050


def test_write_fails_when_epoch_day_overflows_int16(spark, tmp_path):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(SparkRuntimeException, match="day outside 16 bits"):
            write_sized_datasets(spark, tmp_path / "out", {"late": 1}, day=2**15)


@pytest.fixture(scope="module")
def exported(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("with space+%41"))
    return materialize(
        files.export_store_documents(spark, data_dir, output_dir, draft_time=12)
    )


def test_task_failure_mid_write_leaves_no_partial_document(spark, tmp_path):
    document = {"store": "s", "store_folder": "s", "file_name": "d.json"}
    fragments = [
        document | {"opening": "[", "item": item, "closing": "]"} for item in "12"
    ]

    def fail_after_first_fragment():
        yield fragments[0]
        raise ConnectionError("lost for the test")

    with pytest.raises(ConnectionError):
        list(write_pieces(f"file:{tmp_path}", fail_after_first_fragment()))
    assert read_store_files(spark, tmp_path).isEmpty()
    for _ in range(2):
        list(write_pieces(f"file:{tmp_path}", iter(fragments)))
    assert [
        json.loads(row["body"]) for row in dicts(read_store_files(spark, tmp_path))
    ] == [[1, 2]]


def test_import_stores_converts_directories_to_tables(spark, tmp_path):
    def write_data_file(path: str, unit_ids: list, values: list) -> None:
        file = tmp_path / "stores/my store/data" / path
        file.parent.mkdir(parents=True)
        null_days = pa.array([None] * len(values), pa.int16())
        columns = {"unit_id": unit_ids, "value": values, "start_epoch_days": null_days}
        pq.write_table(
            pa.table(columns | {"stop_epoch_days": null_days}), file, row_group_size=2
        )

    write_data_file("A/A__1_0.parquet", [1, 2, 3], ["x", None, "z"])
    write_data_file("B/B__1_0/start_year=2020/0.parquet", [4], [1.5])
    write_data_file("C/C__DRAFT.parquet", ["0301"], [7])
    documents_dir = tmp_path / "stores/my store/datastore"
    documents_dir.mkdir()
    (documents_dir / "data_versions__1_0.json").write_text('{"A": "A__1_0.parquet"}')
    (documents_dir / "datastore_versions.json").write_text(
        '{"versions": [{"version": "1.0.0.0"}]}'
    )
    main(["import-stores", str(tmp_path / "stores"), str(tmp_path / "tables")])

    tables = Tables(spark, tmp_path / "tables")
    assert_same_rows(
        to_multiset(tables.data_pointers), [("my store", 1, 0, "A", "A__1_0.parquet")]
    )
    assert_same_rows(
        to_multiset(tables.releases, "store", "major", "updates"), [("my store", 1, ())]
    )
    assert_same_rows(
        to_multiset(tables.observations, "path", "unit_id", "value", "start_year"),
        [
            ("A__1_0.parquet", 1, "x", None),
            ("A__1_0.parquet", 2, None, None),
            ("A__1_0.parquet", 3, "z", None),
            ("B__1_0", 4, "1.5", "2020"),
            ("C__DRAFT.parquet", 301, "7", None),
        ],
    )
