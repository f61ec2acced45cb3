"""Tests that unusual names and malformed files cause no data loss. Corrupt files are synthetic."""

from pathlib import Path

from regvault.queries import files, intake, streams
from regvault.sources.data_files import read_data_files
from regvault.sources.output import Output
from regvault.sources.uploads import read_descriptor_files, read_line_files
from tests.support import samples
from tests.support.samples import delivery, descriptor, lines
from tests.support.tables import assert_same_rows, to_multiset, dicts, get_physical_plan

NAMES = ["A", "LØNN", "a~41%41", "Ж" * 200, "Ж" * 201]


def test_streaming_ingest_preserves_long_dataset_names(spark, make_tables):
    content = descriptor("STATUS", unit="TOWN")
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[delivery(n, content, dataset=name) for n, name in enumerate(NAMES)],
        delivery_lines=[
            lines(n, "1;x;2020-01-01;2020-01-01;")[0] for n in range(len(NAMES))
        ],
    )
    ingested_df = streams.ingest_stream(spark, source)
    assert_same_rows(
        to_multiset(ingested_df, "path", "n_rows"),
        [(f"{name}__DRAFT", 1) for name in NAMES],
    )


def test_scan_years_prunes_other_year_partitions(spark, make_tables, tmp_path):
    store = "Ø" * 200
    rows = [
        (store, name, 1, "x", 0, 0, year) for name in NAMES for year in ("2001", "2017")
    ]
    source = make_tables(
        releases=[samples.release((1, 0, 0), {}, store)],
        data_pointers=[(store, 1, 0, name, name) for name in NAMES],
        observations=rows,
    )
    target = str(tmp_path / "files")
    files.write_data_files(spark, source, target)
    assert_same_rows(to_multiset(read_data_files(Output(spark, target))), rows)

    pruned_files = list(Path(target).rglob("start_year=2001/*.parquet"))
    assert len(pruned_files) == len(NAMES)
    for file in pruned_files:
        file.write_bytes(b"never to be opened")
    expected = [(store, name, 1, "x", 0, "2017") for name in NAMES]
    assert_same_rows(
        to_multiset(files.scan_years(spark, source, files_dir=target)), expected
    )

    staged_df = files.scan_years(spark, source)
    assert_same_rows(to_multiset(staged_df), expected)
    partition_dirs = {
        Path(file).parent.name
        for file in staged_df.inputFiles()
        if "start_year" in file
    }
    assert partition_dirs == {"start_year=2001", "start_year=2017"}


def test_folder_and_table_sources_return_same_rows(spark, make_tables, tmp_path):
    injected_json = '{"temporalityType":"FIXED"},{"end_of_text":true}] junk'
    uploads = {
        "_U": ("{}", "1;a\n"),
        "MARK": (injected_json, "\ufeff2;b\r\n\n"),
        "EMPTY": ("", ""),
    }
    folder = tmp_path / "uploads" / "_store"
    folder.mkdir(parents=True)
    for name, contents in uploads.items():
        for extension, content in zip(("json", "csv"), contents):
            (folder / f"{name}.{extension}").write_bytes(content.encode())
    source = make_tables(
        deliveries=[delivery(n, text) for n, (text, _) in enumerate(uploads.values())],
        delivery_lines=lines(0, "1;a") + lines(1, "\ufeff2;b\r", ""),
    )
    for query in (intake.read_deliveries, intake.read_descriptors):
        folder_df = query(spark, source, str(folder.parent)).drop("delivery_id")
        assert_same_rows(
            to_multiset(folder_df),
            to_multiset(query(spark, source).drop("delivery_id")),
        )
    assert_same_rows(to_multiset(folder_df, "readable"), [(True,), (False,), (False,)])
    assert_same_rows(
        to_multiset(
            read_descriptor_files(spark, folder.parent), "store", "dataset", "kind"
        ),
        [("_store", name, "plain") for name in uploads],
    )


def test_lines_are_numbered_across_partitions_without_shuffle(spark, tmp_path):
    content = [
        f"{number};{'x' * (number % 40)}" * (number % 7 > 0) for number in range(3000)
    ]
    (tmp_path / "s").mkdir()
    (tmp_path / "s/A.csv").write_text("\n".join(content))
    lines_df = read_line_files(spark, tmp_path, bytes_per_read=4000)
    assert "Exchange" not in get_physical_plan(
        lines_df
    ) and "delivery_lines" in get_physical_plan(lines_df)
    rows = dicts(lines_df.selectExpr("*", "spark_partition_id() AS task"))
    assert_same_rows(to_multiset(rows, "line_no", "line"), enumerate(content, 1))
    assert len(to_multiset(rows, "task")) > 5


def test_partitioned_output_is_reusable_for_other_years(spark, make_tables, tmp_path):
    years = ["2001", "2017", "17", None]
    source = make_tables(
        releases=[samples.release((2, 0, 0), {})],
        data_pointers=[("s", major, 0, "A", f"A__{major}_0") for major in (1, 2)],
        observations=[
            ("s", f"A__{n}_0", n, "x", 0, 0, year) for n in (1, 2) for year in years
        ],
    )
    output_dir = str(tmp_path / "layout")
    assert_same_rows(
        to_multiset(
            files.scan_years(spark, source, output_dir=output_dir), "start_year"
        ),
        [("2017",)],
    )
    other_year_df = files.scan_years(spark, source, ["2001"], files_dir=output_dir)
    assert_same_rows(to_multiset(other_year_df), [("s", "A", 2, "x", 0, "2001")])
    assert read_data_files(Output(spark, output_dir)).count() == 2
