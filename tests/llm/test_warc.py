import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from regvault.llm import queries
from regvault.llm.warc import (
    ArchiveSettings,
    read_archives,
    read_manifest,
    write_archives,
)
from tests.llm.support import (
    LONG_TEXT,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    dicts,
    create_df,
    read_table,
)

RECORDS_SCHEMA = "record_id long, uri string, payload binary"
RESULT_COLUMNS = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
SMALL_ARCHIVE_SETTINGS = ArchiveSettings(shard_bytes=60_000, file_bytes=12_000)
ROWS = [
    (
        i - 20,
        f"http://h{i % 7}.test/{i % 50}",
        random_text(i if i % 3 else 0, 80).encode(),
    )
    for i in range(300)
]


def expected_records(rows):
    max_ids = {
        payload: record_id
        for record_id, _, payload in sorted(rows, key=lambda row: row[0])
    }
    return [
        (
            record_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_ids[payload] == record_id
            else ("revisit", max_ids[payload])
        )
        for record_id, _, payload in rows
    ]


def read_folder_contents(folder: Path) -> dict:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path.relative_to(folder): path.read_bytes() for path in files}


@pytest.fixture
def written(spark, tmp_path) -> Path:
    write_archives(
        create_df(spark, RECORDS_SCHEMA, ROWS),
        str(tmp_path / "first"),
        SMALL_ARCHIVE_SETTINGS,
    )
    return tmp_path / "first"


def test_archived_pages_returns_all_pages(spark, sample_dir):
    pages = read_table(sample_dir, "pages")
    rows = [
        (page["page_id"], page["url"], (page["html"] or "").encode()) for page in pages
    ]
    records_df = queries.archived_pages(spark, sample_dir)
    assert_same_rows(
        to_multiset(records_df, "page_id", *RESULT_COLUMNS), expected_records(rows)
    )


def test_round_trip_sorts_records_and_limits_file_size(spark, written):
    records = sorted(
        dicts(read_archives(spark, str(written))), key=lambda record: record["file"]
    )
    assert_same_rows(
        to_multiset(records, "record_id", *RESULT_COLUMNS), expected_records(ROWS)
    )
    assert [(r["uri"], r["record_id"]) for r in records] == sorted(
        (u, i) for i, u, _ in ROWS
    )
    response_payloads = {
        r["payload"] for r in records if r["record_type"] == "response"
    }
    assert response_payloads == {payload for *_, payload in ROWS}

    files = read_manifest(spark, str(written)).collect()
    assert len(files) > len({file.shard for file in files}) > 2
    assert {file.file for file in files} == {
        path.name for path in (written / "archives").iterdir()
    }
    for file in files:
        content = (written / "archives" / file.file).read_bytes()
        assert len(content) == file.n_bytes <= SMALL_ARCHIVE_SETTINGS.file_bytes
        assert hashlib.sha256(content).hexdigest() == file.sha256
        assert (
            gzip.decompress(content).count(b"WARC/1.1\r\nWARC-Type: ") == file.n_records
        )


def test_uris_with_long_common_prefix_are_sorted_within_and_across_shards(
    spark, tmp_path
):
    rows = [
        (i, f"http://h.test/{'p' * 300}/{i * 37 % 101}/page", body)
        for i, _, body in ROWS
    ]
    write_archives(
        create_df(spark, RECORDS_SCHEMA, rows), str(tmp_path), SMALL_ARCHIVE_SETTINGS
    )
    records = sorted(
        dicts(read_archives(spark, str(tmp_path))), key=lambda record: record["file"]
    )
    assert [(r["uri"], r["record_id"]) for r in records] == sorted(
        (u, i) for i, u, _ in rows
    )
    assert_same_rows(
        to_multiset(records, "record_id", *RESULT_COLUMNS), expected_records(rows)
    )
    assert (
        len({file.shard for file in read_manifest(spark, str(tmp_path)).collect()}) > 2
    )


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, written, tmp_path
):
    shuffled_df = create_df(
        spark, RECORDS_SCHEMA, random.Random(1).sample(ROWS, len(ROWS))
    ).repartition(5)
    write_archives(shuffled_df, str(tmp_path / "second"), SMALL_ARCHIVE_SETTINGS)
    assert read_folder_contents(tmp_path / "second") == read_folder_contents(written)


def test_rejects_overwrites_and_corrupt_or_uncommitted_archives(spark, written):
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, RECORDS_SCHEMA, ROWS), str(written))
    # Deliberately corrupt the first archive file.
    archive_path = written / "archives" / "00000-00000.warc.gz"
    archive_path.write_bytes(
        gzip.compress(gzip.decompress(archive_path.read_bytes()).replace(b"OK", b"KO"))
    )
    with pytest.raises(PythonException, match="damaged record"):
        read_archives(spark, str(written)).collect()
    (written / "manifests" / "00000.json").write_text("")
    with pytest.raises(ValueError, match="do not list all"):
        read_archives(spark, str(written))
    (written / "commit.json").unlink()
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(written))


def test_handles_edge_case_rows(spark, tmp_path):
    # Use a synthetic payload and URI that contain WARC delimiters and headers.
    warc_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\xff\x00"
    rows = [(1, None, None), (2, "", b""), (3, "a é\r\nWARC-Type: x", warc_payload)]
    rows += [(4, "u", warc_payload), (4, "u", warc_payload), (None, "u", warc_payload)]
    rows += [(5, "u" * 100_000, LONG_TEXT.encode())]
    settings = ArchiveSettings(file_bytes=2000, min_revisit_bytes=1)
    write_archives(
        with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, rows)),
        str(tmp_path),
        settings,
    )
    records_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        to_multiset(records_df, "record_id", "refers_to", "payload"),
        [(1, None, b""), (2, None, b""), (3, 4, None), (4, None, warc_payload)]
        + [
            (4, None, warc_payload),
            (None, None, warc_payload),
            (5, None, LONG_TEXT.encode()),
        ],
    )
    uris = {
        record_id: row.uri
        for record_id, row in collect_by_id(records_df, "record_id").items()
    }
    assert (uris[1], uris[3]) == ("about:blank", "a%20%C3%A9%0D%0AWARC-Type:%20x")
    assert uris[5] == "u" * 100_000


def test_duplicate_rows_and_ids_produce_distinct_warc_records(spark, tmp_path):
    rows = [(1, "a", b"x")] * 3 + [
        (2, "b", b"x"),
        (2, "b", b"x"),
        (2, "c", b"x"),
        (2, "c", b"y"),
    ]
    write_archives(create_df(spark, RECORDS_SCHEMA, rows), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        to_multiset(records_df, "record_id", *RESULT_COLUMNS), expected_records(rows)
    )

    archive = gzip.decompress(
        (tmp_path / "archives" / "00000-00000.warc.gz").read_bytes()
    )
    types_by_urn = {
        urn: record_type
        for record_type, urn in re.findall(rb"(\w+)\r\nWARC-Record-ID: (\S+)", archive)
    }
    assert len(types_by_urn) == len(rows)
    assert {
        types_by_urn[urn] for urn in re.findall(rb"WARC-Refers-To: (\S+)", archive)
    } == {b"response"}


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archives(create_df(spark, RECORDS_SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_files_roll_over_by_default_and_size_limit_scales_with_shard_size(
    spark, tmp_path
):
    write_archives(
        create_df(spark, RECORDS_SCHEMA, ROWS),
        str(tmp_path),
        ArchiveSettings(shard_bytes=60_000),
    )
    files = read_manifest(spark, str(tmp_path)).collect()
    assert len(files) > len({file.shard for file in files})
    assert max(file.n_bytes for file in files) <= 15_000
    limits = [
        ArchiveSettings().sized_for(total_bytes).file_bytes
        for total_bytes in (0, 10**13, 10**14)
    ]
    assert limits == [4 * 2**20, 125 * 10**6, 10**9]
