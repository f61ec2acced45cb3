"""Write pages as sorted, deduplicated WARC archives and read them back.

Output folder layout:

    archives/SHARD-PART.warc.gz   records sorted by URI, one gzip member per record
    manifests/SHARD.json          one line per file in the shard, with its size and digest
    commit.json                   shard and file counts; written last

Output is deterministic: it depends only on the records and settings, not on how Spark ran the job.
Tasks write to a temporary file and rename it, so retries are idempotent.
"""

import gzip
import hashlib
import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from os.path import commonprefix
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regvault.llm.warc_records import RECORD_SCHEMA, serialize_record, parse_records
from regvault.runtime.folders import Location, open_in_task
from regvault.runtime.frames import (
    empty_dataframe,
    aggregate_by,
    union_by_name,
    sum_column,
)
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_on_derived_keys

MANIFEST_SCHEMA = "shard int, file string, n_records long, n_bytes long, sha256 string"
MAX_SHARDS = 20_000
# File size recommended by the WARC standard.
DEFAULT_FILE_BYTES = 10**9

_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 500
_RECORD_BYTES = f"n_bytes + {_HEADER_BYTES}L"
_PREFIX_CHARS = 200
# Identifies a record and is the sort key within a URI. It has bounded length and is unique per
# distinct row. Flipping the sign bit makes the hex ids sort in numeric order.
_RECORD_KEY = f"""concat_ws(' ', left(coalesce(uri, ''), {_PREFIX_CHARS}),
    lpad(hex(record_id ^ {-(2**63)}L), 16, '0'), digest, hex(xxhash64(uri)))"""


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for archive layout and record headers.

    Each task writes about `shard_bytes` of payload, or more if needed to stay within `MAX_SHARDS`.
    Files roll over before their compressed size exceeds `file_bytes`, which defaults to a quarter
    of a shard's payload, capped at `DEFAULT_FILE_BYTES`. Payloads shorter than `min_revisit_bytes`
    are never deduplicated. `date` and `content_type` apply to all records.
    """

    shard_bytes: int = 16 * 2**20
    file_bytes: int | None = None
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "text/html; charset=utf-8"

    def sized_for(self, total_bytes: int) -> "ArchiveSettings":
        """Return a copy with shard and file sizes resolved for `total_bytes` of payload."""
        shard_bytes = max(self.shard_bytes, total_bytes // MAX_SHARDS)
        file_bytes = self.file_bytes or min(shard_bytes // 4, DEFAULT_FILE_BYTES)
        return replace(self, shard_bytes=shard_bytes, file_bytes=file_bytes)


def write_archives(
    records: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write `records` (`record_id`, `uri`, binary `payload`) to a folder that has no archives yet.

    Among records with identical payloads, the one with the highest id is written as a response and
    the rest as revisits. Deduplication uses digests, so payloads are shuffled only once.

    A null payload is treated as empty, a null or empty URI becomes 'about:blank', and invalid URI
    characters are percent-encoded. Every row, including duplicates, yields a record with a unique
    WARC id. Records that tie for the highest id or have a null id are all responses. A record over
    the file size limit gets its own file. Empty input produces a committed folder with no archives.
    Other columns are ignored.
    """
    spark = records.sparkSession
    folder = str(Location(spark, folder))
    if any(
        Location(spark, f"{folder}/{name}").exists()
        for name in ("archives", "commit.json")
    ):
        raise FileExistsError(f"{folder} already holds archives")

    keyed_records = (
        records.selectExpr(
            "bigint(record_id)", "uri", "coalesce(payload, X'') AS payload"
        )
        .selectExpr("*", "sha2(payload, 256) AS digest", "length(payload) AS n_bytes")
        .selectExpr("*", f"{_RECORD_KEY} AS key")
        .withColumn("uri", F.expr("coalesce(uri, '')"))
    )
    metadata = materialize(keyed_records.drop("payload"))
    settings = settings.sized_for(sum_column(metadata, _RECORD_BYTES))
    boundaries = _compute_shard_boundaries(metadata, settings.shard_bytes)

    @F.arrow_udf("int")
    def assign_shards(uris: pa.Array, keys: pa.Array) -> pa.Array:
        sort_keys = zip(uris.to_pylist(), keys.to_pylist())
        return pa.array(
            [bisect_right(boundaries, sort_key) for sort_key in sort_keys], pa.int32()
        )

    # Each revisit marker sorts immediately before the record it applies to.
    sorted_records = (
        union_by_name(
            keyed_records.drop("digest", "n_bytes"),
            _find_revisits(metadata, settings.min_revisit_bytes),
        )
        .withColumn("shard", assign_shards("uri", "key"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "uri", "key", F.desc("original"))
    )
    n_files = map_rows(
        sorted_records, partial(_write_shards, folder, settings), MANIFEST_SCHEMA
    ).count()
    Location(spark, f"{folder}/commit.json").publish_text(
        json.dumps({"n_shards": len(boundaries) + 1, "n_files": n_files}),
        via=f"{folder}/_commit-{uuid4().hex}",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a committed folder. Raise if the commit file or manifests are missing."""
    commit = Location(spark, f"{folder}/commit.json")
    if not commit.exists():
        raise FileNotFoundError(f"{folder} holds no committed archives")
    totals = json.loads(commit.read_text())
    if not totals["n_files"]:
        return empty_dataframe(spark, MANIFEST_SCHEMA)
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifests")
    if manifest.count() != totals["n_files"]:
        raise ValueError(f"the manifests in {folder} do not list all committed files")
    return manifest.repartitionById(totals["n_shards"], "shard")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every committed record with its source `file`. Corrupt or missing records fail the read.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. A revisit has a
    null `payload`, and `refers_to` holds the id of the original response.
    """
    read_partition = partial(_read_files, str(Location(spark, folder)))
    return map_rows(
        read_manifest(spark, folder), read_partition, f"{RECORD_SCHEMA}, file string"
    )


def _compute_shard_boundaries(
    listed: DataFrame, shard_bytes: int
) -> list[tuple[str, str]]:
    """Compute (URI, key) shard boundaries from a hash-based sample weighted by record size.

    Long URIs are truncated to the prefix that distinguishes them from the previous sampled URI.
    """
    bytes_per_sample = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    sample = listed.where(
        f"pmod(xxhash64(key), {bytes_per_sample}) < {_RECORD_BYTES}"
    ).select("uri", "key")
    adjacent_pairs = pairwise(sample.distinct().orderBy("uri", "key").toLocalIterator())
    return [
        (
            row.uri[
                : max(len(commonprefix([previous.uri, row.uri])) + 1, _PREFIX_CHARS)
            ],
            row.key,
        )
        for previous, row in islice(
            adjacent_pairs, _SAMPLES_PER_SHARD - 1, None, _SAMPLES_PER_SHARD
        )
    ]


def _find_revisits(listed: DataFrame, min_bytes: int) -> DataFrame:
    eligible = listed.where(f"n_bytes >= {min_bytes} AND record_id IS NOT NULL")
    originals = aggregate_by(
        eligible,
        ["digest"],
        "max(struct(record_id, key, uri)) AS original",
        "count(*) AS n",
    )
    duplicates = join_on_derived_keys(eligible, originals.where("n > 1"), ["digest"])
    return duplicates.where("record_id < original.record_id").select(
        "uri", "key", "original"
    )


def _write_shards(
    folder: str, settings: ArchiveSettings, rows: Iterator[dict]
) -> Iterator[dict]:
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        part_members = _assign_file_parts(
            _iter_gzip_members(shard_rows, settings), settings.file_bytes
        )
        manifest = []
        for part, members in groupby(part_members, itemgetter(0)):
            name = f"{shard:05d}-{part:05d}.warc.gz"
            file_stats = _publish(
                f"{folder}/archives", name, map(itemgetter(1), members)
            )
            manifest.append({"shard": shard, "file": name} | file_stats)
        lines = (json.dumps(entry).encode() + b"\n" for entry in manifest)
        _publish(f"{folder}/manifests", f"{shard:05d}.json", lines)
        yield from manifest


def _iter_gzip_members(
    rows: Iterator[dict], settings: ArchiveSettings
) -> Iterator[bytes]:
    for _, group in groupby(rows, itemgetter("key")):
        first = next(group)
        records = (row for row in chain([first], group) if not row["original"])
        for occurrence, row in enumerate(records):
            yield serialize_record(
                row, occurrence, first["original"], settings.date, settings.content_type
            )


def _assign_file_parts(
    members: Iterator[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    part = n_bytes = 0
    for member in members:
        if n_bytes and n_bytes + len(member) > file_bytes:
            part, n_bytes = part + 1, 0
        n_bytes += len(member)
        yield part, member


def _publish(folder: str, name: str, records: Iterable[bytes]) -> dict:
    fs, path = open_in_task(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{name}-{uuid4().hex}"
    digest = hashlib.sha256()
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record in records:
            digest.update(record)
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
    fs.move(temp_path, f"{path}/{name}")
    return {"n_records": n_records, "n_bytes": n_bytes, "sha256": digest.hexdigest()}


def _read_files(folder: str, listed: Iterator[dict]) -> Iterator[dict]:
    for entry in listed:
        fs, path = open_in_task(f"{folder}/archives/{entry['file']}")
        n_records = 0
        with fs.open_input_stream(path, compression=None) as raw, gzip.open(
            raw
        ) as stream:
            for n_records, record in enumerate(parse_records(stream), 1):
                yield record | {"file": entry["file"]}
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} of {entry['n_records']} records"
            )
