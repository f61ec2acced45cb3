"""Bulk extraction of uploaded tar packages.

A package is a row of `delivery_archives`, or a file `STORE/DATASET.tar` or `STORE/ID/DATASET.tar`.
It contains:

    DATASET.json      the descriptor
    DATASET.key       the package key, wrapped for the store (see `sources.key_wrap`)
    chunks/N.enc      the data chunks, numbered from 1 (see `sources.sealed`)

A metadata delivery contains only the descriptor. For duplicate member names, the last is used.
Files are first indexed from their tar headers, then chunks are read by offset across the cluster,
so no file has to fit in one task. Unwrapped keys and decrypted lines are never written to storage.
"""

import re
import tarfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from regvault.functions.paths import from_folder_name
from regvault.runtime.folders import Location, open_in_task
from regvault.runtime.frames import aggregate_by, sum_column
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup, estimate_task_count
from regvault.sources.key_wrap import UnwrapFn, with_private_key_cache
from regvault.sources.sealed import decrypt_chunks
from regvault.sources.uploads import BYTES_PER_READ, list_files

_CHUNK_NAME_PATTERN = re.compile(r"chunks/[1-9][0-9]*\.enc")
_KEY_BYTES = 32
_MANIFEST_SCHEMA = """
    delivery_id bigint, archive_id bigint, store string, dataset string, kind string,
    received_at timestamp, package_key binary, descriptor string, problem string, n_chunks bigint"""
_INDEX_SCHEMA = (
    f"{_MANIFEST_SCHEMA}, file string, chunk_no bigint, position bigint, size bigint"
)
_CHUNK_SCHEMA = "delivery_id bigint, chunk_no bigint, payload binary"


class OpenedPackages(NamedTuple):
    """Package manifests (`outlines`), with keys still wrapped, and their encrypted `chunks`."""

    outlines: DataFrame
    chunks: DataFrame


class UnpackedPackages(NamedTuple):
    """A validation `report` for all packages, plus the deliveries and chunks of the valid ones.

    The report lists each package's first `problem`: 'bad_archive', 'no_descriptor', 'no_store_key',
    'bad_package_key', 'missing_chunk' or 'bad_chunk'. For valid packages it includes `kind`,
    `descriptor`, `n_chunks` and `n_lines`. It is materialized and contains no key material.
    """

    report: DataFrame
    deliveries: DataFrame
    sealed_chunks: DataFrame


def open_archive_table(archives: DataFrame) -> OpenedPackages:
    """Open the packages in `delivery_archives`, reading each body once.

    `delivery_id` defaults to `archive_id` if the column is missing.
    """
    has_delivery_id = "delivery_id" in archives.columns
    packages = (
        archives
        if has_delivery_id
        else archives.selectExpr("*", "archive_id AS delivery_id")
    )
    schema = f"{_MANIFEST_SCHEMA}, chunk_no bigint, payload binary"
    members = materialize(map_rows(packages, _split_package_bodies, schema))
    chunks = members.where("chunk_no IS NOT NULL").select(
        "delivery_id", "chunk_no", "payload"
    )
    return OpenedPackages(members.where("chunk_no IS NULL").drop("payload"), chunks)


def open_archive_files(packages: DataFrame) -> OpenedPackages:
    """Open the package files returned by `parse_package_paths`."""
    spark = packages.sparkSession
    partitioned = packages.repartition(spark.sparkContext.defaultParallelism, "file")
    index = materialize(map_rows(partitioned, _index_package_files, _INDEX_SCHEMA))
    chunks = (
        index.where("chunk_no IS NOT NULL")
        .selectExpr("delivery_id", "chunk_no", "file", "position", "size")
        .selectExpr("*", f"position DIV {BYTES_PER_READ} AS stretch")
        .repartition(
            estimate_task_count(spark, sum_column(index, "size"), BYTES_PER_READ),
            "file",
            "stretch",
        )
        .sortWithinPartitions("file", "position")
    )
    return OpenedPackages(
        index.where("chunk_no IS NULL"), map_rows(chunks, _read_chunks, _CHUNK_SCHEMA)
    )


def list_packages(spark: SparkSession, root: str) -> DataFrame:
    """List the packages currently under `root`."""
    return parse_package_paths(list_files(spark, root), str(Location(spark, root)))


def parse_package_paths(files: DataFrame, root: str) -> DataFrame:
    """Filter `files` under `root` to package paths and derive their `store`, `dataset` and ids.

    `archive_id` is the package's numeric directory name, falling back to a relative path hash.
    `delivery_id` is always that hash, so packages remain distinct even if an archive id is reused.
    Path segments starting with '.' or '_' mark in-progress uploads, which are skipped.
    """
    return (
        files.selectExpr("*", f"split(substr(file, {len(root) + 2}), '/') AS names")
        .where("endswith(file, '.tar') AND size(names) IN (2, 3)")
        .where("NOT exists(names, name -> left(name, 1) IN ('.', '_'))")
        .selectExpr(
            "*", "xxhash64(names) AS delivery_id", "element_at(names, -1) AS name"
        )
        .selectExpr(
            "* EXCEPT (names, name)",
            "coalesce(try_cast(names[1] AS bigint), delivery_id) AS archive_id",
            f"{from_folder_name('names[0]')} AS store",
            f"{from_folder_name('left(name, length(name) - 4)')} AS dataset",
        )
    )


@contextmanager
def unpacked(
    opened: OpenedPackages, private_keys: DataFrame, unwrap: UnwrapFn
) -> Iterator[UnpackedPackages]:
    """Unwrap each package key using the `store_keys` table, and authenticate every chunk.

    Keys are cached in executor memory until the context exits, and unwrapped again if lost.
    """
    manifests = _with_package_keys(opened.outlines, private_keys, unwrap)
    manifests.persist(StorageLevel.MEMORY_ONLY)
    try:
        report = materialize(_build_package_report(manifests, opened.chunks))
        valid_ids = report.where("problem IS NULL").select("delivery_id")
        yield UnpackedPackages(
            report,
            manifests.join(valid_ids, "delivery_id", "left_semi").drop(
                "archive_id", "problem", "n_chunks"
            ),
            join_lookup(opened.chunks, valid_ids, ["delivery_id"], "left_semi"),
        )
    finally:
        manifests.unpersist()


def _build_package_report(manifests: DataFrame, chunks: DataFrame) -> DataFrame:
    chunk_stats = aggregate_by(
        decrypt_chunks(chunks, manifests),
        ["delivery_id"],
        "bool_or(lines IS NULL) AS has_bad_chunk",
        "sum(array_size(lines)) AS n_lines",
    )
    problem_expr = """coalesce(problem, CASE WHEN kind = 'sealed' AND n_chunks = 0 THEN 'missing_chunk'
        WHEN has_bad_chunk THEN 'bad_chunk' END)"""
    detail_exprs = {name: name for name in ("kind", "descriptor", "n_chunks")}
    detail_exprs["n_lines"] = "coalesce(n_lines, 0)"
    return manifests.join(chunk_stats, "delivery_id", "left").selectExpr(
        "delivery_id",
        "archive_id",
        "store",
        "dataset",
        f"{problem_expr} AS problem",
        *(
            f"IF({problem_expr} IS NULL, {expr}, NULL) AS {name}"
            for name, expr in detail_exprs.items()
        ),
    )


def _index_package_files(packages: Iterator[dict]) -> Iterator[dict]:
    """For each package, yield one row per chunk with its offset and size, then a manifest row."""
    for package in packages:
        fs, path = open_in_task(package["file"])
        try:
            with fs.open_input_file(path) as file:
                manifest, chunks = _parse_package(file, package["dataset"])
        except FileNotFoundError:
            manifest, chunks = {"problem": "bad_archive"}, []
        yield from (package | entry for entry in [*chunks, manifest])


def _split_package_bodies(packages: Iterator[dict]) -> Iterator[dict]:
    for package in packages:
        file = pa.BufferReader(package.pop("body") or b"")
        manifest, chunks = _parse_package(file, package["dataset"])
        for chunk in chunks:
            yield package | chunk | {
                "payload": file.read_at(chunk["size"], chunk["position"])
            }
        yield package | manifest


def _parse_package(file: pa.NativeFile, dataset: str) -> tuple[dict, list[dict]]:
    """Return a package's manifest and chunk locations. The list is empty if a chunk is missing."""
    try:
        members = {
            name: (size, offset) for name, offset, size in _iter_tar_members(file)
        }
    except (tarfile.TarError, ValueError):
        return {"problem": "bad_archive"}, []
    descriptor_member, key_member = (
        members.get(f"{dataset}.{ext}") for ext in ("json", "key")
    )
    if not descriptor_member:
        return {"problem": "no_descriptor"}, []
    n_chunks = sum(bool(_CHUNK_NAME_PATTERN.fullmatch(name)) for name in members)
    chunk_members = [members.get(f"chunks/{i + 1}.enc") for i in range(n_chunks)]
    chunks = [
        {"chunk_no": chunk_no, "position": offset, "size": size}
        for chunk_no, (size, offset) in enumerate(
            chunk_members if all(chunk_members) else [], 1
        )
    ]
    manifest = {
        "kind": "sealed" if key_member or chunk_members else "metadata",
        "descriptor": _try_decode_utf8(file.read_at(*descriptor_member)),
        "package_key": key_member and file.read_at(*key_member),
        "n_chunks": len(chunks),
    }
    return manifest, chunks


def _try_decode_utf8(content: bytes) -> str | None:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def _iter_tar_members(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    """Yield each regular file's name, offset and size. Raise `TarError` on a truncated archive."""
    archive = tarfile.open(fileobj=file, mode="r:", encoding="utf-8")
    for member in archive:
        if max(archive.offset, member.offset_data + member.size) > file.size():
            raise tarfile.ReadError("member is cut short")
        if member.isfile():
            yield member.name.removeprefix("./"), member.offset_data, member.size
    if file.read_at(tarfile.BLOCKSIZE, archive.offset) != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("no end-of-archive marker")


def _with_package_keys(
    packages: DataFrame, private_keys: DataFrame, unwrap: UnwrapFn
) -> DataFrame:
    joined = join_lookup(
        packages, private_keys.select("store", "private_key"), ["store"], "left"
    )
    # Range partitioning colocates packages that share a private key but still splits large stores.
    parallelism = packages.sparkSession.sparkContext.defaultParallelism
    partitioned = joined.repartitionByRange(
        parallelism, "store", "delivery_id"
    ).sortWithinPartitions("store")
    return map_rows(partitioned, partial(_unwrap_keys, unwrap), _MANIFEST_SCHEMA)


def _unwrap_keys(unwrap: UnwrapFn, packages: Iterator[dict]) -> Iterator[dict]:
    unwrap = with_private_key_cache(unwrap)
    for package in packages:
        if package["kind"] == "sealed":
            package["package_key"], package["problem"] = _unwrap_package_key(
                unwrap, package["private_key"], package["package_key"]
            )
        yield package


def _unwrap_package_key(
    unwrap: UnwrapFn, private_key: str | None, wrapped_key: bytes | None
) -> tuple[bytes | None, str | None]:
    """Return `(key, None)` on success or `(None, problem)` on failure.

    Unwrapping is attempted even without a package key, because store key errors take precedence.
    """
    if not private_key:
        return None, "no_store_key"
    try:
        key = unwrap(private_key, wrapped_key or b"")
    except ValueError:
        return None, "no_store_key"
    return (
        (key, None)
        if wrapped_key and len(key or b"") == _KEY_BYTES
        else (None, "bad_package_key")
    )


def _read_chunks(chunks: Iterator[dict]) -> Iterator[dict]:
    for archive_path, archive_chunks in groupby(chunks, key=itemgetter("file")):
        fs, path = open_in_task(archive_path)
        with fs.open_input_file(path) as file:
            for chunk in archive_chunks:
                yield chunk | {
                    "payload": file.read_at(chunk["size"], chunk["position"])
                }
