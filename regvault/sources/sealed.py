"""Decrypt and verify sealed deliveries: chunks of lines, each encrypted separately with AES-256-GCM.

A chunk consists of a 12-byte nonce, the ciphertext and a 16-byte tag. Keys are passed to tasks
through a join, never as literals, so they do not appear in query plans or logs.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from regvault.functions.sql import evaluate_once, let, true_condition_names
from regvault.runtime.frames import aggregate_by
from regvault.runtime.rows import map_rows
from regvault.runtime.skew import join_lookup


def decrypt_lines_expr(payload: str, key: str) -> str:
    """Build a SQL expression that decrypts a chunk into lines, or null if authentication fails.

    The trailing newline is optional.
    """
    plaintext_expr = f"CAST(try_aes_decrypt({payload}, {key}, 'GCM') AS string)"
    return let(
        "IF(element_at(parts, -1) = '', slice(parts, 1, size(parts) - 1), parts)",
        parts=f"split({plaintext_expr}, chr(10), -1)",
    )


def decrypt_chunks(chunks: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Decrypt each chunk into `lines`, which is null if authentication fails or the key is missing."""
    keys_df = deliveries_df.selectExpr("delivery_id", "package_key").where(
        "package_key IS NOT NULL"
    )
    return join_lookup(chunks, keys_df, ["delivery_id"], "left").selectExpr(
        "delivery_id",
        "chunk_no",
        evaluate_once(lines=decrypt_lines_expr("payload", "package_key")),
    )


def compute_content_digests(chunks: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Compute `data_sha256` of each delivery's plaintext, to compare with the producer's checksum.

    SHA-256 cannot be parallelized, so one task streams through a delivery's chunks in order, holding
    only a few in memory. Chunks are shuffled and sorted while still encrypted.
    """
    sorted_chunks_df = (
        chunks.repartition("delivery_id")
        .join(deliveries_df.select("delivery_id", "package_key"), "delivery_id")
        .sortWithinPartitions("delivery_id", "chunk_no")
        .selectExpr(
            "delivery_id", "aes_decrypt(payload, package_key, 'GCM') AS content"
        )
    )
    return map_rows(
        sorted_chunks_df,
        _hash_delivery_chunks,
        "delivery_id bigint, data_sha256 string",
    )


def build_chunk_report(decrypted_df: DataFrame) -> DataFrame:
    """Return one row per decrypted line, plus one row with `ok` set to false per failed chunk."""
    return decrypted_df.selectExpr(
        "delivery_id",
        "chunk_no",
        "posexplode(coalesce(lines, array(NULL))) AS (pos, line)",
    ).selectExpr(
        "delivery_id",
        "chunk_no",
        "IF(line IS NULL, 0, pos + 1) AS line_pos",
        "line IS NOT NULL AS ok",
        "line",
    )


def explode_chunk_lines(decrypted_df: DataFrame) -> DataFrame:
    """Explode chunks into `delivery_lines` rows, with `chunk_no` in the upper 32 bits of `line_no`."""
    return decrypted_df.selectExpr(
        "delivery_id", "chunk_no", "posexplode(lines) AS (pos, line)"
    ).selectExpr("delivery_id", "shiftleft(chunk_no, 32) + pos + 1 AS line_no", "line")


def check_integrity(
    decrypted_df: DataFrame, encrypted_deliveries_df: DataFrame
) -> DataFrame:
    """Return one row for each integrity `rule` that an encrypted delivery violates."""
    chunk_stats_df = aggregate_by(
        decrypted_df,
        ["delivery_id"],
        "bool_or(lines IS NULL) AS has_bad_chunk",
        "min(chunk_no) != 1 OR max(chunk_no) != count(*) AS has_gap",
        "sum(array_size(lines)) AS n_lines",
    )
    rules = {
        "bad_chunk": "has_bad_chunk",
        "missing_chunk": "has_gap",
        "no_lines": "coalesce(n_lines, 0) = 0",
    }
    return (
        encrypted_deliveries_df.selectExpr("delivery_id")
        .join(chunk_stats_df, "delivery_id", "left")
        .selectExpr("delivery_id", f"explode({true_condition_names(rules)}) AS rule")
    )


def _hash_delivery_chunks(chunks: Iterator[dict]) -> Iterator[dict]:
    for delivery_id, delivery_chunks in groupby(chunks, key=itemgetter("delivery_id")):
        digest = hashlib.sha256()
        for chunk in delivery_chunks:
            digest.update(chunk["content"])
        yield {"delivery_id": delivery_id, "data_sha256": digest.hexdigest()}
