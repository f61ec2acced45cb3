"""Detect documents that quote benchmark items, to prevent test data from leaking into training.

Each item-length window gets a SimHash fingerprint. Multi-index hashing retrieves every item within a
Hamming radius of the window, and candidates are verified by exact weighted shingle similarity.

The corpus is scanned once regardless of benchmark size: a bounded-size prefilter (`quote_screen`)
discards texts in which no window can meet the threshold. The few remaining texts are compared with
the items in tiles, each of which loads one block of items and streams texts against it. Items are
never collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regvault.llm.arrays import apply_text_udf, split_batches_by_key, iter_text_slices
from regvault.llm.frames import broadcast_if_small, temp_column_name
from regvault.llm.quote_screen import item_shingles, build_prefilter
from regvault.llm.quote_search import ItemIndex
from regvault.llm.words import hash_words
from regvault.runtime.frames import union_by_name, sum_column
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_on_derived_keys, estimate_task_count

_TEXT_DIGEST = "unhex(sha2(text, 256))"
_MATCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)
# Per-item overhead added to the text size, so that a block of short items also has a bounded index.
_ITEM_BYTES = 1500
_TEXT_BYTES_PER_TILE = 16 * 2**20


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a text window to a benchmark item.

    A window has the same length as the item, truncated at the text boundaries. Its 64-bit
    fingerprint must differ from the item's in at most `radius` bits, and its similarity must be at
    least `min_similarity`. Similarity is the Jaccard similarity over shingles of `shingle_words`
    words, weighted by letter count. Every item with at least one word is searched for.

    A verbatim quote matches at any radius, but a heavily edited one may fall outside it. If `radius`
    is None, candidates come from a shingle index instead, with no false negatives. Each task holds
    about `block_bytes` of items; this setting does not affect the result.
    """

    min_similarity: float = 0.6
    shingle_words: int = 3
    radius: int | None = 15
    block_bytes: int = 4 * 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) that it quotes.

    Each row describes the most similar window within the radius, taking the earliest on ties: its
    zero-based `first_word`, `n_words`, Hamming `distance` and `similarity`. Matching ignores case,
    punctuation and whitespace, and finds windows at any position in a text of any length.

    Null and empty texts never match, and either input may be empty. Null ids are passed through.
    Duplicate documents produce duplicate rows, while duplicate items are deduplicated. Other
    columns are ignored.
    """
    candidates, matches = _find_matches(
        documents.select("doc_id", "text"), benchmark, settings
    )
    return join_on_derived_keys(candidates.drop("text"), matches, ["digest"]).drop(
        "digest"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the rows of `documents` that have no `find_contamination` match, unchanged."""
    _, matches = _find_matches(documents.select("text"), benchmark, settings)
    join_key = temp_column_name()
    contaminated = broadcast_if_small(matches.selectExpr(f"digest AS {join_key}"))
    return (
        documents.withColumn(join_key, F.expr(_TEXT_DIGEST))
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that pass the prefilter and their matches, both keyed by `digest`."""
    non_null_items = benchmark.where("text IS NOT NULL").selectExpr(
        "bigint(item_id)", "text"
    )
    items = materialize(non_null_items.distinct())
    n_bytes = sum_column(items, "octet_length(text)")
    prefilter = build_prefilter(
        items, n_bytes, settings.shingle_words, settings.min_similarity
    )
    filtered = documents.where(apply_text_udf(prefilter.may_quote, "boolean"))
    candidates = materialize(filtered.selectExpr("*", f"{_TEXT_DIGEST} AS digest"))
    texts = materialize(candidates.select("digest", "text").dropDuplicates(["digest"]))

    n_blocks = max(
        math.ceil((n_bytes + _ITEM_BYTES * items.count()) / settings.block_bytes), 1
    )
    scan_bytes = n_blocks * sum_column(texts, "octet_length(text)")
    n_shards = math.ceil(
        estimate_task_count(texts.sparkSession, scan_bytes, _TEXT_BYTES_PER_TILE)
        / n_blocks
    )
    tiles = union_by_name(
        items.selectExpr(
            "*",
            f"pmod(xxhash64(item_id, text), {n_blocks}) AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
        ),
        texts.selectExpr(
            "*",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
            f"pmod(xxhash64(digest), {n_shards}) AS shard",
        ),
    ).selectExpr(
        f"int(block * {n_shards} + shard) AS tile",
        "digest IS NOT NULL AS is_text",
        "* EXCEPT (block, shard)",
    )
    matches = (
        tiles.repartitionById(n_blocks * n_shards, "tile")
        .sortWithinPartitions("tile", "is_text")
        .mapInArrow(partial(_search_tiles, settings), from_arrow_schema(_MATCH_SCHEMA))
    )
    return candidates, materialize(matches)


def _search_tiles(
    settings: MatchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one tile's items at a time and stream that tile's texts against the index."""
    current_tile = None
    for (tile, is_text), group in groupby(
        split_batches_by_key(batches, "tile", "is_text"), lambda r: r[0]
    ):
        tile_batches = (batch for _, batch in group)
        if not is_text:
            current_tile = tile
            block = _ItemBlock(pa.concat_batches(list(tile_batches)), settings)
        elif tile == current_tile:
            yield from map(block.matches, tile_batches)


class _ItemBlock:
    """A block of benchmark items with one index per shingle size."""

    def __init__(self, items: pa.RecordBatch, settings: MatchSettings):
        self.item_ids = items["item_id"].to_pylist()
        words = hash_words(items["text"].to_pylist())
        self.indexes = [
            ItemIndex(
                words, shingles, is_selected, settings.min_similarity, settings.radius
            )
            for shingles, is_selected in item_shingles(words, settings.shingle_words)
        ]

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        digests = batch["digest"].to_pylist()
        rows = []
        offset = 0
        for texts in iter_text_slices([batch["text"]]):
            words = hash_words(texts.to_pylist())
            for index in self.indexes:
                for text_idx, item_idx, *window in index.search(words):
                    rows.append(
                        (digests[offset + text_idx], self.item_ids[item_idx], *window)
                    )
            offset += len(texts)
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_MATCH_SCHEMA))
        )
