"""Prefilter that discards text windows that cannot match any benchmark item.

A window's similarity to an item is at most the fraction of its shingles found anywhere in the
benchmark. A Bloom filter never underestimates that fraction, so there are no false negatives. The
prefilter stores no per-item state, which keeps its size bounded regardless of benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regvault.llm.arrays import (
    sizes_to_offsets,
    apply_text_udf,
    to_list_array,
    splitmix64,
    to_struct_array,
    expand_runs,
)
from regvault.llm.words import TokenizedTexts, hash_words, hash_spans
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize

MIN_BITS, MAX_BITS = 2**22, 2**28

_N_BLOOM_HASHES = 4
_ITEM_SUMMARY_TYPE = "struct<n_words long, weight long, bits array<long>>"


class Shingles:
    """All `size`-word shingles, each with its text index (`owner`), hash and weight in letters."""

    def __init__(self, words: TokenizedTexts, size: int):
        counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
        self.size = size
        self.bounds = sizes_to_offsets(counts)
        self.owner, positions = expand_runs(counts)
        starts = words.bounds[self.owner] + positions
        char_offsets = sizes_to_offsets(words.lengths)
        self.hashes = hash_spans(words.hashes, starts, starts + size)
        self.weights = char_offsets[starts + size] - char_offsets[starts]
        self.weight_before = sizes_to_offsets(self.weights)
        self.totals = np.diff(self.weight_before[self.bounds])


def item_shingles(
    items: TokenizedTexts, size: int
) -> Iterator[tuple[Shingles, np.ndarray]]:
    """Yield (shingles, item mask) per shingle size. An item shorter than `size` is one shingle."""
    sizes = np.minimum(np.diff(items.bounds), size)
    for shingle_size in np.unique(sizes[sizes > 0]).tolist():
        yield Shingles(items, shingle_size), sizes == shingle_size


def find_candidate_windows(
    texts: Shingles,
    hits: np.ndarray,
    min_weights: dict[int, int],
    min_similarity: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each item length with the text indices and start offsets of its candidate windows.

    `hits` holds the indices of shingles that may occur in an item. `min_weights` maps each item
    length to its minimum item weight. Windows are sorted and may extend past their text's bounds.
    """
    hit_weights = np.zeros_like(texts.weights)
    hit_weights[hits] = texts.weights[hits]
    cum_hit_weights = sizes_to_offsets(hit_weights)
    text_idx = texts.owner[hits]
    text_start = texts.bounds[text_idx]
    text_end = texts.bounds[text_idx + 1]
    gaps = np.where(np.diff(text_idx, prepend=-1), np.inf, np.diff(hits, prepend=0))
    for n_words, min_weight in min_weights.items():
        size = n_words - texts.size + 1
        # Group windows by their first hit. The window starting at that hit has the most overlap.
        max_overlap = (
            cum_hit_weights[np.minimum(hits + size, text_end)] - cum_hit_weights[hits]
        )
        if not len(
            candidate_hits := np.flatnonzero(max_overlap / min_weight >= min_similarity)
        ):
            continue
        n_windows = np.minimum(gaps[candidate_hits], size).astype(np.intp)
        run_idx, step = expand_runs(n_windows)
        hit_idx = candidate_hits[run_idx]
        starts = hits[hit_idx] - n_windows[run_idx] + 1 + step
        start, end = np.clip(
            [starts, starts + size], text_start[hit_idx], text_end[hit_idx]
        )
        weight = np.maximum(
            texts.weight_before[end] - texts.weight_before[start], min_weight
        )
        is_candidate = (
            cum_hit_weights[end] - cum_hit_weights[start]
        ) / weight >= min_similarity
        yield n_words, text_idx[hit_idx[is_candidate]], (starts - text_start[hit_idx])[
            is_candidate
        ]


@dataclass(frozen=True)
class ShinglePrefilter:
    """Bloom filter bytes (`cells`), plus minimum item weights by shingle size and item length."""

    cells: np.ndarray
    least_weights: dict[int, dict[int, int]]
    min_similarity: float

    def may_quote(self, texts: pa.Array) -> pa.Array:
        """Return whether each text has at least one candidate window."""
        words = hash_words(texts.to_pylist())
        has_candidate = np.zeros(len(texts), bool)
        for size, min_weights in self.least_weights.items():
            shingles = Shingles(words, size)
            hits = np.arange(len(shingles.hashes))
            for probe in range(_N_BLOOM_HASHES):
                bits = _bloom_bit_positions(
                    shingles.hashes[hits], probe, 8 * len(self.cells)
                )
                hits = hits[(self.cells[bits >> 3] >> (bits & 7) & 1) > 0]
            for _, text_idx, _ in find_candidate_windows(
                shingles, hits, min_weights, self.min_similarity
            ):
                has_candidate[text_idx] = True
        return pa.array(has_candidate)


def build_prefilter(
    items: DataFrame, n_bytes: int, shingle_words: int, min_similarity: float
) -> ShinglePrefilter:
    """Build a prefilter for about `n_bytes` of item `text`, collecting at most `MAX_BITS` bits."""
    n_bits = min(max(8 << n_bytes.bit_length(), MIN_BITS), MAX_BITS)
    summary_col = apply_text_udf(
        partial(_summarize_items, shingle_words, n_bits), _ITEM_SUMMARY_TYPE
    )
    summaries = materialize(items.select(summary_col.alias("outline"))).select(
        "outline.*"
    )
    bits = summaries.selectExpr("explode(bits) AS bit").selectExpr(
        "int(bit >> 6) AS cell", "bit"
    )
    bitmasks = aggregate_by(
        bits, ["cell"], "bit_or(1L << int(bit & 63)) AS bits"
    ).toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()

    # Safe to collect: items totalling n words have fewer than sqrt(2 * n) distinct lengths.
    lengths = aggregate_by(summaries.where("n_words > 0"), ["n_words"], "min(weight)")
    min_weights = {}
    for n_words, weight in lengths.collect():
        min_weights.setdefault(min(n_words, shingle_words), {})[n_words] = weight
    return ShinglePrefilter(bitset.view(np.uint8), min_weights, min_similarity)


def _summarize_items(shingle_words: int, n_bits: int, texts: pa.Array) -> pa.Array:
    words = hash_words(texts.to_pylist())
    n_words = np.diff(words.bounds)
    char_offsets = sizes_to_offsets(words.lengths)
    sizes = np.minimum(n_words, shingle_words)
    item_idx, positions = expand_runs(n_words - sizes + (n_words > 0))
    starts = words.bounds[item_idx] + positions
    ends = starts + sizes[item_idx]
    hashes = hash_spans(words.hashes, starts, ends)
    bits = np.stack(
        [
            _bloom_bit_positions(hashes, probe, n_bits)
            for probe in range(_N_BLOOM_HASHES)
        ],
        axis=1,
    )
    return to_struct_array(
        n_words=n_words,
        weight=np.bincount(
            item_idx, char_offsets[ends] - char_offsets[starts], len(texts)
        ).astype(np.int64),
        bits=to_list_array(item_idx.repeat(_N_BLOOM_HASHES), bits.ravel(), len(texts)),
    )


def _bloom_bit_positions(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    return (splitmix64(hashes + np.uint64(probe)) if probe else hashes).view(
        np.int64
    ) & n_bits - 1
