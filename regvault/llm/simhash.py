"""SimHash fingerprints of sliding windows, with exact search by Hamming distance."""

from itertools import pairwise, starmap

import numpy as np

from regvault.llm.arrays import sizes_to_offsets, expand_runs

MAX_WEIGHT = 4

_N_BLOCKS, _BLOCK_VALUES = 4, 2**16
_WORDS_AT_ONCE = 2**15


def span_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each word span [start, end). `starts` must be ascending.

    A bit is set if the words whose hashes have that bit make up over half of the span's weight
    (Charikar, 2002). Weights range from 1 to `MAX_WEIGHT`. Overlapping spans share prefix sums, and
    words outside all spans are skipped.
    """
    max_ends = np.maximum.accumulate(ends)
    disjoint_starts = np.maximum(starts, np.concatenate([[0], max_ends[:-1]]))
    splits = np.flatnonzero(
        np.diff(
            sizes_to_offsets(max_ends - disjoint_starts)[:-1] // _WORDS_AT_ONCE,
            prepend=-1,
        )
    )
    fingerprints = np.zeros(len(starts), np.uint64)
    for batch in starmap(slice, pairwise([*splits, len(starts)])):
        disjoint_starts[batch.start] = starts[batch.start]
        span_idx, offsets = expand_runs(max_ends[batch] - disjoint_starts[batch])
        word_idx = disjoint_starts[batch][span_idx] + offsets
        local_bounds = word_idx.searchsorted([starts[batch], ends[batch]])
        fingerprints[batch] = _majority_vote_bits(
            hashes[word_idx], weights[word_idx], *local_bounds
        )
    return fingerprints


def _majority_vote_bits(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the weighted majority of each hash bit within each span.

    Several counters are packed into each uint64; carries cancel when prefix sums are subtracted.
    """
    counter_dtype = np.min_scalar_type((ends - starts).max() * MAX_WEIGHT)
    bits = (
        np.unpackbits(hashes.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .reshape(-1, 64)
    )
    votes = bits.view(np.uint64) * weights.astype(np.uint64)[:, None]
    vote_sums = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
    np.cumsum(votes, axis=0, out=vote_sums[1:])
    weight_sums = sizes_to_offsets(weights)
    half_weight = ((weight_sums[ends] - weight_sums[starts]) >> 1).astype(counter_dtype)
    span_votes = (vote_sums[ends] - vote_sums[starts]).view(counter_dtype)
    return np.packbits(span_votes > half_weight[:, None]).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    Two such fingerprints differ by at most `radius // 4` bits in one of their four 16-bit blocks,
    so each block is indexed under every value within that distance (Norouzi, Punjani and Fleet,
    "Fast search in Hamming space with multi-index hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (
            np.argsort(keys) // len(flip_masks) % len(fingerprints)
        ).astype(np.int32)
        self._bounds = sizes_to_offsets(
            np.bincount(keys, minlength=_N_BLOCKS * _BLOCK_VALUES)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's query index, entry index and distance, once per matching block."""
        keys = _block_keys(queries)
        starts = self._bounds[keys]
        key_idx, offsets = expand_runs(self._bounds[keys + 1] - starts)
        query_idx = key_idx % max(len(queries), 1)
        entry_idx = self._entries[starts[key_idx] + offsets]
        distance = np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
        is_match = distance <= self.radius
        return query_idx[is_match], entry_idx[is_match], distance[is_match]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    blocks = (
        fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T.astype(np.intp, order="C")
    )
    blocks += np.arange(_N_BLOCKS)[:, None] * _BLOCK_VALUES
    return blocks.ravel()
