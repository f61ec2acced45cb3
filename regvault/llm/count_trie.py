"""A letter-count trie for finding words at edit distance 1.

Letters are assigned to `N_GROUPS` groups, and level `g` of the trie branches on a word's count of
letters in group `g`. A single edit increments at most one count and decrements at most one, so each
search has a budget of one increment and one decrement.

Each path is packed into an integer with four bits per level. The trie is stored as a sorted array
of paths, where a node is the range of paths that share a prefix.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from regvault.llm.arrays import sizes_to_offsets, splitmix64, expand_runs
from regvault.llm.words import hash_spans

# Thirteen levels take 52 bits, so a path is exactly representable as a double.
N_GROUPS = 13

_BITS_PER_COUNT = 4
_MAX_COUNT = 2**_BITS_PER_COUNT - 1
_BATCH_SIZE = 2**17

# Latin letters in descending order of frequency. Each group pairs a common letter with a rare one.
_LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
_ASCII_GROUPS = np.arange(128) % N_GROUPS
_ASCII_GROUPS[list(_LETTERS_BY_FREQUENCY.encode())] = [
    *range(N_GROUPS),
    *reversed(range(N_GROUPS)),
]


class EncodedWords:
    """Words stored as a flat array of code points with per-word offsets."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.ends = self.starts + self.lengths

    def paths(self) -> np.ndarray:
        """Return each word's trie path. Capping counts at 15 may add candidates but loses none."""
        is_ascii = self.codes < len(_ASCII_GROUPS)
        group = np.where(
            is_ascii, _ASCII_GROUPS[self.codes * is_ascii], self.codes % N_GROUPS
        )
        word_idx, _ = expand_runs(self.lengths)
        counts = np.bincount(
            word_idx * N_GROUPS + group, minlength=len(self.lengths) * N_GROUPS
        )
        place_values = 1 << _BITS_PER_COUNT * np.arange(N_GROUPS)[::-1]
        return np.minimum(counts, _MAX_COUNT).reshape(-1, N_GROUPS) @ place_values

    def end_hashes(self, sizes: np.ndarray) -> np.ndarray:
        """Hash each word's prefix (row 0) and suffix (row 1) of length `sizes`."""
        prefix_hashes = hash_spans(self.codes, self.starts, self.starts + sizes)
        return np.stack(
            [prefix_hashes, hash_spans(self.codes, self.ends - sizes, self.ends)]
        )


def search_trie(
    paths: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run a depth-first search over the trie of sorted `paths`, processing `queries` in batches.

    Yields `(query_idx, start, end)` for each terminated branch. A branch terminates either at a leaf
    within the edit budget, `paths[start:end]`, or at a missing node, in which case `start == end`
    is its insertion point.
    """
    has_budget = np.ones(len(queries), bool)
    stack = [(N_GROUPS - 1, np.arange(len(queries)), queries, has_budget, has_budget)]
    while stack:
        levels_left, *branches = stack.pop()
        if len(branches[0]) > _BATCH_SIZE:
            stack.append((levels_left, *(column[_BATCH_SIZE:] for column in branches)))
        query_idx, target, can_incr, can_decr = _expand_branches(
            *(c[:_BATCH_SIZE] for c in branches), levels_left
        )
        # Once the budget is exhausted the remaining path is fixed, so look up the leaf directly.
        free_bits = np.where(
            can_incr | can_decr, (1 << _BITS_PER_COUNT * levels_left) - 1, 0
        )
        start = paths.searchsorted(target & ~free_bits)
        end = paths.searchsorted(target | free_bits, "right")
        is_active = (start < end) & (free_bits > 0)
        yield query_idx[~is_active], start[~is_active], end[~is_active]
        if is_active.any():
            stack.append(
                (
                    levels_left - 1,
                    *(c[is_active] for c in (query_idx, target, can_incr, can_decr)),
                )
            )


def _expand_branches(
    query_idx: np.ndarray,
    target: np.ndarray,
    can_incr: np.ndarray,
    can_decr: np.ndarray,
    levels_left: int,
) -> tuple[np.ndarray, ...]:
    """Expand each branch with its count unchanged and, if the budget allows, plus or minus one."""
    count = target >> _BITS_PER_COUNT * levels_left & _MAX_COUNT
    allowed = [
        can_decr & (count > 0),
        np.ones_like(can_decr),
        can_incr & (count < _MAX_COUNT),
    ]
    choice, parent = np.nonzero(allowed)
    delta = choice - 1
    return (
        query_idx[parent],
        target[parent] + (delta << _BITS_PER_COUNT * levels_left),
        can_incr[parent] & (delta <= 0),
        can_decr[parent] & (delta >= 0),
    )


class CountTrie:
    """An index of distinct words that supports lookups at edit distance 1.

    A leaf can hold a large number of anagrams. A single edit preserves either the first or the last
    half of the shorter word, so candidates are looked up by prefix and suffix hash instead of by
    scanning the leaf.
    """

    def __init__(self, words: list[str]):
        self.words = EncodedWords(words)
        self.leaves, leaf_idx = np.unique(self.words.paths(), return_inverse=True)
        affix_hashes, word_idx = _prefix_suffix_keys(self.words)
        self.by_half = []
        for hashes in affix_hashes:
            keys = hashes + splitmix64(leaf_idx[word_idx].astype(np.uint64))
            order = np.argsort(keys)
            self.by_half.append((keys[order], word_idx[order]))

    def near_words(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique (query index, word index) pairs at edit distance 1."""
        queries = EncodedWords(words)
        query_hashes = queries.end_hashes(queries.lengths // 2)
        for query_idx, leaf_idx in self._leaves_in_reach(queries):
            salt = splitmix64(leaf_idx.astype(np.uint64))
            for is_suffix, (keys, word_idx) in enumerate(self.by_half):
                lookup_keys = query_hashes[is_suffix, query_idx] + salt
                start, end = _equal_range(keys, lookup_keys)
                for pair_idx, offset in _expand_runs_in_blocks(end - start):
                    left_idx = query_idx[pair_idx]
                    right_idx = word_idx[start[pair_idx] + offset]
                    is_match, prefix_len = _compare_word_pairs(
                        queries, left_idx, self.words, right_idx
                    )
                    is_match &= is_suffix == (
                        prefix_len < queries.lengths[left_idx] // 2
                    )
                    yield left_idx[is_match], right_idx[is_match]

    def _leaves_in_reach(
        self, queries: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and leaf indices within the edit budget, searching each distinct path once."""
        paths = queries.paths()
        order = np.argsort(paths)
        unique_paths, run_starts, counts = np.unique(
            paths[order], return_index=True, return_counts=True
        )
        for path_idx, start, end in search_trie(self.leaves, unique_paths):
            path_idx = path_idx[start < end]
            leaf_idx = start[start < end]
            for pair_idx, offset in _expand_runs_in_blocks(counts[path_idx]):
                yield order[run_starts[path_idx[pair_idx]] + offset], leaf_idx[pair_idx]


def _prefix_suffix_keys(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix and suffix hashes, with word indices, for both lengths a query may look up."""
    sizes = [np.maximum(words.lengths - 1, 0) // 2, (words.lengths + 1) // 2]
    word_idx = np.concatenate(
        [np.arange(len(words.lengths)), np.flatnonzero(words.lengths)]
    )
    short_hashes, long_hashes = map(words.end_hashes, sizes)
    return np.hstack([short_hashes, long_hashes[:, words.lengths > 0]]), word_idx


def _equal_range(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    start = keys.searchsorted(lookup_keys)
    end = start.copy()
    is_found = keys.take(start, mode="clip") == lookup_keys
    end[is_found] = keys.searchsorted(lookup_keys[is_found], "right")
    return start, end


def _expand_runs_in_blocks(
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // _BATCH_SIZE, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(sizes)]):
        run_idx, offset = expand_runs(sizes[start:end])
        yield run_idx + start, offset


def _compare_word_pairs(
    left: EncodedWords, left_idx: np.ndarray, right: EncodedWords, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each pair is exactly one edit apart, and its common prefix length."""
    min_len, max_len = np.sort(
        [left.lengths[left_idx], right.lengths[right_idx]], axis=0
    )

    def count_matching(
        left_pos: np.ndarray, right_pos: np.ndarray, step: int, limit: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros_like(limit)
        active = np.flatnonzero(limit)
        n = 0
        while active.size:
            offset = n * step
            active = active[
                left.codes[left_pos[active] + offset]
                == right.codes[right_pos[active] + offset]
            ]
            counts[active] = n = n + 1
            active = active[limit[active] > n]
        return counts

    prefix_len = count_matching(
        left.starts[left_idx], right.starts[right_idx], 1, min_len
    )
    suffix_len = count_matching(
        left.ends[left_idx] - 1, right.ends[right_idx] - 1, -1, min_len - prefix_len
    )
    return prefix_len + suffix_len == max_len - 1, prefix_len
