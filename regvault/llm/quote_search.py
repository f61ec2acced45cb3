"""Task-local search of texts for matches against one block of benchmark items."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from regvault.llm.arrays import expand_runs
from regvault.llm.quote_screen import Shingles, find_candidate_windows
from regvault.llm.simhash import MAX_WEIGHT, HammingIndex, span_fingerprints
from regvault.llm.words import TokenizedTexts

_QUERIES_PER_BATCH = 2**10

# (item index, text index, start offsets of the windows to verify); None means all windows.
_Candidate = tuple[int, int, np.ndarray | None]


class ItemIndex:
    """A SimHash and shingle index over the selected `items`, which share one shingle size."""

    def __init__(
        self,
        items: TokenizedTexts,
        shingles: Shingles,
        item_mask: np.ndarray,
        min_similarity: float,
        radius: int | None,
    ):
        self.shingles = shingles
        self.min_similarity = min_similarity
        self.chosen = np.flatnonzero(item_mask)
        self.n_words = np.diff(items.bounds)
        self.fingerprints = _window_fingerprints(
            items, items.bounds[:-1], items.bounds[1:]
        )
        self.near = (
            None
            if radius is None
            else HammingIndex(self.fingerprints[item_mask], radius)
        )
        by_weight_desc = self.chosen[np.argsort(-shingles.totals[item_mask])]
        self.least_weights = dict(
            zip(self.n_words[by_weight_desc], shingles.totals[by_weight_desc])
        )
        shingle_idx = np.flatnonzero(item_mask[shingles.owner])
        self.by_hash = shingle_idx[np.argsort(shingles.hashes[shingle_idx])]
        self.keys = shingles.hashes[self.by_hash]

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, int, float]]:
        """Yield each matching text and item, with the word offset, length, Hamming distance and
        similarity of the best window. Ties go to the earliest window."""
        texts = Shingles(words, self.shingles.size)
        hits = np.flatnonzero(_is_in_sorted(self.keys, texts.hashes))
        hit_bounds = hits.searchsorted(texts.bounds)
        candidates = (
            self._near(words, texts, hits) if self.near else self._sharing(texts, hits)
        )
        for item_idx, text_idx, candidate_starts in candidates:
            item_hashes = self._sorted_shingles(item_idx)
            matches = hits[slice(*hit_bounds[text_idx : text_idx + 2])]
            if not len(
                matches := matches[_is_in_sorted(item_hashes, texts.hashes[matches])]
            ):
                continue
            starts, similarities = _window_similarities(
                texts, matches, item_hashes, self.shingles.totals[item_idx]
            )
            if candidate_starts is not None:
                similarities[~np.isin(starts, candidate_starts)] = 0
            if similarities[best := similarities.argmax()] >= self.min_similarity:
                start, end = _window_bounds(
                    words, text_idx, starts[[best]], self.n_words[item_idx]
                )
                (diff_bits,) = (
                    _window_fingerprints(words, start, end)
                    ^ self.fingerprints[item_idx]
                )
                span = start[0] - words.bounds[text_idx], end[0] - start[0]
                yield text_idx, item_idx, *span, int(
                    diff_bits
                ).bit_count(), similarities[best]

    def _near(
        self, words: TokenizedTexts, texts: Shingles, hits: np.ndarray
    ) -> Iterator[_Candidate]:
        """Yield windows whose fingerprint is within the Hamming radius of an equal-length item."""
        for n_words, text_idx, starts in find_candidate_windows(
            texts, hits, self.least_weights, self.min_similarity
        ):
            fingerprints = _window_fingerprints(
                words, *_window_bounds(words, text_idx, starts, n_words)
            )
            pairs = [np.zeros(0, np.int64)]
            for offset in range(0, len(text_idx), _QUERIES_PER_BATCH):
                window_idx, entry_idx, _ = self.near.search(
                    fingerprints[offset : offset + _QUERIES_PER_BATCH]
                )
                item_idx = self.chosen[entry_idx]
                pairs.append(
                    (item_idx * len(text_idx) + offset + window_idx)[
                        self.n_words[item_idx] == n_words
                    ]
                )
            item_idx, window_idx = np.divmod(
                np.unique(np.concatenate(pairs)), max(len(text_idx), 1)
            )
            group_starts = np.flatnonzero(
                np.diff(item_idx, prepend=-1)
                | np.diff(text_idx[window_idx], prepend=-1)
            )
            for offset, end in pairwise([*group_starts, len(item_idx)]):
                yield item_idx[offset], text_idx[window_idx[offset]], starts[
                    window_idx[offset:end]
                ]

    def _sharing(self, texts: Shingles, hits: np.ndarray) -> Iterator[_Candidate]:
        """Yield texts with sufficient shingle overlap with an item, regardless of position."""
        hashes = texts.hashes[hits]
        totals = self.shingles.totals
        key_starts = self.keys.searchsorted(unique_hashes := np.unique(hashes))
        key_idx, step = expand_runs(
            self.keys.searchsorted(unique_hashes, "right") - key_starts
        )
        entries = self.by_hash[key_starts[key_idx] + step]
        matched_weights = np.bincount(
            self.shingles.owner[entries], self.shingles.weights[entries]
        )
        items = np.flatnonzero(matched_weights)
        for item_idx in items[
            matched_weights[items] / totals[items] >= self.min_similarity
        ]:
            matches = hits[_is_in_sorted(self._sorted_shingles(item_idx), hashes)]
            overlap_ratios = (
                np.bincount(texts.owner[matches], texts.weights[matches])
                / totals[item_idx]
            )
            for text_idx in np.flatnonzero(overlap_ratios >= self.min_similarity):
                yield item_idx, text_idx, None

    def _sorted_shingles(self, item_idx: int) -> np.ndarray:
        return np.sort(
            self.shingles.hashes[slice(*self.shingles.bounds[item_idx : item_idx + 2])]
        )


def _is_in_sorted(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return keys.take(keys.searchsorted(hashes), mode="clip") == hashes


def _window_bounds(
    words: TokenizedTexts, text_idx: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    """Return window start and end offsets into `words` as two rows, clipped to the text bounds."""
    text_start = words.bounds[text_idx]
    text_end = words.bounds[text_idx + 1]
    return np.clip(
        text_start + np.stack([starts, starts + n_words]), text_start, text_end
    )


def _window_fingerprints(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Downweight short words, which are the most frequent ones in any language.
    weights = np.clip(words.lengths - 1, 1, MAX_WEIGHT)
    return span_fingerprints(words.hashes, weights, starts, ends)


def _window_similarities(
    texts: Shingles, matches: np.ndarray, item_hashes: np.ndarray, item_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset (possibly negative) and exact weighted Jaccard similarity.

    `item_hashes` holds the item's sorted shingle hashes, with total weight `item_weight`. `matches`
    indexes the shingles of one text that occur in the item. The intersection is a multiset
    intersection: within a window, a shingle counts at most as often as it occurs in the item.
    """
    text_start, text_end = texts.bounds[texts.owner[matches[0]] :][:2]
    matches = matches[np.argsort(texts.hashes[matches], kind="stable")]
    hashes = texts.hashes[matches]
    weights = texts.weights[matches]
    item_counts = np.searchsorted(item_hashes, hashes, "right") - np.searchsorted(
        item_hashes, hashes
    )
    prior_idx = np.arange(len(matches)) - item_counts
    is_surplus = prior_idx >= np.searchsorted(hashes, hashes)
    min_starts = matches - len(item_hashes) + 1
    min_starts[is_surplus] = np.maximum(
        min_starts[is_surplus], matches[prior_idx[is_surplus]] + 1
    )

    starts = np.arange(min_starts.min(), matches.max() + 1)
    added_weights = np.bincount(min_starts - starts[0], weights, len(starts) + 1)
    intersection = np.cumsum(
        added_weights - np.bincount(matches + 1 - starts[0], weights)
    )[:-1]
    bounds = np.clip([starts, starts + len(item_hashes)], text_start, text_end)
    cum_weight_start, cum_weight_end = texts.weight_before[bounds]
    return starts - text_start, intersection / (
        cum_weight_end - cum_weight_start + item_weight - intersection
    )
