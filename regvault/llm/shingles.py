"""Word shingling and exact weighted Jaccard similarity between bags of shingles."""

import numpy as np
import xxhash

from regvault.llm.arrays import splitmix64, expand_runs
from regvault.llm.words import WeightedSets, count_hashes, hash_words, hash_spans

_CELLS_PER_BATCH = 2**22


def shingle_bags(texts: list[str], size: int) -> WeightedSets:
    """Return each text's shingles of `size` words, weighted by occurrence count.

    A shorter text yields one shingle of all its words. A text with no words is hashed whole.
    """
    words = hash_words(texts)
    n_words = np.diff(words.bounds)
    text_ids, positions = expand_runs(np.maximum(n_words - size, 0) + 1)
    starts = words.bounds[text_ids] + positions
    hashes = hash_spans(
        words.hashes, starts, starts + np.minimum(n_words, size)[text_ids]
    )
    for text_id in np.flatnonzero(n_words == 0):
        hashes[text_ids.searchsorted(text_id)] = xxhash.xxh64_intdigest(
            texts[text_id].encode()
        )
    return count_hashes(text_ids, hashes)


def expand_bags_to_sets(bags: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    """Expand bags to sets with the same overlap, returning a bag id and hash per unit of weight."""
    entry_idx, occurrence = expand_runs(bags.weights)
    return bags.owner[entry_idx], splitmix64(
        bags.elements[entry_idx] + occurrence.view(np.uint64)
    )


def weighted_jaccard_matrix(
    bags: WeightedSets, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute weighted Jaccard similarity between left bags (rows) and right bags (columns)."""
    bag_ids, features = expand_bags_to_sets(bags)
    order = np.argsort(features)
    features = features[order]
    is_duplicate = np.concatenate([[False], features[1:] == features[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = bag_ids[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersection = np.zeros((is_left.sum(), is_right.sum()))
    n_columns = columns.max(initial=-1) + 1
    batch_size = max(_CELLS_PER_BATCH // len(is_left), 1)
    for start in range(0, n_columns, batch_size):
        batch = slice(*columns.searchsorted([start, start + batch_size]))
        incidence = np.zeros(
            (len(is_left), min(batch_size, n_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersection += incidence[is_left] @ incidence[is_right].T
    totals = np.bincount(bag_ids)
    left = np.flatnonzero(is_left)[:, None]
    right = np.flatnonzero(is_right)
    return np.where(
        left == right, 1.0, intersection / (totals[left] + totals[right] - intersection)
    )
