"""Weighted MinHash signatures (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).

Each element has its own (weight, rank) plane containing random points, called darts, at unit
density. Darts are derived from hashes, so they are identical for every set. A dart hits a set if it
lies below the set's weight for that element. Each dart maps to one signature coordinate, which keeps
the hit with the lowest rank. The probability that two sets agree on a coordinate equals their
weighted Jaccard similarity. Runtime scales with the sum of the element and coordinate counts rather
than their product.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np

from regvault.llm.arrays import splitmix64, expand_runs
from regvault.llm.words import WeightedSets

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = np.array(
    [
        int(2**64 * p)
        for p in accumulate(math.exp(-1) / math.factorial(n) for n in range(14))
    ],
    np.uint64,
)


def dart_signatures(bags: WeightedSets, n_sets: int, n_hashes: int) -> np.ndarray:
    """Return a signature row of `n_hashes` darts per set. Weights can be any positive numbers."""
    total_weights = np.bincount(bags.owner, bags.weights, n_sets)
    min_ranks = np.full(n_sets * n_hashes, np.inf)
    signatures = np.zeros(n_sets * n_hashes, np.uint64)
    # With this many darts, about one set in eight has an empty coordinate and is retried with more.
    n_darts, is_pending = n_hashes * (math.log(n_hashes) + 2), total_weights > 0
    while is_pending.any():
        set_idx, elements, weights = (column[is_pending[bags.owner]] for column in bags)
        for element_idx, darts, ranks in _generate_darts(
            elements, weights, n_darts / total_weights[set_idx]
        ):
            slots = set_idx[element_idx] * n_hashes + (
                darts % np.uint64(n_hashes)
            ).astype(np.intp)
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_idx]] = darts[min_idx]
        is_pending &= np.isinf(min_ranks).reshape(n_sets, n_hashes).any(axis=1)
        n_darts *= 2
    return signatures.reshape(n_sets, n_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple]:
    """Yield the element index, hash and rank of each dart below its element's weight and rank limit.

    Regions double in size along both axes and are divided into unit-area cells, shaped to minimise
    unnecessary cell visits.
    """
    for weight_level in count():
        if not len(active := np.flatnonzero(weights > 2.0**weight_level - 1)):
            return
        for rank_level in count():
            if not len(active := active[rank_limits[active] > 2.0**rank_level - 1]):
                break
            cell_width = 2.0 ** (weight_level - rank_level)
            n_columns = np.minimum(
                (weights[active] - (2.0**weight_level - 1)) / cell_width,
                2.0**rank_level,
            )
            n_rows = np.minimum(
                (rank_limits[active] - (2.0**rank_level - 1)) * cell_width,
                2.0**weight_level,
            )
            region_hashes = splitmix64(
                elements[active] + np.uint64(weight_level << 16 | rank_level)
            )
            region_idx, darts, heights = _darts_in_regions(
                region_hashes, n_columns, n_rows
            )
            yield active[region_idx], darts, 2.0**rank_level - 1 + heights / cell_width


def _darts_in_regions(
    region_hashes: np.ndarray, n_columns: np.ndarray, n_rows: np.ndarray
) -> tuple:
    """Return the darts within the first `n_columns` by `n_rows` cells of each region."""
    row_region, row = expand_runs(np.ceil(n_rows).astype(np.intp))
    cell_row, column = expand_runs(np.ceil(n_columns).astype(np.intp)[row_region])
    region_idx = row_region[cell_row]
    row = row[cell_row]
    cell_hashes = splitmix64(
        region_hashes[region_idx] + (row << 32 | column).view(np.uint64)
    )
    cell_idx, dart_idx = expand_runs(np.searchsorted(_POISSON_CDF, cell_hashes))
    position_hashes = splitmix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
    x, y = position_hashes.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    region_idx = region_idx[cell_idx]
    y = y + row[cell_idx]
    in_bounds = np.flatnonzero(
        (x + column[cell_idx] < n_columns[region_idx]) & (y < n_rows[region_idx])
    )
    return region_idx[in_bounds], splitmix64(position_hashes[in_bounds]), y[in_bounds]
