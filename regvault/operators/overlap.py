"""Compute the pairwise population overlap between the datasets of a store."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regvault.operators.catalog import join_observations
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize

CELLS_PER_BLOCK = 2**18

_COUNTS_SCHEMA = "store string, name_a string, name_b string, n_shared bigint"


def compute_population_overlap(
    datasets: DataFrame, observations: DataFrame, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Count shared units for each overlapping pair of datasets with the same store and `unit_type`.

    A person can appear in hundreds of datasets, so enumerating pairs per unit would explode the row
    count. Instead, units are counted by the set of datasets they belong to. Each task converts
    small blocks of those sets to membership matrices and counts pairs by matrix multiplication.
    """
    memberships = aggregate_by(
        join_observations(datasets.where("unit_type IS NOT NULL"), observations),
        ["store", "unit_type", "unit_id"],
        "sort_array(collect_set(name)) AS names",
    )
    membership_counts = aggregate_by(
        memberships, ["store", "names"], "count(*) AS n_units"
    )

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["store"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                yield from _count_block_overlaps(
                    batch.slice(start, end - start), cells_per_block
                )

    partial_counts = membership_counts.sortWithinPartitions(
        "store", "names"
    ).mapInArrow(count_overlaps, _COUNTS_SCHEMA)
    pair_counts = materialize(
        aggregate_by(
            partial_counts, ["store", "name_a", "name_b"], "sum(n_shared) AS n_shared"
        )
    )
    population_sizes = pair_counts.where("name_a = name_b")
    return (
        pair_counts.where("name_a < name_b")
        .join(
            population_sizes.selectExpr("store", "name_a", "n_shared AS n_a"),
            ["store", "name_a"],
        )
        .join(
            population_sizes.selectExpr("store", "name_b", "n_shared AS n_b"),
            ["store", "name_b"],
        )
        .selectExpr(
            "store",
            "name_a",
            "name_b",
            "n_a",
            "n_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )
    )


def _count_block_overlaps(
    block: pa.RecordBatch, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero upper triangle of M^T W M for a store's membership matrix M and weights W."""
    flattened_names = block["names"].flatten()
    names = flattened_names.unique().sort()
    if len(block) > 1 and len(block) * len(names) > max_cells:
        midpoint = len(block) // 2
        yield from _count_block_overlaps(block.slice(0, midpoint), max_cells)
        yield from _count_block_overlaps(block.slice(midpoint), max_cells)
        return

    matrix = np.zeros((len(block), len(names)))
    row_indices = np.repeat(np.arange(len(block)), block["names"].value_lengths())
    matrix[row_indices, pc.index_in(flattened_names, names).to_numpy()] = 1
    weighted = matrix.T * block["n_units"].to_numpy()
    chunk_size = max(1, max_cells // len(names))
    for offset in range(0, len(names), chunk_size):
        shared_counts = np.triu(
            weighted[offset : offset + chunk_size] @ matrix[:, offset:]
        )
        indices_a, indices_b = np.nonzero(shared_counts)
        yield pa.record_batch(
            {
                "store": pa.repeat(block["store"][0], len(indices_a)),
                "name_a": names.take(indices_a + offset),
                "name_b": names.take(indices_b + offset),
                "n_shared": shared_counts[indices_a, indices_b].astype(np.int64),
            }
        )
