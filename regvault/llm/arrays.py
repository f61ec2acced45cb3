"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**18


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one SplitMix64 step, which is bijective."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def to_list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, n_lists: int
) -> pa.Array:
    """Group `values` into one list per parent index. Values must be sorted by parent index."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_slices(
    batches: Iterable[pa.Array], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield batch slices of about `n_bytes` to bound memory usage.

    Individual texts are never split, and nulls become empty strings.
    """
    for batch in batches:
        texts = batch.fill_null("")
        byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        boundaries = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1))
        for start, end in pairwise([*boundaries, len(texts)]):
            yield texts[start:end]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches where their numeric `keys` change, yielding (key values, slice)."""
    for batch in batches:
        key_values = np.stack(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        boundaries = (
            np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0)) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)] if len(batch) else []):
            yield tuple(key_values[:, start].tolist()), batch[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, batching input with `iter_text_slices`."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_slices(batches, n_bytes))

    # Mark the UDF nondeterministic so Catalyst does not inline it into filters on its result.
    return F.arrow_udf(map_slices, return_type).asNondeterministic()(column)
