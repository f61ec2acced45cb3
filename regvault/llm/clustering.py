"""Exact k-means over integer vectors, using distance bounds to skip most centroid comparisons.

Each vector stores a lower bound on its distance to every centroid other than its own. When
centroids move, the bound is relaxed only as much as `drift_bounds` requires. A vector that is still
strictly closer to its own centroid keeps its assignment; only the rest are scanned. Assignments
therefore match Lloyd's algorithm, and because all sums are integers, they do not depend on how the
vectors are partitioned.

Each round makes one pass over a materialized table and shuffles only one partial sum per cluster
and task. Only the centroids pass through the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.llm.drift_bounds import half_nearest_centroid_distances, loosening
from regvault.llm.frames import numbers, string_array_literal
from regvault.runtime.frames import empty_dataframe, aggregate_by
from regvault.runtime.scratch import materialize

MAX_CENTROID_CELLS = 2**24

_CELLS_PER_BATCH = 2**20
# Relative tolerance on the floating-point bounds, so rounding error never affects an assignment.
_TOLERANCE = 1e-6
_STATE_SCHEMA = "cluster int, distance long, lower double, was_scanned boolean"


@dataclass(frozen=True)
class Clustering:
    """K-means result with the final `centroids` and cluster assignments.

    `members` holds each vector's `cluster` and squared `distance`, and `inertias` sums those
    distances per cluster. `n_scanned` gives, for every assignment pass in order, the number of
    vectors that had to be compared with all centroids.
    """

    members: DataFrame
    centroids: np.ndarray
    inertias: list[int]
    n_scanned: list[int]

    def report(self) -> DataFrame:
        """Return `members` with the cluster inertia, total inertia and centroid digest added."""
        serialized_centroids = (
            ",".join(map(str, centroid)) for centroid in self.centroids.tolist()
        )
        digests = string_array_literal(
            hashlib.sha256(text.encode()).hexdigest() for text in serialized_centroids
        )
        return self.members.selectExpr(
            "*",
            f"get({numbers(self.inertias or [0], 'long')}, cluster) AS cluster_inertia",
            f"{sum(self.inertias)}L AS inertia",
            f"get({digests}, cluster) AS centroid_sha256",
        )


class _ClusterStats(NamedTuple):
    """Per-cluster vector count, vector sum, maximum squared distance (`reaches`) and inertia."""

    sizes: np.ndarray
    sums: np.ndarray
    reaches: np.ndarray
    inertias: list[int]
    n_scanned: int


def quantize(
    embeddings_df: DataFrame, dimensions: int, steps_per_unit: int
) -> DataFrame:
    """Quantize each `embedding` with `floor(steps_per_unit * x)`, returning `vec_id` and `vector`.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Other columns are ignored.
    """
    is_finite = "coalesce(abs(double(x)) < double('inf'), false)"
    return embeddings_df.where(
        f"array_size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite})"
    ).selectExpr(
        "vec_id",
        f"transform(embedding, x -> floor({steps_per_unit} * double(x))) AS vector",
    )


def cluster_vectors(
    vectors_df: DataFrame, n_clusters: int, n_rounds: int, seed: int = 1
) -> Clustering:
    """Run k-means on the (`vec_id`, `vector`) rows returned by `quantize`.

    Centroids are initialized to the vectors with the lowest SHA-256 of `SEED:VEC_ID`, in hash
    order. Each round assigns every vector to its nearest centroid, breaking ties by lowest index,
    and updates each non-empty cluster's centroid to the floor of its mean. A final assignment pass
    follows the last round.

    All rows are clustered and reported, including duplicates and null ids. During initialization,
    null ids sort last and duplicate ids are ordered by vector. With fewer than `n_clusters`
    vectors, there are as many clusters as vectors, so empty input yields none. Other columns are
    ignored. Fails if components are so large that a squared distance could overflow 64 bits.
    """
    vectors_df = vectors_df.selectExpr(
        "vec_id", "CAST(vector AS array<long>) AS vector"
    )
    hash_order = F.expr(f"sha2(concat('{int(seed)}:', vec_id), 256)").asc_nulls_last()
    seed_rows = vectors_df.orderBy(hash_order, "vector").limit(n_clusters).collect()
    centroids = np.array([row.vector for row in seed_rows], np.int64)
    if centroids.size > MAX_CENTROID_CELLS:
        raise ValueError(
            f"the centroids may have {MAX_CENTROID_CELLS} components in all"
        )
    schema = f"{vectors_df.schema.toDDL()}, {_STATE_SCHEMA}"
    if not seed_rows:
        empty_df = empty_dataframe(
            vectors_df.sparkSession, schema.replace(" NOT NULL", "")
        )
        return Clustering(
            empty_df.select("vec_id", "cluster", "distance"), centroids, [], []
        )

    state = vectors_df.selectExpr("*", "0 AS cluster", "0D AS lower")
    bound_decrements = np.zeros(len(centroids))
    n_scanned = []
    for round_no in range(n_rounds + 1):
        assign = partial(
            _assign_clusters,
            centroids,
            bound_decrements,
            half_nearest_centroid_distances(centroids),
        )
        state = materialize(state.mapInArrow(assign, schema))
        stats = _aggregate_cluster_stats(state, *centroids.shape)
        n_scanned.append(stats.n_scanned)
        new_centroids = centroids.copy()
        np.floor_divide(
            stats.sums, stats.sizes, out=new_centroids, where=stats.sizes > 0
        )
        if round_no == n_rounds or (new_centroids == centroids).all():
            break
        radii = np.sqrt(stats.reaches) * (1 + _TOLERANCE)
        centroids, bound_decrements = new_centroids, loosening(
            centroids, new_centroids, radii
        )
    members_df = state.select("vec_id", "cluster", "distance")
    return Clustering(members_df, centroids, stats.inertias, n_scanned)


def _assign_clusters(
    centroids: np.ndarray,
    losses: np.ndarray,
    gaps: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_CELLS_PER_BATCH // max(centroids.shape), 1)
    chunks = (
        input_batch[start : start + chunk_size]
        for input_batch in batches
        for start in range(0, len(input_batch), chunk_size)
    )
    for batch in chunks:
        vectors = _to_matrix(batch["vector"], centroids.shape[1])
        cluster = batch["cluster"].to_numpy().copy()
        lower_bound = batch["lower"].to_numpy() * (1 - _TOLERANCE) - losses[cluster]
        distance = np.square(vectors - centroids[cluster]).sum(axis=1)
        needs_scan = np.sqrt(distance) * (1 + _TOLERANCE) >= np.maximum(
            lower_bound, gaps[cluster]
        )
        cluster[needs_scan], distance[needs_scan], lower_bound[needs_scan] = (
            _find_nearest_centroids(vectors[needs_scan], centroids)
        )
        state = {
            "cluster": cluster,
            "distance": distance,
            "lower": lower_bound,
            "was_scanned": needs_scan,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("vec_id", "vector")} | state
        )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), dimensions)
    max_abs = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    if dimensions * (2 * max_abs) ** 2 >= 2**63:
        raise OverflowError(
            "squared distances would not fit 64 bits; quantize in fewer steps"
        )
    return matrix


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nearest centroid, its squared distance, and the distance to the second nearest."""
    squared_norm_sums = np.square(vectors).sum(axis=1)[:, None] + np.square(
        centroids
    ).sum(axis=1)
    distances = squared_norm_sums - 2 * np.einsum("vd,cd->vc", vectors, centroids)
    nearest_indices = np.arange(len(vectors)), distances.argmin(axis=1)
    other_distances = distances.astype(float)
    other_distances[nearest_indices] = np.inf
    return (
        nearest_indices[1],
        distances[nearest_indices],
        np.sqrt(other_distances.min(axis=1)),
    )


def _aggregate_cluster_stats(
    state: DataFrame, n_clusters: int, dimensions: int
) -> _ClusterStats:
    sum_exprs = ", ".join(f"sum(vector[{dim}])" for dim in range(dimensions))
    rows = aggregate_by(
        state,
        ["cluster"],
        f"array(count(*), max(distance), {sum_exprs}) AS figures",
        "sum(CAST(distance AS decimal(19, 0))) AS inertia",
        "count_if(was_scanned) AS n_scanned",
    ).collect()
    stats = np.zeros((n_clusters, dimensions + 2), np.int64)
    inertias = [0] * n_clusters
    for row in rows:
        stats[row.cluster], inertias[row.cluster] = row.figures, int(row.inertia)
    n_scanned = sum(row.n_scanned for row in rows)
    return _ClusterStats(stats[:, :1], stats[:, 2:], stats[:, 1], inertias, n_scanned)
