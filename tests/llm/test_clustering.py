"""Tests that k-means with drift bounds matches a brute-force run of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from regvault.llm import clustering, queries
from regvault.llm.clustering import cluster_vectors, quantize
from regvault.llm.drift_bounds import max_distance_decreases
from tests.llm.support import with_conflicting_columns
from tests.support.tables import assert_same_rows, to_multiset, create_df, read_table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], n_clusters: int, n_iterations: int
) -> list[tuple]:
    seeds = sorted(
        rows, key=lambda row: (row[0] is None, digest(f"1:{row[0]}"), row[1])
    )
    centroids = np.array([vector for _, vector in seeds[:n_clusters]])
    vectors = np.array([vector for _, vector in rows])
    for iteration in range(n_iterations + 1):
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(labels) if iteration < n_iterations else ():
            centroids[cluster] = vectors[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            row[0],
            cluster,
            distance,
            min_distances[labels == cluster].sum(),
            min_distances.sum(),
            digests[cluster],
        )
        for row, cluster, distance in zip(rows, labels, min_distances)
    ]


def make_blobs(
    n_vectors: int, dimensions: int, cluster_std: float, scale: float = 1000
) -> list[tuple]:
    rng = np.random.default_rng(5)
    centers = rng.uniform(-scale, scale, (12, dimensions))[
        rng.integers(12, size=n_vectors)
    ]
    return list(enumerate(rng.normal(centers, cluster_std).astype(int).tolist()))


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
def test_distance_decrease_within_sphere_never_exceeds_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    bound_ratios = []
    for _ in range(300):
        centroid, drift = rng.normal(size=(2, dimensions)) * rng.choice(
            [0.1, 1, 5], (2, 1)
        )
        centers = rng.normal(size=(20, dimensions)) * 2
        radii = rng.exponential(size=20)
        radii[0], centers[1] = 0, centroid
        directions = rng.normal(size=(200, 20, dimensions))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        points = (
            centers
            + directions * (radii * rng.choice([1, 1, 0.5], (200, 20)))[..., None]
        )
        decreases = np.linalg.norm(points - centroid, axis=2) - np.linalg.norm(
            points - centroid - drift, axis=2
        )
        bounds = max_distance_decreases(centers, radii, centroid, centroid + drift)
        assert (decreases <= bounds + 1e-9).all()
        bound_ratios += list(bounds / np.linalg.norm(drift))
    assert max(bound_ratios) <= 1 + 1e-9 and np.mean(bound_ratios) < 0.6


def test_sample_embedding_clusters_match_reference_kmeans(spark, sample_dir):
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in read_table(sample_dir, "embeddings")
    ]
    result = queries.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_same_rows(to_multiset(result), reference_kmeans(rows, 16, 3))


def test_geometric_bounds_scan_fewer_vectors_than_max_drift_bounds(spark, monkeypatch):
    rows = make_blobs(3000, 4, 120)
    vectors = create_df(spark, VECTORS_SCHEMA, rows).repartition(3)
    expected = reference_kmeans(rows, 12, 5)
    tight_result = cluster_vectors(vectors, 12, 5)
    assert_same_rows(to_multiset(tight_result.report()), expected)

    def compute_max_drift(old, new, radii):
        drifts = np.linalg.norm(new - old, axis=1)
        return np.array(
            [np.delete(drifts, cluster).max() for cluster in range(len(old))]
        )

    monkeypatch.setattr(clustering, "loosening", compute_max_drift)
    loose_result = cluster_vectors(vectors, 12, 5)
    assert_same_rows(to_multiset(loose_result.report()), expected)
    assert tight_result.n_scanned[1] < loose_result.n_scanned[1]
    assert sum(tight_result.n_scanned) < sum(loose_result.n_scanned)
    assert tight_result.n_scanned[-1] < len(rows) / 3


@pytest.mark.parametrize(
    "rows",
    [
        [(vec_id, [vec_id % 5, vec_id % 3]) for vec_id in range(90)],
        [(vec_id, [7, -7]) for vec_id in range(20)],
        [(1, [0, 0]), (1, [0, 0]), (1, [-9, 4]), (None, [5, 5])],
        [(1, [3, 4])],
        make_blobs(200, 2, 3e6, scale=1e8),
    ],
    ids=["ties", "all equal", "repeated and null ids", "one vector", "beyond doubles"],
)
def test_edge_case_vectors_match_reference_kmeans(spark, rows):
    vectors = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows)
    ).selectExpr("*", "'x' AS cluster")
    assert_same_rows(
        to_multiset(cluster_vectors(vectors, 6, 3).report()),
        reference_kmeans(rows, 6, 3),
    )


def test_drops_invalid_embeddings(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = list(enumerate([[-0.01, 0.99], *invalid]))
    embeddings = with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )
    assert to_multiset(quantize(embeddings, 2, 64)) == {(0, (-1, 63)): 1}

    empty_report = cluster_vectors(quantize(embeddings, 9, 64), 4, 2).report()
    assert empty_report.collect() == [] and len(empty_report.columns) == 6


def test_raises_on_distance_overflow(spark):
    with pytest.raises(PythonException, match="64 bits"):
        cluster_vectors(
            create_df(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [0])]), 2, 1
        )
