"""Bounds on how much a centroid update can reduce its distance to a cluster's vectors.

The triangle inequality bounds the decrease by the full centroid drift. A tighter bound is possible
because a cluster's vectors lie within a sphere and the decrease is symmetric around the axis of
movement, so its maximum can be computed in the plane through that axis and the sphere's centre.
See Ryšavý and Hamerly, "Geometric methods to accelerate k-means algorithms", 2016.
"""

import numpy as np


def max_distance_decreases(
    centres: np.ndarray, radii: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Return an upper bound on `|x - old| - |x - new|` over all `x` in each sphere.

    The bound never exceeds the drift, and is negative if the centroid moves away from the sphere.
    """
    displacement = new - old
    if not (drift := np.linalg.norm(displacement)):
        return np.zeros(len(centres))
    # Choose coordinates so that the centroid moves from (0, 1) to (0, -1).
    scale = 2 / drift
    offsets = centres - (old + new) / 2
    projections = offsets @ displacement / drift
    x = (
        np.linalg.norm(offsets - np.outer(projections, displacement / drift), axis=1)
        * scale
    )
    y, r = -projections * scale, radii * scale

    # Points with equal decrease lie on hyperbolas. A sphere that intersects the axis of movement is
    # bounded by the hyperbola whose vertex it touches, any other by the one with a tangent asymptote.
    decreases = np.clip(r - y, 0, 1)
    off_axis = x > r
    x = x[off_axis]
    y = np.where(y > r, y - 1, y)[off_axis]
    r = r[off_axis]
    decreases[off_axis] = (x * r - y * np.sqrt(x * x + y * y - r * r)) / (x * x + y * y)
    return np.minimum(decreases, 1) * drift


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Bound the decrease in distance from each cluster's vectors to any other centroid.

    `radii` are the radii of the clusters' bounding spheres, centred on the `old` centroids.
    """
    old, new = old.astype(float), new.astype(float)
    max_decreases = np.full(len(old), -np.inf)
    for i, centroid_pair in enumerate(zip(old, new)):
        decreases = max_distance_decreases(old, radii, *centroid_pair)
        decreases[i] = -np.inf
        np.maximum(max_decreases, decreases, out=max_decreases)
    return max_decreases


def half_nearest_centroid_distances(centroids: np.ndarray) -> np.ndarray:
    """Return half the distance from each centroid to its nearest neighbour.

    A vector within that distance of a centroid cannot be closer to any other centroid.
    """
    centroids = centroids.astype(float)
    nearest_distances = []
    for i, centroid in enumerate(centroids):
        distances = np.linalg.norm(centroids - centroid, axis=1)
        nearest_distances.append(np.delete(distances, i).min(initial=np.inf))
    return np.array(nearest_distances) / 2
