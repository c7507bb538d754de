"""Spherical k-means on a bounded sample of unit vectors."""

import numpy as np

from pagekin.functions.scores import MIN_POSITIVE_SCORE
from pagekin.kernels.arrays import normalize_rows
from pagekin.kernels.ranking import quantize_scores

_MAX_ITERATIONS = 10
_BATCH_ROWS = 2048


def find_nearest_centers(unit_vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each vector's nearest center by cosine similarity, breaking ties by lowest index."""
    unit_centers = np.nan_to_num(normalize_rows(centers)).T
    batches = np.split(unit_vectors, range(_BATCH_ROWS, len(unit_vectors), _BATCH_ROWS))
    return np.concatenate(
        [quantize_scores(batch @ unit_centers).argmax(axis=1) for batch in batches]
    )


def add_kmeans_pp_centers(
    unit_vectors: np.ndarray,
    centers: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Add k-means++ centers until there are ``n_clusters`` or every distinct vector has one."""
    centers = list(centers)
    distances = 1 - (
        unit_vectors @ np.nan_to_num(normalize_rows(np.array(centers))).T
    ).max(axis=1)
    while (
        len(centers) < n_clusters
        and (weights := distances * (distances > 2 * MIN_POSITIVE_SCORE)).any()
    ):
        centers.append(
            unit_vectors[rng.choice(len(unit_vectors), p=weights / weights.sum())]
        )
        distances = np.minimum(distances, 1 - unit_vectors @ centers[-1])
    return np.array(centers)


def fit_centers(
    unit_vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit ``n_clusters`` cluster centers, or one per distinct vector if there are fewer."""
    centers = add_kmeans_pp_centers(unit_vectors, unit_vectors[:1], n_clusters, rng)
    for _ in range(_MAX_ITERATIONS):
        labels = find_nearest_centers(unit_vectors, centers)
        sums = np.transpose(
            [np.bincount(labels, dim, len(centers)) for dim in unit_vectors.T]
        )
        centers = np.where(sums.any(axis=1, keepdims=True), sums, centers)
    return normalize_rows(centers)
