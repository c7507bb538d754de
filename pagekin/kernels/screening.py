"""Cheaply prune most pairs of a large tile without dropping any true match.

Two bounds are used. Candidates are clustered around centers, and by the triangle inequality a
candidate near a center that is far from the query is also far from the query. The rest are scored
in float32, whose error is below a known margin. Exact scoring then runs only on the few candidates
that remain. Unclustered data benefits from the second bound only.
"""

from collections.abc import Iterator

import numpy as np

from pagekin.kernels.arrays import (
    dot_selected_rows,
    iter_row_slices,
    find_run_starts,
    normalize_rows,
)
from pagekin.kernels.kmeans import fit_centers
from pagekin.kernels.ranking import MatchCriteria

_MIN_SIDE_ROWS = 1024
_MIN_PAIRS = 8_000_000
_MIN_SELECTIVE_SCORE = 0.7
_BATCH_ROWS = 64
_MAX_CENTERS = 128
_ROWS_PER_CENTER = 64
_TRAINING_ROWS_PER_CENTER = 12
_INITIAL_PROBE_ROWS = 512


def should_prefilter(
    n_queries: int, n_candidates: int, criteria: MatchCriteria
) -> bool:
    """Return whether the tile is large enough and the criteria selective enough to prefilter."""
    has_small_limit = (
        criteria.limit is not None and 8 * criteria.limit <= _INITIAL_PROBE_ROWS
    )
    is_selective = has_small_limit or criteria.min_score >= _MIN_SELECTIVE_SCORE
    has_small_side = min(n_queries, n_candidates) < _MIN_SIDE_ROWS
    return (
        is_selective and not has_small_side and n_queries * n_candidates >= _MIN_PAIRS
    )


class CandidatePrefilter:
    """Shortlists the candidates that may match each batch of similar queries."""

    def __init__(
        self, queries: np.ndarray, candidates: np.ndarray, criteria: MatchCriteria
    ):
        self._goal = criteria
        self._queries = _normalize_float32(queries)
        self._candidates = _normalize_float32(candidates)
        self._margin = 4 * (candidates.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def contenders(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted query and candidate indices per batch. Each query is in one batch."""
        centers = _fit_sample_centers(self._candidates)
        cluster_ids, similarities = _assign_to_centers(self._candidates, centers)
        radii = _cosines_to_angles(similarities - self._margin)

        for rows in _batch_queries_by_center(
            *_assign_to_centers(self._queries, centers)
        ):
            center_angles = _cosines_to_angles(
                self._queries[rows] @ centers.T + self._margin
            )
            # Probe the nearest clusters first to bound the distance to each query's worst match.
            nearest = np.argpartition(
                center_angles[0, cluster_ids], _INITIAL_PROBE_ROWS
            )
            _, thresholds = self._estimate(rows, np.sort(nearest[:_INITIAL_PROBE_ROWS]))
            min_radii = (center_angles - _cosines_to_angles(thresholds)[:, None]).min(
                axis=0
            )
            yield rows, self._promising(
                rows, _ensure_non_empty(np.flatnonzero(radii >= min_radii[cluster_ids]))
            )

    def _promising(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the candidates whose approximate score meets the threshold of any given query."""
        approx_scores, thresholds = self._estimate(rows, columns)
        return _ensure_non_empty(
            columns[(approx_scores >= thresholds[:, None]).any(axis=0)]
        )

    def _estimate(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate scores and a per-query threshold that every true match meets."""
        queries = self._queries[rows]
        limit = self._goal.limit
        approx_scores = dot_selected_rows(queries, self._candidates, columns)
        for exclusion in self._goal.exclusions:
            exclusion.strike(approx_scores, rows, columns)

        thresholds = self._goal.lowest(rows)
        if limit is not None and len(columns) >= (n_groups := 8 * limit):
            truncated_scores = approx_scores[:, : len(columns) // n_groups * n_groups]
            group_maxima = truncated_scores.reshape(len(rows), -1, n_groups).max(axis=1)
            kth_scores = np.partition(group_maxima, -limit, axis=1)[:, -limit]
            # A candidate that cannot be normalized scores zero, which must not count as a match.
            thresholds = np.where(
                kth_scores > 0, np.maximum(kth_scores, thresholds), thresholds
            )
        thresholds = np.where(queries.any(axis=1), thresholds - self._margin, 1)
        return approx_scores, thresholds.astype(np.float32)


def _normalize_float32(matrix: np.ndarray) -> np.ndarray:
    """Return float32 unit vectors, with zeros for rows that cannot be normalized."""
    unit_vectors = np.empty(matrix.shape, np.float32)
    for row_slice in iter_row_slices(*matrix.shape):
        unit_vectors[row_slice] = normalize_rows(matrix[row_slice])
    unit_vectors[np.isnan(unit_vectors[:, 0])] = 0
    return unit_vectors


def _fit_sample_centers(unit_vectors: np.ndarray) -> np.ndarray:
    n_centers = min(len(unit_vectors) // _ROWS_PER_CENTER, _MAX_CENTERS)
    rng = np.random.default_rng(0)
    sample = rng.choice(unit_vectors, n_centers * _TRAINING_ROWS_PER_CENTER).astype(
        float
    )
    sample[~sample.any(axis=1), 0] = 1
    return fit_centers(normalize_rows(sample), n_centers, rng).astype(np.float32)


def _assign_to_centers(
    unit_vectors: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest center and its cosine similarity to that center."""
    cluster_ids = np.empty(len(unit_vectors), np.int64)
    similarities = np.empty(len(unit_vectors), np.float32)
    for row_slice in iter_row_slices(len(unit_vectors), len(centers)):
        cosines = unit_vectors[row_slice] @ centers.T
        cluster_ids[row_slice], similarities[row_slice] = cosines.argmax(
            axis=1
        ), cosines.max(axis=1)
    return cluster_ids, similarities


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _batch_queries_by_center(
    cluster_ids: np.ndarray, similarities: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of queries with the same nearest center and a similar distance to it."""
    order = np.lexsort((-similarities, cluster_ids))
    for cluster_rows in np.split(order, find_run_starts(cluster_ids[order])[1:]):
        yield from map(
            np.sort, np.array_split(cluster_rows, -(-len(cluster_rows) // _BATCH_ROWS))
        )


def _ensure_non_empty(columns: np.ndarray) -> np.ndarray:
    return columns if len(columns) else np.zeros(1, dtype=np.int64)
