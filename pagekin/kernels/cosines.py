"""Pairwise cosine similarity between two blocks of vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pagekin.functions.vectors import LENGTH_MISMATCH_MESSAGE
from pagekin.kernels.arrays import dot_selected_rows, norms, to_matrix
from pagekin.kernels.ranking import NO_SCORE, MatchCriteria, Patch, iter_query_batches
from pagekin.kernels.screening import CandidatePrefilter, should_prefilter


def vector_cosines(
    queries: pa.Table, candidates: pa.Table, goal: MatchCriteria
) -> Iterator[Patch]:
    """Score each query's ``vector`` once, against at least the candidates that ``goal`` requires."""
    left = to_matrix(queries)
    right = to_matrix(candidates)
    if left.shape[1] != right.shape[1]:
        raise ValueError(
            f"{LENGTH_MISMATCH_MESSAGE}: {left.shape[1]} and {right.shape[1]}"
        )
    if should_prefilter(len(left), len(right), goal):
        return iter_cosine_patches(
            left, right, CandidatePrefilter(left, right, goal).contenders()
        )
    return iter_cosine_patches(left, right, iter_query_batches(len(left), len(right)))


def iter_cosine_patches(
    left: np.ndarray,
    right: np.ndarray,
    index_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[Patch]:
    """Yield a ``score`` patch per batch of left and right rows, with ``NO_SCORE`` if undefined."""
    left_norms = norms(left)
    right_norms = norms(right)
    for rows, columns in index_batches:
        with np.errstate(invalid="ignore"):
            scores = dot_selected_rows(left[rows], right, columns)
            patch, column_norms = (
                Patch(rows, columns, {"score": scores}),
                right_norms[columns],
            )
            for band in patch.bands():
                band.values["score"] /= np.outer(left_norms[band.rows], column_norms)
        scores[np.isnan(left_norms[rows])] = NO_SCORE
        scores[:, np.isnan(column_norms)] = NO_SCORE
        yield patch
