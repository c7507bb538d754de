"""Cone pruning: find the cones that may contain a vector meeting a query's score threshold.

A cone is the set of vectors that share the same nearest axis. Two lower bounds on angular distance
are used for pruning. The first is the query's angle to the axis minus the cone's radius. The second
is the angle to the hyperplane bisecting that axis and the query's nearest axis, which remains
effective when a few outliers inflate the radius.
"""

import numpy as np

from pagekin.functions.scores import MIN_POSITIVE_SCORE

# Tolerance well above the error of an angle computed from a double-precision cosine.
_ANGLE_MARGIN = 1e-5


def order_by_nearest_neighbor(axes: np.ndarray) -> np.ndarray:
    """Greedily order unit axes so that each is followed by its nearest unvisited neighbor."""
    similarities, order = axes @ axes.T, [0]
    for _ in axes[1:]:
        similarities[:, order[-1]] = -np.inf
        order.append(int(similarities[order[-1]].argmax()))
    return axes[order]


def find_candidate_cones(
    unit_queries: np.ndarray,
    min_scores: np.ndarray,
    axes: np.ndarray,
    min_cosines: np.ndarray,
) -> np.ndarray:
    """Return a query-by-cone mask of the cones where a member may meet the query's minimum score.

    Args:
        unit_queries: L2-normalized query vectors. A NaN query matches no cones.
        min_cosines: for each cone, the lowest cosine similarity between a member and its axis.
    """
    similarities = unit_queries @ axes.T
    max_angles = (
        _cosines_to_angles(min_scores - MIN_POSITIVE_SCORE)[:, None] + _ANGLE_MARGIN
    )
    similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
    axis_distances = np.sqrt(
        np.maximum(2 - 2 * axes[similarities.argmax(axis=1)] @ axes.T, 0)
    )
    crosses_boundary = (
        similarity_gaps
        <= np.sin(np.minimum(max_angles, np.pi / 2)) * axis_distances + _ANGLE_MARGIN
    )
    return crosses_boundary & (
        _cosines_to_angles(similarities) - _cosines_to_angles(min_cosines) <= max_angles
    )


def merge_block_ranges(
    is_candidate: np.ndarray, first_blocks: np.ndarray, last_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the blocks of each query's candidate cones as disjoint (query, first, last) ranges."""
    rows, cones = np.nonzero(is_candidate)
    first = first_blocks[cones]
    last = last_blocks[cones]
    first[1:] += (rows[1:] == rows[:-1]) & (first[1:] == last[:-1])
    is_nonempty = first <= last
    return rows[is_nonempty], first[is_nonempty], last[is_nonempty]


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
