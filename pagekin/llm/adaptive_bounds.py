"""Incremental assignment of integer points to their nearest codebook entry using distance bounds.

Implements Drake and Hamerly (2012), "Accelerated k-means with Adaptive Distance Bounds".
Each point stores its nearest entry with an upper bound on the distance, the next b entries with
ascending lower bounds, and one outer bound for all other entries. When entries move, the bounds
are relaxed by the distance moved. If the upper bound stays below the z-th lower bound, only the
entries before that one can be the nearest, so only their distances are computed.

Bounds are floats, always rounded outwards, and only used for pruning. The remaining entries are
compared in exact integer arithmetic, so the result is identical to a brute-force search.
"""

from typing import NamedTuple

import numpy as np

# Well above the relative error of a square root and a sum in double precision.
_TOLERANCE = 1e-9
_MAX_DISTANCE = float(np.finfo(np.float32).max)


class Bounds(NamedTuple):
    """Per-point assignments and distance bounds for one codebook.

    Attributes:
        entries: each point's nearest entry, followed by its b tracked entries.
        limits: the upper bound, the b lower bounds and the outer bound, packed into 16 bits each.
    """

    entries: np.ndarray
    limits: np.ndarray

    @property
    def n_tracked(self) -> int:
        """The number of entries, b, that have their own lower bound."""
        return self.entries.shape[1] - 1

    def narrowed(self, n_tracked: int) -> "Bounds":
        """Track fewer entries. Bounds are sorted, so the first dropped is a valid outer bound."""
        return Bounds(self.entries[:, : n_tracked + 1], self.limits[:, : n_tracked + 2])


def to_overflow_safe_integers(*arrays: np.ndarray) -> list[np.ndarray]:
    """Cast integer values to int64, or to Python ints if squared distances could overflow."""
    max_abs = max(int(np.abs(values).max(initial=0)) for values in arrays)
    if 4 * max_abs**2 * arrays[0].shape[-1] < 2**63:
        return [values.astype(np.int64) for values in arrays]
    return [np.frompyfunc(int, 1, 1)(values) for values in arrays]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis, broadcasting the other axes."""
    total = np.zeros(np.broadcast_shapes(points.shape, others.shape)[:-1], points.dtype)
    for dim in range(points.shape[-1]):
        total += (points[..., dim] - others[..., dim]) ** 2
    return total


def init_bounds(points: np.ndarray, codebook: np.ndarray, n_tracked: int) -> Bounds:
    """Compute bounds by brute force. ``n_tracked`` must be less than the number of entries."""
    sq_distances = squared_distances(points[:, None], codebook)
    order = np.argsort(sq_distances, axis=1, kind="stable")[:, : n_tracked + 2]
    bounds = np.full((len(points), n_tracked + 2), np.inf)
    bounds[:, : order.shape[1]] = _sqrt_float64(
        np.take_along_axis(sq_distances, order, axis=1)
    )
    return Bounds(order[:, : n_tracked + 1].astype(np.uint8), _pack_bounds(bounds))


def next_bounds(
    points: np.ndarray,
    codebook: np.ndarray,
    earlier_codebook: np.ndarray,
    earlier: Bounds,
) -> tuple[Bounds, np.ndarray]:
    """Update the assignments and bounds after the codebook entries have moved.

    Returns:
        The new bounds, and the number of tracked entries each point was compared with. That is 0
        if the bounds alone confirmed its assignment, and b + 1 if even the outer bound failed.
    """
    entries = earlier.entries.copy()
    bounds = _unpack_bounds(earlier.limits)
    n_tracked = earlier.n_tracked
    shifts = _sqrt_float64(squared_distances(codebook, earlier_codebook)) * (
        1 + _TOLERANCE
    )
    bounds[:, 0] += shifts[entries[:, 0]]
    bounds[:, 1:-1] -= shifts[entries[:, 1:]]
    bounds[:, -1] -= shifts.max()
    _enforce_monotonic_bounds(bounds)

    ambiguous_rows = np.flatnonzero(bounds[:, 0] >= bounds[:, 1])
    assigned_entries = codebook[entries[ambiguous_rows, 0]]
    bounds[ambiguous_rows, 0] = _sqrt_float64(
        squared_distances(points[ambiguous_rows], assigned_entries)
    ) * (1 + _TOLERANCE)
    depths = (bounds[:, :1] >= bounds[:, 1:]).sum(axis=1)

    for depth in range(1, n_tracked + 1):
        rows = np.flatnonzero(depths == depth)
        # Sort by entry index first so that ties go to the lowest index.
        candidates = np.sort(entries[rows, : depth + 1], axis=1)
        sq_distances = squared_distances(points[rows, None], codebook[candidates])
        order = np.argsort(sq_distances, axis=1, kind="stable")
        entries[rows, : depth + 1] = np.take_along_axis(candidates, order, axis=1)
        bounds[rows, : depth + 1] = _sqrt_float64(
            np.take_along_axis(sq_distances, order, axis=1)
        )
    _enforce_monotonic_bounds(bounds)

    packed = _pack_bounds(bounds)
    rescan_rows = np.flatnonzero(depths > n_tracked)
    entries[rescan_rows], packed[rescan_rows] = init_bounds(
        points[rescan_rows], codebook, n_tracked
    )
    return Bounds(entries, packed), depths


def _sqrt_float64(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(np.float64))


def _enforce_monotonic_bounds(bounds: np.ndarray) -> None:
    """Cap each lower bound at the minimum of the later ones, so it holds for those entries too."""
    bounds[:, :0:-1] = np.minimum.accumulate(bounds[:, :0:-1], axis=1)


def _pack_bounds(bounds: np.ndarray) -> np.ndarray:
    """Keep the high 16 bits of each float32, rounding the upper bound up and the others down."""
    margins = np.append(1 + 1e-6, np.full(bounds.shape[1] - 1, 1 - 1e-6))
    bits = (
        np.clip(bounds * margins, 0, _MAX_DISTANCE).astype(np.float32).view(np.uint32)
    )
    bits[:, 0] += 0xFFFF
    return (bits >> 16).astype(np.uint16)


def _unpack_bounds(packed: np.ndarray) -> np.ndarray:
    return (packed.astype(np.uint32) << 16).view(np.float32).astype(np.float64)
