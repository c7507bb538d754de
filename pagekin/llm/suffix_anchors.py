"""Select the suffixes of a text to sort, and detect repeated windows from their sort order.

A window is a substring of the minimum repeat length. Each window is represented by one suffix that
starts inside it, at its anchor, which depends only on the window's own bytes. Equal windows
therefore have their anchors at the same offset, and adjacent windows usually share an anchor. A
suffix is truncated at the end of its last window and followed by its left context, the bytes from
the start of its first window up to the anchor. Two windows are equal if and only if the texts match
far enough on both sides of their anchors.

A suffix's key is the prefix that lies within all of its windows. Only suffixes with the same key
can represent equal windows, so the key determines which task merges a suffix. If a key is skewed,
with too many distinct suffixes, their windows are reassigned to nearer anchors with longer keys. At
the last level each window is its own suffix and key, so all suffixes with the same key are equal.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from pagekin.kernels.arrays import find_run_starts
from pagekin.llm.suffix_runs import Run
from pagekin.llm.words import spans, window_hashes

# A suffix represents the windows that start between ``near`` and ``far`` bytes before its anchor.
SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("anchor", "<i4"),
        ("near", "<i4"),
        ("far", "<i4"),
        ("bucket", "<i8"),
    ]
)

_MIN_KEY_BYTES = 24
_ANCHOR_BYTES = 8


@dataclass(frozen=True)
class Anchoring:
    """The scheme that assigns an anchor to each window.

    Attributes:
        length: the window length in bytes.
        reaches: for each level, the number of leading window positions that can be the anchor.
        crowded: for zero or more initial levels, the hashes of the skewed keys whose windows move
            to the next level.
    """

    length: int
    reaches: tuple[int, ...]
    crowded: tuple[np.ndarray, ...] = ()

    @classmethod
    def of(cls, length: int, reach: int | None = None) -> "Anchoring":
        """Create a scheme from an initial ``reach``, by default the widest with a selective key."""
        reach = max(length - _MIN_KEY_BYTES + 1, 1) if reach is None else reach
        if not 1 <= reach <= length:
            raise ValueError(
                f"The reach {reach} must lie between 1 and the length {length}"
            )
        return cls(length, tuple(dict.fromkeys([reach, math.isqrt(reach), 1])))

    def first_suffixes(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return first-level suffixes for all windows of the texts at ``offsets`` in ``data``.

        A window's anchor is its minimizer: the first position in reach with the lowest n-gram hash.
        """
        reach, covered = self.reaches[0], 1
        width = min(_ANCHOR_BYTES, self.length - reach + 1)
        minimizers = (
            window_hashes(np.frombuffer(data, np.uint8).astype(np.uint64), width) << 32
        )
        minimizers |= np.arange(len(data), dtype=np.uint64)
        while step := min(covered, reach - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        window_starts = spans(
            offsets[:-1], np.maximum(np.diff(offsets) - self.length + 1, 0)
        )
        anchors = minimizers[window_starts].astype(np.uint32)
        run_starts = find_run_starts(anchors)
        suffixes = np.zeros(len(run_starts), SUFFIX_DTYPE)
        suffixes["anchor"], suffixes["far"] = (
            anchors[run_starts],
            anchors[run_starts] - window_starts[run_starts],
        )
        suffixes["near"] = (
            suffixes["far"] - np.diff(run_starts, append=len(window_starts)) + 1
        )
        return suffixes

    def refined(
        self, data: bytes, suffixes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split skewed keys, and return the suffixes and key hashes for each level in use."""
        levels = []
        for level, skewed_keys in enumerate(self.crowded):
            keys = self._key_hashes(data, suffixes, level)
            is_skewed = np.isin(keys, skewed_keys)
            levels.append((suffixes[~is_skewed], keys[~is_skewed]))
            suffixes = _add_intermediate_anchors(
                suffixes[is_skewed], self.reaches[level + 1]
            )
        return [
            *levels,
            (suffixes, self._key_hashes(data, suffixes, len(self.crowded))),
        ]

    def strings(self, data: bytes, suffixes: np.ndarray) -> list[bytes]:
        """Return each suffix up to the end of its last window, followed by its left context."""
        return [
            data[anchor : anchor - near + self.length] + data[anchor - far : anchor]
            for anchor, near, far in suffixes[["anchor", "near", "far"]].tolist()
        ]

    def without_copies(self, run: Run) -> tuple[Run, np.ndarray]:
        """Return the deduplicated run and the records of all suffixes that have a duplicate."""
        near = run.records["near"]
        far = run.records["far"]
        is_duplicate = run.shared == self.length - near + far
        is_duplicate[1:] &= near[1:] == near[:-1]
        return (
            run.take(np.flatnonzero(~is_duplicate)),
            run.records[is_duplicate | np.roll(is_duplicate, -1)],
        )

    def repeated_windows(self, run: Run) -> np.ndarray:
        """Return a merged run's suffixes, narrowed to the windows they share with another suffix."""
        run = run.take(
            np.flatnonzero(
                _max_neighbor_lcp(run.shared) + run.records["far"] >= self.length
            )
        )
        near = run.records["near"]
        far = run.records["far"]
        suffix_lengths = (self.length - near).tolist()
        left_contexts = [
            string[length:][::-1]
            for string, length in zip(run.strings, suffix_lengths, strict=True)
        ]
        left_run = Run.sort(left_contexts, np.arange(len(left_contexts)))
        left_ranks = np.argsort(left_run.records)
        near = np.maximum(near, self.length - _max_neighbor_lcp(run.shared))
        far = np.minimum(far, _max_neighbor_lcp(left_run.shared)[left_ranks])

        candidates = np.flatnonzero(near <= far)
        near, far = near[candidates], far[candidates]
        is_repeated = np.zeros((len(candidates), far.max(initial=-1) + 1), np.int8)
        for offset in range(is_repeated.shape[1]):
            active = np.flatnonzero((near <= offset) & (offset <= far))
            rows = candidates[active]
            right_group_ids = np.cumsum(run.shared < self.length - offset)[rows]
            left_group_ids = np.cumsum(left_run.shared < offset)[left_ranks[rows]]
            windows = np.unique_all(right_group_ids << 32 | left_group_ids)
            is_repeated[active, offset] = windows.counts[windows.inverse_indices] > 1

        rows, edges = np.nonzero(np.diff(np.pad(is_repeated, ((0, 0), (1, 1)))))
        repeated = run.records[candidates[rows[::2]]]
        repeated["near"], repeated["far"] = edges[::2], edges[1::2] - 1
        return repeated

    def _key_hashes(self, data: bytes, suffixes: np.ndarray, level: int) -> np.ndarray:
        key_length = self.length - self.reaches[level] + 1
        return hash_bytes(
            [
                data[anchor : anchor + key_length]
                for anchor in suffixes["anchor"].tolist()
            ]
        )


def hash_bytes(strings: Sequence[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each byte string."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings)
    )
    return hashes.view(np.int64)


def _add_intermediate_anchors(suffixes: np.ndarray, reach: int) -> np.ndarray:
    """Split each suffix's windows across anchors placed every ``reach`` bytes before its own."""
    first = suffixes["near"] // reach
    last = suffixes["far"] // reach
    reanchored = np.repeat(suffixes, last - first + 1)
    shifts = spans(first, last - first + 1) * reach
    reanchored["anchor"] -= shifts
    reanchored["near"] = np.maximum(reanchored["near"] - shifts, 0)
    reanchored["far"] = np.minimum(reanchored["far"] - shifts, reach - 1)
    return reanchored


def _max_neighbor_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each string's longest common prefix (LCP) length with any other string in its run.

    The run is sorted, so only adjacent strings need to be checked.
    """
    return np.maximum(lcp, np.roll(lcp, -1))
