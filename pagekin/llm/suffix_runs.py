"""Front coding and loser-tree merging of sorted runs with longest common prefix (LCP) arrays.

The merge follows Bingmann, Eberle and Sanders (2017), "Engineering Parallel String Sorting", and
the exchange format Bingmann, Sanders and Schimek (2020), "Communication-Efficient String Sorting".
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard

# Sentinel LCP for an exhausted run, so that it loses every comparison.
_EXHAUSTED = -1
_COMPRESSION_LEVEL = 6


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes."""
    end = min(len(one), len(other))
    if known == end or one[known] != other[known]:
        return known
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


class Run(NamedTuple):
    """A run of strings sorted in ascending order.

    Attributes:
        shared: the LCP length of each string with its predecessor; 0 for the first string.
        records: a structured array with the payload of each string.
    """

    strings: list[bytes]
    shared: np.ndarray
    records: np.ndarray

    @classmethod
    def sort(cls, strings: Sequence[bytes], records: np.ndarray) -> "Run":
        """Build a run from unsorted strings and their records."""
        order = sorted(range(len(strings)), key=strings.__getitem__)
        ordered = [strings[row] for row in order]
        lcps = np.fromiter(
            map(common_prefix, [b"", *ordered], ordered), np.int32, len(order)
        )
        return cls(ordered, lcps, records[order])

    def take(self, indices: np.ndarray) -> "Run":
        """Select the strings at ascending ``indices``, deriving LCPs without comparing bytes."""
        if len(indices) == 0:
            return Run([], self.shared[:0], self.records[:0])
        lcps = np.minimum.reduceat(
            self.shared[: indices[-1] + 1], np.append(0, indices[:-1] + 1)
        )
        return Run(
            [self.strings[row] for row in indices.tolist()], lcps, self.records[indices]
        )


class FrontCoder:
    """Serializes runs, omitting the prefix each string shares with its predecessor.

    The remainder is compressed using ``sample`` as a dictionary shared by encoder and decoder, so
    a run of a dozen strings compresses nearly as well as a long one.
    """

    def __init__(self, record_dtype: np.dtype, sample: bytes = b""):
        self._head_type = np.dtype(
            [("shared", "<i4"), ("tail", "<i4"), ("record", record_dtype)]
        )
        dictionary = zstandard.ZstdCompressionDict(
            sample, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
        self._decompressor = zstandard.ZstdDecompressor(dictionary)

    def encode(self, run: Run) -> bytes:
        """Serialize a run to a single binary value."""
        tails = [s[n:] for s, n in zip(run.strings, run.shared.tolist(), strict=True)]
        headers = np.empty(len(tails), self._head_type)
        headers["shared"], headers["record"] = run.shared, run.records
        headers["tail"] = list(map(len, tails))
        # Transpose the headers into byte planes, which are mostly zeros and compress very well.
        planes = headers.view(np.uint8).reshape(-1, headers.itemsize).T.tobytes()
        return self._compressor.compress(
            b"".join([len(tails).to_bytes(4), planes, *tails])
        )

    def decode(self, encoded: bytes) -> Run:
        """Deserialize a run from the output of ``encode``."""
        data = self._decompressor.decompress(encoded)
        header_size = self._head_type.itemsize
        size = int.from_bytes(data[:4]) * header_size
        planes = np.frombuffer(data, np.uint8, size, 4).reshape(header_size, -1)
        headers = np.frombuffer(planes.T.tobytes(), self._head_type)
        strings, string, offset = [], b"", 4 + size
        for lcp, tail_len in zip(
            headers["shared"].tolist(), headers["tail"].tolist(), strict=True
        ):
            string = string[:lcp] + data[offset : offset + tail_len]
            strings.append(string)
            offset += tail_len
        return Run(strings, headers["shared"], headers["record"])


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge one or more runs with an LCP-aware loser tree that never rescans a known prefix.

    Each node stores the run that lost there, and ``head_lcps`` holds the LCP of that run's head
    with the string that beat it. Along the winner's path, that string is the one just emitted,
    whose LCP with the winner's next head is also known. Of two such heads, the one with the longer
    LCP is smaller. Bytes are compared only when the LCPs are equal, starting after the prefix.
    """
    runs = [run for run in runs if run.strings] or runs[:1]
    strings = [string for run in runs for string in run.strings]
    lcps = np.concatenate([run.shared for run in runs]).tolist()
    ends = np.cumsum([len(run.strings) for run in runs]).tolist()
    heads = [0, *ends[:-1]]
    head_lcps = [0] * len(runs)

    def compare_heads(one: int, other: int) -> tuple[int, int]:
        """Return ``(winner, loser)`` for two runs with equal head LCPs; update the loser's LCP."""
        if head_lcps[one] == _EXHAUSTED:
            return one, other
        first = strings[heads[one]]
        second = strings[heads[other]]
        lcp = common_prefix(first, second, head_lcps[one])
        if first[lcp : lcp + 1] > second[lcp : lcp + 1]:
            one, other = other, one
        head_lcps[other] = lcp
        return one, other

    n_runs = len(runs)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    order, merged_lcps, winner = [], [], winners[1]
    for _ in strings:
        order.append(heads[winner])
        merged_lcps.append(head_lcps[winner])
        heads[winner] += 1
        head_lcps[winner] = (
            lcps[heads[winner]] if heads[winner] < ends[winner] else _EXHAUSTED
        )
        node = n_runs + winner
        while node := node >> 1:
            contender = losers[node]
            if head_lcps[contender] > head_lcps[winner]:
                winner, losers[node] = contender, winner
            elif head_lcps[contender] == head_lcps[winner]:
                winner, losers[node] = compare_heads(winner, contender)

    records = np.concatenate([run.records for run in runs])[order]
    return Run(
        [strings[row] for row in order], np.array(merged_lcps, np.int32), records
    )
