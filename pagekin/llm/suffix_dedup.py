"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sort. Each task sorts the anchored suffixes of a few megabytes of text into a run.
2. Shuffle. Each run is partitioned by bucket (the hash of a suffix's key) and front-coded.
3. Merge. A loser tree merges each bucket's runs and yields the longest common prefix (LCP) of
   adjacent suffixes. Duplicate windows are derived from the LCPs, so matches are always based on
   the actual bytes, never on a hash.

The number of runs and buckets scales with the corpus; their size does not. With more buckets than
``fan_out``, runs go through several levels of merging and repartitioning, so the shuffled row count
grows linearly. Each level deduplicates identical suffixes, so copies of a text do not skew buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import Columns, find_run_starts, to_list_array
from pagekin.limits import Limit
from pagekin.llm.suffix_anchors import SUFFIX_DTYPE, Anchoring, hash_bytes
from pagekin.llm.suffix_runs import FrontCoder, Run, merge_runs
from pagekin.operators.arrow import map_groups, map_partitions
from pagekin.operators.skew import lookup, spread, task_count

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
# A message holds either part of a run or spans already identified as duplicates.
_MESSAGE_SCHEMA = "buckets bigint, lane bigint, run binary, spans binary"

# Bytes of text anchored at a time. In the worst case, every byte starts a suffix.
_SLICE_BYTES = 1 << 18
# Expected sample count of a key that is exactly at the hot-key threshold.
_HOT_KEY_SAMPLE_COUNT = 256
# Number and size of the text excerpts that make up the compression dictionary for runs.
_EXCERPTS, _EXCERPT_BYTES = 256, 1_024


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    reach: int | None = None,
    run_suffixes: int = 100_000,
    fan_out: int = 8_192,
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the corpus.

    Texts are treated as UTF-8 bytes, and substrings never cross text boundaries. Duplicates are
    detected on the original input and all occurrences are removed, including overlapping ones and
    those within a single text. Null text is treated as empty. Each row is a separate text, even
    with a null or duplicate ``doc_id``, so duplicate rows lose their entire text if it has at least
    ``length`` bytes. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    produces empty output.

    Args:
        reach: how far into a substring its anchor may be; with 1, every suffix is sorted.
        run_suffixes: approximate number of suffixes a task holds at a time.
        fan_out: maximum number of partitions a run is split into. Like ``reach`` and
            ``run_suffixes``, it only affects execution, never the result.

    Returns:
        One row per input row with ``doc_id``, ``kept`` (the remaining bytes, which may contain
        partial characters), ``n_bytes``, ``n_removed`` and ``removed`` (the maximal removed spans,
        as ``start`` and ``length``).
    """
    if run_suffixes < 1 or fan_out < 2:
        raise ValueError(
            "A run holds at least one suffix and is cut into at least two parts"
        )
    anchoring = Anchoring.of(length, reach)
    keyed_docs = docs.selectExpr(
        "doc_id AS given_id",
        "nvl(bigint(doc_id), 0) doc_id",
        "xxhash64(text) text_hash",
        "text",
    )
    texts = keyed_docs.filter(f"octet_length(text) >= {int(length)}").drop("given_id")
    n_bytes = texts.agg(F.expr("nvl(sum(octet_length(text)), 0)")).first()[0]
    n_runs = math.ceil(2 * n_bytes / (anchoring.reaches[0] + 1) / run_suffixes)

    anchoring = _with_hot_keys(anchoring, texts, run_suffixes / 2)
    excerpts = texts.selectExpr(f"substring(binary(text), 1, {_EXCERPT_BYTES})").take(
        _EXCERPTS
    )
    sample = b"".join(excerpt for (excerpt,) in excerpts)
    sorter = _MergeSort(
        anchoring, run_suffixes, max(n_runs, task_count(docs)), fan_out, sample
    )
    doc_spans = sorter.repeated_spans(texts).groupBy(*_TEXT_KEY_COLUMNS)
    doc_spans = doc_spans.agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS spans")
    )
    deduplicated = lookup(keyed_docs, doc_spans, _TEXT_KEY_COLUMNS, "left").withColumn(
        "cut",
        _remove_spans(F.expr("if(spans IS NULL, NULL, binary(text))"), F.col("spans")),
    )
    return deduplicated.selectExpr(
        "given_id AS doc_id",
        "coalesce(cut.kept, binary(text), X'') AS kept",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(cut.removed, 0L, (total, span) -> total + span.length) AS n_removed",
        "cut.removed",
    )


def decode_kept_text(separator: str = "") -> Column:
    """Decode the output of ``remove_repeated_strings``, joining segments with ``separator``.

    Partially removed characters are dropped. Each segment between removed spans is decoded
    separately, since leftover bytes from two characters could otherwise combine into a third.
    """

    def decode_row(kept: bytes, removed: list[dict]) -> str:
        offsets, n_removed = [0], 0
        for span in removed:
            offsets.append(span["start"] - n_removed)
            n_removed += span["length"]
        segments = (kept[start:end] for start, end in pairwise([*offsets, None]))
        return separator.join(
            filter(None, (seg.decode(errors="ignore") for seg in segments))
        )

    @F.arrow_udf("string")
    def decode(kept: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_row, kept.to_pylist(), removed.to_pylist()), pa.string()
        )

    return decode("kept", "removed")


@dataclass(frozen=True)
class _MergeSort:
    """A multi-level distributed merge sort of suffixes.

    Messages are partitioned by ``buckets``, a bucket range, and ``lane``, a salt that spreads the
    work for that range across tasks. A range has one lane per bucket, and each level narrows the
    ranges by the same factor, down to a single bucket.
    """

    anchoring: Anchoring
    run_suffixes: int
    n_buckets: int
    fan_out: int
    sample: bytes

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping spans whose union is exactly the duplicate windows."""
        n_levels = 1
        while self.fan_out**n_levels < self.n_buckets:
            n_levels += 1
        factor = math.ceil(self.n_buckets ** (1 / n_levels))
        widths = [factor**level for level in reversed(range(n_levels))]

        def map_lanes(messages: DataFrame, kernel, schema: str) -> DataFrame:
            # Merging is CPU-heavy per byte, so set the partition count to prevent coalescing.
            n_partitions = max(task_count(texts), min(self.n_buckets, self.fan_out))
            partitioned = messages.repartition(n_partitions, "buckets", "lane")
            return map_groups(partitioned, ["buckets", "lane"], kernel, schema)

        # A deterministic row order ensures that a retried task produces the same messages.
        sorted_texts = spread(texts).sortWithinPartitions("text_hash", "doc_id")
        messages = map_partitions(
            sorted_texts, partial(self._sort, widths[0]), _MESSAGE_SCHEMA
        )
        for width in widths[1:]:
            messages = map_lanes(messages, partial(self._relay, width), _MESSAGE_SCHEMA)
        return map_lanes(messages, self._resolve, _SPAN_SCHEMA)

    def _sort(self, width: int, batches: Iterator[pa.Table]) -> Iterator[Columns]:
        strings, records = [], []
        for text_slice in _iter_slices(batches, self.anchoring.length):
            for suffixes, keys in text_slice.suffixes(self.anchoring):
                strings += self.anchoring.strings(text_slice.data, suffixes)
                records.append(text_slice.located(suffixes, keys % self.n_buckets))
            if len(strings) >= self.run_suffixes:
                yield self._parcels(
                    Run.sort(strings, np.concatenate(records)), [], width
                )
                strings, records = [], []
        if strings:
            yield self._parcels(Run.sort(strings, np.concatenate(records)), [], width)

    def _relay(self, width: int, messages: pa.Table) -> Iterator[Columns]:
        yield self._parcels(*self._merged(messages), width)

    def _resolve(self, messages: pa.Table) -> Iterator[Columns]:
        run, known_spans = self._merged(messages)
        run, duplicates = self.anchoring.without_copies(run)
        new_spans = [
            self._spans(duplicates),
            self._spans(self.anchoring.repeated_windows(run)),
        ]
        spans = np.concatenate([*known_spans, *new_spans])
        yield {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}

    def _parcels(self, run: Run, known_spans: list[np.ndarray], width: int) -> Columns:
        """Partition a run into messages, one per range of ``width`` buckets.

        Known duplicate spans are forwarded unchanged and can be routed to any range.
        """
        run, duplicates = self.anchoring.without_copies(run)
        ranges = run.records["bucket"] // width
        order = np.argsort(ranges, kind="stable")
        starts = find_run_starts(ranges[order])
        coder = FrontCoder(SUFFIX_DTYPE, self.sample)
        runs = [coder.encode(run.take(rows)) for rows in np.split(order, starts)[1:]]
        spans = [
            chunk.tobytes()
            for chunk in (*known_spans, self._spans(duplicates))
            if len(chunk)
        ]
        hashes = hash_bytes([*runs, *spans])
        span_ranges = hashes[len(runs) :] % self.n_buckets // width
        return {
            "buckets": np.append(ranges[order[starts]], span_ranges),
            "lane": (hashes >> 32) % width,
            "run": runs + [None] * len(spans),
            "spans": [None] * len(runs) + spans,
        }

    def _spans(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the byte spans covered by the suffixes' windows, merging consecutive windows."""
        first = suffixes["anchor"] - suffixes["far"]
        last = suffixes["anchor"] - suffixes["near"]
        order = np.lexsort((first, suffixes["text_hash"], suffixes["doc_id"]))
        text_keys = suffixes[_TEXT_KEY_COLUMNS][order]
        first = first[order]
        last = last[order]
        is_start = np.ones(len(order), bool)
        is_start[1:] = (text_keys[1:] != text_keys[:-1]) | (first[1:] != last[:-1] + 1)
        spans = np.empty(is_start.sum(), _SPAN_DTYPE)
        spans[_TEXT_KEY_COLUMNS], spans["start"] = text_keys[is_start], first[is_start]
        spans["end"] = last[np.roll(is_start, -1)] + self.anchoring.length
        return spans

    def _merged(self, messages: pa.Table) -> tuple[Run, list[np.ndarray]]:
        """Merge the messages' runs and collect their spans, independent of arrival order."""
        encoded, spans = (
            sorted(messages[name].drop_null().to_pylist()) for name in ("run", "spans")
        )
        runs = map(FrontCoder(SUFFIX_DTYPE, self.sample).decode, encoded)
        merged = merge_runs([Run.sort([], np.empty(0, SUFFIX_DTYPE)), *runs])
        return merged, [np.frombuffer(chunk, _SPAN_DTYPE) for chunk in spans]


class _TextSlice:
    """Concatenated text chunks, built from ``(doc_id, text_hash, offset, bytes)`` tuples."""

    def __init__(self, pieces: list[tuple[int, int, int, bytes]]):
        *locations, texts = zip(*pieces, strict=True)
        self._ids, self._hashes, self._offsets = map(np.array, locations)
        self._bounds = np.cumsum([0, *map(len, texts)])
        self.data = b"".join(texts)

    def suffixes(self, anchoring: Anchoring) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the suffixes in ``data`` and their key hashes for each anchoring step."""
        return anchoring.refined(
            self.data, anchoring.first_suffixes(self.data, self._bounds)
        )

    def located(self, suffixes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return a copy of the suffixes with their bucket, text key and offset in that text."""
        records = suffixes.copy()
        chunk = self._bounds.searchsorted(suffixes["anchor"], "right") - 1
        records["doc_id"], records["text_hash"] = self._ids[chunk], self._hashes[chunk]
        records["anchor"] += self._offsets[chunk] - self._bounds[chunk]
        records["bucket"] = buckets
        return records


def _iter_slices(batches: Iterable[pa.Table], length: int) -> Iterator[_TextSlice]:
    """Yield slices of bounded size. Chunks of a long text overlap so each window fits in one."""
    chunks, size = [], 0
    for batch in batches:
        keys = zip(
            *(batch[name].to_pylist() for name in _TEXT_KEY_COLUMNS), strict=True
        )
        for key, text in zip(keys, batch["text"], strict=True):
            text = memoryview(text.as_buffer())
            for offset in range(0, len(text) - length + 1, _SLICE_BYTES):
                chunk = text[offset : offset + _SLICE_BYTES + length - 1]
                chunks.append((*key, offset, chunk))
                if (size := size + len(chunk)) >= _SLICE_BYTES:
                    yield _TextSlice(chunks)
                    chunks, size = [], 0
    if chunks:
        yield _TextSlice(chunks)


def _with_hot_keys(
    anchoring: Anchoring, texts: DataFrame, threshold: float
) -> Anchoring:
    """Add each anchoring step's hot keys: those with more than ``threshold`` distinct suffixes.

    Counts are estimated from a sample, and at most ``Limit.BROADCAST_ROWS`` of the hottest keys are
    sent to the tasks. Missing a hot key makes a bucket larger but does not affect correctness.
    """
    fraction = min(_HOT_KEY_SAMPLE_COUNT / threshold, 1)
    sample = texts.filter(f"pmod(text_hash, {1 << 30}) < {fraction * (1 << 30)}")

    def hash_last_step(
        current: Anchoring, batches: Iterator[pa.Table]
    ) -> Iterator[Columns]:
        for text_slice in _iter_slices(batches, current.length):
            suffixes, keys = text_slice.suffixes(current)[-1]
            yield {
                "key": keys,
                "suffix": hash_bytes(current.strings(text_slice.data, suffixes)),
            }

    for _ in anchoring.reaches[1:]:
        hashes = map_partitions(
            sample, partial(hash_last_step, anchoring), "key bigint, suffix bigint"
        )
        counts = (
            hashes.distinct()
            .groupBy("key")
            .count()
            .filter(f"count > {threshold * fraction}")
        )
        hot_keys = counts.orderBy(F.desc("count"), "key").limit(
            Limit.BROADCAST_ROWS.of(texts)
        )
        if len(keys := hot_keys.toArrow()["key"].to_numpy()) == 0:
            break
        anchoring = replace(anchoring, crowded=(*anchoring.crowded, keys))
    return anchoring


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted spans from binary text, returning ``kept`` bytes and merged ``removed`` spans."""

    @F.arrow_udf("kept binary, removed array<struct<start bigint, length bigint>>")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        # Pack the row index into the high bits so a single running maximum handles all rows.
        rows = span_lists.value_parent_indices().to_numpy().astype(np.int64)
        starts, ends = (
            field.to_numpy() + (rows << 32) for field in span_lists.flatten().flatten()
        )
        ends = np.maximum.accumulate(ends)
        is_start = np.ones(len(rows), bool)
        is_start[1:] = starts[1:] > ends[:-1]
        starts = starts[is_start] & 0xFFFFFFFF
        ends = ends[np.roll(is_start, -1)] & 0xFFFFFFFF
        removed = pa.StructArray.from_arrays(
            [starts, ends - starts], ["start", "length"]
        )
        removed = to_list_array(
            removed, np.bincount(rows[is_start], minlength=len(texts))
        )

        kept, offsets = texts.to_pylist(), removed.offsets.to_numpy()
        for row in np.unique(rows):
            row_spans = slice(offsets[row], offsets[row + 1])
            gaps = map(slice, [0, *ends[row_spans]], [*starts[row_spans], None])
            kept[row] = b"".join(kept[row][gap] for gap in gaps)
        kept = pa.array(kept, pa.binary())
        return pa.StructArray.from_arrays([kept, removed], ["kept", "removed"])

    return remove_spans(text, spans)
