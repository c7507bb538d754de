"""Product quantization: compress vectors to one byte per subvector using exact integer k-means.

Between rounds, each vector is stored with the adaptive bounds of all its subvectors. Each round
reads that table, writes the next one and shuffles only the per-task partial sums for each centroid.
Only the codebooks, whose size is fixed by the settings, are sent to the tasks.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.kernels.arrays import (
    Columns,
    column,
    from_bytes,
    take,
    to_bytes,
    to_vector_array,
)
from pagekin.llm.adaptive_bounds import (
    Bounds,
    to_overflow_safe_integers,
    init_bounds,
    next_bounds,
    squared_distances,
)
from pagekin.llm.vector_blocks import all_finite
from pagekin.operators.arrow import map_batches, map_partitions, build_schema
from pagekin.operators.skew import spread
from pagekin.scratch import IterationCheckpointer
from pagekin.sources.tables import SnapshotTable

_STATE_COLUMNS = ("entries", "limits", "depths")
# Drop a bound if it and all later bounds resolve less than this fraction of the subvectors.
_TRACKING_CUTOFF_FRACTION = 0.01
_MIN_TRACKED_BOUNDS = 2
# Arbitrary-precision sums are split into digits of this many bits so Spark can aggregate them.
_DIGIT_BITS = 48


@dataclass(frozen=True)
class Codebooks:
    """A trained product quantizer.

    Attributes:
        entries: integer centroids, indexed by subspace, centroid and dimension.
        scale: the number of integer quantization steps per unit of a vector component.
    """

    entries: np.ndarray
    scale: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Codebooks":
        """Load the given version of the codebooks at ``path``, or the latest by default."""
        entries, scale = SnapshotTable(spark, path).read(version).first()
        return cls(
            *to_overflow_safe_integers(np.array(json.loads(entries), object)), scale
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks as a new version. Older versions are kept to decode existing codes."""
        # JSON preserves the entries exactly, even beyond 64 bits.
        row = json.dumps(self.entries.tolist()), self.scale
        SnapshotTable(spark, path).replace(
            spark.createDataFrame([row], ["entries", "scale"])
        )

    def encode(self, vectors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Compute the ``code`` and ``error`` of new vectors in one pass, without retraining.

        Invalid rows and edge cases are handled as in ``compress_vectors``. The job fails if a
        vector is longer than the codebooks cover, or if the codebooks were trained on empty input.
        """
        if self.entries.size == 0:
            raise ValueError("Codebooks without entries cannot encode")
        n_parts, _, width = self.entries.shape
        too_long_error = F.raise_error(
            f"The codebooks cover only {n_parts * width} components"
        )
        length_check = F.when(F.size("embedding") > n_parts * width, too_long_error)
        rows = _filter_valid_vectors(vectors, keep).withColumn(
            "embedding", length_check.otherwise(F.col("embedding"))
        )
        split_fn = partial(
            _split_into_subvectors, n_parts=n_parts, width=width, scale=self.scale
        )
        return _codes(rows, _Assignment(split_fn, self.entries, None, 0), keep)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Decode each ``code`` to ``vec_id, embedding`` using quantization step midpoints."""
        midpoints = (self.entries.astype(np.float64) + 0.5) / self.scale

        def decode_batch(batch: pa.Table) -> Columns:
            subvectors = midpoints[
                np.arange(len(midpoints)), from_bytes(column(batch, "code"), np.uint8)
            ]
            vectors = to_vector_array(subvectors.reshape(batch.num_rows, -1))
            return {**take(batch, ["vec_id"]), "embedding": vectors}

        schema = build_schema(codes, ["vec_id"], "embedding array<double>")
        return map_batches(codes.select("vec_id", "code"), decode_batch, schema)


class CompressionResult(NamedTuple):
    """The result of ``compress_vectors``.

    Attributes:
        codes: ``vec_id``, ``code`` (one byte per subvector), ``error`` and the ``keep`` columns.
        comparisons: one histogram per round after the first, counting the subvectors compared with
            0 to b tracked centroids. The last bin counts those compared with all centroids.
    """

    codes: DataFrame
    codebooks: Codebooks
    comparisons: list[np.ndarray]


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
    keep: tuple[str, ...] = (),
) -> CompressionResult:
    """Train one codebook per subspace on all vectors, then encode the vectors.

    Each component x is quantized to floor(scale * x). Codebooks are initialized from the vectors
    with the smallest ids. Each round assigns every subvector to its nearest centroid, with ties
    going to the lower index, and updates each non-empty cluster's centroid to the floor of its
    mean. A final assignment produces the codes, and ``error`` is the sum of the subvectors' squared
    distances.

    Rows whose ``embedding`` is null or has a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded to the smallest multiple of ``n_parts`` that fits
    the longest. Rows with a null or duplicate ``vec_id`` are kept; nulls sort last and equal ids
    are ordered by vector. With fewer rows than ``n_entries`` there is one centroid per row, and
    empty input produces no codes. The arithmetic is exact at any magnitude, and ``error`` is null
    if it overflows 64 bits. Extra columns are ignored unless listed in ``keep``.
    """
    if min(n_parts, n_entries, scale) < 1 or n_entries > 256 or n_rounds < 0:
        raise ValueError(
            "Parts, entries and scale must be positive, with at most 256 entries"
        )
    rows = _filter_valid_vectors(vectors, keep)
    seeds, max_length = _collect_initial_rows(rows, n_entries)
    width = -(-max(max_length, 1) // n_parts)
    split_fn = partial(
        _split_into_subvectors, n_parts=n_parts, width=width, scale=scale
    )
    (codebooks,) = to_overflow_safe_integers(split_fn(seeds))

    n_tracked = min(
        max(n_entries // 8, _MIN_TRACKED_BOUNDS), max(seeds.num_rows - 1, 0)
    )
    step = _Assignment(split_fn, codebooks, None, n_tracked)
    state = spread(rows)
    comparisons = []
    checkpointer = IterationCheckpointer()
    schema = build_schema(
        rows, rows.columns, *(f"{name} binary" for name in _STATE_COLUMNS)
    )
    for _ in range(n_rounds):
        state = checkpointer.advance(map_batches(state, step.with_bounds, schema))
        sums, counts, depth_counts = step.totals(state)
        (codebooks,) = to_overflow_safe_integers(
            np.where(counts > 0, sums // np.maximum(counts, 1), step.books)
        )
        if step.earlier_books is not None:
            comparisons.append(depth_counts)
            n_tracked = _choose_num_tracked_bounds(depth_counts)
        step = _Assignment(split_fn, codebooks, step.books, n_tracked)
    return CompressionResult(
        _codes(state, step, keep), Codebooks(codebooks, scale), comparisons
    )


def _filter_valid_vectors(vectors: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    rows = vectors.filter(all_finite(F.col("embedding")))
    return rows.select("embedding", F.struct("vec_id", *keep).alias("kept"))


def _codes(rows: DataFrame, step: "_Assignment", keep: tuple[str, ...]) -> DataFrame:
    schema = build_schema(rows, ["kept"], "code binary", "error bigint")
    return map_batches(rows, step.encoded, schema).select(
        "kept.vec_id",
        "code",
        "error",
        *(F.col("kept")[name].alias(name) for name in keep),
    )


def _collect_initial_rows(rows: DataFrame, count: int) -> tuple[pa.Table, int]:
    """Return the ``count`` rows with the smallest ids, and the maximum vector length overall.

    The minimum ids of the hash buckets give an upper bound on those ids. Filtering on that bound
    first avoids having one task sort the top rows of every partition.
    """
    buckets = rows.groupBy(F.expr(f"pmod(xxhash64(kept.vec_id), {4 * count}) AS class"))
    agg_exprs = F.expr("min(kept.vec_id) AS id"), F.expr("max(size(embedding)) AS size")
    bucket_stats = buckets.agg(*agg_exprs).collect()
    if (
        len(min_ids := sorted(row.id for row in bucket_stats if row.id is not None))
        >= count
    ):
        rows = rows.filter(F.col("kept.vec_id") <= min_ids[count - 1])
    initial_rows = rows.orderBy(F.asc_nulls_last("kept.vec_id"), "embedding").limit(
        count
    )
    return initial_rows.toArrow(), max((row.size for row in bucket_stats), default=0)


def _split_into_subvectors(
    rows: pa.Table, n_parts: int, width: int, scale: int
) -> np.ndarray:
    """Quantize vectors to integers, held exactly as doubles, in shape (n_parts, rows, width)."""
    vectors = column(rows, "embedding")
    padded = np.zeros((rows.num_rows, n_parts * width))
    has_value = np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
    padded[has_value] = vectors.flatten().to_numpy()
    return np.floor(scale * padded).reshape(-1, n_parts, width).swapaxes(0, 1)


def _choose_num_tracked_bounds(depth_counts: np.ndarray) -> int:
    """Choose the next b: the fewest bounds that resolve nearly as many subvectors as now."""
    n_resolved = np.cumsum(depth_counts[:-1])
    n_needed = n_resolved.searchsorted(
        n_resolved[-1] - _TRACKING_CUTOFF_FRACTION * depth_counts.sum()
    )
    return min(max(int(n_needed), _MIN_TRACKED_BOUNDS), len(n_resolved) - 1)


@dataclass(frozen=True)
class _Assignment:
    """K-means step that assigns subvectors to their nearest centroids, using any stored bounds."""

    cut: partial
    books: np.ndarray
    earlier_books: np.ndarray | None
    n_tracked: int

    def with_bounds(self, batch: pa.Table) -> Columns:
        """Return the batch with the updated bounds and search depth of each subvector."""
        state = (
            values.swapaxes(0, 1).reshape(batch.num_rows, -1)
            for values in self._run(batch)
        )
        state_columns = zip(_STATE_COLUMNS, map(to_bytes, state), strict=True)
        return {**take(batch, ["embedding", "kept"]), **dict(state_columns)}

    def encoded(self, batch: pa.Table) -> Columns:
        """Return the code and exact quantization error of each row."""
        nearest = self._run(batch)[0][..., 0]
        centroids = np.take_along_axis(self.books, nearest[..., None], axis=1)
        errors = squared_distances(
            *to_overflow_safe_integers(np.hstack(self.cut(batch)), np.hstack(centroids))
        )
        errors = [error if error < 2**63 else None for error in errors.tolist()]
        return {**take(batch, ["kept"]), "code": to_bytes(nearest.T), "error": errors}

    def totals(self, state: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subvector sum and count per centroid, and a histogram of search depths."""
        n_parts, n_entries, width = self.books.shape
        n_sums = n_parts * n_entries * (width + 1)

        def sum_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
            yield from _split_into_digits(
                sum(map(self._batch_totals, batches), np.zeros(1, object))
            )

        digits = map_partitions(
            state.drop("limits"), sum_partition, "cell int, shift int, digit bigint"
        )
        digit_sums = digits.groupBy("cell", "shift").agg(
            F.expr("sum(digit::decimal(28, 0))")
        )
        cells = np.zeros(n_sums + self.n_tracked + 2, object)
        for cell, shift, total in digit_sums.collect():
            cells[cell] += int(total) << shift
        sums = cells[:n_sums].reshape(n_parts, n_entries, width + 1)
        return sums[..., :-1], sums[..., -1:], cells[n_sums:].astype(np.int64)

    def _run(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the new ``entries``, ``limits`` and ``depths``, indexed by subspace and row."""
        if self.earlier_books is None:
            subspaces = zip(
                *to_overflow_safe_integers(self.cut(batch), self.books), strict=True
            )
            new_bounds = [
                init_bounds(points, codebook, self.n_tracked)
                for points, codebook in subspaces
            ]
            depths = np.full((len(new_bounds), batch.num_rows), self.n_tracked + 1)
        else:
            stored_bounds = map(
                Bounds, self._stored(batch, "entries"), self._stored(batch, "limits")
            )
            previous_bounds = (
                bounds.narrowed(self.n_tracked) for bounds in stored_bounds
            )
            int_arrays = to_overflow_safe_integers(
                self.cut(batch), self.books, self.earlier_books
            )
            new_bounds, depths = zip(
                *map(next_bounds, *int_arrays, previous_bounds), strict=True
            )
        entries, limits = map(np.array, zip(*new_bounds, strict=True))
        return entries, limits, np.array(depths, np.uint16)

    def _stored(self, batch: pa.Table, name: str) -> np.ndarray:
        values = from_bytes(
            column(batch, name), np.uint8 if name == "entries" else np.uint16
        )
        return values.reshape(batch.num_rows, len(self.books), -1).swapaxes(0, 1)

    def _batch_totals(self, batch: pa.Table) -> np.ndarray:
        # Append a constant 1 to each subvector so the same sum also yields the count.
        augmented = np.pad(self.cut(batch), ((0, 0), (0, 0), (0, 1)), constant_values=1)
        (subvectors,) = to_overflow_safe_integers(augmented)
        sums = np.zeros((*self.books.shape[:2], subvectors.shape[2]), subvectors.dtype)
        nearest = self._stored(batch, "entries")[..., 0]
        np.add.at(sums, (np.arange(len(subvectors))[:, None], nearest), subvectors)
        depth_counts = np.bincount(
            self._stored(batch, "depths").ravel(), minlength=self.n_tracked + 2
        )
        return np.append(sums.astype(object), depth_counts.astype(object))


def _split_into_digits(values: np.ndarray) -> Iterator[Columns]:
    """Split Python integers into signed digits, each with its ``cell`` index and bit ``shift``."""
    signs = np.where(values < 0, -1, 1)
    remaining = np.abs(values)
    shift = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = (remaining[cells] % 2**_DIGIT_BITS).astype(np.int64) * signs[cells]
        yield {"cell": cells, "shift": np.full(len(cells), shift), "digit": digits}
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS
