"""Linear algebra over DataFrames with a ``vector`` column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagekin.functions.vectors import VECTOR_FIELD_DDL
from pagekin.kernels.arrays import (
    Columns,
    column,
    norms,
    sum_runs,
    take,
    to_matrix,
    to_vector_array,
)
from pagekin.operators.arrow import (
    map_batches,
    map_partitions,
    columns_except,
    build_schema,
)


def cast_vectors_to_double(vectors: DataFrame) -> DataFrame:
    """Cast each ``vector`` to double precision, the type in which vectors are published."""
    return vectors.withColumn("vector", vectors["vector"].cast("array<double>"))


def narrowed(vectors: DataFrame) -> DataFrame:
    """Undo ``cast_vectors_to_double`` if that is lossless, halving the size of a trained model."""
    float_vector = vectors["vector"].cast("array<float>")
    lossy_rows = vectors.filter(
        ~float_vector.cast("array<double>").eqNullSafe(vectors["vector"])
    )
    return (
        vectors.withColumn("vector", float_vector) if lossy_rows.isEmpty() else vectors
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode each ``vector`` into one row per element, with a 0-based ``dim`` and a ``value``."""
    passthrough_columns = columns_except(vectors, "vector")
    return vectors.selectExpr(
        *passthrough_columns, "posexplode(vector) AS (dim, value)"
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale each ``vector`` to unit length, dropping those that are zero or contain a NaN."""
    passthrough_columns = columns_except(vectors, "vector")

    def normalize_batch(batch: pa.Table) -> Columns:
        matrix = to_matrix(batch)
        lengths = norms(matrix)
        valid_rows = np.flatnonzero(~np.isnan(lengths))
        return {
            **take(batch, passthrough_columns, valid_rows),
            "vector": to_vector_array(matrix[valid_rows] / lengths[valid_rows, None]),
        }

    return map_batches(
        vectors,
        normalize_batch,
        build_schema(vectors, passthrough_columns, VECTOR_FIELD_DDL),
    )


def project_vectors(
    vectors: DataFrame, matrix: np.ndarray, origin: np.ndarray | float = 0.0
) -> DataFrame:
    """Replace each ``vector`` with ``(vector - origin) @ matrix``."""
    passthrough_columns = columns_except(vectors, "vector")

    def project_batch(batch: pa.Table) -> Columns:
        return {
            **take(batch, passthrough_columns),
            "vector": to_vector_array((to_matrix(batch) - origin) @ matrix),
        }

    return map_batches(
        vectors,
        project_batch,
        build_schema(vectors, passthrough_columns, VECTOR_FIELD_DDL),
    )


def average_vectors(
    df: DataFrame, key: Sequence[str], combined: bool = False
) -> DataFrame:
    """Return each key's mean ``vector``, weighted by the positive count ``n``, and its total count.

    Task memory is constant regardless of group size. Rows are pre-aggregated map-side before the
    shuffle, unless ``combined`` indicates that the caller has already done so.
    """

    def average_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for sums in sums_by_key(
            (_scale_by_count(batch, np.multiply) for batch in batches), key
        ):
            yield take(_scale_by_count(sums, np.divide), sums.column_names)

    df = df.selectExpr(*key, "bigint(n) AS n", "vector")
    schema = build_schema(df, df.columns)
    if not combined:
        df = map_partitions(df, average_partition, schema)
    return map_partitions(
        df.repartition(*key).sortWithinPartitions(*key), average_partition, schema
    )


def sums_by_key(batches: Iterator[pa.Table], key: Sequence[str]) -> Iterator[pa.Table]:
    """Sum ``n`` and ``vector`` by key, yielding one row per key if the batches are sorted by it."""
    # The last key of a sorted batch may continue in the next batch, so buffer its row until then.
    pending = []
    for batch in batches:
        sums = _sum_batch_by_key(pa.concat_tables([*pending, batch]), list(key))
        pending = [sums.slice(sums.num_rows - 1)]
        if sums.num_rows > 1:
            yield sums.slice(0, sums.num_rows - 1)
    yield from pending


def _scale_by_count(table: pa.Table, operation: np.ufunc) -> pa.Table:
    """Multiply or divide each vector by its count."""
    scaled = operation(to_matrix(table), column(table, "n").to_numpy()[:, None])
    return table.drop_columns("vector").append_column("vector", to_vector_array(scaled))


def _sum_batch_by_key(table: pa.Table, key: list[str]) -> pa.Table:
    """Return one row of sums per key, ordered by each key's last occurrence."""
    indexed = table.select([*key, "n"]).append_column(
        "row", pa.array(np.arange(table.num_rows))
    )
    aggregations = [("n", "sum"), ("row", "list"), ("row", "max")]
    groups = (
        indexed.group_by(key, use_threads=False)
        .aggregate(aggregations)
        .sort_by("row_max")
    )
    row_indices = column(groups, "row_list")
    order = row_indices.flatten().to_numpy()
    starts = row_indices.offsets.to_numpy()[:-1]
    sums = to_vector_array(sum_runs(to_matrix(table), order, starts))
    return pa.table(
        {**take(groups, key), "n": groups["n_sum"], "vector": sums}, table.schema
    )


def cross_moments(
    df: DataFrame, left_column: str, right_column: str
) -> np.ndarray | None:
    """Return the mean outer product of two vector columns, or None if the input is empty.

    Only this matrix, whose size depends solely on the vector width, is collected to the driver.
    """

    def compute_partial_moments(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        total, n_rows = 0, 0
        for batch in batches:
            total += to_matrix(batch, left_column).T @ to_matrix(batch, right_column)
            n_rows += batch.num_rows
        if n_rows:
            dims = np.arange(len(total))
            yield {
                "dim": dims,
                "vector": to_vector_array(total / n_rows),
                "n": [n_rows] * len(dims),
            }

    partial_moments = map_partitions(
        df, compute_partial_moments, f"dim bigint, {VECTOR_FIELD_DDL}, n bigint"
    )
    moments = average_vectors(partial_moments, ["dim"], combined=True).toArrow()
    return to_matrix(moments.sort_by("dim")) if moments.num_rows else None


def principal_components(vectors: DataFrame, n_axes: int) -> DataFrame:
    """Project each ``vector`` onto the first ``n_axes`` principal components of the input (PCA).

    Each axis is oriented so that its largest-magnitude element is positive. Reads the input twice.
    """
    moments = cross_moments(
        vectors.selectExpr("array_append(vector, 1) AS v"), "v", "v"
    )
    if moments is None:
        return vectors
    mean = moments[-1, :-1]
    axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors
    axes = axes[:, ::-1][:, :n_axes]
    largest_loadings = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return project_vectors(vectors, axes * np.sign(largest_loadings), origin=mean)


def fit_procrustes_rotation(
    pairs: DataFrame, source: str, target: str, width: int
) -> np.ndarray:
    """Return the orthogonal matrix that best aligns the ``source`` and ``target`` vectors.

    This is the orthogonal Procrustes solution mapping ``source`` onto ``target``. Returns the
    identity if ``pairs`` is empty.
    """
    moments = cross_moments(pairs.select(source, target), source, target)
    if moments is None:
        return np.eye(width)
    u, _, vt = np.linalg.svd(moments)
    return u @ vt
