"""Cluster documents into topics by the cosine similarity of their vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.vectors import VECTOR_FIELD_DDL
from pagekin.kernels.arrays import (
    Columns,
    take,
    to_matrix,
    to_vector_array,
    normalize_rows,
)
from pagekin.kernels.kmeans import (
    add_kmeans_pp_centers,
    fit_centers,
    find_nearest_centers,
)
from pagekin.operators.arrow import map_batches, columns_except, build_schema
from pagekin.operators.vector_algebra import average_vectors

_SEED_ROWS_PER_TOPIC = 100


def spherical_kmeans(
    unit_vectors: DataFrame, n_topics: int, seed: int, tolerance: float = 0.02
) -> tuple[DataFrame, DataFrame]:
    """Run spherical k-means on a materialized DataFrame of unit vectors.

    Centers are initialized from a bounded sample of distinct vectors. Each iteration is one pass
    over all rows that shuffles only per-topic sums, and a missing or empty topic is reseeded from
    the full input. The loop converges when no topic is empty and the fraction of rows closer to
    another topic's center than to their own is at most ``tolerance``. Every earlier iteration
    increases the rows' total cosine similarity to their centers, so no assignment repeats and
    termination is guaranteed.

    Returns:
        The rows with ``vector`` replaced by ``topic`` and ``score``, the cosine similarity to the
        topic's center; and the centers, each the mean of its members, as ``topic, vector``.
    """
    if n_topics < 1:
        raise ValueError(f"The number of topics must be at least 1, not {n_topics}")
    passthrough_columns = columns_except(unit_vectors, "vector")
    sample = _sample_distinct_vectors(
        unit_vectors, n_topics * _SEED_ROWS_PER_TOPIC, seed
    )
    if len(sample) == 0:
        empty_df = unit_vectors.selectExpr("*", "0 AS topic", "0D AS score")
        return empty_df.drop("vector"), empty_df.select("topic", "vector")

    rng = np.random.default_rng(seed)
    centers = _refill_centers(
        unit_vectors, fit_centers(sample, n_topics, rng), n_topics, rng
    )
    nonempty, means, _ = _run_kmeans_iteration(unit_vectors, centers, centers)
    while True:
        next_centers = _refill_centers(unit_vectors, means, len(centers), rng)
        next_nonempty, next_means, reassigned_fraction = _run_kmeans_iteration(
            unit_vectors, next_centers, centers
        )
        if reassigned_fraction <= tolerance and len(means) == len(centers):
            break
        centers, nonempty, means = next_centers, next_nonempty, next_means
    centers = centers[nonempty]

    def assign_topics(batch: pa.Table) -> Columns:
        matrix = to_matrix(batch)
        topics = find_nearest_centers(matrix, centers)
        scores = np.einsum("ij,ij->i", matrix, normalize_rows(means)[topics])
        return {**take(batch, passthrough_columns), "topic": topics, "score": scores}

    topic_ids = pa.array(range(len(means)), pa.int32())
    center_table = pa.table({"topic": topic_ids, "vector": to_vector_array(means)})
    assignments = map_batches(
        unit_vectors,
        assign_topics,
        build_schema(unit_vectors, passthrough_columns, "topic int", "score double"),
    )
    return assignments, unit_vectors.sparkSession.createDataFrame(center_table)


def _sample_distinct_vectors(
    unit_vectors: DataFrame, size: int, seed: int
) -> np.ndarray:
    hashed = unit_vectors.select(
        F.xxhash64(F.lit(seed), "vector").alias("draw"), "vector"
    )
    return to_matrix(
        hashed.dropDuplicates(["draw"]).orderBy("draw").limit(size).toArrow()
    )


def _refill_centers(
    unit_vectors: DataFrame,
    centers: np.ndarray,
    n_centers: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Add centers from the farthest rows until there are ``n_centers`` or no new direction remains."""
    if len(centers) == n_centers:
        return centers

    def score_batch(batch: pa.Table) -> Columns:
        scores = to_matrix(batch) @ np.nan_to_num(normalize_rows(centers)).T
        return {**take(batch, ["vector"]), "score": scores.max(axis=1)}

    scored = map_batches(
        unit_vectors.select("vector"), score_batch, f"{VECTOR_FIELD_DDL}, score double"
    )
    farthest = scored.orderBy("score", "vector").limit(n_centers * _SEED_ROWS_PER_TOPIC)
    extended = add_kmeans_pp_centers(
        to_matrix(farthest.toArrow()), centers, n_centers, rng
    )
    return (
        _refill_centers(unit_vectors, extended, n_centers, rng)
        if len(extended) > len(centers)
        else centers
    )


def _run_kmeans_iteration(
    unit_vectors: DataFrame, centers: np.ndarray, previous_centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the non-empty topics, their means, and the fraction of rows that changed topic."""

    def average_by_topic(batch: pa.Table) -> Columns:
        matrix = to_matrix(batch)
        nearest = find_nearest_centers(matrix, centers)
        is_reassigned = nearest != find_nearest_centers(matrix, previous_centers)
        topics, counts = np.unique(nearest, return_counts=True)
        # Append the reassignment flag as an extra dimension so it is averaged with the vector.
        sums = (topics[:, None] == nearest).astype(float) @ np.column_stack(
            [matrix, is_reassigned]
        )
        return {
            "topic": topics,
            "vector": to_vector_array(sums / counts[:, None]),
            "n": counts,
        }

    partial_means = map_batches(
        unit_vectors.select("vector"),
        average_by_topic,
        f"topic int, {VECTOR_FIELD_DDL}, n bigint",
    )
    topics = (
        average_vectors(partial_means, ["topic"], combined=True)
        .toArrow()
        .sort_by("topic")
    )
    means = to_matrix(topics)
    reassigned_fraction = np.average(means[:, -1], weights=topics["n"].to_numpy())
    return topics["topic"].to_numpy(), means[:, :-1], reassigned_fraction
