"""Locality-sensitive hashing (LSH) of vectors with random hyperplanes (Charikar, 2002).

Two vectors at angle t fall on the same side of a random hyperplane with probability 1 - t / pi.
Each band of hyperplanes partitions a workspace into buckets. The number of bands is chosen so that
a pair at the minimum score collides in at least one band with the target probability. The guarantee
holds for each pair individually, regardless of how rare similar pairs are.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.vectors import has_direction
from pagekin.kernels.arrays import Columns, take, to_matrix, to_vector_array
from pagekin.operators.arrow import map_partitions, build_schema
from pagekin.operators.skew import broadcast_if_small, lookup
from pagekin.scratch import materialize

_MIN_BUCKET_ROWS = 128


def hyperplane_buckets(
    vectors: DataFrame, min_score: float, recall: float, seed: int = 0
) -> DataFrame:
    """Return one row per vector and ``band``, with its ``bucket`` and its full ``buckets`` array.

    Vectors without a direction are dropped. The average bucket size is about the square root of
    the workspace's row count, and a very small workspace gets one band with one bucket. Larger
    buckets require more comparisons, while smaller buckets require more bands.
    """
    if not (0 < min_score <= 1 and 0 < recall < 1):
        raise ValueError(
            "The minimum score must lie in (0, 1] and the recall in (0, 1)"
        )
    columns = vectors.columns
    collision_prob = 1 - math.acos(min_score) / math.pi

    def compute_signatures(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for batch in batches:
            matrix = to_matrix(batch)
            row_params = np.column_stack([batch["n_bands"], batch["n_planes"]])
            for n_bands, n_planes in np.unique(row_params, axis=0):
                row_indices = np.flatnonzero(row_params[:, 1] == n_planes)
                shape = (matrix.shape[1], n_bands * n_planes)
                sign_bits = (
                    matrix[row_indices] @ np.random.default_rng(seed).normal(size=shape)
                    > 0
                )
                buckets = sign_bits.reshape(
                    len(row_indices), n_bands, n_planes
                ) @ 2 ** np.arange(n_planes)
                yield {
                    **take(batch, columns, row_indices),
                    "buckets": to_vector_array(buckets),
                }

    valid_vectors = vectors.filter(has_direction("vector"))
    n_buckets_expr = f"least(sqrt(count(*)), count(*) / {_MIN_BUCKET_ROWS})"
    n_planes_expr = f"greatest(floor(log2({n_buckets_expr})), 0) AS n_planes"
    n_bands_expr = f"nvl(ceil({math.log1p(-recall)} / log1p(-pow({collision_prob}, n_planes))), 1) AS n_bands"
    lsh_params = (
        valid_vectors.groupBy("workspace")
        .agg(F.expr(n_planes_expr))
        .selectExpr("*", n_bands_expr)
    )
    with_params = lookup(valid_vectors, broadcast_if_small(lsh_params), ["workspace"])
    hashed = map_partitions(
        with_params,
        compute_signatures,
        build_schema(vectors, columns, "buckets array<bigint>"),
    )
    return materialize(hashed).selectExpr("*", "posexplode(buckets) AS (band, bucket)")
