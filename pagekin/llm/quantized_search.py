"""Nearest-neighbor search by inner product, using a block matrix join on int8-quantized vectors.

Each tile multiplies int8 codes. If q and x have quantization errors e and f, their true product is
within |e| |x| + (|q| + |e|) |f| of the quantized one. A pair is pruned unless its upper bound
reaches the query's k-th best lower bound, and the remaining pairs are rescored in double precision.
The bounds always hold, so quantization does not reduce recall.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.llm.vector_blocks import (
    BLOCK_VALUES,
    BlockSearch,
    Index,
    Matches,
    all_finite,
)

_MAX_CODE = 127
# Up to this dimension, inner products of codes are exact in single precision.
_MAX_EXACT_DIM = 2**24 // _MAX_CODE**2
# Added to the relative errors to cover single-precision rounding in the bounds themselves.
_TOLERANCE = 1e-5
_BATCH_CELLS = 2 << 20


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    limit: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's neighbors, excluding its own id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product of the original vectors in double precision, with ties broken by smaller id. Rows with a
    null id are dropped, as are vectors that are null, zero or have a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Only vectors of equal dimension are compared.
    The result is empty if either input is empty. ``block_values`` only controls task size.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = F.col("embedding")
        valid_df = df.filter(all_finite(vector) & F.exists(vector, lambda x: x != 0))
        return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))

    search = BlockSearch(quantize, surviving_pairs, "double")
    return search.run(
        select_valid_vectors(queries),
        select_valid_vectors(candidates),
        limit,
        block_values,
    )


def quantize(ids: np.ndarray, vectors: np.ndarray) -> Index:
    """Quantize each vector to int8 ``codes`` and a scale, with norm and error in scaled units."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None] * _MAX_CODE
    codes = np.rint(scaled)
    norms = np.linalg.norm(scaled, axis=1)
    return {
        "ids": ids,
        "vectors": vectors,
        "codes": codes.astype(np.int8),
        "scales": (max_abs / max_abs.max()).astype(np.float32),
        "norms": norms.astype(np.float32),
        "errors": (np.linalg.norm(scaled - codes, axis=1) + _TOLERANCE * norms).astype(
            np.float32
        ),
    }


def surviving_pairs(queries: Index, stored: Index, limit: int) -> Iterator[Matches]:
    """Yield the pairs that the error bounds cannot prune, with exact scores, per query batch.

    A query's own scale is common to all of its scores, so it is omitted from the bounds.
    """
    n_stored, dim = stored["codes"].shape
    compute_dtype = np.float32 if dim <= _MAX_EXACT_DIM else np.float64
    stored_codes = stored["codes"].T.astype(compute_dtype)
    scales = stored["scales"]
    stored_terms = np.stack([stored["norms"], stored["errors"]]) * scales
    query_terms = np.column_stack(
        [queries["errors"], queries["norms"] + queries["errors"]]
    )
    # Allow for underflow in the scales of candidates far smaller than the block's largest.
    underflow_margin = np.finfo(np.float32).tiny * _MAX_CODE**2 * dim
    # Keep limit + 1 candidates, because the query's own row may be among the best.
    kth = max(n_stored - limit - 1, 0)
    batch_size = max(_BATCH_CELLS // n_stored, 1)
    for start in range(0, len(queries["ids"]), batch_size):
        batch = slice(start, start + batch_size)
        estimates = (
            queries["codes"][batch].astype(compute_dtype) @ stored_codes
        ) * scales
        error_bounds = query_terms[batch] @ stored_terms
        thresholds = (
            np.partition(estimates - error_bounds, kth, axis=1)[:, kth]
            - underflow_margin
        )
        query_idx, stored_idx = np.nonzero(
            estimates + error_bounds >= thresholds[:, None]
        )
        scores = _exact_inner_products(
            queries["vectors"][batch], query_idx, stored["vectors"], stored_idx
        )
        yield queries["ids"][batch][query_idx], stored["ids"][stored_idx], scores


def _exact_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so that scores do not depend on tiling."""
    scores = np.empty(len(left_idx))
    batch_size = max(_BATCH_CELLS // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        terms = np.multiply(
            left[left_idx[batch]], right[right_idx[batch]], dtype=np.float64
        )
        scores[batch] = np.cumsum(terms, axis=1)[:, -1]
    return scores
