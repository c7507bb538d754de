"""Quantize vectors to one byte per element.

A compact vector is a 32-bit scale followed by one signed byte per element. Each byte encodes the
square root of the element's magnitude relative to the largest one, which preserves the precision
of small elements even when one element dominates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagekin.functions.vectors import has_direction
from pagekin.kernels.arrays import Columns, column, norms, take, to_matrix
from pagekin.operators.arrow import map_batches, columns_except, build_schema

_QUANTIZATION_LEVELS = 127
_SCALE_DTYPE = np.dtype("<f4")


def _record_dtype(width: int) -> np.dtype:
    return np.dtype([("scale", _SCALE_DTYPE), ("codes", "i1", (width,))])


def _encode(matrix: np.ndarray) -> pa.Array:
    scales = np.abs(matrix).max(axis=1)
    records = np.empty(len(matrix), _record_dtype(matrix.shape[1]))
    records["scale"] = scales
    records["codes"] = np.sign(matrix) * np.rint(
        _QUANTIZATION_LEVELS * np.sqrt(abs(matrix) / scales[:, None])
    )
    buffers = [None, pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(records.itemsize), len(records), buffers)


def _decode_unscaled(compact: pa.Array) -> np.ndarray:
    """Decode vectors without their scale. The values are integral, so their products are exact."""
    dtype = _record_dtype(len(compact[0].as_py()) - _SCALE_DTYPE.itemsize)
    codes = np.frombuffer(b"".join(compact.to_pylist()), dtype)["codes"].astype(float)
    return codes * np.abs(codes)


def compact_vectors(vectors: DataFrame) -> DataFrame:
    """Replace ``vector`` with the binary column ``compact``, dropping vectors with no direction."""
    passthrough_columns = columns_except(vectors, "vector")

    def encode_batch(batch: pa.Table) -> Columns:
        return {
            **take(batch, passthrough_columns),
            "compact": _encode(to_matrix(batch)),
        }

    valid_vectors = vectors.filter(has_direction("vector"))
    return map_batches(
        valid_vectors,
        encode_batch,
        build_schema(vectors, passthrough_columns, "compact binary"),
    )


def compact_cosines(pairs: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Replace two compact vector columns with their cosine ``score``, null if either is null."""
    passthrough_columns = columns_except(pairs, left_column, right_column)

    def score_batch(batch: pa.Table) -> Columns:
        is_complete = column(batch, "complete").to_numpy(zero_copy_only=False)
        scores = np.zeros(batch.num_rows)
        if is_complete.any():
            left = _decode_unscaled(column(batch, left_column).filter(is_complete))
            right = _decode_unscaled(column(batch, right_column).filter(is_complete))
            scores[is_complete] = np.einsum("ij,ij->i", left, right) / (
                norms(left) * norms(right)
            )
        return {
            **take(batch, passthrough_columns),
            "score": pa.array(scores, mask=~is_complete),
        }

    flagged = pairs.selectExpr(
        "*", f"{left_column} IS NOT NULL AND {right_column} IS NOT NULL AS complete"
    )
    return map_batches(
        flagged, score_batch, build_schema(pairs, passthrough_columns, "score double")
    )
