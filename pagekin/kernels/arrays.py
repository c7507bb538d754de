"""Conversions between Arrow columns and NumPy arrays, and helpers for runs of equal keys."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagekin.functions.vectors import LENGTH_MISMATCH_MESSAGE

Columns = dict[str, pa.Array | np.ndarray | list]

# Number of elements per chunk when matrix rows must be copied for processing.
_COPY_CHUNK_CELLS = 1 << 17


def column(table: pa.Table, name: str) -> pa.Array:
    """Return a column as a contiguous array."""
    chunks = table.column(name)
    return chunks.chunk(0) if chunks.num_chunks == 1 else chunks.combine_chunks()


def take(
    table: pa.Table, names: Sequence[str], rows: np.ndarray | None = None
) -> Columns:
    """Select the named columns, optionally restricted to the given row indices."""
    if rows is None:
        return {name: column(table, name) for name in names}
    return {name: column(table, name).take(rows) for name in names}


def repeat_group_key(group: pa.Table, names: Sequence[str], n_rows: int) -> Columns:
    """Repeat columns that are constant within a group for ``n_rows`` output rows."""
    return {name: pa.repeat(group.column(name)[0], n_rows) for name in names}


def to_matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    """Convert a column of equal-length vectors to a read-only matrix with one row per vector."""
    vectors = column(table, name)
    if len(vectors) == 0:
        return np.empty((0, 0))
    widths = np.diff(vectors.offsets.to_numpy())
    if widths.min() != widths.max():
        raise ValueError(
            f"{LENGTH_MISMATCH_MESSAGE}: {widths.min()} and {widths.max()}"
        )
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), widths[0])
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_vector_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def sort_table(table: pa.Table, key: Sequence[tuple[str, str]]) -> pa.Table:
    """Sort like ``table.sort_by``, but without concatenating vector chunks before copying them."""
    order = pc.sort_indices(table, key).to_numpy()
    if table.column(0).num_chunks == 1:
        return table.take(order)
    columns = [
        _reorder_vectors(col, order) if _is_dense_matrix(col) else col.take(order)
        for col in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _is_dense_matrix(values: pa.ChunkedArray) -> bool:
    """Return whether a column contains equal-length float lists with no null lists or elements."""
    if not pa.types.is_list(values.type) or not pa.types.is_floating(
        values.type.value_type
    ):
        return False
    if any(chunk.null_count or chunk.values.null_count for chunk in values.chunks):
        return False
    return len(pc.list_value_length(values).unique()) == 1


def _reorder_vectors(vectors: pa.ChunkedArray, order: np.ndarray) -> pa.ListArray:
    """Reorder vectors by copying each one directly from its chunk to its output position."""
    width = len(vectors[0])
    start = 0
    inverse_order = np.argsort(order)
    matrix = np.empty((len(order), width), vectors.type.value_type.to_pandas_dtype())
    for chunk in vectors.chunks:
        rows = inverse_order[start : start + len(chunk)]
        matrix[rows] = chunk.flatten().to_numpy().reshape(len(chunk), width)
        start += len(chunk)
    return to_vector_array(matrix)


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to binary values, which Spark copies in bulk instead of per element."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_bytes(rows: pa.BinaryArray, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_bytes`` back into a matrix."""
    if len(rows) == 0:
        return np.empty((0, 0), dtype)
    concatenated = pc.binary_join(to_list_array(rows, np.array([len(rows)])), b"")[0]
    return np.frombuffer(concatenated.as_buffer(), dtype).reshape(len(rows), -1)


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, or NaN for zero or non-finite rows, whose cosine is undefined."""
    row_norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.where((row_norms > 0) & (row_norms < np.inf), row_norms, np.nan)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero and non-finite rows become NaN."""
    return matrix / norms(matrix)[:, None]


def iter_row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Yield consecutive row slices that split a matrix into chunks of about 1 MB."""
    chunk_rows = max(_COPY_CHUNK_CELLS // max(width, 1), 1)
    return (slice(start, start + chunk_rows) for start in range(0, n_rows, chunk_rows))


def dot_selected_rows(
    vectors: np.ndarray, matrix: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute ``vectors @ matrix[rows].T`` for ascending ``rows``, copying one chunk at a time."""
    if len(rows) == len(matrix):
        return vectors @ matrix.T
    dots = np.empty((len(vectors), len(rows)), np.result_type(vectors, matrix))
    for row_slice in iter_row_slices(len(rows), matrix.shape[1]):
        np.matmul(vectors, matrix[rows[row_slice]].T, out=dots[:, row_slice])
    return dots


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), dtype=bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def rank_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal keys."""
    starts = find_run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def factorize_keys(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    """Encode each row's key as an integer below the row count, with one code per distinct key."""
    group_ids = np.zeros(table.num_rows, dtype=np.int64)
    for name in key:
        codes = column(table, name).dictionary_encode("encode").indices.to_numpy()
        combined = pa.array(group_ids * table.num_rows + codes).dictionary_encode()
        group_ids = combined.indices.to_numpy().astype(np.int64)
    return group_ids


def align_batches_by_key(
    batches: Iterable[pa.Table], key: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch key-sorted input so that rows with the same key are never split across batches."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, batch])
        last_run_start = find_run_starts(factorize_keys(table, key))[-1]
        pending = [table.slice(last_run_start)]
        if last_run_start:
            yield table.slice(0, last_run_start)
    yield from pending


def sum_runs(matrix: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run of rows in ``matrix[order]``. Single-row runs are copied without a reduction."""
    sums = matrix[order[starts]]
    lengths = np.diff(starts, append=len(order))
    if (is_multi_row := lengths > 1).any():
        rows = order[np.repeat(is_multi_row, lengths)]
        lengths = lengths[is_multi_row]
        sums[is_multi_row] = np.add.reduceat(matrix[rows], np.cumsum(lengths) - lengths)
    return sums


class InvertedIndex:
    """Maps each integer code to the positions where it occurs in an array."""

    def __init__(self, codes: np.ndarray, n_values: int):
        self._places = np.argsort(codes, kind="stable")
        self._starts = np.concatenate(
            [[0], np.cumsum(np.bincount(codes, minlength=n_values))]
        )

    def join(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner-join ``codes`` with the indexed array and return the matching positions in each.

        A code of -1 matches nothing.
        """
        starts = self._starts[codes]
        lengths = np.where(codes < 0, 0, self._starts[codes + 1] - starts)
        offsets = np.arange(lengths.sum()) + np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths
        )
        return np.repeat(np.arange(len(codes)), lengths), self._places[offsets]
