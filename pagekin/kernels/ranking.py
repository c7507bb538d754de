"""Score filtering and top-k candidate selection for each query in a tile."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagekin.functions.scores import SCORE_SCALE
from pagekin.kernels.arrays import (
    InvertedIndex,
    lookup_indices,
    rank_in_runs,
    to_list_array,
)

# Sentinel for a pair that is unscored or excluded. It is lower than any cosine similarity.
NO_SCORE = -2.0

_BATCH_CELLS = 1 << 20
_MIN_BATCH_ROWS = 64
# A materialized match uses about 20x the memory of its score, so ranking uses smaller batches.
_BAND_CELLS = 1 << 17


class ExclusionFilter:
    """Filters out candidates by value. Each query excludes a single value or a list of values."""

    def __init__(self, excluded_values: pa.Array, candidate_values: pa.Array):
        n_queries = len(excluded_values)
        query_indices = np.arange(len(excluded_values))
        if pa.types.is_list(excluded_values.type):
            excluded_values, query_indices = (
                excluded_values.flatten(),
                pc.list_parent_indices(excluded_values).to_numpy(),
            )
        encoded = candidate_values.dictionary_encode()
        self._bans = InvertedIndex(query_indices, n_queries)
        self._banned = lookup_indices(excluded_values, encoded.dictionary)
        self._holders = InvertedIndex(
            encoded.indices.to_numpy(), len(encoded.dictionary)
        )

    def strike(self, scores: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
        """Set excluded pairs to ``NO_SCORE`` in place. ``columns`` must be in ascending order."""
        row_idx, exclusion_idx = self._bans.join(rows)
        match_idx, candidate_idx = self._holders.join(self._banned[exclusion_idx])
        column_idx = np.minimum(columns.searchsorted(candidate_idx), len(columns) - 1)
        is_present = columns[column_idx] == candidate_idx
        scores[row_idx[match_idx[is_present]], column_idx[is_present]] = NO_SCORE


class ValidityFilter(NamedTuple):
    """Filters out candidates not valid at the query's timestamp. A NaT ``until`` is open-ended."""

    times: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def strike(self, scores: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
        """Set pairs outside the candidate's validity interval to ``NO_SCORE`` in place."""
        query_times = self.times[rows, None]
        scores[
            (query_times < self.since[columns]) | (query_times >= self.until[columns])
        ] = NO_SCORE


class MatchCriteria(NamedTuple):
    """Criteria for selecting matches in a tile. ``floors`` raises ``min_score`` per query."""

    min_score: float
    limit: int | None = None
    exclusions: Sequence[ExclusionFilter | ValidityFilter] = ()
    floors: np.ndarray | None = None

    def lowest(self, rows: np.ndarray) -> np.ndarray:
        """Return the score threshold for each of the given queries."""
        return (
            np.full(len(rows), self.min_score)
            if self.floors is None
            else self.floors[rows]
        )

    def best_cells(
        self, scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) indices of matches, sorted by row, descending score and column."""
        for exclusion in self.exclusions:
            exclusion.strike(scores, rows, columns)
        n_columns = len(columns)
        # Pack the score and column into one exact sort key, so tie-breaking needs no second pass.
        sort_keys = quantize_scores(scores)
        sort_keys *= -n_columns
        sort_keys += np.arange(n_columns)
        if self.limit is not None and self.limit < n_columns:
            sort_keys.partition(self.limit - 1, axis=1)
            sort_keys = sort_keys[:, : self.limit]
        sort_keys.sort(axis=1)
        meets_threshold = (
            sort_keys < (1 - quantize_scores(self.lowest(rows)[:, None])) * n_columns
        )
        return (
            np.nonzero(meets_threshold)[0],
            sort_keys[meets_threshold].astype(np.int64) % n_columns,
        )


class Patch(NamedTuple):
    """A submatrix of a tile: query indices, sorted candidate indices and one matrix per metric."""

    rows: np.ndarray
    columns: np.ndarray
    values: Mapping[str, np.ndarray]

    def bands(self) -> Iterator["Patch"]:
        """Split the patch into row batches whose full match lists use a few megabytes each."""
        batch_size = max(_BAND_CELLS // max(len(self.columns), 1), 1)
        for start in range(0, len(self.rows), batch_size):
            row_slice = slice(start, start + batch_size)
            values = {name: matrix[row_slice] for name, matrix in self.values.items()}
            yield Patch(self.rows[row_slice], self.columns, values)


def quantize_scores(scores: np.ndarray | float) -> np.ndarray:
    """Quantize scores to integer units of 1e-9 for ranking and thresholding."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def merge_ranked_lists(
    partial_lists: pa.ListArray, id_fields: Sequence[str], limit: int | None
) -> pa.ListArray:
    """Merge each row's match lists into one, sorted by descending score and then ``id_fields``."""
    match_lists = partial_lists.flatten()
    matches = match_lists.flatten()
    rows = (
        pc.list_parent_indices(partial_lists)
        .take(pc.list_parent_indices(match_lists))
        .to_numpy()
    )
    sort_keys = rows * 2**32 - quantize_scores(
        matches.field("score").to_numpy()
    ).astype(np.int64)
    # The stable sort detects runs that are already sorted and only has to merge them.
    order = np.argsort(sort_keys, kind="stable")
    ties = np.flatnonzero(np.diff(sort_keys[order]) == 0)
    if len(ties):
        tied = np.union1d(ties, ties + 1)
        tiebreak_keys = {
            "": sort_keys[order[tied]],
            **{n: matches.field(n).take(order[tied]) for n in id_fields},
        }
        tiebreak_order = pc.sort_indices(
            pa.table(tiebreak_keys), [(name, "ascending") for name in tiebreak_keys]
        )
        order[tied] = order[tied][tiebreak_order.to_numpy()]
    if limit is not None:
        order = order[rank_in_runs(rows) < limit]
    return to_list_array(
        matches.take(order), np.bincount(rows[order], minlength=len(partial_lists))
    )


def iter_query_batches(
    n_queries: int, n_candidates: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with all candidate indices, a few megabytes of scores each."""
    batch_size = max(_MIN_BATCH_ROWS, _BATCH_CELLS // n_candidates)
    for start in range(0, n_queries, batch_size):
        yield np.arange(start, min(start + batch_size, n_queries)), np.arange(
            n_candidates
        )
