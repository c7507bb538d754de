"""Bag-of-words cosine similarity between two blocks of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pagekin.kernels.arrays import InvertedIndex, column, lookup_indices
from pagekin.kernels.lexicon import Terms, count_words, split_words
from pagekin.kernels.ranking import MatchCriteria, Patch, iter_query_batches

# Words that occur in at least this fraction of a block's documents use the dense matrix product.
_COMMON_WORD_FRACTION = 1 / 24


def word_count_cosines(
    queries: pa.Table, candidates: pa.Table, _: MatchCriteria
) -> Iterator[Patch]:
    """Yield the cosine ``score`` and ``shared_words`` count for each pair of cleaned texts.

    Common words would make an inverted index visit nearly every pair many times, so they are
    multiplied as a dense matrix. Only rare words use posting lists.
    """
    vocabulary, candidate_terms, candidate_norms = _build_bag_of_words(candidates)
    query_vocabulary, query_terms, query_norms = _build_bag_of_words(queries)
    query_terms = query_terms._replace(
        word=lookup_indices(query_vocabulary, vocabulary)[query_terms.word]
    )
    query_terms = query_terms.select(query_terms.word >= 0)

    is_common = np.bincount(candidate_terms.word) >= max(
        2, _COMMON_WORD_FRACTION * candidates.num_rows
    )
    candidate_counts = _to_dense_counts(candidate_terms, is_common, candidates.num_rows)
    candidate_presence = (candidate_counts > 0).astype(np.float32)
    postings = InvertedIndex(candidate_terms.word, len(vocabulary))

    for rows, columns in iter_query_batches(queries.num_rows, candidates.num_rows):
        batch_terms = query_terms.select(
            slice(*query_terms.row.searchsorted([rows[0], rows[-1] + 1]))
        )
        batch_terms = batch_terms._replace(row=batch_terms.row - rows[0])
        query_counts = _to_dense_counts(batch_terms, is_common, len(rows))
        scores = query_counts @ candidate_counts.T
        shared_words = (
            (query_counts > 0).astype(np.float32) @ candidate_presence.T
        ).astype(np.int64)

        rare_terms = batch_terms.select(~is_common[batch_terms.word])
        query_idx, candidate_idx = postings.join(rare_terms.word)
        flat_idx = (
            rare_terms.row[query_idx] * len(columns)
            + candidate_terms.row[candidate_idx]
        )
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            rare_terms.weight[query_idx] * candidate_terms.weight[candidate_idx],
        )
        np.add.at(shared_words.reshape(-1), flat_idx, 1)
        scores /= np.outer(query_norms[rows], candidate_norms)
        yield Patch(rows, columns, {"score": scores, "shared_words": shared_words})


def _build_bag_of_words(documents: pa.Table) -> tuple[pa.Array, Terms, np.ndarray]:
    """Return the documents' vocabulary, their word counts and the L2 norm of each count vector."""
    vocabulary, terms = count_words(*split_words(column(documents, "text")))
    terms = terms._replace(weight=terms.weight.astype(float))
    squared_norms = np.bincount(
        terms.row, terms.weight**2, minlength=documents.num_rows
    )
    return vocabulary, terms, np.sqrt(np.maximum(squared_norms, 1))


def _to_dense_counts(terms: Terms, is_common: np.ndarray, n_rows: int) -> np.ndarray:
    """Return a dense count matrix with one column per common word."""
    common_terms = terms.select(is_common[terms.word])
    counts = np.zeros((n_rows, is_common.sum()))
    counts[common_terms.row, np.cumsum(is_common)[common_terms.word] - 1] = (
        common_terms.weight
    )
    return counts
