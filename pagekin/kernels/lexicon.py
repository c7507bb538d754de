"""Tokenization and word embedding lookup for batches of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagekin.kernels.arrays import lookup_indices, find_run_starts

# Transpose in chunks of this many rows so that each chunk fits in the CPU cache.
_TRANSPOSE_CHUNK_ROWS = 512
# Tokens use many times more memory than their text, so tokenize about this many bytes at a time.
_TEXT_SLICE_BYTES = 1 << 20


class Terms(NamedTuple):
    """A sparse term-weight matrix in COO format, sorted by row and then by vocabulary index."""

    row: np.ndarray
    word: np.ndarray
    weight: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Terms":
        """Return the entries selected by an index array, mask or slice."""
        return Terms(self.row[indexer], self.word[indexer], self.weight[indexer])


def iter_text_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about 1 MB of text each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(sizes) - sizes) // _TEXT_SLICE_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize cleaned texts and return each token's row index and the tokens, in order."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.not_equal(words, "")
    return pc.list_parent_indices(token_lists).filter(is_word).to_numpy(), words.filter(
        is_word
    )


def count_words(rows: np.ndarray, words: pa.Array) -> tuple[pa.Array, Terms]:
    """Return the distinct words and their term frequencies per row."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, _count_term_frequencies(rows, encoded.indices.to_numpy())


def _count_term_frequencies(rows: np.ndarray, word_indices: np.ndarray) -> Terms:
    packed_keys, counts = np.unique(
        rows.astype(np.int64) << 32 | word_indices, return_counts=True
    )
    return Terms(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)


class Lexicon(NamedTuple):
    """A word embedding table, or the subset that a task needs, stored as one array per dimension.

    The vocabulary is sorted, so summation order does not depend on token order or on which subset
    is used. Equal bags of words therefore produce identical vectors.
    """

    words: pa.Array
    dimensions: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, embeddings: np.ndarray) -> "Lexicon":
        """Build a lexicon from words and an embedding matrix with one row per word."""
        order = pc.sort_indices(words).to_numpy()
        dimensions = np.empty(embeddings.shape[::-1], embeddings.dtype)
        for start in range(0, len(order), _TRANSPOSE_CHUNK_ROWS):
            rows = slice(start, start + _TRANSPOSE_CHUNK_ROWS)
            dimensions[:, rows] = embeddings[order[rows]].T
        return cls(words.take(order), dimensions)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return lookup_indices(words, self.words)

    def tally(self, rows: np.ndarray, word_indices: np.ndarray) -> Terms:
        """Count term frequencies per row, ignoring out-of-vocabulary words."""
        in_vocab = word_indices >= 0
        return _count_term_frequencies(rows[in_vocab], word_indices[in_vocab])

    def terms(self, texts: pa.Array) -> Terms:
        """Return the in-vocabulary term frequencies of each cleaned text."""
        rows, words = split_words(texts)
        return self.tally(rows, self.find(words))

    def sums(self, terms: Terms, n_rows: int) -> np.ndarray:
        """Return the weighted sum of word vectors per row, or zeros for rows with no terms."""
        sums = np.zeros((n_rows, len(self.dimensions)))
        if len(terms.row):
            starts = find_run_starts(terms.row)
            weights = terms.weight.astype(float)
            totals = [
                np.add.reduceat(dim[terms.word] * weights, starts)
                for dim in self.dimensions
            ]
            sums[terms.row[starts]] = np.transpose(totals)
        return sums

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector sum and the count of in-vocabulary tokens for each cleaned text."""
        sums = np.empty((len(texts), len(self.dimensions)))
        token_counts = np.empty(len(texts), np.int64)
        for row_slice in iter_text_row_slices(texts):
            terms = self.terms(texts[row_slice])
            n_rows = row_slice.stop - row_slice.start
            sums[row_slice] = self.sums(terms, n_rows)
            token_counts[row_slice] = np.bincount(terms.row, terms.weight, n_rows)
        return sums, token_counts

    def dots(self, terms: Terms, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each term's word vector with its row of ``vectors``."""
        dots = np.zeros(len(terms.row))
        for word_dim, row_dim in zip(self.dimensions, vectors.T.copy(), strict=True):
            dots += word_dim[terms.word] * row_dim[terms.row]
        return dots
