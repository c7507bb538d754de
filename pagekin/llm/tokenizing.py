"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pagekin.kernels.arrays import Columns, column, rank_in_runs, to_list_array
from pagekin.llm.words import split_texts, segment_sums, iter_text_slices, utf8_bytes
from pagekin.operators.arrow import map_partitions
from pagekin.operators.skew import spread

# A task clears its token id cache once it holds more than this many words.
_CACHED_WORDS = 700_000

# Bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_SOLID = np.arange(256) > 0x20
_IS_SOLID[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of ``capacity``.

    Only the first piece of a document can be shorter than ``capacity``. A null or empty text yields
    one piece containing only ``end_id``. Special token strings are encoded as ordinary text. Every
    row is treated as a document, including duplicates and rows with a null id, and other columns
    are ignored. The tokenizer file uses the ``tokenizers`` library format and is read only on the
    driver.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` offset in the document's
        token ids, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    return map_partitions(
        spread(docs.select(F.col("doc_id").cast("bigint"), "text")),
        partial(_tokenize_batches, definition, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.Table]
) -> Iterator[Columns]:
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(Tokenizer.from_buffer(definition.value))
        for row_slice, texts in iter_text_slices(column(batch, "text"), per_word=2):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            doc_indices = np.repeat(np.arange(len(counts)), -(-counts // capacity))
            piece_indices = rank_in_runs(doc_indices)
            ends = (counts[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            offsets = np.concatenate([[0], np.cumsum(lengths) * ids.itemsize]).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield {
                "doc_id": column(batch, "doc_id")[row_slice].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    A standard byte-level tokenizer always starts a new token at a space followed by non-whitespace,
    and at punctuation that follows a letter. Texts are split into words at those boundaries, and
    each word is looked up in the cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._splits_at_spaces:
            encoded = self._encode_each(texts.to_pylist())
            return (
                encoded.flatten().to_numpy(),
                encoded.value_lengths().to_numpy().astype(np.int64),
            )
        data, offsets = utf8_bytes(texts)
        words, word_offsets = split_texts(
            data, offsets, _word_start_mask(data, offsets) | _word_end_mask(data)
        )
        words = words.dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        encoded = self._known_ids.take(cache_indices[words.indices.to_numpy()])
        counts = segment_sums(encoded.value_lengths().to_numpy(), word_offsets)
        return encoded.flatten().to_numpy(), counts

    def _forget(self) -> None:
        self._places, self._known_ids = {}, pa.array([], pa.list_(pa.int32()))

    def _places_of(self, words: pa.StringArray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._places) > _CACHED_WORDS:
            self._forget()
        cache_keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, cache_keys, repeat(-1)), np.int64, len(words)
        )
        data, offsets = utf8_bytes(words)
        has_space_prefix = _word_start_mask(data, offsets)[offsets[:-1]]
        prefixed, unprefixed = (
            np.flatnonzero((cache_indices < 0) & mask)
            for mask in (has_space_prefix, ~has_space_prefix)
        )
        misses = np.concatenate([prefixed, unprefixed])
        cache_indices[misses] = len(self._known_ids) + np.arange(len(misses))
        self._places.update(
            zip(cache_keys[misses], cache_indices[misses].tolist(), strict=True)
        )
        prefixed_ids = self._encode_spaced(words.take(prefixed))
        unprefixed_ids = self._encode_each(words.take(unprefixed).tolist())
        self._known_ids = pa.concat_arrays(
            [self._known_ids, prefixed_ids, unprefixed_ids]
        )
        return cache_indices

    def _encode_spaced(self, words: pa.StringArray) -> pa.ListArray:
        """Encode space-prefixed words as joined text for speed, then split by byte length."""
        lines = [
            "".join(line) for line in batched(words.to_numpy(zero_copy_only=False), 200)
        ]
        ids = self._encode_each(lines).flatten().to_numpy()
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return to_list_array(ids, np.diff(ends, prepend=0))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        # Encode one text per call so the library does not use more than this task's core.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_lists = [encode([text])[0].ids for text in texts]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(id_lists), np.int32), lengths
        )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed, in the same text, by a byte that cannot start whitespace."""
    is_word_start = np.zeros(len(data), dtype=bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_word_start[spaces] = _IS_SOLID[data[spaces + 1]]
    is_word_start[offsets[offsets > 0] - 1] = False
    return is_word_start


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of commas, periods and line feeds that follow an ASCII letter."""
    is_word_end = (data == ord(",")) | (data == ord(".")) | (data == ord("\n"))
    delimiters = np.flatnonzero(is_word_end)
    is_word_end[delimiters] = _IS_LETTER[data[delimiters - 1]]
    return is_word_end
