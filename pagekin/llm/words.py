"""Split batches of texts into flat word arrays and compute 64-bit hashes of word n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagekin.kernels.arrays import find_run_starts, to_list_array

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text processed at a time, since a kernel's arrays are about 20x larger than its input.
_SLICE_BYTES = 4 << 20

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def iter_text_slices(
    texts: pa.Array, per_word: int = 1
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks of a few megabytes, without splitting any text.

    Nulls become empty strings. The chunk size is divided by ``per_word``, the number of items the
    kernel produces per word.
    """
    texts = texts.fill_null("").cast(pa.string())
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) * per_word
    offsets = [*find_run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES), len(texts)]
    for row_slice in map(slice, offsets, offsets[1:]):
        yield row_slice, texts[row_slice]
        # Arrow's allocator would otherwise retain the slice's memory, unusable by NumPy and Python.
        pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each masked byte. Return the parts and each text's offsets into them."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    split_points = np.flatnonzero(split_mask).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return parts, np.searchsorted(split_points, offsets)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, by repeated doubling."""
    rolling_hashes = _mix_hashes(hashes + np.uint64(seed))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = rolling_hashes * _STRIDE
        combined[:-step] += rolling_hashes[step:]
        rolling_hashes = _mix_hashes(combined)
        current_width = current_width + step
    return rolling_hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(31)
    values *= _SCRAMBLE
    values ^= values >> np.uint64(29)
    return values


class TokenizedTexts:
    """The words of a batch of texts as one flat, dictionary-encoded array. Null texts have none.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of each word.
        owners: the index of the text containing each word.
        counts: the word count of each text.
        bounds: the start offset of each text's words, followed by the final end offset.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = segment_sums(is_word, token_lists.offsets.to_numpy())
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-word window that fits within one text."""
        return spans(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        selected_words = self.vocabulary.take(self.codes[keep_mask]).cast(pa.string())
        return pc.binary_join(
            to_list_array(selected_words, segment_sums(keep_mask, self.bounds)), " "
        )
