"""Per-document word shingle sets, ordered by ascending document frequency for prefix filtering."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pagekin.kernels.arrays import Columns, column, find_run_starts, to_list_array
from pagekin.llm.text_blocks import LookupResponse, LookupRequest, TextBlocks
from pagekin.llm.words import TokenizedTexts, spans, window_hashes

_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, set_id binary, shared array<bigint>, n_prefix int"
)


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build the shingle set profile that the similarity join needs for each row of ``docs``.

    Two sets can reach the threshold only if their prefixes overlap, where a prefix is the first
    ``size - ceil(threshold * size) + 1`` shingles. Shingles unique to one row sort first and can
    never match, so only their count matters. Most rows have only unique shingles in their prefix
    and are therefore not join candidates.

    Returns:
        ``doc_id`` and the set's ``size``. Candidate rows also have a 128-bit ``set_id``, the
        ordered hashes of the shingles ``shared`` with any other row, and ``n_prefix``, the number
        of those hashes that belong to the prefix.
    """
    blocks = TextBlocks(docs)
    frequency_buckets = blocks.ask(
        partial(_request_doc_frequencies, width),
        _compute_frequency_buckets,
        "int",
        "tinyint",
    )
    return blocks.map(
        partial(_build_block_profiles, width, threshold),
        _PROFILE_SCHEMA,
        frequency_buckets,
    )


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and its sorted (row, shingle index) pairs."""
    words = TokenizedTexts(pc.ascii_lower(column(block, "text")))
    hashes = words.hashes()
    starts = words.window_starts(width)
    shingle_hashes = [window_hashes(hashes, width)[starts]]
    rows = [words.owners[starts]]
    for length in range(1, width):
        short_rows = np.flatnonzero(words.counts == length)
        word_hashes = hashes[spans(words.bounds[short_rows], words.counts[short_rows])]
        shingle_hashes.append(window_hashes(word_hashes, length, seed=length)[::length])
        rows.append(short_rows)
    shingles, codes = np.unique(np.concatenate(shingle_hashes), return_inverse=True)
    pairs = np.sort(np.concatenate(rows).astype(np.int64) << 32 | codes)
    pairs = pairs[find_run_starts(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _request_doc_frequencies(width: int, block: pa.Table) -> LookupRequest:
    # Truncated keys and clipped counts can change a shingle's rank, but they do so consistently
    # across sets and never make a shared shingle look unique, so the join stays exact.
    shingles, _, codes = _build_shingle_sets(block, width)
    doc_counts = np.minimum(np.bincount(codes), np.iinfo(np.int8).max).astype(np.int8)
    return LookupRequest(shingles, shingles.astype(np.int32), doc_counts)


def _compute_frequency_buckets(keys: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Return the floored log2 of each shingle's document frequency (0 for a unique shingle)."""
    _, codes = np.unique(keys, return_inverse=True)
    return np.log2(np.bincount(codes, holders)).astype(np.int8)[codes]


def _build_block_profiles(
    width: int, threshold: Fraction, block: pa.Table, answers: LookupResponse
) -> Columns:
    shingles, rows, codes = _build_shingle_sets(block, width)
    frequency_buckets = answers.values[codes]
    sizes = np.bincount(rows, minlength=block.num_rows)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = (
        np.bincount(rows[frequency_buckets > 0], minlength=block.num_rows)
        - min_overlap
        + 1
    )
    is_candidate = (n_prefix > 0) & (sizes > 0)

    set_ids = [None] * block.num_rows
    ends = np.cumsum(sizes)
    for row in np.flatnonzero(is_candidate):
        shingle_set = shingles[codes[ends[row] - sizes[row] : ends[row]]]
        set_ids[row] = xxhash.xxh3_128_digest(shingle_set.tobytes())

    shared_idx = np.flatnonzero(is_candidate[rows] & (frequency_buckets > 0))
    shared_idx = shared_idx[
        np.lexsort((frequency_buckets[shared_idx], rows[shared_idx]))
    ]
    lengths = np.bincount(rows[shared_idx], minlength=block.num_rows)
    return {
        "doc_id": column(block, "doc_id"),
        "size": sizes,
        "set_id": set_ids,
        "shared": to_list_array(shingles[codes[shared_idx]].view(np.int64), lengths),
        "n_prefix": np.where(is_candidate, n_prefix, 0).astype(np.int32),
    }
