"""Substring deduplication: remove passages found in an earlier document, using fixed-size anchors.

1. Index. Split every document into non-overlapping n-grams of half a window, called anchors. Every
   window of a document fully contains at least one anchor.
2. Probe. Look up the n-gram of that length at every word position among the anchors.
3. Extend. Extend each hit and its matching anchor left and right to the windows that contain it.
   Merge the windows that also occur in an earlier document into maximal repeats.

A hit is extended against all of its anchors at once by comparing window fingerprints. Pairwise
extension would be quadratic for a passage that many documents share. A fingerprint has 64 bits in
addition to those that select its hash range, and a range holds about a million fingerprints, so the
collision probability per window is about 1e-13 regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagekin.kernels.arrays import Columns, column, to_list_array
from pagekin.llm.text_blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    LookupResponse,
    LookupRequest,
    TextBlocks,
)
from pagekin.llm.words import TokenizedTexts, segment_sums, window_hashes

# Bit flags that describe an n-gram within one block of texts.
_IS_ANCHOR, _RECURS = 1, 2
_MAX_DOC_ID = np.iinfo(np.int64).max

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " repeats array<struct<start bigint, length bigint, earlier_id bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, so the first occurrence of a passage is always
    kept. Nothing is removed from a null, empty or short text, or from one that only repeats itself.
    Rows with the same ``doc_id`` are not deduplicated against each other, and a null id sorts last.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    ``block_bytes`` and ``fan_out`` only tune execution and do not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``text`` (the remaining words joined by single
        spaces), ``n_words``, ``n_removed`` and ``repeats``. A repeat is a maximal run of windows
        that all first occur in document ``earlier_id``; its ``start`` and ``length`` are in words.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    blocks = TextBlocks(docs, block_bytes, fan_out)
    hits = blocks.ask(
        partial(_build_probe_requests, window), _is_repeated_anchor, "int", "tinyint"
    )
    min_doc_ids = blocks.ask(
        partial(_extend_hits_to_windows, window),
        _min_doc_id_per_fingerprint,
        "bigint",
        "bigint",
        hits,
    )
    return blocks.map(
        partial(_remove_duplicate_windows, window), _RESULT_SCHEMA, min_doc_ids
    )


def _anchor_width(window: int) -> int:
    return (window + 1) // 2


def _ids(block: pa.Table) -> np.ndarray:
    return column(block, "doc_id").fill_null(_MAX_DOC_ID).to_numpy()


def _build_probe_requests(window: int, block: pa.Table) -> LookupRequest:
    """Build a lookup of the block's distinct n-grams, flagging anchors and in-block duplicates."""
    words = TokenizedTexts(column(block, "text"))
    width = _anchor_width(window)
    starts = words.window_starts(width)
    rolling_hashes = window_hashes(words.hashes(), width)[starts]
    ngrams, counts = np.unique(rolling_hashes, return_counts=True)
    flags = np.where(counts > 1, _RECURS, 0).astype(np.int8)
    is_anchor = (starts - words.bounds[words.owners[starts]]) % width == 0
    flags[np.searchsorted(ngrams, rolling_hashes[is_anchor])] |= _IS_ANCHOR
    # Truncated keys may cause a false positive, which only costs an extension that finds no match.
    return LookupRequest(ngrams, ngrams.astype(np.int32), flags)


def _is_repeated_anchor(keys: np.ndarray, roles: np.ndarray) -> np.ndarray:
    """Return whether each n-gram is an anchor in any block and occurs more than once."""
    _, codes, n_blocks = np.unique(keys, return_inverse=True, return_counts=True)
    is_anchor = np.zeros(len(n_blocks), dtype=bool)
    is_repeated = n_blocks > 1
    is_anchor[codes[roles & _IS_ANCHOR > 0]] = True
    is_repeated[codes[roles & _RECURS > 0]] = True
    return (is_anchor & is_repeated)[codes].astype(np.int8)


def _extend_hits_to_windows(
    window: int, block: pa.Table, hits: LookupResponse
) -> LookupRequest:
    """Build a lookup of the distinct windows that contain a hit, each with its smallest doc id."""
    words = TokenizedTexts(column(block, "text"))
    width = _anchor_width(window)
    hashes = words.hashes()
    starts = words.window_starts(width)
    _, codes = np.unique(window_hashes(hashes, width)[starts], return_inverse=True)
    hit_starts = starts[hits.values[codes] > 0]
    contains_hit = _interval_coverage_mask(
        np.maximum(hit_starts + width - window, 0), hit_starts + 1, len(hashes)
    )
    is_candidate = contains_hit[words.window_starts(window)]

    candidate_starts = words.window_starts(window)[is_candidate]
    partition_hashes, first_idx = np.unique(
        window_hashes(hashes, window)[candidate_starts], return_index=True
    )
    fingerprints = window_hashes(hashes, window, seed=1)[
        candidate_starts[first_idx]
    ].view(np.int64)
    doc_ids = _ids(block)[words.owners[candidate_starts[first_idx]]]
    return LookupRequest(
        partition_hashes, fingerprints, doc_ids, np.packbits(is_candidate).tobytes()
    )


def _min_doc_id_per_fingerprint(
    fingerprints: np.ndarray, holders: np.ndarray
) -> np.ndarray:
    distinct, codes = np.unique(fingerprints, return_inverse=True)
    min_doc_ids = np.full(len(distinct), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, holders)
    return min_doc_ids[codes]


def _remove_duplicate_windows(
    window: int, block: pa.Table, firsts: LookupResponse
) -> Columns:
    """Merge the windows found in an earlier document into repeats and remove them from the text."""
    words = TokenizedTexts(column(block, "text"))
    is_candidate = np.unpackbits(np.frombuffer(firsts.memo or b"", np.uint8))
    starts = words.window_starts(window)[np.flatnonzero(is_candidate)]
    _, codes = np.unique(
        window_hashes(words.hashes(), window)[starts], return_inverse=True
    )
    min_doc_ids = firsts.values[codes]
    is_repeat = min_doc_ids < _ids(block)[words.owners[starts]]
    starts = starts[is_repeat]
    min_doc_ids = min_doc_ids[is_repeat]

    rows = words.owners[starts]
    is_run_start = np.ones(len(starts), dtype=bool)
    is_run_start[1:] = (
        (np.diff(starts) > 1)
        | (min_doc_ids[1:] != min_doc_ids[:-1])
        | (np.diff(rows) > 0)
    )
    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    starts = starts[run_starts]
    min_doc_ids = min_doc_ids[run_starts]
    rows = rows[run_starts]
    repeats = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], lengths, min_doc_ids],
        ["start", "length", "earlier_id"],
    )
    is_removed = _interval_coverage_mask(starts, starts + lengths, len(words.codes))
    return {
        "doc_id": column(block, "doc_id"),
        "text": words.joined(~is_removed),
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.bounds),
        "repeats": to_list_array(repeats, np.bincount(rows, minlength=block.num_rows)),
    }


def _interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
