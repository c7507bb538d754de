"""Document-level statistics that distinguish prose from lists, markup, all caps and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagekin.kernels.arrays import find_run_starts
from pagekin.llm.words import TokenizedTexts, iter_text_slices, utf8_bytes

# Byte classes, each reported as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "exclamations": b"!?",
    "pauses": b",;:",
    "quotes": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}

STATISTIC_NAMES = (
    "n_words",
    "n_lines",
    "words_per_line",
    "distinct_lines",
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_pairs",
    "commonest_pair",
    *_BYTE_CLASSES,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, in ``STATISTIC_NAMES`` order. Null or empty texts get all zeros."""
    rows = np.empty((len(texts), len(STATISTIC_NAMES)), dtype=np.float32)
    for row_slice, batch in iter_text_slices(texts):
        stats = (
            _compute_word_statistics(TokenizedTexts(batch))
            | _compute_line_statistics(batch)
            | _compute_byte_fractions(batch)
        )
        stats["words_per_line"] = stats["n_words"] / np.maximum(stats["n_lines"], 1)
        rows[row_slice] = np.column_stack([stats[name] for name in STATISTIC_NAMES])
    return rows


def _compute_byte_fractions(texts: pa.StringArray) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), dtype=np.uint8)
    n_classes = len(_BYTE_CLASSES) + 1
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    data, offsets = utf8_bytes(texts)
    bins = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bins += byte_to_class[data]
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        len(texts), n_classes
    )
    return dict(
        zip(_BYTE_CLASSES, counts.T[:-1] / np.maximum(np.diff(offsets), 1), strict=True)
    )


def _compute_line_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    text_ids = pc.list_parent_indices(line_lists).to_numpy()[is_nonempty]
    codes = lines.dictionary_encode().indices.to_numpy()[is_nonempty]
    distinct, _ = _compute_diversity(text_ids, codes, len(texts))
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "distinct_lines": distinct,
    }


def _compute_word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    codes = words.codes
    text_ids = words.owners
    n_texts = len(words.counts)

    def mean(values: np.ndarray, group_ids: np.ndarray = text_ids) -> np.ndarray:
        return np.bincount(group_ids, values, n_texts) / np.maximum(words.counts, 1)

    lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes]
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    starts = words.window_starts(2)
    bigrams = codes[starts].astype(np.int64) * len(words.vocabulary) + codes[starts + 1]
    distinct_words, top_word_fraction = _compute_diversity(text_ids, codes, n_texts)
    distinct_bigrams, top_bigram_fraction = _compute_diversity(
        text_ids[starts], bigrams, n_texts
    )
    return {
        "n_words": words.counts,
        "word_length": mean(lengths),
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths >= 15),
        "letterless_words": mean(~has_letter[codes]),
        "distinct_words": distinct_words,
        "commonest_word": top_word_fraction,
        "doubled_words": mean(codes[starts] == codes[starts + 1], text_ids[starts]),
        "distinct_pairs": distinct_bigrams,
        "commonest_pair": top_bigram_fraction,
    }


def _compute_diversity(
    text_ids: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    n_codes = int(codes.max(initial=0)) + 1
    keys = np.sort(text_ids.astype(np.int64) * n_codes + codes)
    starts = find_run_starts(keys)
    run_text_ids = keys[starts] // n_codes
    max_counts = np.zeros(n_texts, dtype=np.int64)
    np.maximum.at(max_counts, run_text_ids, np.diff(starts, append=len(keys)))
    totals = np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
    return np.bincount(run_text_ids, minlength=n_texts) / totals, max_counts / totals
