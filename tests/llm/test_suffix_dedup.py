"""Test substring deduplication against brute-force window counts, and run merging against sorted()."""

import hashlib
import os
import random
import re
from collections import Counter

import hypothesis
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from pagekin.llm import queries, suffix_dedup, suffix_runs
from pagekin.llm.suffix_anchors import Anchoring
from pagekin.llm.suffix_dedup import decode_kept_text, remove_repeated_strings
from pagekin.llm.suffix_runs import FrontCoder, Run, merge_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import TINY_LIMITS, collect_sorted_rows, settings

STRINGS = st.lists(st.text("ab\x00", max_size=6).map(str.encode), max_size=12)


def expected_removal(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        kept = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        removed = [(match.start(), len(match[0])) for match in re.finditer(b"x+", mask)]
        results.append((doc_id, kept, len(text), len(text) - len(kept), removed))
    return sorted(results, key=repr)


def run_removal(spark, rows: list[tuple], length: int, **options) -> list[tuple]:
    result_rows = remove_repeated_strings(
        documents(spark, rows), length, **options
    ).collect()
    return sorted(
        ((*row[:-1], list(map(tuple, row.removed))) for row in result_rows), key=repr
    )


def make_sorted_run(strings: list[bytes], first_id: int = 0) -> Run:
    return Run.sort(strings, np.arange(first_id, first_id + len(strings)))


@hypothesis.settings(deadline=None)
@hypothesis.given(st.lists(STRINGS, min_size=1, max_size=7))
def test_front_coded_runs_merge_into_sorted_order(string_lists):
    runs = [
        make_sorted_run(strings, 100 * run_index)
        for run_index, strings in enumerate(string_lists)
    ]
    coder = FrontCoder(runs[0].records.dtype, sample=b"abab" * len(string_lists[0]))
    merged = merge_runs([coder.decode(coder.encode(run)) for run in runs])
    expected = sorted(string for strings in string_lists for string in strings)
    assert (
        merged.strings
        == expected
        == [string_lists[n // 100][n % 100] for n in merged.records]
    )
    adjacent_pairs = zip([b"", *expected], expected, strict=False)
    assert merged.shared.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_merge_does_not_rescan_known_common_prefixes(monkeypatch):
    rng = random.Random(1)
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []
    runs = [
        make_sorted_run([b"x" * 500 + rng.randbytes(2) for _ in range(200)])
        for _ in range(9)
    ]

    def common_prefix_spy(left, right, known_length):
        matched_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    lcp_increase = merge_runs(runs).shared.sum() - sum(run.shared.sum() for run in runs)
    assert sum(matched_lengths) == lcp_increase < 12 * 500


@pytest.mark.parametrize(
    "length, options",
    [
        (200, {}),
        (200, {"run_suffixes": 40, "fan_out": 4}),
        (40, {"reach": 1, "run_suffixes": 20_000}),
    ],
)
def test_removes_exactly_the_repeated_substrings(spark, length, options):
    rng = random.Random(length)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    article = random_words(rng, 300)
    common = random_text(length - 5)
    repeated = random_text(length)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * length,
        "y" * (length + 1),
        "ab" * length,
        f"{repeated} and {repeated}",
    ]
    texts += [
        " ".join(apply_random_edits(rng, article, n_edits))
        for n_edits in (0, 0, 1, 2, 5, 9)
    ]
    texts += [f"{first}{'😀é€' * length}{first}" for first in "àá"]
    for size in range(length - 2, length + 12):
        passage = random_text(size)
        texts += [
            f"{random_text(rng.randrange(90))}{n}{passage}{n}{random_text(size % 3 * 70)}"
            for n in "12"
        ]
    texts += [
        "".join([random_text(60), *rng.choices("01", k=4), common, random_text(60)])
        for _ in range(120)
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(length + 9)),
        (None, repeated),
        (12, random_text(length)),
    ]
    rows += [(900, random_text(length + 50))] * 2

    with settings(spark, TINY_LIMITS if options else {}):
        assert run_removal(spark, rows, length, **options) == expected_removal(
            rows, length
        )


@pytest.mark.parametrize("length, reach", [(1, 1), (12, 12), (12, 9)])
def test_removal_matches_brute_force_on_binary_alphabet(spark, length, reach):
    rng = random.Random(reach)
    rows = [(n, "".join(rng.choices("a\x00", k=rng.randrange(60)))) for n in range(60)]
    assert run_removal(
        spark, rows, length, reach=reach, run_suffixes=6
    ) == expected_removal(rows, length)


def test_long_text_is_matched_across_slice_boundaries(spark):
    long_text = random.Random(5).randbytes(300_000).hex()
    slice_bytes = suffix_dedup._SLICE_BYTES
    rows = [
        (1, long_text),
        (2, long_text[slice_bytes - 1 : slice_bytes + 199]),
        (3, long_text[2 * slice_bytes - 150 : 2 * slice_bytes + 400]),
    ]
    assert run_removal(spark, rows, 200) == expected_removal(rows, 200)


def test_hot_keys_are_split_for_a_passage_in_many_contexts(spark):
    rng = random.Random(3)
    passage = rng.randbytes(97).hex()
    texts = [
        f"{rng.randbytes(99).hex()}{passage}{rng.randbytes(99).hex()}"
        for _ in range(600)
    ]
    keyed_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "text"
    )

    def max_suffixes_per_key(anchoring: Anchoring) -> int:
        data = "".join(texts).encode()
        suffixes = anchoring.first_suffixes(data, np.cumsum([0, *map(len, texts)]))
        keys = np.concatenate([keys for _, keys in anchoring.refined(data, suffixes)])
        return max(Counter(keys.tolist()).values())

    assert max_suffixes_per_key(Anchoring.of(200)) > 400
    assert (
        max_suffixes_per_key(
            suffix_dedup._with_hot_keys(Anchoring.of(200), keyed_df, 60)
        )
        <= 60
    )


def test_query_returns_hash_of_deduplicated_text(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    cleaned_rows = expected_removal(
        [tuple(row.values()) for row in table.to_pylist()], 200
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(removed), hashlib.sha256(kept).hexdigest())
        for doc_id, kept, n_bytes, n_removed, removed in cleaned_rows
    ]
    assert collect_sorted_rows(
        queries.repeated_string_removal(spark, sample_dir)
    ) == sorted(expected, key=repr)
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 2


def test_decode_kept_text_drops_partial_characters_without_recombining_them(spark):
    # The repeated substring spans from the last byte of one UTF-8 character to the first byte of another.
    rows = [
        (1, "aé0123456789ñb"),
        (2, "cũ0123456789üd"),
        (3, "0123456789"),
        (4, None),
        (5, "Ü😀"),
    ]
    cleaned_df = remove_repeated_strings(documents(spark, rows), 10)
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "kept", decode_kept_text(), decode_kept_text(" "))
    ) == [
        (1, "añb".encode(), "ab", "a b"),
        (2, "cżd".encode(), "cd", "c d"),
        (3, b"", "", ""),
        (4, b"", "", ""),
        (5, "Ü😀".encode(), "Ü😀", "Ü😀"),
    ]
