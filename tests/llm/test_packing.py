"""Test tokenization against the raw tokenizer and packing against optimal and per-item packers."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagekin.llm import queries, tokenizing
from pagekin.llm.bin_patterns import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from pagekin.llm.inputs import read_table, resolve_tokenizer_path
from pagekin.llm.packing import pack_documents, pack_pieces, assemble_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t  　\x85\x1c\x00.1é€😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def load(path):
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    return loaded


@pytest.fixture(scope="module")
def tokenizer():
    return load(resolve_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return tokenizing.CachingEncoder(load(path)), load(path)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*encode_text(tokenizer, text), 2], dtype="<u4")
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, token_ids[start:end].tobytes()


def sequence_lengths(packed):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def expand_bin_patterns(patterns):
    return [
        [*Counter(dict(items)).elements()]
        for items, n_bins in patterns
        for _ in range(n_bins)
    ]


def brute_force_min_bins(items, residuals=(), capacity=30):
    if not items:
        return len(residuals)
    candidate_bins = enumerate((*residuals, capacity))
    next_states = {
        (*residuals[:n], residual - items[0], *residuals[n + 1 :])
        for n, residual in candidate_bins
    }
    return min(
        brute_force_min_bins(items[1:], state)
        for state in next_states
        if min(state) >= 0
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_caching_encoder_matches_full_text_tokenization(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    token_ids, counts = encoder.encode(pa.array(texts))
    actual = [
        text_ids.tolist() for text_ids in np.split(token_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_encoding_is_correct_after_word_cache_reset(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 2)
    encoder = tokenizing.CachingEncoder(tokenizer)
    for text in ("one two three four", "four three five two"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining_counts = reduce_by_dominance(Counter(items), 30)
    remaining_items = sorted(Counter(remaining_counts).elements(), reverse=True)
    assert sorted(sum(expand_bin_patterns(fixed), remaining_items)) == sorted(items)
    assert all(sum(bin_items) <= 30 for bin_items in expand_bin_patterns(fixed))
    assert len(expand_bin_patterns(fixed)) + brute_force_min_bins(
        remaining_items
    ) == brute_force_min_bins(sorted(items, reverse=True))


def test_dominance_reduction_fixes_singletons_pairs_and_triples():
    fixed, remaining_counts = reduce_by_dominance(
        {99: 2, 70: 1, 45: 1, 30: 1, 29: 1, 20: 1}, 100
    )
    assert (expand_bin_patterns(fixed), remaining_counts) == (
        [[99], [99], [70, 30], [45, 29, 20]],
        {},
    )


@given(st.lists(st.integers(1, 30), max_size=80))
def test_bulk_best_fit_matches_per_item_best_fit(items):
    residuals = []
    for item in sorted(items, reverse=True):
        if (
            residual := min(
                (residual for residual in residuals if residual >= item), default=30
            )
        ) < 30:
            residuals.remove(residual)
        residuals.append(residual - item)
    bins = expand_bin_patterns(best_fit_decreasing(Counter(items), 30))
    assert sorted(sum(bins, [])) == sorted(items)
    assert sorted(30 - sum(bin_items) for bin_items in bins) == sorted(residuals)


def test_pattern_count_is_bounded_for_huge_histogram():
    counts = {length: 10**11 // (length + 7) for length in range(1, 1025)}
    patterns = pack_histogram(counts, 1024)
    packed_counts = Counter()
    for items, n_bins in patterns:
        packed_counts.update(
            {length: n_per_bin * n_bins for length, n_per_bin in items}
        )
    assert packed_counts == counts and len(patterns) < 4 * 1024


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in range(130)),
        " ".join(random_words(rng, 30_000)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    packed = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(), capacity=64
    )
    expected = sorted(expected_pieces(tokenizer, rows, 64), key=repr)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == expected
    assert max(sequence_lengths(packed)) == 64
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_pack_pieces_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 5), (2, 0, 3)], "doc_id int, piece int, n int"
    )
    pieces = (
        with_conflicting_columns(pieces).drop("length").withColumnRenamed("n", "length")
    )
    assert collect_sorted_rows(pack_pieces(pieces, 8), "rank", "offset") == [
        ("rank", 0),
        ("rank", 5),
    ]
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(pieces, 4)


def test_packing_with_null_ids_is_independent_of_row_order(spark):
    rows = [(None, 0, 3, n) for n in range(40)]
    schema = "doc_id int, piece int, length int, ids int"
    forward, backward = (
        pack_pieces(spark.createDataFrame(data, schema), 9)
        for data in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward) == collect_sorted_rows(backward)


def test_query_packing_efficiency_exceeds_99_percent(spark, sample_dir, tokenizer):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    packed = queries.sequence_packing(spark, sample_dir)
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(tokenizer, rows, 1024)
    ]
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sorted(
        expected, key=repr
    )
    lengths = sequence_lengths(packed)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
