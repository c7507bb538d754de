"""Test repeated passage removal against a brute-force index of every sliding window."""

import hashlib
import math
import random
from functools import partial

import pytest

from pagekin.llm import queries, substring_dedup, text_blocks
from pagekin.llm.inputs import read_table
from pagekin.llm.substring_dedup import remove_repeated_passages
from pagekin.llm.text_blocks import TextBlocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import collect_sorted_rows


def expected_rows(rows, window):
    def iter_windows(text):
        words = split_words(text)
        return enumerate(
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        )

    first_doc_ids, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, passage in iter_windows(text):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        sort_key = math.inf if doc_id is None else doc_id
        starts = [
            pos
            for pos, passage in iter_windows(text)
            if first_doc_ids.get(passage, math.inf) < sort_key
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        remaining_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        result.append(
            (doc_id, " ".join(remaining_words), len(split_words(text)), len(removed))
        )
    return sorted(result, key=repr)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_passage_removal_matches_brute_force(spark, window):
    rng, texts = random.Random(window), []
    # Passages of exactly the window size and one word shorter, at every anchor alignment.
    for shift in range(30):
        for passage in (random_words(rng, window), random_words(rng, window - 1)):
            texts += [
                random_words(rng, shift) + passage,
                random_words(rng, 3) + passage + random_words(rng, shift),
            ]
    shared_passage = random_words(rng, 150)
    texts += [
        apply_random_edits(rng, shared_passage, rng.randrange(3))[rng.randrange(60) :]
        for _ in range(80)
    ]
    texts += [random_words(rng, 300, vocabulary=2) for _ in range(10)] + [
        ["same"] * 70
    ] * 3
    texts += [
        random_words(rng, 60) * 3,
        long_doc := random_words(rng, 70_000),
        apply_random_edits(rng, long_doc, 40),
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts, strict=True))
    rows += [rows[0], rows[130], (None, " ".join(shared_passage)), (None, None)]
    actual = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=50_000
    )
    assert collect_sorted_rows(actual.drop("repeats")) == expected_rows(rows, window)


def test_repeats_are_maximal_and_reference_earlier_document(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "p q r s"),
        (3, "x b c d e f y p q r s"),
        (4, "a b c x d e f"),
    ]
    actual = remove_repeated_passages(documents(spark, rows), window=4).filter(
        "n_removed > 0"
    )
    assert collect_sorted_rows(actual, "doc_id", "text", "repeats") == [
        (3, "x y", [(1, 5, 1), (7, 4, 2)])
    ]


def test_identical_rows_do_not_skew_block_sizes(spark):
    blocks = TextBlocks(
        documents(spark, [(1, "same " * 20)] * 3_000), block_bytes=10_000
    )
    sizes = [
        row.n
        for row in blocks.map(lambda block: {"n": [len(block)]}, "n int").collect()
    ]
    assert sum(sizes) == 3_000 and max(sizes) < 150


def test_relayed_shuffle_matches_direct_shuffle(spark):
    rng = random.Random(8)
    originals = [random_words(rng, 120) for _ in range(12)]
    docs = documents(
        spark,
        [
            (n, " ".join(apply_random_edits(rng, rng.choice(originals), 3)))
            for n in range(60)
        ],
    )
    direct, relayed = (
        remove_repeated_passages(docs, 20, 2_000, fan_out) for fan_out in (99, 3)
    )
    assert (
        collect_sorted_rows(relayed) == collect_sorted_rows(direct)
        and not direct.filter("n_removed > 0").isEmpty()
    )


def test_shuffled_row_count_scales_linearly_with_block_count(spark, monkeypatch):
    def spy_by_asker(rows, asker, kernel, schema, replies=None):
        messages = original_by_asker(rows, asker, kernel, schema, replies)
        row_counts.append(0 if replies else messages.count())
        return messages

    original_by_asker = text_blocks._by_asker
    rng = random.Random(9)
    monkeypatch.setattr(text_blocks, "_by_asker", spy_by_asker)
    for n_docs in (100, 200):
        docs = documents(
            spark, [(n, " ".join(random_words(rng, 100))) for n in range(n_docs)]
        )
        blocks, row_counts = TextBlocks(docs, 2_300, fan_out=8), []
        blocks.ask(
            partial(substring_dedup._build_probe_requests, 4),
            substring_dedup._is_repeated_anchor,
            "int",
            "tinyint",
        )
        assert blocks.count > 30 and sum(row_counts) <= 2 * 8 * (blocks.count + 8)


def test_all_three_passes_reuse_one_text_shuffle(spark, sample_dir, capsys):
    cleaned = queries.repeated_passage_removal(spark, sample_dir)
    cleaned.collect()
    cleaned.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


def test_query_returns_sha256_of_cleaned_text(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed in expected_rows(rows, 50)
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_removal(spark, sample_dir))
        == expected
    )
