"""Test the byte transducer against Python strings and the filter audit against brute force."""

import random
import re
from collections import Counter
from itertools import permutations

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from pagekin.llm import byte_transducer
from pagekin.llm.byte_transducer import compute_text_counts
from pagekin.llm.filter_audit import audit_filters, compute_text_signals
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import TINY_LIMITS, collect_sorted_rows, settings

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def plain_counts(text: str) -> tuple:
    words = split_words(text)
    capitals = re.findall("[A-Z]", text)
    return (
        len(words),
        len(set(words)),
        len(text),
        len(capitals),
        len(re.findall("[#$%&*|]", text)),
    )


def counted(texts: list[str] | pa.Array) -> list[tuple]:
    return list(
        zip(
            *(counts.tolist() for counts in compute_text_counts(pa.array(texts))),
            strict=True,
        )
    )


def expected_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    docs_by_source = {}
    for doc_id, text, source in rows:
        n_words, n_distinct, n_chars, n_capitals, n_symbols = plain_counts(
            text := text or ""
        )
        ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == text and other_id is not None
        ]
        is_duplicate = doc_id is not None and min(ids) < doc_id
        conditions = (
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_capitals > n_chars,
            n_symbols,
            is_duplicate,
        )
        failures = {
            name for name, failed in zip("ABCDE", conditions, strict=True) if failed
        }
        docs_by_source.setdefault(source or "", []).append((doc_id, failures))

    report, shapley = [], Counter()
    for source_key, docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(name in failures for _, failures in docs) - len(
                    removed
                )
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    sum(failures == {name} for _, failures in docs),
                )
                losses = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                report.append((source_key, "".join(order), step, *counts, *losses))
                shapley[source_key, name] += len(removed)
    return sorted(
        ((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report), key=repr
    )


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.text("aaaB \t\n\x00#|é€😀\x85") | st.text(), min_size=1, max_size=6)
)
def test_transducer_counts_match_python(texts):
    assert counted(texts) == list(map(plain_counts, texts))


def test_distinct_word_count_handles_hash_collisions(monkeypatch):
    def constant_hashes(spans):
        return np.zeros(len(spans._owners), np.uint64)

    monkeypatch.setattr(byte_transducer._WordSpans, "_hashes", constant_hashes)
    padding = "x" * 40
    texts = [
        f"a a\x00 a {padding}y{padding} {padding}z{padding} {padding}y{padding} b",
        "a b a",
        "",
    ]
    assert counted(texts) == list(map(plain_counts, texts))


def test_invalid_utf8_byte_counts_as_one_code_point():
    # Deliberately invalid UTF-8: an unexpected continuation byte and a truncated character.
    malformed = pa.array([b"a\x80\x80 \xe2\x82", b"\xac\xc3\xa9\xa9"]).view(pa.string())
    assert counted(malformed) == [(2, 2, 5, 0, 0), (1, 1, 3, 0, 0)]


def test_audit_matches_brute_force_over_all_filter_orders(spark):
    rng = random.Random(11)
    texts = [*EDGE_CASE_TEXTS, "y" * 5_000_000, "A" + "é" * 49, "A" + "é" * 48]
    texts += [
        " ".join(f"w{n % n_distinct}" for n in range(200)) for n_distinct in (99, 100)
    ]
    for _ in range(60):
        words = random_words(
            rng, rng.choice([199, 200, 400]), rng.choice([120, 50_000])
        )
        texts.append(
            " ".join([*words[1:], rng.choice(["end", "E" * 60, "5%", "A&" + "B" * 60])])
        )
    sources = ["hot", "hot", "cold", "", None]
    rows = [(n, text, rng.choice(sources)) for n, text in enumerate(texts + texts[::3])]
    rows += [
        rows[20],
        (None, texts[21], "hot"),
        (None, "only", "hot"),
        (-1, texts[22], "lone"),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in range(-1, 200, 2)
    ]
    labels += [(None, 1, 1), (21, 1, 0), (21, 0, 1)]

    with settings(spark, TINY_LIMITS):
        labels_df = with_conflicting_columns(
            spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        audit = audit_filters(compute_text_signals(documents(spark, rows)), labels_df)
        assert collect_sorted_rows(audit) == expected_audit(rows, labels)


def test_audit_supports_custom_filters_and_losses(spark):
    signals = compute_text_signals(
        documents(spark, [(1, "a a", "s"), (2, "B", "s"), (3, "c", "s")])
    )
    labels = spark.createDataFrame([(2, 0, 0)], LABELS_SCHEMA)
    filters = {"s": "n_words < 2", "u": "n_capitals > 0"}
    assert collect_sorted_rows(
        audit_filters(signals, labels, filters, {"poor": "quality = 0"})
    ) == [
        ("s", "su", 1, 1, 2, 0, 1, 1, 3),
        ("s", "su", 2, 1, 0, 1, 0, 0, 1),
        ("s", "us", 1, 2, 1, 0, 0, 1, 1),
        ("s", "us", 2, 1, 1, 1, 1, 0, 3),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(signals, labels, {"short": "n_words < 2"})
