"""Test that terms are counted without building a hash table of all terms in a task."""

import pytest

from pagekin.operators.corpus import term_counts
from pagekin.plans import vocabulary
from pagekin.plans.vocabulary_sql import WORKSPACE_VOCABULARY_SQL
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
)


def test_counts_terms_per_document_without_aggregation(spark, capsys):
    texts = {"a": " x  Y x ", "b": None, "c": "", "d": "z " * 600_000 + "x", "e": "Y"}
    rows = [("w", doc_id, text) for doc_id, text in texts.items()]
    documents = spark.createDataFrame(
        rows, "workspace string, doc_id string, text string"
    )
    terms = term_counts(documents.coalesce(1))

    terms.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert collect_sorted_rows(terms.drop("workspace")) == [
        ("a", "Y", 1, 1),
        ("a", "x", 2, 0),
        ("d", "x", 1, 600_000),
        ("d", "z", 600_000, 0),
        ("e", "Y", 1, 0),
    ]
    assert term_counts(documents.filter("doc_id IN ('b', 'c')")).isEmpty()


def test_vocabulary_partition_count_scales_with_text_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_TEXT_BYTES_PER_TASK", 20_000)
    ranked = vocabulary.workspace_vocabulary(spark, sample_dir)
    assert ranked.rdd.getNumPartitions() > 16
    assert_same_rows(ranked, run_sql(sample_dir, WORKSPACE_VOCABULARY_SQL))


@pytest.mark.parametrize(
    "large_text", ["x y z x " * 500, None], ids=["one large", "all small"]
)
def test_only_large_workspaces_are_reshuffled_for_ranking(
    spark, tmp_path, monkeypatch, large_text
):
    monkeypatch.setattr(vocabulary, "core_count", lambda _: 1)
    small_workspaces = [f"w{i}" for i in range(40)]
    entries = [
        ("w0", "d", "superseded"),
        *((name, "d", "short") for name in small_workspaces),
    ]
    entries += [
        ("w0", "d", "blank"),
        ("w0", "e", None),
        (None, "d", "short"),
        ("big", "d", "long"),
    ]
    pages = [("superseded", "old"), ("blank", None), ("long", large_text)]
    data_dir = append_rows(
        tmp_path,
        wiki_listing=[(seq, *entry) for seq, entry in enumerate(entries)],
        wiki_entities=[(*page, []) for page in pages + 2 * [("short", "b a B b")]],
        wiki_files=[],
    )
    small_vocab = [("b", 2, 1, 1, 0.5), ("B", 1, 1, 2, 0.75), ("a", 1, 1, 3, 1.0)]
    large_vocab = [
        ("x", 1000, 1, 1, 0.5),
        ("y", 500, 1, 2, 0.75),
        ("z", 500, 1, 3, 1.0),
    ]
    large_rows = [("big", *row) for row in large_vocab if large_text]
    expected = large_rows + [
        (name, *row) for name in small_workspaces for row in small_vocab
    ]

    ranked = vocabulary.workspace_vocabulary(spark, data_dir)
    assert collect_sorted_rows(ranked) == sorted(expected, key=repr)
    assert count_shuffled_rows(ranked, "n_tokens") == len(large_rows)
