"""Tests that workers receive small Arrow batches regardless of partition size."""

import pytest

from pagekin.operators import arrow, embedding, word2vec
from pagekin.plans import evaluation, replay, suggestions, vectors
from pagekin.sources.wiki import BUILD_MESSAGE
from pagekin.streaming import serving
from tests.support import append_rows, timestamp_at_minute

N_PAGES = 60
MAX_BYTES = 3 << 20


def map_small_batches(frame, kernel, schema):
    max_bytes = MAX_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"A batch has {batch.nbytes} bytes")
        return batch

    single_partition_df = frame.coalesce(1)
    return arrow.map_partitions(
        single_partition_df,
        lambda batches: kernel(map(check_batch_size, batches)),
        schema,
    )


@pytest.fixture
def long_pages(spark, tmp_path, monkeypatch) -> str:
    """Write a synthetic wiki with 6 MB of text and patch embedding to fail on oversized batches."""
    monkeypatch.setattr(embedding, "map_partitions", map_small_batches)
    word = "a" * 99
    ids = list(enumerate(f"d{i}" for i in range(N_PAGES)))
    text = " ".join([word] * 1_000)
    return append_rows(
        tmp_path,
        wiki_listing=[(seq, "w", doc_id, doc_id) for seq, doc_id in ids],
        wiki_entities=[(doc_id, text, []) for _, doc_id in ids],
        wiki_files=[],
        wiki_changes=[
            (
                seq,
                "w",
                doc_id,
                text,
                False,
                timestamp_at_minute(0),
                timestamp_at_minute(0),
            )
            for seq, doc_id in ids
        ],
        refresh_messages=[(1, "w", timestamp_at_minute(1), BUILD_MESSAGE)],
        reader_requests=[(1, timestamp_at_minute(2), "w", "d0", None)],
        word_vectors=[(word, [1.0, 2.0])],
        word_vectors_next=[(word, [2.0, 1.0])],
    )


def test_summary_impact_uses_small_batches(spark, long_pages):
    rows = evaluation.summary_impact(spark, long_pages).collect()
    assert [row.n_shared for row in rows] == [10] * N_PAGES


def test_model_swap_overlap_uses_small_batches(spark, long_pages):
    (row,) = evaluation.model_swap_overlap(spark, long_pages).collect()
    assert (row.n_docs, row.n_shared) == (N_PAGES, 10 * N_PAGES)


def test_word_vector_updates_are_merged_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(word2vec, "map_partitions", map_small_batches)
    words_expr = "transform(sequence(0, 99), i -> concat('w', id * 100 + i))"
    documents_df = spark.range(100).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    sharded_config = word2vec.SkipGramConfig(
        width=250, min_shard_bytes=30_000, max_shard_bytes=30_000
    )
    assert word2vec.train_word_vectors(documents_df, sharded_config).count() == 10_000


def test_serving_index_is_built_in_small_batches(spark, long_pages):
    (row,) = serving.stream_related_requests(spark, long_pages, limit=1).collect()
    assert row.neighbors == "d1:1.0000"


def test_link_suggestions_use_small_batches(spark, long_pages):
    assert len(suggestions.link_suggestions(spark, long_pages).collect()) == 3 * N_PAGES


def test_document_vectors_are_computed_in_small_batches(spark, long_pages):
    rows = vectors.document_vectors(spark, long_pages).collect()
    assert sorted(row.value for row in rows) == [1_000] * N_PAGES + [2_000] * N_PAGES


def test_recommendation_replay_uses_small_batches(spark, long_pages):
    (row,) = replay.served_recommendation_replay(spark, long_pages, limit=1).collect()
    assert (row.neighbors, row.n_gone) == ("d1:1.0000", 0)
