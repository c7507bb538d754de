"""Tests that common words are broadcast instead of being shuffled to every corpus partition."""

from pagekin.limits import Limit
from pagekin.operators import arrow, embedding, word2vec
from pagekin.operators.vector_algebra import narrowed
from tests.support import collect_sorted_rows, settings


def make_documents(spark):
    common_words_expr = (
        "array_join(transform(sequence(0, 49), i -> concat('w', i)), ' ')"
    )
    text_expr = f"concat({common_words_expr}, ' w', id + 50) AS text"
    return spark.range(200).selectExpr(
        "string(id % 2) AS workspace", "id AS doc_id", text_expr
    )


def count_joined_words(module, monkeypatch) -> list[int]:
    counts = []

    def map_parts_spy(df, words_df, *args):
        counts.append(words_df.count())
        return arrow.map_parts(df, words_df, *args)

    monkeypatch.setattr(module, "map_parts", map_parts_spy)
    return counts


def test_large_model_joins_only_rare_words(spark, monkeypatch):
    joined_counts = count_joined_words(embedding, monkeypatch)
    documents_df = make_documents(spark)
    model_df = spark.range(250).selectExpr(
        "concat('w', id) word", "array(sin(id), cos(id)) vector"
    )
    expected = collect_sorted_rows(embedding.WordModel(model_df).embed(documents_df))
    force_join_conf = {
        Limit.MODEL_BROADCAST_BYTES.setting: 0,
        Limit.TEXT_BLOCK_BYTES.setting: 4_000,
    }
    for common_word_bytes in (10_000, 500):
        with settings(
            spark,
            force_join_conf | {Limit.COMMON_WORD_BYTES.setting: common_word_bytes},
        ):
            assert (
                collect_sorted_rows(embedding.WordModel(model_df).embed(documents_df))
                == expected
            )
    assert 200 == joined_counts[0] < joined_counts[1]


def test_vectors_are_downcast_only_when_lossless(spark):
    for element, expected_type in (
        ("float(0.1)", "array<float>"),
        ("0.1", "array<double>"),
    ):
        vectors_df = spark.sql(f"SELECT array(double({element})) AS vector")
        assert narrowed(vectors_df).dtypes == [("vector", expected_type)]
        assert collect_sorted_rows(narrowed(vectors_df)) == collect_sorted_rows(
            vectors_df
        )


def test_sharded_training_matches_for_broadcast_and_joined_weights(spark, monkeypatch):
    joined_counts = count_joined_words(word2vec, monkeypatch)
    documents_df = make_documents(spark)
    sharded_config = word2vec.SkipGramConfig(
        width=8, min_shard_bytes=2_000, max_shard_bytes=2_000
    )
    expected = collect_sorted_rows(
        word2vec.train_word_vectors(documents_df, sharded_config, ["workspace"])
    )
    assert sum(joined_counts) == 0
    with settings(spark, {Limit.COMMON_WORD_BYTES.setting: 0}):
        assert (
            collect_sorted_rows(
                word2vec.train_word_vectors(documents_df, sharded_config, ["workspace"])
            )
            == expected
        )
    assert sum(joined_counts) == 2 * 5 * 50
