"""Test word model training, warm starts, tuning and alignment."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from pagekin.operators.embedding import WordModel
from pagekin.operators.word2vec import (
    SkipGramConfig,
    train_word_vectors,
    trained_embedder,
    untrained_embedder,
)
from pagekin.plans.inputs import load_exported_documents
from pagekin.plans.inputs_sql import tokenize_sql
from pagekin.scratch import materialize
from pagekin.sources.wiki import WORD_VECTORS_SCHEMA, WikiDataset
from tests.brute_force import tokens_by_document, l2_normalize
from tests.support import collect_sorted_rows, run_sql, settings

SMALL_SHARDS = SkipGramConfig(width=24, min_shard_bytes=3000, max_shard_bytes=3000)
TOKENIZED_DOCUMENTS_SQL = f"""
SELECT source AS workspace, doc_id, {tokenize_sql("text")} AS tokens FROM documents
WHERE source IS NOT NULL AND len(tokens) > 0
"""
ANIMALS = [f"animal{letter}" for letter in "abcdefghijkl"]
PLANTS = [f"plant{letter}" for letter in "abcdefghijkl"]


@pytest.fixture(scope="module")
def two_subjects(spark):
    """Documents of only animal words or only plant words, plus a rare-word and an empty one."""
    rng = np.random.default_rng(3)
    rows = [
        (f"w{n % 3}", n, " ".join(rng.choice(ANIMALS if n % 2 else PLANTS, 60)))
        for n in range(900)
    ]
    rows += [("w0", 900, "  rare "), ("w0", 901, "")]
    return spark.createDataFrame(rows, "workspace string, doc_id int, text string")


def vectors_by_word(model) -> dict[str, np.ndarray]:
    return {row["word"]: np.array(row["vector"]) for row in model.toArrow().to_pylist()}


def mean_adjacent_cosine(vectors: dict, documents) -> float:
    unit_vectors = {word: l2_normalize(vector) for word, vector in vectors.items()}
    return np.mean(
        [
            unit_vectors[a] @ unit_vectors[b]
            for doc in documents
            for a, b in pairwise(doc)
            if a != b
        ]
    )


def compute_rating_concordance(data_dir: str, vectors: dict) -> float:
    """Return the probability that a related pair scores above an unrelated pair (ROC AUC)."""
    zero = np.zeros_like(next(iter(vectors.values())))
    with np.errstate(invalid="ignore"):
        doc_vectors = {
            key: np.nan_to_num(
                l2_normalize(sum(vectors.get(word, zero) for word in words))
            )
            for key, words in tokens_by_document(data_dir).items()
        }
    scores = {True: [], False: [], None: []}
    for rating in run_sql(
        data_dir, "FROM pair_ratings WHERE id <> other_id"
    ).to_pylist():
        keys = [(rating["workspace"], rating[id_col]) for id_col in ("id", "other_id")]
        if all(key in doc_vectors for key in keys):
            scores[rating["related"]].append(
                round(doc_vectors[keys[0]] @ doc_vectors[keys[1]], 9)
            )
    return np.sign(np.subtract.outer(scores[True], scores[False])).mean() / 2 + 0.5


@pytest.mark.parametrize(
    "training",
    [
        SkipGramConfig(width=24),
        replace(SMALL_SHARDS, min_shard_bytes=15_000, max_shard_bytes=15_000),
    ],
    ids=["one shard", "several waves"],
)
def test_word_vectors_cluster_by_topic(two_subjects, training):
    model = train_word_vectors(two_subjects, training)
    vectors = vectors_by_word(model)
    animals, plants = (
        l2_normalize([vectors[word] for word in words]) for words in (ANIMALS, PLANTS)
    )
    assert (
        min((animals @ animals.T).min(), (plants @ plants.T).min())
        > (animals @ plants.T).max()
    )
    assert model.selectExpr("sum(n_tokens)").first()[0] == 900 * 60 + 1


def test_training_is_deterministic_regardless_of_partitioning(spark, two_subjects):
    baseline = vectors_by_word(train_word_vectors(two_subjects, SMALL_SHARDS))
    with settings(spark, {"spark.sql.shuffle.partitions": 13}):
        repartitioned = vectors_by_word(
            train_word_vectors(two_subjects.repartition(5), SMALL_SHARDS)
        )
    other_seed = vectors_by_word(
        train_word_vectors(two_subjects, replace(SMALL_SHARDS, seed=1))
    )
    assert all(np.array_equal(baseline[word], repartitioned[word]) for word in baseline)
    assert not np.array_equal(baseline["rare"], other_seed["rare"])


def test_sharded_training_matches_single_shard_quality(spark, large_sample_dir):
    documents = materialize(
        load_exported_documents(WikiDataset(spark, large_sample_dir))
    )
    total_bytes = documents.selectExpr("sum(octet_length(text))").first()[0]

    def train_and_score(n_shards: int) -> float:
        shard_bytes = total_bytes // n_shards + 1
        config = SkipGramConfig(
            min_shard_bytes=shard_bytes, max_shard_bytes=shard_bytes
        )
        vectors = vectors_by_word(train_word_vectors(documents, config))
        return compute_rating_concordance(large_sample_dir, vectors)

    assert min(train_and_score(7), train_and_score(24)) > train_and_score(1) - 0.01


def test_initial_vectors_are_applied_in_first_wave_that_uses_them(spark, two_subjects):
    rows = [("rare", [3.0] * 24), ("unused", [1.0] * 24)]
    initial_vectors = spark.createDataFrame(rows, WORD_VECTORS_SCHEMA)
    multi_wave_config = SkipGramConfig(
        24, min_shard_bytes=40_000, max_shard_bytes=40_000, shards_per_wave=1
    )
    vectors = vectors_by_word(
        train_word_vectors(two_subjects, multi_wave_config, start=initial_vectors)
    )
    assert (
        vectors.keys() == {*ANIMALS, *PLANTS, "rare"} and (vectors["rare"] == 3).all()
    )


def test_task_local_models_match_stored_model_embeddings(spark, two_subjects):
    blank = spark.createDataFrame([("blank", 0, " ")], two_subjects.schema)
    documents = two_subjects.filter("doc_id < if(workspace = 'w0', 90, 9)").union(blank)
    model = WordModel(
        train_word_vectors(documents, SMALL_SHARDS, ["workspace"]), ["workspace"]
    )
    task_local_df = trained_embedder(SMALL_SHARDS, ["workspace"])(documents)
    assert collect_sorted_rows(task_local_df) == collect_sorted_rows(
        model.embed(documents)
    )


def test_single_word_sentences_leave_initial_vectors_unchanged(two_subjects):
    trained, untrained = (
        [row.vector for row in embed(two_subjects).orderBy("doc_id").collect()]
        for embed in (
            trained_embedder(SkipGramConfig(sentence_length=1)),
            untrained_embedder(SkipGramConfig()),
        )
    )
    np.testing.assert_allclose(trained, untrained, atol=60 * 1e-6)


@pytest.mark.parametrize("training", [SkipGramConfig(width=8), SMALL_SHARDS])
def test_words_below_min_count_are_excluded(two_subjects, training):
    model = train_word_vectors(two_subjects, replace(training, min_count=2))
    assert vectors_by_word(model).keys() == {*ANIMALS, *PLANTS}


def test_workspace_model_is_independent_of_other_workspaces(two_subjects):
    def train_w1_vectors(documents):
        trained = train_word_vectors(documents, SMALL_SHARDS, by=["workspace"])
        return vectors_by_word(trained.filter("workspace = 'w1'"))

    skewed_df = two_subjects.filter("workspace != 'w1' OR doc_id < 200")
    isolated = train_w1_vectors(skewed_df.filter("workspace = 'w1'"))
    combined = train_w1_vectors(skewed_df)
    assert isolated.keys() == combined.keys()
    assert all(np.array_equal(isolated[word], combined[word]) for word in isolated)


@pytest.mark.parametrize("text", ["cat ", "cat dog ", "the the the the the the cat "])
def test_tiny_vocabulary_trains_to_finite_vectors(spark, text):
    documents = spark.range(200).selectExpr(
        "id", f"repeat('{text}', {5000 // len(text)}) AS text"
    )
    norms = list(
        map(np.linalg.norm, vectors_by_word(train_word_vectors(documents)).values())
    )
    assert 0 < min(norms) and max(norms) < 50


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="window"):
        SkipGramConfig(window=0)
