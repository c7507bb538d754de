"""Test spanning forests, topic clustering, the PCA map and calibration against NumPy references."""

import numpy as np
import pytest

from pagekin.limits import Limit
from pagekin.operators.connectivity import connected_components
from pagekin.operators.link_analysis import count_hops, page_rank
from pagekin.operators.pairs import find_spanning_pairs
from pagekin.operators.topics import spherical_kmeans
from pagekin.plans import structure
from pagekin.plans.evaluation import relatedness_calibration
from pagekin.sources.tables import SnapshotTable
from tests.brute_force import (
    load_document_vectors,
    maximum_spanning_forest,
    l2_normalize,
)
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)

VECTORS_SCHEMA = "workspace string, doc_id int, vector array<double>"
FORCE_JOIN_LIMITS = {Limit.GRAPH_TASK_EDGES.setting: 5}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(spark, request):
    with settings(spark, TINY_LIMITS if request.param == "awkward_dir" else {}):
        yield request.getfixturevalue(request.param)


def test_topic_tree_is_maximum_spanning_forest(spark, data_dir):
    doc_vectors = load_document_vectors(data_dir)
    expected = [
        (workspace, *edge)
        for workspace, (ids, unit_vectors) in doc_vectors.by_workspace().items()
        for edge in maximum_spanning_forest(ids, unit_vectors @ unit_vectors.T)
    ]
    edges = structure.topic_tree(spark, data_dir).collect()
    unit_vectors = doc_vectors.by_key()
    assert sorted(edge[:3] for edge in edges) == sorted(expected)
    for workspace, src, dst, score in edges:
        assert score == pytest.approx(
            unit_vectors[workspace, src] @ unit_vectors[workspace, dst]
        )


def test_duplicates_form_star_instead_of_clique(spark):
    duplicates = spark.createDataFrame(
        [("w", doc_id, [1.0, 2.0]) for doc_id in range(5000)], VECTORS_SCHEMA
    )
    edges = find_spanning_pairs(duplicates, 0.8)
    assert edges.count() < 6 * 5000
    components = connected_components(duplicates, edges)
    assert collect_sorted_rows(
        components.select("family_id", "n_members").distinct()
    ) == [(0, 5000)]


def test_long_chain_contracts_to_one_component(spark):
    documents = spark.range(120).selectExpr("'w' AS workspace", "id AS doc_id")
    chain = documents.filter("doc_id < 99").selectExpr(
        "*", "doc_id + 1 neighbor_id", "0.9D score"
    )
    with settings(spark, FORCE_JOIN_LIMITS):
        components = collect_sorted_rows(
            connected_components(documents, chain), "doc_id", "family_id"
        )
    assert dict(components) == {n: 0 if n < 100 else n for n in range(120)}


def test_single_task_and_join_strategies_agree_with_dangling_node(spark):
    rows = [
        ("w", n, [n + 1] if n < 6 else [] if n == 6 else [0, 3], 2) for n in range(9)
    ]
    schema = "workspace string, doc_id int, links array<int>, start_id int"
    graph = spark.createDataFrame(rows, schema)
    single_task_ranks = page_rank(graph, 4, 0.85).toArrow()
    with settings(spark, FORCE_JOIN_LIMITS):
        assert_same_rows(page_rank(graph, 4, 0.85), single_task_ranks)
        hops = dict(collect_sorted_rows(count_hops(graph), "doc_id", "hops"))
    assert sum(single_task_ranks["importance"].to_pylist()) == pytest.approx(1)
    assert hops == {n: n - 2 if 2 <= n <= 6 else None for n in range(9)}


def test_topic_clusters_are_non_empty_and_converged(spark, data_dir, tmp_path):
    doc_vectors = load_document_vectors(data_dir)
    rows = {
        row[:2]: row
        for row in structure.topic_clusters(spark, data_dir, tmp_path).collect()
    }
    topics = np.array([rows[key].topic for key in doc_vectors.keys])
    centroids = np.array(
        [doc_vectors.units[topics == topic].mean(axis=0) for topic in range(20)]
    )
    cosines = doc_vectors.units @ l2_normalize(centroids).T
    assigned_cosines = cosines[np.arange(len(topics)), topics]

    assert len(rows) == len(topics) and set(topics) == set(range(20))
    np.testing.assert_allclose(
        [rows[key].score for key in doc_vectors.keys], assigned_cosines
    )
    assert (assigned_cosines >= cosines.max(axis=1) - 1e-9).mean() >= 0.95
    stored = (
        SnapshotTable(spark, tmp_path / "topic_centers")
        .read()
        .orderBy("topic")
        .collect()
    )
    np.testing.assert_allclose([row.vector for row in stored], centroids, atol=1e-12)


def test_topic_labels_are_words_nearest_to_centroids(spark, sample_dir, tmp_path):
    structure.topic_clusters(spark, sample_dir, tmp_path, n_topics=6)
    model = run_sql(sample_dir, "FROM word_vectors ORDER BY word").to_pydict()
    with np.errstate(invalid="ignore"):
        word_vectors = np.nan_to_num(l2_normalize(model["vector"]))
    expected = [
        (topic, position + 1, model["word"][word_index])
        for topic, centroid in SnapshotTable(spark, tmp_path / "topic_centers")
        .read()
        .collect()
        for position, word_index in enumerate(
            np.argsort(-word_vectors @ centroid, kind="stable")[:5]
        )
    ]
    labels = structure.topic_labels(spark, sample_dir, n_topics=6)
    assert collect_sorted_rows(labels, "topic", "rank", "word") == sorted(expected)


def test_topic_count_is_capped_by_distinct_unit_vectors(spark):
    rows = [("w", n, np.eye(3)[n % 3].tolist()) for n in range(30)]
    assignments, centroids = spherical_kmeans(
        spark.createDataFrame(rows, VECTORS_SCHEMA), 20, seed=1
    )
    assert centroids.count() == 3
    assert (
        len(
            collect_sorted_rows(
                assignments.selectExpr("doc_id % 3", "topic").distinct()
            )
        )
        == 3
    )


def test_unsampled_outlier_gets_its_own_topic(spark):
    rows = [("w", n, [1.0, n * 1e-12]) for n in range(20_000)] + [("w", -1, [0.0, 1.0])]
    assignments, _ = spherical_kmeans(
        spark.createDataFrame(rows, VECTORS_SCHEMA), 2, seed=1
    )
    assert collect_sorted_rows(assignments.groupBy("topic").count(), "count") == [
        (1,),
        (20_000,),
    ]


def test_kmeans_iterates_until_convergence(spark):
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 16)))
    df = spark.createDataFrame(
        [("w", n, row) for n, row in enumerate(unit_vectors.tolist())], VECTORS_SCHEMA
    )
    assignments, centroids = spherical_kmeans(df, 4, seed=1, tolerance=0)
    topics = assignments.toArrow().sort_by("doc_id")["topic"].to_numpy()
    means = [unit_vectors[topics == topic].mean(axis=0) for topic in range(4)]
    np.testing.assert_allclose(
        [row.vector for row in sorted(centroids.collect())], means, atol=1e-12
    )
    assert ((unit_vectors @ l2_normalize(means).T).argmax(axis=1) == topics).all()


def test_document_map_matches_pca_projection(spark, data_dir):
    doc_vectors = load_document_vectors(data_dir)
    centered = doc_vectors.units - doc_vectors.units.mean(axis=0)
    axes = np.linalg.svd(centered, full_matrices=False).Vh[:2]
    axes *= np.sign([axis[np.abs(axis).argmax()] for axis in axes])[:, None]
    coordinates = {
        row[:2]: row[2:] for row in structure.document_map(spark, data_dir).collect()
    }
    assert len(coordinates) == len(centered)
    np.testing.assert_allclose(
        [coordinates[k] for k in doc_vectors.keys], centered @ axes.T, atol=1e-9
    )


def test_calibration_minimizes_regularized_log_loss(spark, data_dir, tmp_path):
    unit_vectors = load_document_vectors(data_dir).by_key()
    ratings = {}
    for rating in run_sql(
        data_dir, "FROM pair_ratings WHERE id <> other_id"
    ).to_pylist():
        left_key, right_key = (
            (rating["workspace"], rating[id_col]) for id_col in ("id", "other_id")
        )
        if left_key in unit_vectors and right_key in unit_vectors:
            ratings[rating["rating_id"]] = (
                unit_vectors[left_key] @ unit_vectors[right_key],
                rating["related"],
            )
    features = np.array(
        [(1, score) for score, label in ratings.values() if label is not None]
    )
    labels = np.array([label for _, label in ratings.values() if label is not None])
    weights, penalty = np.zeros(2), np.diag([0.0, 1.0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )

    rows = relatedness_calibration(spark, data_dir, tmp_path).collect()
    expected = {
        key: 1 / (1 + np.exp(-weights @ (1, score)))
        for key, (score, _) in ratings.items()
    }
    assert {row.rating_id: row.probability for row in rows} == pytest.approx(
        expected, abs=1e-3
    )
    stored = SnapshotTable(spark, tmp_path / "calibration").read().first()
    assert list(stored) == pytest.approx(weights, abs=1e-2)
