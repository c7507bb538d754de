"""Test the quantized and exact inner-product searches against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from pagekin.llm import exact_search, queries, vector_blocks
from pagekin.llm.cover_tree import DualTreeSearch, build_tree, outline
from pagekin.llm.exact_search import TreeSearch, quantize_vector, top_inner_products
from pagekin.llm.inputs import read_table
from pagekin.llm.quantized_search import (
    nearest_by_inner_product,
    quantize,
    surviving_pairs,
)
from tests.llm.corpora import make_clustered_points, embeddings
from tests.support import collect_sorted_rows


def brute_force_top_k(rows, limit=20):
    vectors = dict(sorted((row for row in rows if row[0] is not None), reverse=True))
    expected = []
    for query_id, query in vectors.items():
        if query_id % 20 == 0:
            candidates = [
                (-math.sumprod(query, vector), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id and len(vector) == len(query)
            ]
            ranked = enumerate(sorted(candidates)[:limit], start=1)
            expected += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in ranked
            ]
    return sorted(expected, key=repr)


def filter_finite_rows(rows):
    def is_finite(vector):
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    return [row for row in rows if is_finite(row[1])]


def quantize_rows(rows):
    return [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in filter_finite_rows(rows)
    ]


def make_edge_case_vectors():
    points = make_clustered_points(0, 900, 6).tolist()
    points[::3] = [points[1]] * 300
    edge_cases = [
        None,
        [0.0] * 6,
        [None, *points[0][1:]],
        [math.nan] * 6,
        [math.inf] * 6,
        [],
        [],
    ]
    edge_cases += [[1.0, 2.0], [2.0, -1.0], [-4.0, -4.0], [8.0], [2.0**-100] * 6]
    rows = list(enumerate(points, start=-100)) + [
        (1000 + 20 * n, v) for n, v in enumerate(edge_cases)
    ]
    return [*rows, rows[0], rows[1], (rows[2][0], points[4]), (None, points[0])]


def assert_same_matches(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("block_values", [vector_blocks.BLOCK_VALUES, 500])
def test_int8_quantized_search_has_full_recall(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_blocks, "_FAN_IN", 6)
    rows = make_edge_case_vectors()
    embeddings_df = embeddings(spark, rows)
    result_df = nearest_by_inner_product(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, block_values
    )
    assert_same_matches(
        collect_sorted_rows(result_df),
        brute_force_top_k([r for r in filter_finite_rows(rows) if any(r[1])]),
    )


@pytest.mark.parametrize("block_values", [vector_blocks.BLOCK_VALUES, 500])
def test_tree_search_matches_brute_force(spark, block_values):
    rows = [*make_edge_case_vectors(), (2020, [1e9] * 6)]
    embeddings_df = embeddings(spark, rows).withColumn(
        "embedding", quantize_vector("embedding", 64)
    )
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, block_values
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(quantize_rows(rows))


def test_large_norm_vectors_are_supported_unless_a_returned_score_overflows(spark):
    def search(limit):
        embeddings_df = embeddings(spark, rows).withColumn(
            "embedding", quantize_vector("embedding", 64)
        )
        return collect_sorted_rows(
            top_inner_products(
                embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, limit
            )
        )

    rows = [(0, [4e7, 1.0, 0.0]), (20, [1.0, 1.0, 0.0]), (1, [0.5, 4e7, 0.0])]
    rows += [(2, [1.0, 2.0, 2.0**100]), (3, [-(2.0**100), 0.0, 0.0])]
    assert search(3) == brute_force_top_k(quantize_rows(rows), 3)
    with pytest.raises(Exception, match="and 3 overflows"):
        search(4)


@pytest.mark.parametrize("scale", [1, 10**4, 10**8])
def test_scores_are_exact_beyond_floating_point_precision(spark, scale):
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (700, 4)) * scale + rng.integers(2, size=(700, 4))
    embeddings_df = embeddings(
        spark, rows := list(enumerate(points.tolist())), "bigint"
    )
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows)


@pytest.fixture
def shuffled_sides(monkeypatch):
    """Capture the DataFrame of tile sides that each exact search shuffles."""
    captured, original_tiles = [], TreeSearch.tiles

    def tiles_spy(*args):
        captured.append(original_tiles(*args))
        return captured[-1]

    monkeypatch.setattr(TreeSearch, "tiles", tiles_spy)
    return captured


def matrix_top_k(points, query_ids, limit):
    expected = []
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = np.flatnonzero(scores >= np.partition(scores, -limit - 1)[-limit - 1])
        top_ids = top_ids[top_ids != query_id]
        ranked = enumerate(
            top_ids[np.argsort(-scores[top_ids], kind="stable")[:limit]].tolist(),
            start=1,
        )
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id])) for rank, vec_id in ranked
        ]
    return sorted(expected, key=repr)


def test_most_tiles_of_clustered_points_are_pruned_before_shuffle(
    spark, monkeypatch, shuffled_sides
):
    monkeypatch.setattr(exact_search, "_OUTLINES_PER_SIDE", 4)
    points = np.floor(64 * make_clustered_points(5, 40_000, 8)).astype(np.int64)
    embeddings_df = embeddings(spark, list(enumerate(points.tolist())), "bigint")
    result_df = top_inner_products(
        embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, 5, block_values=16_000
    )
    assert collect_sorted_rows(result_df) == matrix_top_k(
        points, range(0, len(points), 4), 5
    )
    assert shuffled_sides[0].filter("side = 'part'").count() < 0.4 * 10 * 40


def test_duplicate_vectors_do_not_skew_block_sizes(spark, shuffled_sides):
    points = np.floor(64 * make_clustered_points(6, 3_000, 8)).astype(np.int64)
    points[::3], points[1::30] = 3 * points[0], 0
    embeddings_df = embeddings(spark, list(enumerate(points.tolist())), "bigint")
    result_df = top_inner_products(
        embeddings_df, embeddings_df, 3, block_values=16 * 200
    )
    assert collect_sorted_rows(result_df) == matrix_top_k(points, range(len(points)), 3)
    queries_per_tile = Counter()
    for row in shuffled_sides[0].filter("side = 'asking'").collect():
        queries_per_tile[row["asking"], row["part"]] += len(
            vector_blocks.deserialize_index(row["index"])["ids"]
        )
    assert max(queries_per_tile.values()) < 1.3 * 200


def test_blocks_and_pilot_samples_may_be_empty_or_smaller_than_limit(spark):
    rows = [(20 * n, [n - 4, 3 - n % 5][: 1 + n % 2]) for n in range(9)] + [
        (1, [7, 7, 7])
    ]
    embeddings_df = embeddings(spark, rows, "bigint")
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert collect_sorted_rows(
        top_inner_products(query_df, embeddings_df, block_values=8)
    ) == brute_force_top_k(rows)
    assert (
        collect_sorted_rows(
            top_inner_products(query_df, embeddings_df.limit(0), block_values=8)
        )
        == []
    )


@pytest.mark.parametrize("max_nodes", [1, 20, 1_000])
def test_tree_outline_covers_every_point(max_nodes):
    points = np.floor(64 * make_clustered_points(7, 5_000, 5)).astype(np.int32)
    tree = build_tree(np.arange(len(points)), points)
    nodes = outline(tree, max_nodes)
    node_indices = (
        np.searchsorted(nodes["starts"], np.arange(len(points)), side="right") - 1
    )
    tree_points = tree["points"].astype(float)
    assert len(nodes["starts"]) <= max_nodes and node_indices.min() == 0
    assert all(
        np.linalg.norm(tree_points - nodes["points"][node_indices], axis=1)
        <= nodes["radii"][node_indices]
    )
    assert all(np.linalg.norm(tree_points, axis=1) <= nodes["longest"][node_indices])


def test_quantization_error_bounds_prune_most_pairs():
    index = quantize(
        np.arange(3_000), np.random.default_rng(2).normal(size=(3_000, 64))
    )
    assert (
        sum(len(scores) for _, _, scores in surviving_pairs(index, index, 20))
        < 50 * 3_000
    )


def test_dual_tree_search_prunes_most_pairs_of_clustered_points():
    points = np.floor(64 * make_clustered_points(3, 20_000, 8)).astype(np.int32)
    tree = build_tree(np.arange(len(points)), points)
    search = DualTreeSearch(build_tree(np.arange(1_000), points[:1_000]), tree, 10)
    matches = tuple(map(np.concatenate, zip(*search.matches(), strict=True)))
    scores = points[:1_000].astype(np.float32) @ points.T.astype(np.float32)
    np.fill_diagonal(scores, -np.inf)
    expected = -np.sort(np.partition(-scores, 10)[:, :10])
    assert np.array_equal(
        vector_blocks.select_top_matches(matches, 10)[2], expected.ravel()
    )
    assert search.n_scored < 0.15 * scores.size


def test_score_thresholds_prune_most_pairs_and_keep_qualifying_matches():
    points = np.floor(64 * make_clustered_points(8, 2_000, 64)).astype(np.int64)
    query_tree = build_tree(np.arange(200), points[:200])
    corpus_tree = build_tree(np.arange(2_000), -points)
    thresholds = (query_tree["points"] @ points.T).max(axis=1).astype(np.float64)
    search = DualTreeSearch(query_tree | {"floors": thresholds}, corpus_tree, 20)
    actual = {match for batch in search.matches() for match in zip(*batch, strict=True)}
    scores = query_tree["points"] @ -points.T
    rows, ids = np.nonzero(
        scores >= np.maximum(thresholds, np.sort(scores)[:, -21])[:, None]
    )
    assert actual == set(
        zip(query_tree["ids"][rows], ids, scores[rows, ids], strict=True)
    )
    assert search.n_scored < 0.1 * 200 * 2_000


def test_every_node_covers_its_points():
    points = np.floor(64 * make_clustered_points(4, 3_000, 5)).astype(np.int32)
    points[:500] = points[0]
    tree = build_tree(np.arange(len(points)), points)
    nodes = zip(
        *(tree[name] for name in ("centers", "starts", "sizes", "radii")), strict=True
    )
    for center, start, size, radius in nodes:
        offsets = (
            tree["points"][start : start + size].astype(float) - tree["points"][center]
        )
        assert start <= center < start + size
        assert np.linalg.norm(offsets, axis=1).max() == pytest.approx(radius)


def test_equidistant_points_do_not_produce_a_degenerate_tree():
    tree = build_tree(np.arange(2_000), np.eye(2_000, dtype=np.int32))
    assert tree["sizes"].sum() == 2 * 2_000


def test_both_queries_have_full_recall_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    actual = collect_sorted_rows(queries.quantized_neighbors(spark, sample_dir))
    assert_same_matches(actual, brute_force_top_k(rows))
    assert collect_sorted_rows(
        queries.exact_neighbors(spark, sample_dir)
    ) == brute_force_top_k(quantize_rows(rows))
