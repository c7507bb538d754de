"""Tests that blocking a large workspace by direction prunes most tiles without changing results."""

import numpy as np
import pyarrow as pa
import pytest

from pagekin.kernels.arrays import to_vector_array
from pagekin.kernels.cones import merge_block_ranges, find_candidate_cones
from pagekin.limits import Limit
from pagekin.operators import matching
from pagekin.operators.cones import Cones, close_pair_tiles
from pagekin.operators.connectivity import spanning_forest
from pagekin.operators.copies import deduplicate_vectors
from pagekin.operators.matching import neighbors
from pagekin.operators.pairs import (
    find_spanning_pairs,
    count_pairs_by_score,
    find_similar_pairs,
)
from pagekin.operators.tiles import pair_tiles
from pagekin.scratch import materialize
from tests.brute_force import l2_normalize
from tests.support import collect_sorted_rows, settings

N_POINTS = 3_000
SMALL_BLOCKS = {
    Limit.HASHED_GROUP_ROWS.setting: 500,
    Limit.SEARCH_BLOCK_ROWS.setting: 150,
    Limit.PAIR_BLOCK_ROWS.setting: 150,
}


def make_points(spread: float) -> np.ndarray:
    """Generate 40 clusters of vectors with varying norms, plus outliers, zero vectors and NaNs."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=N_POINTS)]
    points += spread * rng.normal(size=points.shape)
    points[:30], points[30:40], points[40:50, 2] = rng.normal(size=(30, 16)), 0, np.nan
    return rng.permutation(points * rng.uniform(0.1, 9, size=(N_POINTS, 1)))


def pairwise_cosine_scores(points: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        scores = np.nan_to_num(
            l2_normalize(points) @ l2_normalize(points).T, nan=-2
        ).round(9)
    np.fill_diagonal(scores, -2)
    return scores


def make_workspace_df(spark, points: np.ndarray):
    ids = range(len(points))
    columns = {
        "workspace": ["w"] * len(ids),
        "doc_id": ids,
        "vector": to_vector_array(points),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def brute_force_top_five(points: np.ndarray) -> set[tuple]:
    scores = pairwise_cosine_scores(points)
    top_indices = np.argsort(-scores, kind="stable")[:, :5]
    return {
        (a, position + 1, b)
        for (a, position), b in np.ndenumerate(top_indices)
        if scores[a, b] > 0
    }


@pytest.fixture
def small_blocks(spark):
    with settings(spark, SMALL_BLOCKS):
        yield


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled to tiles in each search pass."""
    row_counts = []
    original_search = matching.SimilaritySearch._search

    def search_spy(self, tiles, *args, **kwargs):
        row_counts.append(tiles.rows.count())
        return original_search(self, tiles, *args, **kwargs)

    monkeypatch.setattr(matching.SimilaritySearch, "_search", search_spy)
    return row_counts


@pytest.mark.parametrize("spread", [0, 0.2, 5])
def test_cones_containing_matches_are_never_pruned(spread):
    points = make_points(spread)
    unit_vectors = l2_normalize(points[np.abs(points).sum(axis=1) > 0])
    axes = l2_normalize(
        np.random.default_rng(1).normal(size=(60, 16)) * 0.05 + unit_vectors[:60]
    )
    cone_ids = (unit_vectors @ axes.T).argmax(axis=1)
    scores = (unit_vectors @ unit_vectors.T).round(9)
    boundary_cosines = np.array(
        [
            (unit_vectors[cone_ids == n] @ axis).min(initial=1)
            for n, axis in enumerate(axes)
        ]
    )
    for k in (1, 10, 2_000):
        min_scores = np.sort(scores, axis=1)[:, -k]
        is_candidate = find_candidate_cones(
            unit_vectors, min_scores, axes, boundary_cosines
        )
        assert is_candidate[:, cone_ids][scores >= min_scores[:, None]].all()


def test_block_shared_by_multiple_cones_is_visited_once():
    is_candidate = np.array([[1, 1, 1, 1], [0, 0, 0, 0], [0, 1, 0, 1]])
    ranges = merge_block_ranges(
        is_candidate, np.array([0, 2, 2, 3]), np.array([2, 2, 3, 3])
    )
    assert np.transpose(ranges).tolist() == [[0, 0, 2], [0, 3, 3], [2, 2, 2], [2, 3, 3]]


def test_close_pair_search_prunes_most_tiles(spark, small_blocks):
    points = make_points(0.15)
    vectors_df = make_workspace_df(spark, points)
    pairs = collect_sorted_rows(
        find_similar_pairs(vectors_df, 0.98), "doc_id", "neighbor_id"
    )
    assert sorted(pairs) == list(
        map(tuple, np.argwhere(np.triu(pairwise_cosine_scores(points) >= 0.98)))
    )

    hashed_df = pair_tiles(vectors_df, ["workspace"], "doc_id").rows
    pruned_df = close_pair_tiles(vectors_df, ["workspace"], "doc_id", 0.98).rows
    count_exprs = "count(*)", "count(DISTINCT tile_no)"
    n_hashed_rows, n_hashed_tiles = hashed_df.selectExpr(*count_exprs).first()
    n_pruned_rows, n_pruned_tiles = pruned_df.selectExpr(*count_exprs).first()
    assert n_pruned_rows < n_hashed_rows / 8 and n_pruned_tiles < n_hashed_tiles / 3


def test_neighbor_search_prunes_most_tiles(spark, small_blocks, shuffled_rows):
    points = make_points(0.15)
    neighbors_df = neighbors(make_workspace_df(spark, points), limit=5)
    assert set(
        collect_sorted_rows(neighbors_df, "doc_id", "rank", "neighbor_id")
    ) == brute_force_top_five(points)
    # Hash blocking would replicate each row to 20 tiles as a query and to 20 as a candidate.
    assert sum(shuffled_rows) < 40 * N_POINTS / 5


def test_neighbors_are_exact_for_unclustered_vectors(spark, small_blocks):
    points = make_points(9)[:900]
    neighbors_df = neighbors(make_workspace_df(spark, points), limit=5)
    assert set(
        collect_sorted_rows(neighbors_df, "doc_id", "rank", "neighbor_id")
    ) == brute_force_top_five(points)


def test_duplicate_vectors_are_not_compared_pairwise(
    spark, small_blocks, shuffled_rows
):
    points = make_points(0.15)
    points[::3] = np.arange(16)
    vectors_df = make_workspace_df(spark, points)
    assert set(
        collect_sorted_rows(neighbors(vectors_df, 5), "doc_id", "rank", "neighbor_id")
    ) == brute_force_top_five(points)
    assert sum(shuffled_rows) < 40 * N_POINTS / 5

    originals_df, duplicates_df = deduplicate_vectors(vectors_df)
    assert collect_sorted_rows(
        originals_df.filter("n_copies > 1"), "doc_id", "n_copies"
    ) == [(0, 1_000)]
    assert collect_sorted_rows(duplicates_df.groupBy("original_id").count()) == [
        (0, 999)
    ]
    scores = pairwise_cosine_scores(points)[np.triu_indices(N_POINTS, 1)]
    expected_counts = np.unique_counts(np.minimum(np.floor(4 * scores[scores > -2]), 3))
    actual_counts = collect_sorted_rows(
        count_pairs_by_score(vectors_df, 4), "bucket", "n_pairs"
    )
    assert dict(actual_counts) == dict(zip(*expected_counts, strict=True))


def test_duplicates_link_to_lowest_id_with_same_direction(spark):
    points = np.array([[0.0, 1.0], [6.0, 8.0], *[[3.0, 4.0]] * 12])
    tree_df = spanning_forest(
        find_spanning_pairs(make_workspace_df(spark, points), 0.5)
    )
    expected = [(0, 1), *((1, duplicate_id) for duplicate_id in range(2, 14))]
    assert sorted(collect_sorted_rows(tree_df, "doc_id", "neighbor_id")) == expected


def test_skewed_cone_is_split_across_blocks(spark):
    points = make_points(0.15)
    points[::3] = np.arange(16)
    block_sizes_df = (
        Cones.of(make_workspace_df(spark, points), [], 150)
        .members.groupBy("block")
        .count()
    )
    assert (
        block_sizes_df.count() == 20 and block_sizes_df.filter("count > 200").isEmpty()
    )
