"""Tests that full neighbor lists are built in the scoring task, without an extra shuffle."""

import numpy as np
import pyarrow as pa

from pagekin.kernels.arrays import norms, to_vector_array
from pagekin.kernels.cosines import iter_cosine_patches
from pagekin.kernels.ranking import MatchCriteria, Patch, iter_query_batches
from pagekin.limits import Limit
from pagekin.operators.matching import (
    VECTOR_COSINE,
    _TileSearch,
    neighbor_lists,
    neighbors,
)
from tests.support import assert_same_rows, measure_peak_bytes, settings

SMALL_SEARCH_TILES = {Limit.SEARCH_BLOCK_ROWS.setting: 30}


def make_random_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(100, 4))
    rows = [("w", f"d{i}", vector.tolist()) for i, vector in enumerate(matrix)]
    return spark.createDataFrame(
        rows, "workspace string, doc_id string, vector array<double>"
    )


def test_full_lists_are_not_shuffled_when_group_exceeds_search_tile(spark, capsys):
    with settings(spark, SMALL_SEARCH_TILES):
        unshuffled_df = neighbor_lists(make_random_vectors(spark))
    unshuffled_df.explain()
    assert "collect_list" not in capsys.readouterr().out

    with settings(spark, {Limit.FULL_LIST_ROWS.setting: 30}):
        merged_df = neighbor_lists(make_random_vectors(spark))
    merged_df.explain()
    assert "collect_list" in capsys.readouterr().out
    assert_same_rows(unshuffled_df, merged_df)


def test_wide_score_matrix_is_ranked_in_small_query_batches():
    scores = np.random.default_rng(0).random((65, 50_000))
    bands = list(Patch(np.arange(65), np.arange(50_000), {"score": scores}).bands())
    assert max(band.values["score"].size for band in bands) <= 150_000
    assert np.concatenate([band.rows for band in bands]).tolist() == list(range(65))
    assert (np.vstack([band.values["score"] for band in bands]) == scores).all()


def test_edges_are_not_shuffled_when_group_exceeds_search_tile(spark, capsys):
    with settings(spark, SMALL_SEARCH_TILES):
        edges_df = neighbors(make_random_vectors(spark))
    edges_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert_same_rows(edges_df, neighbors(make_random_vectors(spark)))


def test_wide_score_matrix_is_computed_without_full_size_temporary():
    right = np.random.default_rng(0).random((50_000, 4))
    left, patches = right[:64], []
    peak_bytes = measure_peak_bytes(
        lambda: patches.extend(
            iter_cosine_patches(left, right, iter_query_batches(64, 50_000))
        )
    )
    (scores,) = (patch.values["score"] for patch in patches)
    assert peak_bytes < 1.25 * scores.nbytes
    assert (scores == left.copy() @ right.T / np.outer(norms(left), norms(right))).all()


def test_tile_search_holds_one_copy_of_tile_in_memory():
    matrix = np.random.default_rng(0).random((20_000, 100))
    ids = np.arange(20_000)
    columns = {
        "doc_id": ids,
        "neighbor_id": ids,
        "is_left": ids < 10,
        "vector": to_vector_array(matrix),
    }
    search = _TileSearch(
        VECTOR_COSINE,
        MatchCriteria(0),
        {},
        False,
        ["doc_id"],
        ["neighbor_id"],
        None,
        None,
    )
    baseline_bytes = pa.total_allocated_bytes()
    list_batches = search.lists(pa.table(columns).take(ids))
    assert len(next(list_batches)["matches"][0]) == 19_990
    assert pa.total_allocated_bytes() - baseline_bytes < 1.5 * matrix.nbytes
