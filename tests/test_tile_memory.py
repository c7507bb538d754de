"""Tests that searching a large tile uses little more memory than one copy of its vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pagekin.functions.scores import MIN_POSITIVE_SCORE
from pagekin.kernels import arrays
from pagekin.kernels.cosines import iter_cosine_patches
from pagekin.kernels.ranking import MatchCriteria
from pagekin.kernels.screening import CandidatePrefilter
from pagekin.limits import Limit
from pagekin.operators import arrow
from pagekin.operators.cones import Cones
from pagekin.plans.replay import served_recommendation_replay
from pagekin.plans.replay_sql import SERVED_RECOMMENDATION_REPLAY_SQL
from pagekin.sources.wiki import BUILD_MESSAGE
from tests.brute_force import l2_normalize
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at_minute,
    measure_peak_bytes,
    run_sql,
    settings,
)

N_ROWS = 20_000
VECTOR_DIM = 100
TILE_BYTES = 8 * N_ROWS * VECTOR_DIM


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    return np.random.default_rng(0).normal(size=(N_ROWS, VECTOR_DIM))


@pytest.fixture
def tight_memory(monkeypatch):
    """Fail any task that allocates more than 1.5x the tile size, excluding its input batches."""
    map_group_batches = arrow._map_group_batches
    max_bytes = 1.5 * TILE_BYTES

    def map_with_memory_limit(frame, key, kernel, schema):
        def checked_kernel(batches):
            batches = list(batches)
            baseline_bytes = pa.total_allocated_bytes()
            tracemalloc.start()
            try:
                results = kernel(iter(batches))
                setup_bytes = pa.total_allocated_bytes() - baseline_bytes
                for columns in results:
                    current_bytes = pa.total_allocated_bytes() - baseline_bytes
                    if (
                        used_bytes := setup_bytes
                        + current_bytes
                        + tracemalloc.get_traced_memory()[1]
                    ) > max_bytes:
                        raise MemoryError(f"A tile took {used_bytes} bytes")
                    yield columns
            finally:
                tracemalloc.stop()

        return map_group_batches(frame, key, checked_kernel, schema)

    monkeypatch.setattr(arrow, "_map_group_batches", map_with_memory_limit)


def test_large_workspace_replay_stays_within_memory_limit(
    spark, tmp_path, matrix, tight_memory
):
    # Build a synthetic wiki in which each page contains four random two-letter words.
    words = [first + second for first in "abcdefghij" for second in "abcdefghij"]
    texts = enumerate(
        map(" ".join, np.random.default_rng(1).choice(words, (N_ROWS, 4)))
    )
    data_dir = append_rows(
        tmp_path,
        wiki_changes=[
            (
                n,
                "w",
                f"d{n}",
                text,
                False,
                timestamp_at_minute(0),
                timestamp_at_minute(0),
            )
            for n, text in texts
        ],
        refresh_messages=[(1, "w", timestamp_at_minute(1), BUILD_MESSAGE)],
        reader_requests=[
            (n, timestamp_at_minute(2), "w", f"d{n}", None) for n in (0, N_ROWS - 1)
        ],
        word_vectors=list(zip(words, matrix[: len(words)].tolist(), strict=True)),
    )
    expected = run_sql(data_dir, SERVED_RECOMMENDATION_REPLAY_SQL)
    assert_same_rows(served_recommendation_replay(spark, data_dir), expected)


def test_matching_rows_to_many_cones_stays_within_memory_limit(
    spark, matrix, tight_memory
):
    n_cones = 1_024
    axes = {
        "cone": range(n_cones),
        "vector": arrays.to_vector_array(l2_normalize(matrix[:n_cones])),
    }
    cones_df = spark.createDataFrame(pa.table(axes)).selectExpr(
        "*", "1D AS edge", "cone AS start", "1L AS count", "1L AS block_rows"
    )
    points = pa.table({"id": range(N_ROWS), "vector": arrays.to_vector_array(matrix)})
    points_df = spark.createDataFrame(points).selectExpr(
        "*", "0L AS block", "0.99D AS floor"
    )
    with settings(spark, {Limit.MIN_BLOCK_ROWS.setting: N_ROWS}):
        probes = (
            Cones([], cones_df, points_df)
            .away(points_df)
            .select("id", "other")
            .collect()
        )
    assert sorted(probes) == [(cone, cone) for cone in range(1, n_cones)]


@pytest.mark.parametrize("n_queries, n_candidates", [(1_024, N_ROWS), (N_ROWS, 8_192)])
def test_prefilter_uses_less_memory_than_input_vectors(matrix, n_queries, n_candidates):
    queries = matrix[:n_queries]
    candidates = matrix[:n_candidates]
    peak_bytes = measure_peak_bytes(
        lambda: list(
            CandidatePrefilter(
                queries, candidates, MatchCriteria(MIN_POSITIVE_SCORE, 5)
            ).contenders()
        )
    )
    assert peak_bytes < queries.nbytes + candidates.nbytes


def test_scores_many_candidates_without_copying_all_vectors(matrix):
    rows = np.arange(8)
    columns = np.arange(1, N_ROWS)
    patches = []
    peak_bytes = measure_peak_bytes(
        lambda: patches.extend(iter_cosine_patches(matrix, matrix, [(rows, columns)]))
    )
    assert peak_bytes < 0.3 * TILE_BYTES
    expected = l2_normalize(matrix[rows]) @ l2_normalize(matrix[columns]).T
    np.testing.assert_allclose(patches[0].values["score"], expected, atol=1e-12)


@pytest.mark.parametrize("element", [pa.float32(), pa.float64(), pa.int64()], ids=str)
@pytest.mark.parametrize("last", [[7, 8], [7, None], [7], [], None], ids=str)
def test_chunked_table_sort_matches_unchunked_sort(element, last):
    vectors = pa.array([[1, 2], [3, 4], [5, 6], last], pa.list_(element))
    table = pa.table({"id": ["b", None, "a", "b"], "vector": vectors})
    chunked_table = pa.concat_tables([table[:1], table[1:1], table[1:]])
    sort_keys = [("id", "ascending")]
    assert arrays.sort_table(chunked_table, sort_keys).equals(table.sort_by(sort_keys))
