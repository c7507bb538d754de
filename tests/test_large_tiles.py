"""Test that prefiltering a large tile prunes most pairs without changing the result."""

import numpy as np
import pyarrow as pa
import pytest

from pagekin.functions.scores import NO_SCORE_THRESHOLD, MIN_POSITIVE_SCORE
from pagekin.kernels.arrays import to_vector_array
from pagekin.kernels.ranking import ExclusionFilter, MatchCriteria
from pagekin.kernels.screening import CandidatePrefilter, should_prefilter
from pagekin.limits import Limit
from pagekin.operators.connectivity import connected_components
from pagekin.operators.matching import neighbors
from pagekin.operators.pairs import find_spanning_pairs, find_similar_pairs
from tests.brute_force import l2_normalize
from tests.support import collect_sorted_rows, settings

N_POINTS = 3000
SINGLE_TILE_LIMITS = {Limit.MIN_BLOCK_ROWS.setting: N_POINTS}


def make_points(spread: float, n_copies: int) -> np.ndarray:
    """Generate clustered points with varying noise, including duplicates, zero vectors and NaNs."""
    rng = np.random.default_rng(7)
    points = rng.normal(size=(30, 24))[rng.integers(30, size=N_POINTS)]
    points += (
        spread * rng.exponential(size=(N_POINTS, 1)) * rng.normal(size=points.shape)
    )
    points[:n_copies] = points[0] * rng.integers(1, 4, size=(n_copies, 1))
    points[-200:-100], points[-100:, 3] = 0, np.nan
    return rng.permutation(points)


def pairwise_cosine_scores(points: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return np.nan_to_num(
            l2_normalize(points) @ l2_normalize(points).T, nan=-2
        ).round(9)


@pytest.mark.parametrize(
    "spread", [1e-4, 0.3, 30], ids=["bunched", "clustered", "noise"]
)
@pytest.mark.parametrize(
    "min_score, limit", [(MIN_POSITIVE_SCORE, 10), (NO_SCORE_THRESHOLD, 1), (0.9, None)]
)
def test_prefilter_keeps_all_true_matches(spread, min_score, limit):
    points = make_points(spread, n_copies=N_POINTS // 3)
    group_ids = np.maximum(np.arange(N_POINTS) % 12, 4)
    scores = np.where(
        group_ids[:, None] == group_ids, -2, pairwise_cosine_scores(points)
    )
    top_k = np.argsort(-scores, kind="stable")[:, :limit]
    missed = np.zeros_like(scores, dtype=bool)
    np.put_along_axis(
        missed, top_k, np.take_along_axis(scores, top_k, axis=1) >= min_score, axis=1
    )

    criteria = MatchCriteria(
        min_score, limit, [ExclusionFilter(pa.array(group_ids), pa.array(group_ids))]
    )
    seen_rows = []
    for rows, columns in CandidatePrefilter(points, points, criteria).contenders():
        missed[np.ix_(rows, columns)] = False
        seen_rows.extend(rows)
    assert sorted(seen_rows) == list(range(N_POINTS)) and not missed.any()


def test_prefilter_prunes_most_pairs():
    points = make_points(0.3, n_copies=0)
    blocks = CandidatePrefilter(
        points, points, MatchCriteria(MIN_POSITIVE_SCORE, 10)
    ).contenders()
    assert sum(len(rows) * len(columns) for rows, columns in blocks) < 0.1 * N_POINTS**2


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    assert should_prefilter(N_POINTS, N_POINTS, MatchCriteria(0.9))
    return make_points(0.5, n_copies=50)


@pytest.fixture
def vectors(spark, points):
    table = {
        "workspace": ["w"] * N_POINTS,
        "doc_id": range(N_POINTS),
        "vector": to_vector_array(points),
    }
    with settings(spark, SINGLE_TILE_LIMITS):
        yield spark.createDataFrame(pa.table(table))


def test_prefiltered_neighbors_match_brute_force(vectors, points):
    scores = pairwise_cosine_scores(points) - 3 * np.eye(N_POINTS)
    top_k = np.argsort(-scores, kind="stable")[:, :4]
    expected = {
        (a, position + 1, b)
        for (a, position), b in np.ndenumerate(top_k)
        if scores[a, b] > 0
    }
    assert (
        set(
            collect_sorted_rows(
                neighbors(vectors, limit=4), "doc_id", "rank", "neighbor_id"
            )
        )
        == expected
    )


def test_prefiltered_pairs_and_components_match_brute_force(vectors, points):
    is_similar = pairwise_cosine_scores(points) >= 0.9
    pairs = collect_sorted_rows(
        find_similar_pairs(vectors, 0.9), "doc_id", "neighbor_id"
    )
    assert sorted(pairs) == list(map(tuple, np.argwhere(np.triu(is_similar, 1))))

    labels, prev_labels = np.arange(N_POINTS), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(is_similar, labels, labels[:, None]).min(axis=1),
            labels,
        )
    components = connected_components(vectors, find_spanning_pairs(vectors, 0.9))
    assert dict(collect_sorted_rows(components, "doc_id", "family_id")) == dict(
        enumerate(labels)
    )
