"""Accuracy tests that compare the approximate jobs with exact results."""

import numpy as np
import pytest

from pagekin.operators.cell_index import CellIndex
from pagekin.operators.compact_vectors import compact_cosines, compact_vectors
from pagekin.operators.hyperplanes import hyperplane_buckets
from pagekin.operators.matching import (
    SimilaritySearch,
    as_candidates,
    drop_excess_duplicates,
)
from pagekin.operators.pairs import estimate_score_profile
from pagekin.plans import approximate
from pagekin.plans.inputs import load_exported_vectors
from pagekin.plans.inputs_sql import (
    EXPORTED_VECTORS_CTES,
    PHRASES_CTE,
    top_k_sql,
    cosine_sql,
    embed_documents_sql,
)
from pagekin.plans.neighbors_sql import CLOSE_PAIRS_SQL, SIMILARITY_EDGES_SQL
from pagekin.plans.vectors import compact_vector_scores
from pagekin.plans.vectors_sql import PAIR_SCORES_SQL
from pagekin.plans.vocabulary import approx_vocabulary_size
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.wiki import WikiDataset
from tests.brute_force import load_document_vectors, tokens_by_document, l2_normalize
from tests.support import append_rows, assert_same_rows, collect_sorted_rows, run_sql

CROSS_WORKSPACE_MATCHES_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
scored AS (
    SELECT a.workspace, a.doc_id, b.workspace AS neighbor_workspace, b.doc_id AS neighbor_id,
        {cosine_sql("a.vector", "b.vector")} AS score
    FROM vectors a JOIN vectors b ON a.workspace <> b.workspace AND a.doc_id <> b.doc_id
)
{top_k_sql("FROM scored", "workspace, doc_id", "neighbor_workspace, neighbor_id")}
"""

ALL_PHRASE_MATCHES_SQL = f"""
WITH {EXPORTED_VECTORS_CTES}, {PHRASES_CTE}, asked AS ({embed_documents_sql("phrases", "request_id")}),
scored AS (
    SELECT request_id, workspace, doc_id, {cosine_sql("asked.vector", "vectors.vector")} AS score
    FROM asked, vectors
)
{top_k_sql("FROM scored", "request_id", "workspace, doc_id")}
"""


def validate_and_compute_recall(
    approx_df, exact_table, n_query_columns: int, limit: int
) -> float:
    """Validate scores and rank order against the exact results and return recall at ``limit``."""
    exact_by_pair = {
        tuple(row.values())[:-2]: tuple(row.values())[-2:]
        for row in exact_table.to_pylist()
    }
    top_k = sorted(
        (rank, pair, score)
        for pair, (score, rank) in exact_by_pair.items()
        if rank <= limit
    )
    cutoff_by_query = {pair[:n_query_columns]: score for _, pair, score in top_k}

    hits, exact_ranks_by_query = 0, {}
    for *pair, score, rank in sorted(approx_df.collect(), key=lambda row: row.rank):
        exact_score, exact_rank = exact_by_pair[tuple(pair)]
        previous_ranks = exact_ranks_by_query.setdefault(
            tuple(pair[:n_query_columns]), [0]
        )
        assert (
            score == pytest.approx(exact_score) and rank == len(previous_ranks) <= limit
        )
        assert exact_rank > previous_ranks[-1]
        previous_ranks.append(exact_rank)
        hits += score >= cutoff_by_query[tuple(pair[:n_query_columns])] - 1e-9
    return hits / len(top_k)


def test_top_neighbors(spark, data_dir):
    approx_df = approximate.approx_top_neighbors(spark, data_dir)
    assert (
        validate_and_compute_recall(
            approx_df, run_sql(data_dir, SIMILARITY_EDGES_SQL), 2, 10
        )
        >= 0.9
    )


def test_neighbors_across_workspaces(spark, data_dir):
    approx_df = approximate.approx_cross_workspace_neighbors(spark, data_dir)
    assert (
        validate_and_compute_recall(
            approx_df, run_sql(data_dir, CROSS_WORKSPACE_MATCHES_SQL), 2, 5
        )
        >= 0.9
    )


def test_phrase_search(spark, data_dir):
    approx_df = approximate.approx_phrase_search(spark, data_dir)
    assert (
        validate_and_compute_recall(
            approx_df, run_sql(data_dir, ALL_PHRASE_MATCHES_SQL), 1, 10
        )
        >= 0.85
    )


def test_close_pairs(spark, data_dir):
    exact_rows = run_sql(data_dir, CLOSE_PAIRS_SQL).to_pylist()
    exact_scores = {tuple(row.values())[:3]: row["score"] for row in exact_rows}
    rows = approximate.approx_close_pairs(spark, data_dir).collect()
    approx_scores = {row[:3]: row.score for row in rows}
    assert len(rows) == len(approx_scores) >= 0.95 * len(exact_scores)
    assert approx_scores == pytest.approx(
        {pair: exact_scores[pair] for pair in approx_scores}
    )
    assert all(
        pair in approx_scores
        for pair, score in exact_scores.items()
        if score > 1 - 1e-12
    )


def write_wiki_from_points(directory, points: np.ndarray) -> str:
    """Write one workspace of single-word pages, using the rows of ``points`` as word vectors."""
    ids = [f"{i:05}" for i in range(len(points))]
    words = [
        doc_id.translate(str.maketrans("0123456789", "abcdefghij")) for doc_id in ids
    ]
    return append_rows(
        directory,
        wiki_listing=[(i, "w", doc_id, doc_id) for i, doc_id in enumerate(ids)],
        wiki_entities=[
            (doc_id, word, []) for doc_id, word in zip(ids, words, strict=True)
        ],
        wiki_files=[],
        reader_requests=[],
        word_vectors=list(zip(words, points.tolist(), strict=True)),
    )


def test_rare_close_pairs_are_found_without_scoring_most_pairs(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.normal(size=(20_000, 100)))
    originals, others = points[:30], points[30:60]
    orthogonal = l2_normalize(
        others - originals * (originals * others).sum(axis=1, keepdims=True)
    )
    points[30:60] = 0.901 * originals + np.sqrt(1 - 0.901**2) * orthogonal
    data_dir = write_wiki_from_points(tmp_path, points)

    expected_pairs = {(f"{i:05}", f"{i + 30:05}") for i in range(30)}
    for seed in range(3):
        pairs_df = approximate.approx_close_pairs(spark, data_dir, seed=seed)
        pairs = collect_sorted_rows(pairs_df, "doc_id", "neighbor_id")
        assert set(pairs) <= expected_pairs and len(set(pairs)) == len(
            pairs
        ) >= 0.95 * len(expected_pairs)
    bucketed_df = hyperplane_buckets(
        load_exported_vectors(WikiDataset(spark, data_dir)), 0.9, 0.999
    )
    bucket_sizes_df = bucketed_df.groupBy("band", "bucket").count()
    assert (
        bucket_sizes_df.selectExpr("sum(count * count)").first()[0]
        < 0.2 * len(points) ** 2
    )


def test_top_neighbors_in_workspace_with_many_cells(spark, tmp_path):
    rng = np.random.default_rng(2)
    points = l2_normalize(
        rng.normal(size=(300, 30)).repeat(10, axis=0) + rng.normal(size=(3000, 30))
    )
    scores = points @ points.T - 2 * np.eye(len(points))
    top_10_cutoffs = np.sort(scores)[:, -10]
    rows = approximate.approx_top_neighbors(
        spark, write_wiki_from_points(tmp_path, points)
    ).collect()
    assert (
        sum(row.score >= top_10_cutoffs[int(row.doc_id)] - 1e-9 for row in rows)
        >= 0.96 * 30_000
    )


def test_calibration_sample_grows_when_few_queries_match(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(5000, 40))
    points[:20] = points[20:40] + 0.7 * points[:20]
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "doc_id int, vector array<double>"
    )
    search = SimilaritySearch(limit=3, min_score=0.72, differ={"doc_id": "neighbor_id"})
    approx_df = CellIndex.build(as_candidates(vectors_df)).matches(
        search, vectors_df, recall=0.96
    )
    assert (
        approx_df.count()
        >= 0.95 * search.matches(vectors_df, as_candidates(vectors_df)).count()
        > 30
    )


def test_stored_index_preserves_duplicates_and_probe_count(spark, tmp_path):
    points = np.random.default_rng(4).normal(size=(100, 8))
    points[:50] = points[0]
    approximate.approx_phrase_search(
        spark, write_wiki_from_points(tmp_path / "wiki", points), tmp_path
    )
    stored_index = CellIndex.load(spark, f"{tmp_path}/search_index")
    assert stored_index.members.count() == 100 and stored_index.probes == 2


@pytest.mark.parametrize(
    "spread, most_probes", [(0.3, 6), (30.0, 64)], ids=["clustered", "noise"]
)
def test_multilevel_index_adapts_probe_count_to_data(spark, spread, most_probes):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 16)).repeat(100, axis=0)
    points += spread * rng.normal(size=points.shape)
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "doc_id int, vector array<double>"
    )
    search = SimilaritySearch(limit=5, differ={"doc_id": "neighbor_id"})

    index = CellIndex.build(as_candidates(vectors_df), fanout=5)
    approx_pairs = collect_sorted_rows(
        index.matches(search, vectors_df, recall=0.96), "doc_id", "neighbor_id"
    )
    exact_pairs = collect_sorted_rows(
        search.matches(vectors_df, as_candidates(vectors_df)), "doc_id", "neighbor_id"
    )
    assert index.depth == 2
    assert index.probes_for(search, vectors_df, recall=0.96) <= most_probes
    assert len(set(approx_pairs) & set(exact_pairs)) >= 0.9 * len(exact_pairs)


def test_dropping_excess_duplicates_preserves_matches(spark):
    vectors_df = spark.range(300).selectExpr(
        "concat('w', id % 9) AS workspace",
        "if(id < 9, 'home', concat('p', id DIV 9)) AS doc_id",
        "array(1D, id DIV 280) AS vector",
    )
    column_mapping = {"workspace": "neighbor_workspace", "doc_id": "neighbor_id"}
    search = SimilaritySearch(limit=3, differ=column_mapping)
    candidates_df = vectors_df.withColumnsRenamed(column_mapping)
    pruned_df = drop_excess_duplicates(search, candidates_df)
    assert pruned_df.count() <= 24
    assert_same_rows(
        search.matches(vectors_df, pruned_df), search.matches(vectors_df, candidates_df)
    )


def assert_profile_matches_scores(row, unit_vectors: np.ndarray) -> None:
    scores = (unit_vectors @ unit_vectors.T)[
        ~np.eye(len(unit_vectors), dtype=bool)
    ].round(9)
    assert row.n_pairs == len(scores)
    assert abs(row.est_edges - (scores > 0).sum()) <= 0.03 * len(scores)
    for quantile, value in ((0.5, row.p50), (0.9, row.p90)):
        assert (scores < value).mean() <= quantile + 0.03 and (
            scores <= value
        ).mean() >= quantile - 0.03


def test_score_profile(spark, data_dir):
    workspaces = load_document_vectors(data_dir).by_workspace()
    rows = approximate.approx_score_profile(spark, data_dir).collect()
    assert {row.workspace for row in rows} == {
        w for w, (ids, _) in workspaces.items() if ids[1:]
    }
    for row in rows:
        assert_profile_matches_scores(row, workspaces[row.workspace][1])


def test_score_profile_with_many_blocks_and_duplicates(spark):
    points = np.random.default_rng(2).normal(0.3, 1, size=(2400, 6))
    points[::3] = points[0]
    rows = [("big", i, point) for i, point in enumerate(points.tolist())]
    vectors_df = spark.createDataFrame(
        rows, "workspace string, doc_id int, vector array<double>"
    )
    assert_profile_matches_scores(
        estimate_score_profile(vectors_df).first(), l2_normalize(points)
    )


def test_vocabulary_size(spark, data_dir):
    documents = tokens_by_document(data_dir)
    rows = approx_vocabulary_size(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        ("all", ""),
        *(("workspace", w) for w, _ in documents),
    }
    for row in rows:
        token_lists = [
            words for (w, _), words in documents.items() if row.workspace in (w, "")
        ]
        n_words = len({word for words in token_lists for word in words})
        assert (row.n_docs, row.n_tokens) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        assert abs(row.n_words - n_words) <= max(2, 0.05 * n_words)


def test_compact_vectors_are_small_and_approximate_exact_scores(
    spark, data_dir, tmp_path
):
    exact_scores = {
        r["rating_id"]: r["score"]
        for r in run_sql(data_dir, PAIR_SCORES_SQL).to_pylist()
    }
    scores = dict(compact_vector_scores(spark, data_dir, tmp_path).collect())
    assert scores == pytest.approx(exact_scores, abs=0.01)
    stored_df = SnapshotTable(spark, tmp_path / "compact_vectors").read()
    assert collect_sorted_rows(stored_df.selectExpr("length(compact)").distinct()) == [
        (104,)
    ]


def test_compact_vectors_preserve_small_elements_despite_outlier(spark):
    spiked = [1.0] + [0.0039] * 99
    flat = [0.0] + [1.0] * 99
    vectors_df = spark.createDataFrame(
        [(0, spiked), (1, flat)], "id int, vector array<double>"
    )
    pair_df = compact_vectors(vectors_df).selectExpr(
        "min_by(compact, id) a", "max_by(compact, id) b"
    )
    (score,) = compact_cosines(pair_df, "a", "b").first()
    assert score == pytest.approx(l2_normalize(spiked) @ l2_normalize(flat), abs=0.005)
