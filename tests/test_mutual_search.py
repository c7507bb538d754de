"""Test that a document that is both query and candidate in a tile is shuffled to it only once."""

import pytest
from pagekin.limits import Limit
from pagekin.operators.matching import neighbor_lists
from pagekin.plans.evaluation import summary_impact
from tests.support import (
    append_rows,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
)

N_DOCS = 90
THREE_BY_THREE_TILES = {Limit.SEARCH_BLOCK_ROWS.setting: 30}
SEARCH_SCENARIOS = {
    "one tile": ({}, 3),
    "several tiles": (THREE_BY_THREE_TILES, 3),
    "uneven sides": ({**THREE_BY_THREE_TILES, Limit.FULL_LIST_ROWS.setting: 50}, None),
    "by direction": ({**THREE_BY_THREE_TILES, Limit.HASHED_GROUP_ROWS.setting: 40}, 3),
}


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors for a single workspace with many tied scores."""
    return spark.range(0, N_DOCS, 1, 2).selectExpr(
        "'large' AS workspace",
        "string(id) AS doc_id",
        "array(sin(id % 40), 0.5D) AS vector",
    )


@pytest.fixture(scope="module")
def odd_vectors(spark, vectors):
    """Add a null workspace, duplicate IDs, a single-document workspace and zero/NaN/null vectors."""
    rows = [
        (None, "a", [1.0, 2.0]),
        (None, "b", [2.0, 1.0]),
        ("lone", "a", [1.0, 1.0]),
        ("odd", "", [1.0, 0.0]),
        ("odd", "twice", [1.0, 3.0]),
        ("odd", "twice", [1.0, 3.0]),
        ("odd", "zero", [0.0, 0.0]),
        ("odd", "nan", [float("nan"), 1.0]),
        ("odd", "null", [None, 1.0]),
    ]
    edge_cases_df = spark.createDataFrame(
        rows, "workspace string, doc_id string, vector array<double>"
    )
    return vectors.union(edge_cases_df).coalesce(2).localCheckpoint()


@pytest.mark.parametrize("limits, n_tiles", [({}, 1), (THREE_BY_THREE_TILES, 5)])
def test_vector_is_shuffled_once_per_tile(spark, vectors, limits, n_tiles):
    with settings(spark, limits):
        assert (
            count_shuffled_rows(neighbor_lists(vectors, 3), "vector")
            == n_tiles * N_DOCS
        )


def test_summary_impact_shuffles_each_vector_once_per_search(spark, tmp_path):
    entries = [
        ("w", "a", "left"),
        ("w", "a", "both"),
        ("w", "b", "left"),
        ("w", "c", "only pdf"),
    ]
    entries += [("w", "d", None), ("lone", "a", "unknown"), (None, "a", "left")]
    pdf = [("notes.pdf", "file")]
    pages = [("left", "x", []), ("both", "x x x", pdf), ("only pdf", None, pdf)]
    data_dir = append_rows(
        tmp_path,
        wiki_listing=[(seq, *entry) for seq, entry in enumerate(entries)],
        wiki_entities=[*pages, *pages, ("unknown", "z", None)],
        wiki_files=[("file", "y y y y")],
        word_vectors=[("x", [1.0, 0.0]), ("y", [0.0, 1.0])],
    )
    impact = summary_impact(spark, data_dir)
    n_documents = 5
    assert collect_sorted_rows(impact) == [
        ("lone", "a", 0, 0, 0, None),
        ("w", "a", 2, 1, 1, 0.6),
        ("w", "b", 1, 1, 1, 1.0),
        ("w", "c", 1, 0, 0, None),
    ]
    assert count_shuffled_rows(impact, "vector") == 2 * n_documents
