"""Approximate jobs for collections too large for all-pairs scoring. Returned scores are exact.

``recall`` is the target fraction of the exact result. For close pairs it follows from a theoretical
bound. The other jobs calibrate their search breadth by running enough queries exactly to be
confident of meeting the target.
"""

from pyspark.sql import DataFrame, SparkSession

from pagekin.operators.cell_index import CellIndex
from pagekin.operators.matching import SimilaritySearch, as_candidates, neighbor_search
from pagekin.operators.pairs import estimate_score_profile, find_similar_pairs_lsh
from pagekin.plans.inputs import (
    DEFAULT_MIN_SCORE,
    DEFAULT_NEIGHBOR_LIMIT,
    load_exported_documents,
    load_exported_vectors,
    load_search_phrases,
    load_pretrained_model,
)
from pagekin.scratch import materialize, resolve_output_folder
from pagekin.sources.wiki import WikiDataset


def approx_top_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_NEIGHBOR_LIMIT,
    recall: float = 0.96,
) -> DataFrame:
    """Find each document's approximate nearest neighbors within its workspace."""
    vectors = load_exported_vectors(WikiDataset(spark, data_dir))
    search = neighbor_search(limit)
    return CellIndex.build(as_candidates(vectors), search.by).matches(
        search, vectors, recall
    )


def approx_close_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = DEFAULT_MIN_SCORE,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Find pairs in a workspace that reach ``min_score`` using LSH. Identical vectors are never missed."""
    return find_similar_pairs_lsh(
        load_exported_vectors(WikiDataset(spark, data_dir)), min_score, recall, seed
    )


def approx_cross_workspace_neighbors(
    spark: SparkSession, data_dir: str, *, limit: int = 5, recall: float = 0.96
) -> DataFrame:
    """Recommend similar pages from other workspaces for each document, excluding those with its id."""
    vectors = load_exported_vectors(WikiDataset(spark, data_dir))
    neighbor_cols = {"workspace": "neighbor_workspace", "doc_id": "neighbor_id"}
    search = SimilaritySearch(limit=limit, differ=neighbor_cols)
    return CellIndex.build(vectors.withColumnsRenamed(neighbor_cols)).matches(
        search, vectors, recall
    )


def approx_phrase_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = DEFAULT_NEIGHBOR_LIMIT,
    recall: float = 0.94,
) -> DataFrame:
    """Index the whole wiki under ``search_index`` and run the free-text queries against it.

    The tuned search breadth is saved with the index, so later searches need no calibration.
    """
    wiki = WikiDataset(spark, data_dir)
    model = load_pretrained_model(wiki)
    path = f"{resolve_output_folder(spark, output_dir)}/search_index"
    phrases = materialize(model.embed(load_search_phrases(wiki).drop("workspace")))
    search = SimilaritySearch(limit=limit)
    CellIndex.build(model.embed(load_exported_documents(wiki))).tuned(
        search, phrases, recall
    ).save(path)
    return CellIndex.load(spark, path).matches(search, phrases)


def approx_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each workspace's edge count and score distribution without scoring all pairs."""
    return estimate_score_profile(load_exported_vectors(WikiDataset(spark, data_dir)))
