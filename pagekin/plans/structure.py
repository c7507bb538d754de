"""Jobs that analyze wiki structure: connected components, centrality, paths, topics, outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.scores import MIN_POSITIVE_SCORE, quantize_score
from pagekin.functions.vectors import cosine_similarity, norm
from pagekin.operators.connectivity import connected_components, spanning_forest
from pagekin.operators.corpus import DOCUMENT_KEY
from pagekin.operators.link_analysis import count_hops, page_rank, propagate_labels
from pagekin.operators.matching import SimilaritySearch, neighbor_ids
from pagekin.operators.pairs import find_spanning_pairs
from pagekin.operators.skew import lookup, rank_within_groups
from pagekin.operators.topics import spherical_kmeans
from pagekin.operators.vector_algebra import (
    average_vectors,
    principal_components,
    normalize_vectors,
)
from pagekin.plans.inputs import (
    DEFAULT_NEIGHBOR_LIMIT,
    load_exported_documents,
    load_exported_vectors,
    load_pretrained_model,
)
from pagekin.scratch import materialize, resolve_output_folder
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.wiki import WikiDataset

DEFAULT_N_TOPICS = 20
DEFAULT_TOPIC_SEED = 42


def similarity_components(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.8
) -> DataFrame:
    """Find each workspace's connected components, linking pages scoring at least ``min_score``."""
    vectors = load_exported_vectors(WikiDataset(spark, data_dir))
    return connected_components(vectors, find_spanning_pairs(vectors, min_score))


def topic_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of each workspace's page similarity graph.

    Dropping the edges below a score threshold yields the connected components for that threshold.
    """
    return spanning_forest(
        find_spanning_pairs(
            load_exported_vectors(WikiDataset(spark, data_dir)), MIN_POSITIVE_SCORE
        )
    )


def central_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_NEIGHBOR_LIMIT,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on each workspace's recommendation graph to find good entry pages."""
    graph = neighbor_ids(load_exported_vectors(WikiDataset(spark, data_dir)), limit)
    return page_rank(graph, iterations, damping)


def neighbor_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = DEFAULT_NEIGHBOR_LIMIT,
    iterations: int = 10,
) -> DataFrame:
    """Detect communities of mutual neighbors by label propagation, without a score threshold."""
    graph = neighbor_ids(load_exported_vectors(WikiDataset(spark, data_dir)), limit)
    return propagate_labels(graph, iterations)


def browse_distance(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Compute each page's distance in recommendation hops from its workspace's first page."""
    vectors = load_exported_vectors(WikiDataset(spark, data_dir), "seq")
    start_pages = vectors.groupBy("workspace").agg(
        F.expr("min_by(doc_id, seq) AS start_id")
    )
    return count_hops(lookup(neighbor_ids(vectors, limit), start_pages, ["workspace"]))


def related_workspaces(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Find the workspaces with the most similar centroids, weighting all documents equally."""
    centroids = materialize(
        _compute_workspace_centroids(
            _load_unit_vectors(WikiDataset(spark, data_dir))
        ).drop("n")
    )
    search = SimilaritySearch(limit=limit, differ={"workspace": "other_workspace"})
    return search.matches(
        centroids, centroids.withColumnRenamed("workspace", "other_workspace")
    )


def off_topic_documents(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Find the pages least similar to the leave-one-out centroid of their workspace."""
    unit_vectors = materialize(_load_unit_vectors(WikiDataset(spark, data_dir)))
    centroids = _compute_workspace_centroids(unit_vectors).withColumnRenamed(
        "vector", "mean"
    )
    leave_one_out_sum = F.zip_with(
        "mean", "vector", lambda mean, x: F.col("n") * mean - x
    )
    # Skip near-zero sums: if the other vectors cancel out, only floating-point error remains.
    score = F.when(
        norm("others") > MIN_POSITIVE_SCORE, cosine_similarity("vector", "others")
    )
    scored = (
        lookup(unit_vectors, centroids, ["workspace"])
        .withColumn("others", leave_one_out_sum)
        .select(*DOCUMENT_KEY, score.alias("score"))
    )
    outliers = rank_within_groups(
        scored,
        ["workspace"],
        [quantize_score("score").asc_nulls_last(), "doc_id"],
        limit,
    )
    return outliers.filter("score IS NOT NULL")


def topic_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_topics: int = DEFAULT_N_TOPICS,
    seed: int = DEFAULT_TOPIC_SEED,
) -> DataFrame:
    """Cluster all wiki documents into topics and write the ``topic_centers`` table."""
    unit_vectors = materialize(_load_unit_vectors(WikiDataset(spark, data_dir)))
    assignments, centers = spherical_kmeans(unit_vectors, n_topics, seed)
    SnapshotTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/topic_centers"
    ).replace(centers)
    return assignments


def topic_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = DEFAULT_N_TOPICS,
    seed: int = DEFAULT_TOPIC_SEED,
    limit: int = 5,
) -> DataFrame:
    """Label each topic from ``topic_clusters`` with the model's words nearest to its center."""
    wiki = WikiDataset(spark, data_dir)
    _, centers = spherical_kmeans(materialize(_load_unit_vectors(wiki)), n_topics, seed)
    return SimilaritySearch(limit=limit).matches(centers, wiki.table("word_vectors"))


def document_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every document onto the first two principal components to get 2D coordinates."""
    projected = principal_components(
        materialize(_load_unit_vectors(WikiDataset(spark, data_dir))), n_axes=2
    )
    return projected.selectExpr(*DOCUMENT_KEY, "vector[0] AS x", "vector[1] AS y")


def _load_unit_vectors(wiki: WikiDataset) -> DataFrame:
    return normalize_vectors(
        load_pretrained_model(wiki).embed(load_exported_documents(wiki))
    )


def _compute_workspace_centroids(unit_vectors: DataFrame) -> DataFrame:
    return average_vectors(unit_vectors.withColumn("n", F.lit(1)), ["workspace"])
