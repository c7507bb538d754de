"""Jobs that evaluate the recommendations: quality, distribution and sensitivity to input changes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.text import clean_text
from pagekin.functions.vectors import cosine_similarity
from pagekin.operators.corpus import DOCUMENT_KEY
from pagekin.operators.matching import as_candidates, neighbor_ids, neighbor_search
from pagekin.operators.pairs import count_pairs_by_score
from pagekin.operators.skew import lookup
from pagekin.plans.inputs import (
    DEFAULT_NEIGHBOR_LIMIT,
    load_exported_documents,
    load_exported_vectors,
    load_rated_pairs,
    load_pretrained_embedder,
    load_pretrained_model,
)
from pagekin.scratch import materialize, resolve_output_folder
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.wiki import WikiDataset


def neighbor_exposure(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_NEIGHBOR_LIMIT
) -> DataFrame:
    """Count each document's outgoing, incoming and mutual edges in the nearest-neighbor graph."""
    neighbor_lists = neighbor_ids(
        load_exported_vectors(WikiDataset(spark, data_dir)), limit
    )
    edges = neighbor_lists.selectExpr(
        "workspace", "doc_id AS source", "explode_outer(links) AS target"
    )
    bidirectional_edges = edges.selectExpr(
        "workspace",
        "stack(2, source, target, true, target, source, false) AS (doc_id, other, lists)",
    )
    pair_flags = (
        bidirectional_edges.filter("doc_id IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, "other")
        .agg(F.expr("any(lists) AS lists"), F.expr("any(NOT lists) AS is_listed"))
    )
    return pair_flags.groupBy(*DOCUMENT_KEY).agg(
        F.expr("count_if(lists AND other IS NOT NULL) AS n_listed"),
        F.expr("count_if(is_listed) AS listed_by"),
        F.expr("count_if(lists AND is_listed) AS n_mutual"),
    )


def score_histogram(
    spark: SparkSession, data_dir: str, *, steps: int = 20
) -> DataFrame:
    """Bucket each workspace's pairs by score, to help pick a threshold and estimate index size."""
    return count_pairs_by_score(
        load_exported_vectors(WikiDataset(spark, data_dir)), steps
    )


def summary_impact(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_NEIGHBOR_LIMIT
) -> DataFrame:
    """Compare each document's neighbors with and without the PDF summaries."""
    wiki = WikiDataset(spark, data_dir)
    embed = load_pretrained_embedder(wiki)
    full_text_vectors = embed(
        load_exported_documents(wiki, "content")
    ).withColumnRenamed("vector", "whole")
    content_only = full_text_vectors.withColumn("text", clean_text("content")).drop(
        "content"
    )
    vectors = embed(content_only)

    with_summaries = neighbor_ids(vectors.withColumn("vector", F.col("whole")), limit)
    without_summaries = neighbor_ids(vectors, limit).withColumnRenamed(
        "links", "plain_links"
    )
    overlap = with_summaries.join(without_summaries, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        "size(links) AS n_with",
        "size(plain_links) AS n_without",
        "size(array_intersect(links, plain_links)) AS n_shared",
    )
    self_scores = vectors.select(
        *DOCUMENT_KEY, cosine_similarity("whole", "vector").alias("self_score")
    )
    return overlap.join(self_scores, DOCUMENT_KEY)


def model_swap_overlap(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_NEIGHBOR_LIMIT
) -> DataFrame:
    """Compare the neighbor lists of the current and next word models, per workspace."""
    wiki = WikiDataset(spark, data_dir)
    documents = materialize(load_exported_documents(wiki))
    old_neighbors, new_neighbors = (
        neighbor_ids(load_pretrained_model(wiki, table).embed_once(documents), limit)
        for table in ("word_vectors", "word_vectors_next")
    )
    joined = old_neighbors.join(
        new_neighbors.withColumnRenamed("links", "new_links"), DOCUMENT_KEY
    )
    return joined.groupBy("workspace").agg(
        F.expr("count(*) AS n_docs"),
        F.expr("sum(size(links)) AS n_old"),
        F.expr("sum(size(new_links)) AS n_new"),
        F.expr("sum(size(array_intersect(links, new_links))) AS n_shared"),
        F.expr(
            "count_if(get(links, 0) IS DISTINCT FROM get(new_links, 0)) AS first_changed"
        ),
    )


def rating_evaluation(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_NEIGHBOR_LIMIT
) -> DataFrame:
    """Compute each workspace's hit rate and mean reciprocal rank (MRR) against editor ratings.

    A pair is relevant if it has more related than unrelated ratings. Neighbors are ranked only
    for the source documents of relevant pairs.
    """
    wiki = WikiDataset(spark, data_dir)
    vectors = load_exported_vectors(wiki)
    doc_keys = vectors.select(*DOCUMENT_KEY)
    votes = (
        wiki.table("pair_ratings")
        .filter("id != other_id")
        .groupBy("workspace", F.expr("id AS doc_id"), F.expr("other_id AS neighbor_id"))
        .agg(F.expr("count_if(related) > count_if(NOT related) AS is_wanted"))
    )
    relevant_pairs = lookup(
        votes.filter("is_wanted"), doc_keys, DOCUMENT_KEY, "left_semi"
    )
    relevant_pairs = lookup(
        relevant_pairs,
        as_candidates(doc_keys),
        ["workspace", "neighbor_id"],
        "left_semi",
    )
    relevant_pairs = materialize(relevant_pairs)

    queries = vectors.join(
        relevant_pairs.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY
    )
    recommendations = neighbor_search(limit).matches(queries, as_candidates(vectors))
    return (
        relevant_pairs.join(recommendations, [*DOCUMENT_KEY, "neighbor_id"], "left")
        .groupBy("workspace")
        .agg(
            F.expr("count(*) AS n_wanted"),
            F.expr("count(rank) AS n_hits"),
            F.expr("count(rank) / count(*) AS hit_rate"),
            F.expr("avg(nvl(1 / rank, 0)) AS mrr"),
        )
    )


def relatedness_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 1.0,
) -> DataFrame:
    """Calibrate similarity scores against the ratings to estimate the probability of relatedness.

    Fits an L2-regularized logistic regression that minimizes the summed log loss plus ``penalty``
    times half the squared slope, and writes ``intercept`` and ``slope`` to the ``calibration``
    table. The coefficients and all probabilities are null unless the ratings contain both classes.
    """
    wiki = WikiDataset(spark, data_dir)
    pairs = load_rated_pairs(wiki, load_exported_vectors(wiki)).filter("id != other_id")
    scored = pairs.select(
        "rating_id",
        "related",
        cosine_similarity("vector", "other_vector").alias("score"),
    )
    scored = materialize(scored).filter("score IS NOT NULL")

    intercept, slope = (
        F.lit(value).cast("double") for value in _fit_logistic(scored, penalty)
    )
    single_row = spark.range(1, numPartitions=1)
    coefficients = single_row.select(intercept.alias("intercept"), slope.alias("slope"))
    SnapshotTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/calibration"
    ).replace(coefficients)
    probability = 1 / (1 + F.exp(-intercept - slope * F.col("score")))
    return scored.select("rating_id", "score", probability.alias("probability"))


def _fit_logistic(
    scored: DataFrame, penalty: float
) -> tuple[float | None, float | None]:
    labeled = scored.filter("related IS NOT NULL")
    n_rows, n_related = labeled.selectExpr("count(*)", "count_if(related)").first()
    if not 0 < n_related < n_rows:
        return None, None
    training_data = labeled.select(
        array_to_vector(F.array("score")).alias("features"),
        F.expr("double(related) AS label"),
    )
    # MLlib minimizes the mean loss, so the penalty is divided by the number of rows as well.
    model = LogisticRegression(regParam=penalty / n_rows, standardization=False).fit(
        training_data
    )
    return model.intercept, float(model.coefficients[0])
