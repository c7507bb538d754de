"""Jobs that compute, store and score document vectors using the pretrained word model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.vectors import dot, norm
from pagekin.operators.arrow import small_arrow_batches
from pagekin.operators.compact_vectors import compact_cosines, compact_vectors
from pagekin.operators.vector_algebra import explode_vectors
from pagekin.operators.word_analysis import closest_own_words, context_vectors
from pagekin.plans.inputs import (
    load_exported_documents,
    load_exported_vectors,
    load_rated_pairs,
    load_pretrained_model,
)
from pagekin.scratch import resolve_output_folder
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.wiki import WikiDataset


def document_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each document's word vectors, write the ``vectors`` table and return it exploded."""
    wiki = WikiDataset(spark, data_dir)
    vectors = load_pretrained_model(wiki).embed(load_exported_documents(wiki))
    table = SnapshotTable(spark, f"{resolve_output_folder(spark, output_dir)}/vectors")
    with small_arrow_batches(spark):
        return explode_vectors(table.replace(vectors))


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dot product, norms and cosine similarity of each rated document pair."""
    wiki = WikiDataset(spark, data_dir)
    cosine_terms = load_rated_pairs(wiki, load_exported_vectors(wiki)).select(
        "rating_id",
        F.nanvl(dot("vector", "other_vector"), F.lit(None)).alias("dot"),
        norm("vector").alias("norm"),
        norm("other_vector").alias("other_norm"),
    )
    return cosine_terms.withColumn(
        "score", F.expr("try_divide(dot, norm * other_norm)")
    )


def compact_vector_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 8-bit quantized ``compact_vectors`` table and use it to score the rated pairs."""
    wiki = WikiDataset(spark, data_dir)
    vectors = load_pretrained_model(wiki).embed(load_exported_documents(wiki))
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/compact_vectors"
    )
    pairs = load_rated_pairs(wiki, table.replace(compact_vectors(vectors)), "compact")
    vector_cols = ("compact", "other_compact")
    return compact_cosines(pairs.select("rating_id", *vector_cols), *vector_cols)


def document_keywords(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Extract keywords: each document's words with the highest cosine similarity to its vector."""
    wiki = WikiDataset(spark, data_dir)
    return closest_own_words(
        load_exported_documents(wiki), load_pretrained_model(wiki), limit
    )


def unknown_word_vectors(
    spark: SparkSession, data_dir: str, *, window: int = 5
) -> DataFrame:
    """Infer a vector for each out-of-vocabulary word by averaging its context words' vectors."""
    wiki = WikiDataset(spark, data_dir)
    vectors = context_vectors(
        load_exported_documents(wiki), load_pretrained_model(wiki), window
    )
    return explode_vectors(vectors).selectExpr("word", "dim", "value", "n AS n_context")
