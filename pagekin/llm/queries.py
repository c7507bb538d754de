"""Queries that run each operator with production settings on a full table in a data directory."""

import hashlib
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.llm.boosted_trees import BoostedTrees
from pagekin.llm.exact_search import quantize_vector, top_inner_products
from pagekin.llm.examples import is_in_fold
from pagekin.llm.filter_audit import audit_filters, compute_text_signals
from pagekin.llm.inputs import read_table, resolve_tokenizer_path
from pagekin.llm.jaccard_join import find_near_duplicate_components
from pagekin.llm.line_dedup import remove_site_boilerplate
from pagekin.llm.mixing import assign_round_robin_weights, plan_mix
from pagekin.llm.packing import pack_pieces
from pagekin.llm.quality import fit_quality_model, score_quality
from pagekin.llm.quantized_search import nearest_by_inner_product
from pagekin.llm.substring_dedup import remove_repeated_passages
from pagekin.llm.suffix_dedup import remove_repeated_strings
from pagekin.llm.surrogates import replace_personal_data
from pagekin.llm.tokenizing import tokenize_into_pieces
from pagekin.llm.toxicity import fit_toxicity_model, score_toxicity
from pagekin.llm.vector_codes import compress_vectors
from pagekin.llm.web_text import extract_host, extract_visible_text
from pagekin.llm.words import word_count
from pagekin.operators.skew import lookup
from pagekin.scratch import stage

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_COPIES = 2
SEQUENCE_TOKENS = 1024
END_ID = 2

KEY_SETTING = "spark.pagekin.surrogates.secret"
# This key is public. Set KEY_SETTING before running on real data.
_EXAMPLE_KEY = "example key"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 0.9 Jaccard similarity of 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_components(docs, width=3, threshold=0.9)


def quantized_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors.filter("vec_id % 20 = 0"), vectors, limit=20
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return removed word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a weighted mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    weights = assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    return plan_mix(
        doc_sizes, weights, BUDGET_RATIO, MAX_COPIES, F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each piece's position and token id CRC."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and flagged sentences, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold("doc_id", 3, 1)
    model = fit_toxicity_model(
        docs, _load_training_labels(spark, data_dir, "toxic", is_held_out)
    )
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return _select_predictions(scored, is_held_out, MIN_TOXICITY)


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> BoostedTrees:
    """Train a quality classifier on ``docs`` and the ``data_dir`` labels, holding out a fifth."""
    labels = _load_training_labels(
        spark, data_dir, "quality", is_in_fold("doc_id", 5, 0)
    )
    return fit_quality_model(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality_classifier(spark, docs, data_dir))
    return _select_predictions(scored, is_in_fold("doc_id", 5, 0), MIN_QUALITY)


def exact_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize_vector("embedding", 64))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, limit=20)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in the documents with surrogates derived from the secret in ``KEY_SETTING``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(KEY_SETTING, _EXAMPLE_KEY)
    if key == _EXAMPLE_KEY:
        warnings.warn(
            f"Set {KEY_SETTING}, or anyone can work out the surrogates", stacklevel=2
        )
    return replace_personal_data(docs, key)


def site_boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop lines found on over 5% of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    host = extract_host("url").alias("host")
    text = extract_visible_text("html").alias("text")
    return remove_site_boilerplate(stage(pages.select("page_id", "url", host, text)))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each of five filters removes in each of their 120 permutations."""
    signals = compute_text_signals(
        read_table(spark, data_dir, "documents"), part="source"
    )
    return audit_filters(signals, read_table(spark, data_dir, "labels"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code and error, its label's error and a codebook hash."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes, codebooks, _ = compress_vectors(
        vectors, 16, 64, n_rounds=2, scale=256, keep=("label",)
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes = stage(codes.withColumn("label", F.struct("label")))
    label_error_expr = (
        "if(count(error) = count(*), try_sum(error), NULL) AS label_error"
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return lookup(
        codes, codes.groupBy("label").agg(F.expr(label_error_expr)), ["label"]
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{hashlib.sha256(serialized_codebooks.encode()).hexdigest()}' AS codebooks_sha256",
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return removed byte counts and a hash of what remains."""
    cleaned = remove_repeated_strings(
        read_table(spark, data_dir, "documents"), length=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(name).alias("label"))


def _select_predictions(
    scored: DataFrame, is_held_out: Column, min_score: float
) -> DataFrame:
    extra_cols = [
        name for name in scored.columns if name not in ("doc_id", "text", "score")
    ]
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_cols
    )
