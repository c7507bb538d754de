"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output and the input table directory. All but
the last preserve their input columns, regardless of column names. Texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.llm import queries
from pagekin.llm.inputs import read_table, resolve_tokenizer_path
from pagekin.llm.jaccard_join import drop_near_duplicates
from pagekin.llm.line_dedup import get_cleaned_pages
from pagekin.llm.mixing import assign_round_robin_weights, mix_sources
from pagekin.llm.packing import pack_documents
from pagekin.llm.quality import filter_by_quality
from pagekin.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped. The
    threshold is inclusive.
    """
    model = queries.train_quality_classifier(spark, docs, sf_dir)
    return filter_by_quality(docs, model, queries.MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. Documents have no URL, so ``source`` is used as the site.

    Duplicate texts are counted once, so that the next stage can keep one of them. Null sources are
    grouped as one site. Null and empty texts are kept; boilerplate-only documents are dropped.
    """
    cleaned_df = get_cleaned_pages(docs, site="source", count_copies=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    Clusters are connected components at 80% Jaccard similarity on 5-word shingles. One row with the
    smallest id is kept. Rows with a null id, or with null or blank text, are not clustered.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears in two rows.

    Null is treated as its own source, null text has size 0, and duplicate rows count as separate
    documents. Ties in size are broken by a seeded random value derived from id and text.
    """
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.BUDGET_RATIO, queries.MAX_COPIES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their ids, into sequences.

    Null or empty text produces one chunk containing only the end token. Duplicate rows are packed
    separately.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(), queries.SEQUENCE_TOKENS, queries.END_ID
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    checkpointer = IterationCheckpointer()
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = checkpointer.advance(apply_stage(spark, docs, sf_dir))
    return docs
