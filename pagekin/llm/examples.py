"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.scratch import stage


def is_in_fold(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % n_folds == fold, F.lit(False))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for a deterministic sample of up to ``max_examples`` ids.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and ids with
    conflicting labels are dropped. The sampled ids are broadcast, so only their texts are shuffled.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.expr("avg(label) AS label"))
        .filter("label IN (0, 1)")
    )
    consistent_labels = stage(
        consistent_labels.selectExpr("doc_id", "int(label) AS label")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)
    # Prefilter so the single task that applies the limit doesn't read every partition's top rows.
    prefiltered = consistent_labels.filter(
        sample_key * consistent_labels.count() < 2 * max_examples + 100
    )
    sample = prefiltered.orderBy(sample_key, "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select whole texts in hash order, skipping any that exceed the remaining budget.

    ``examples`` must be a bounded sample with distinct ids.
    """
    sizes = examples.selectExpr(
        "xxhash64(doc_id)", "doc_id", "nvl(octet_length(text), 0)"
    )
    excluded_ids = []
    for _, doc_id, size in sorted(sizes.collect()):
        if size <= max_bytes:
            max_bytes -= size
        else:
            excluded_ids.append(doc_id)
    return examples.filter(~F.col("doc_id").isin(excluded_ids))
