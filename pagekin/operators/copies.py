"""Deduplicate identical vectors to avoid scoring every pair of duplicates."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.vectors import has_direction
from pagekin.operators.skew import lookup, split_by_group_size
from pagekin.scratch import materialize

# Groups of up to this many duplicates are cheaper to score than to deduplicate.
_DUPLICATE_THRESHOLD = 8


class DeduplicatedVectors(NamedTuple):
    """Documents whose vector has a direction, with one representative per large duplicate group.

    Attributes:
        originals: ``workspace, doc_id, vector`` and ``n_copies``, the number of documents the row
            represents.
        copies: ``workspace, doc_id, original_id`` for all other documents, or None if there are
            none. The original is the document with the lowest id in its duplicate group.
    """

    originals: DataFrame
    copies: DataFrame | None


def deduplicate_vectors(vectors: DataFrame) -> DeduplicatedVectors:
    """Find large duplicate groups by hash, comparing full vectors to rule out collisions."""
    columns = ["workspace", "doc_id", "vector"]
    key = ["workspace", "fingerprint"]
    valid_vectors = vectors.filter(has_direction("vector")).withColumn(
        "fingerprint", F.xxhash64("vector")
    )
    small_groups, large_groups = split_by_group_size(
        valid_vectors, key, _DUPLICATE_THRESHOLD
    )
    small_groups = small_groups.selectExpr(*columns, "1L AS n_copies")
    if large_groups is None:
        return DeduplicatedVectors(small_groups, None)

    aggregations = F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS n_copies")
    originals = materialize(large_groups.groupBy(*key, "vector").agg(*aggregations))
    original_ids = originals.selectExpr(*key, "vector", "doc_id AS original_id")
    duplicates = lookup(
        large_groups, original_ids.hint("merge"), [*key, "vector"]
    ).filter("doc_id != original_id")
    return DeduplicatedVectors(
        small_groups.unionByName(originals.drop("fingerprint")),
        duplicates.select("workspace", "doc_id", "original_id"),
    )
