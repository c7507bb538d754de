"""Select diverse neighbors using maximal marginal relevance (MMR)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import (
    Columns,
    column,
    find_run_starts,
    take,
    to_matrix,
    normalize_rows,
)
from pagekin.kernels.ranking import quantize_scores
from pagekin.operators.arrow import map_partitions, build_schema
from pagekin.operators.corpus import DOCUMENT_KEY
from pagekin.operators.matching import as_candidates
from pagekin.operators.skew import lookup, disable_broadcast


def diversify(shortlists: DataFrame, vectors: DataFrame, limit: int) -> DataFrame:
    """Greedily select up to ``limit`` neighbors from each document's shortlist.

    Each step selects the candidate with the highest marginal relevance: its score minus its maximum
    cosine similarity to a selected neighbor. Ties are broken by lowest id, and ``rank`` is the
    selection order.
    """

    def rerank_batch(batch: pa.Table) -> Iterator[Columns]:
        candidate_lists = column(batch, "options")
        doc_indices = pc.list_parent_indices(candidate_lists).to_numpy()
        candidates = pa.Table.from_struct_array(candidate_lists.flatten())
        unit_vectors = normalize_rows(to_matrix(candidates))
        scores = candidates["score"].to_numpy()
        mmr_scores = scores
        is_available = np.ones(len(scores), dtype=bool)
        for rank in range(1, limit + 1):
            best = np.lexsort(
                (-quantize_scores(mmr_scores), ~is_available, doc_indices)
            )[find_run_starts(doc_indices)]
            selected = best[is_available[best]]
            yield {
                **take(batch, DOCUMENT_KEY, doc_indices[selected]),
                **take(candidates, ["neighbor_id", "score"], selected),
                "rank": np.full(len(selected), rank),
            }
            is_available[selected] = False
            penalized_scores = scores - np.einsum(
                "ij,ij->i", unit_vectors, unit_vectors[best[doc_indices]]
            )
            mmr_scores = (
                penalized_scores
                if rank == 1
                else np.minimum(mmr_scores, penalized_scores)
            )

    def rerank_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        for batch in batches:
            yield from rerank_batch(batch)

    candidate_vectors = disable_broadcast(as_candidates(vectors))
    with_vectors = lookup(shortlists, candidate_vectors, ["workspace", "neighbor_id"])
    grouped = with_vectors.groupBy(*DOCUMENT_KEY).agg(
        F.expr(
            "sort_array(collect_list(struct(neighbor_id, score, vector))) AS options"
        )
    )
    schema = build_schema(
        shortlists, [*DOCUMENT_KEY, "neighbor_id", "score"], "rank int"
    )
    return map_partitions(grouped, rerank_partition, schema)
