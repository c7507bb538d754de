"""DuckDB reference queries that define the expected output of the evaluation jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_VECTORS_CTES,
    cosine_sql,
    rank_neighbors_sql,
    score_pairs_sql,
    tokenize_sql,
    embed_documents_sql,
)

_TOP_NEIGHBORS_CTES = (
    f"{EXPORTED_VECTORS_CTES},\nshown AS ({rank_neighbors_sql('vectors', 10)})"
)

NEIGHBOR_EXPOSURE_SQL = f"""
WITH {_TOP_NEIGHBORS_CTES},
reverse AS (SELECT workspace, neighbor_id AS doc_id, doc_id AS neighbor_id, rank FROM shown),
partners AS (
    SELECT workspace, doc_id, shown.rank AS outward, reverse.rank AS inward
    FROM shown FULL JOIN reverse USING (workspace, doc_id, neighbor_id)
)
SELECT workspace, doc_id, count(outward) AS n_listed, count(inward) AS listed_by,
    count(outward + inward) AS n_mutual
FROM docs LEFT JOIN partners USING (workspace, doc_id) GROUP BY workspace, doc_id
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
buckets AS (
    SELECT workspace, least(floor(round(score * 1e9) / 5e7), 19)::INT AS bucket, count(*) AS n_pairs
    FROM ({score_pairs_sql("vectors")}) WHERE doc_id < neighbor_id AND score IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(n_pairs) OVER (PARTITION BY workspace ORDER BY bucket DESC))::BIGINT
    AS pairs_at_or_above
FROM buckets
"""

SUMMARY_IMPACT_SQL = f"""
WITH {_TOP_NEIGHBORS_CTES},
plain_docs AS (SELECT workspace, doc_id, {tokenize_sql("content")} AS tokens FROM docs),
plain AS ({embed_documents_sql("plain_docs")}),
plain_shown AS ({rank_neighbors_sql("plain", 10)}),
compared AS (
    SELECT workspace, doc_id, a.rank AS with_rank, b.rank AS without_rank
    FROM shown a FULL JOIN plain_shown b USING (workspace, doc_id, neighbor_id)
)
SELECT workspace, doc_id, count(with_rank)::INT AS n_with, count(without_rank)::INT AS n_without,
    count(with_rank + without_rank)::INT AS n_shared,
    any_value({cosine_sql("vectors.vector", "plain.vector")}) AS self_score
FROM vectors JOIN plain USING (workspace, doc_id) LEFT JOIN compared USING (workspace, doc_id)
GROUP BY workspace, doc_id
"""

MODEL_SWAP_OVERLAP_SQL = f"""
WITH {_TOP_NEIGHBORS_CTES},
next_vectors AS ({embed_documents_sql("docs", model="word_vectors_next")}),
next_shown AS ({rank_neighbors_sql("next_vectors", 10)}),
compared AS (
    SELECT workspace, doc_id, a.rank AS old_rank, b.rank AS new_rank
    FROM shown a FULL JOIN next_shown b USING (workspace, doc_id, neighbor_id)
)
SELECT workspace, count(DISTINCT doc_id) AS n_docs, count(old_rank) AS n_old,
    count(new_rank) AS n_new, count(old_rank + new_rank) AS n_shared,
    count(DISTINCT doc_id) FILTER (1 IN (old_rank, new_rank) AND old_rank IS DISTINCT FROM new_rank)
        AS first_changed
FROM docs LEFT JOIN compared USING (workspace, doc_id) GROUP BY workspace
"""

RATING_EVALUATION_SQL = f"""
WITH {_TOP_NEIGHBORS_CTES},
wanted AS (
    SELECT r.workspace, id AS doc_id, other_id AS neighbor_id
    FROM pair_ratings r
    SEMI JOIN docs a ON a.workspace = r.workspace AND a.doc_id = id
    SEMI JOIN docs b ON b.workspace = r.workspace AND b.doc_id = other_id
    WHERE id <> other_id
    GROUP BY r.workspace, id, other_id
    HAVING count(*) FILTER (related) > count(*) FILTER (NOT related)
)
SELECT workspace, count(*) AS n_wanted, count(rank) AS n_hits, n_hits / n_wanted AS hit_rate,
    avg(coalesce(1 / rank, 0)) AS mrr
FROM wanted LEFT JOIN shown USING (workspace, doc_id, neighbor_id) GROUP BY workspace
"""
