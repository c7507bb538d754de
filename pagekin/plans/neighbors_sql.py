"""DuckDB reference queries that define the expected output of the exact nearest-neighbor jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_DOCS_CTES,
    EXPORTED_VECTORS_CTES,
    top_k_sql,
    cosine_sql,
    rank_neighbors_sql,
    score_pairs_sql,
    sum_vectors_sql,
    term_counts_sql,
)

TOP_NEIGHBORS_SQL = f"WITH {EXPORTED_VECTORS_CTES} {rank_neighbors_sql('vectors', 10)}"

SIMILARITY_EDGES_SQL = f"WITH {EXPORTED_VECTORS_CTES} {rank_neighbors_sql('vectors')}"

CLOSE_PAIRS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES}
SELECT * FROM ({score_pairs_sql("vectors")}) WHERE doc_id < neighbor_id AND round(score, 9) >= 0.9
"""

DIVERSE_NEIGHBORS_SQL = f"""
WITH RECURSIVE {EXPORTED_VECTORS_CTES},
pairs AS MATERIALIZED ({score_pairs_sql("vectors")}),
shortlists AS MATERIALIZED ({rank_neighbors_sql("vectors", 20)}),
picks AS (
    SELECT workspace, doc_id, [neighbor_id] AS picked, score FROM shortlists WHERE rank = 1
    UNION ALL
    SELECT workspace, doc_id, list_append(picked, neighbor_id), score
    FROM (
        SELECT s.workspace, s.doc_id, picked, s.neighbor_id, s.score, s.score - max(p.score) AS gain
        FROM (SELECT workspace, doc_id, picked, unnest(picked) AS earlier FROM picks) e
        JOIN shortlists s USING (workspace, doc_id)
        JOIN pairs p
            ON p.workspace = s.workspace AND p.doc_id = s.neighbor_id AND p.neighbor_id = earlier
        WHERE len(picked) < 5 AND NOT list_contains(picked, s.neighbor_id)
        GROUP BY s.workspace, s.doc_id, picked, s.neighbor_id, s.score
    )
    QUALIFY
        row_number() OVER (PARTITION BY workspace, doc_id ORDER BY round(gain, 9) DESC, neighbor_id)
        = 1
)
SELECT workspace, doc_id, picked[-1] AS neighbor_id, score, len(picked)::INT AS rank FROM picks
"""

IDF_WEIGHTED_NEIGHBORS_SQL = f"""
WITH {EXPORTED_DOCS_CTES},
weighted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY workspace) AS n_docs,
        count(*) OVER (PARTITION BY workspace, word) AS df
    FROM ({term_counts_sql("docs")})
),
known AS (SELECT *, n * ln(1 + n_docs / df) AS weight FROM weighted JOIN word_vectors USING (word)),
vectors AS ({sum_vectors_sql("known", "workspace, doc_id", "weight * vector[dim]")})
{rank_neighbors_sql("vectors", 10)}
"""

WORD_COUNT_NEIGHBORS_SQL = f"""
WITH {EXPORTED_DOCS_CTES},
terms AS (
    SELECT *, sqrt(sum(n * n) OVER (PARTITION BY workspace, doc_id)) AS norm
    FROM ({term_counts_sql("docs")})
),
scored AS (
    SELECT workspace, a.doc_id, b.doc_id AS neighbor_id, count(*) AS shared_words,
        sum(a.n * b.n) / any_value(a.norm * b.norm) AS score
    FROM terms a JOIN terms b USING (workspace, word) WHERE a.doc_id <> b.doc_id GROUP BY ALL
)
SELECT workspace, doc_id, neighbor_id, score, rank, shared_words
FROM ({top_k_sql("FROM scored", "workspace, doc_id", "neighbor_id", 10)})
"""

CORPUS_WIDE_NEIGHBORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
scored AS (
    SELECT a.vec_id AS doc_id, b.vec_id AS neighbor_id, {cosine_sql("a.vector", "b.vector")} AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
)
{top_k_sql("FROM scored", "doc_id", "neighbor_id", 10)}
"""
