"""DuckDB reference queries for the document vector jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_DOCS_CTES,
    EXPORTED_VECTORS_CTES,
    top_k_sql,
    cosine_sql,
    term_counts_sql,
)

DOCUMENT_VECTORS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES}
SELECT workspace, doc_id, unnest(range(100))::INT AS dim, unnest(vector) AS value FROM vectors
"""

PAIR_SCORES_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
measured AS (
    SELECT *, sqrt(list_dot_product(vector, vector)) AS length FROM vectors WHERE NOT isnan(length)
)
SELECT rating_id, list_dot_product(a.vector, b.vector) AS dot, a.length AS norm,
    b.length AS other_norm, dot / nullif(norm * other_norm, 0) AS score
FROM pair_ratings r
LEFT JOIN measured a ON a.workspace = r.workspace AND a.doc_id = r.id
LEFT JOIN measured b ON b.workspace = r.workspace AND b.doc_id = r.other_id
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
scored AS (
    SELECT workspace, doc_id, word, n, {cosine_sql("w.vector", "d.vector")} AS score
    FROM ({term_counts_sql("docs")}) JOIN word_vectors w USING (word)
    JOIN vectors d USING (workspace, doc_id)
)
{top_k_sql("FROM scored", "workspace, doc_id", "word", 5)}
"""

UNKNOWN_WORD_VECTORS_SQL = f"""
WITH {EXPORTED_DOCS_CTES},
placed AS (SELECT seq, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM docs),
contexts AS (
    SELECT center.word, near.word AS context, count(*) AS n
    FROM (
        SELECT seq, word, unnest(range(pos - 5, pos + 6)) AS pos
        FROM placed ANTI JOIN word_vectors USING (word)
    ) center
    JOIN placed near USING (seq, pos) GROUP BY ALL
)
SELECT c.word, dim::INT AS dim, sum(n * vector[dim + 1]) / sum(n) AS value,
    sum(n)::BIGINT AS n_context
FROM contexts c JOIN word_vectors w ON c.context = w.word, range(100) dims(dim)
WHERE NOT isnan(list_sum(vector))
GROUP BY ALL
"""
