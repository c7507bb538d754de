"""DuckDB reference queries for the expected final contents of the alerts and answers tables."""

from pagekin.plans.inputs_sql import (
    EXPORTED_VECTORS_CTES,
    top_k_sql,
    cosine_sql,
    neighbor_lists_sql,
    tokenize_sql,
    embed_documents_sql,
)

STREAM_SIMILAR_PAGE_ALERTS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
saves AS (
    SELECT DISTINCT seq, workspace, id, {tokenize_sql("content")} AS tokens
    FROM wiki_changes WHERE deleted IS NOT TRUE
),
scored AS (
    SELECT seq, workspace, id, doc_id AS match_id, {cosine_sql("s.vector", "d.vector")} AS score
    FROM ({embed_documents_sql("saves", "seq, workspace, id")}) s JOIN vectors d USING (workspace)
    WHERE id <> doc_id
)
SELECT * EXCLUDE (rank) FROM ({top_k_sql("FROM scored", "seq", "match_id", 1)})
WHERE round(score, 9) >= 0.9
"""

STREAM_RELATED_REQUESTS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES}
SELECT DISTINCT request_id, r.workspace, id, neighbors
FROM reader_requests r
LEFT JOIN ({neighbor_lists_sql("vectors", 5)}) l ON l.workspace = r.workspace AND l.doc_id = r.id
WHERE id IS NOT NULL
"""
