"""DuckDB reference queries that define the expected output of the change feed batch jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_DOCS_CTES,
    cosine_sql,
    documents_from_changes_sql,
    rank_neighbors_sql,
    tokenize_sql,
    embed_documents_sql,
)

CORPUS_MERGE_CHANGES_SQL = f"""
WITH {EXPORTED_DOCS_CTES}
SELECT workspace, doc_id, 'export' AS origin, NULL::BIGINT AS change_seq,
    array_to_string(tokens, ' ') AS tokens
FROM docs ANTI JOIN (SELECT workspace, id AS doc_id FROM wiki_changes) USING (workspace, doc_id)
UNION ALL
SELECT workspace, doc_id, if(docs.seq IS NULL, 'inserted', 'updated'), e.seq,
    array_to_string(e.tokens, ' ')
FROM ({documents_from_changes_sql()}) e LEFT JOIN docs USING (workspace, doc_id)
"""

INCREMENTAL_NEIGHBOR_UPDATE_SQL = f"""
WITH docs AS ({documents_from_changes_sql()}), vectors AS ({embed_documents_sql("docs")}) {rank_neighbors_sql("vectors", 10)}
"""

INDEX_DIFF_SQL = f"""
WITH earlier AS (FROM wiki_changes WHERE received_at < TIMESTAMPTZ '2024-03-06 00:00:00+00'),
old_docs AS ({documents_from_changes_sql("earlier")}), old_vectors AS ({embed_documents_sql("old_docs")}),
new_docs AS ({documents_from_changes_sql()}), new_vectors AS ({embed_documents_sql("new_docs")}),
old_index AS ({rank_neighbors_sql("old_vectors", 10)}), new_index AS ({rank_neighbors_sql("new_vectors", 10)})
SELECT workspace, doc_id, neighbor_id, a.rank AS old_rank, b.rank AS new_rank,
    CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'removed' ELSE 'moved' END
        AS difference
FROM old_index a FULL JOIN new_index b USING (workspace, doc_id, neighbor_id)
WHERE a.rank IS DISTINCT FROM b.rank
"""

EDIT_DRIFT_SQL = f"""
WITH versions AS (
    SELECT seq, workspace, id AS doc_id, list_sort({tokenize_sql("content")}) AS tokens,
        coalesce(deleted IS NOT TRUE AND len(tokens) > 0, false) AS live,
        lag(seq) OVER (PARTITION BY workspace, id ORDER BY seq) AS prev_seq
    FROM (SELECT DISTINCT * FROM wiki_changes)
),
embedded AS (FROM versions JOIN ({embed_documents_sql("versions", "seq")}) USING (seq))
SELECT a.seq, a.workspace, a.doc_id, a.prev_seq,
    CASE WHEN a.live AND b.live THEN if(a.tokens = b.tokens, 'cosmetic', 'changed')
         WHEN a.live THEN 'created' WHEN b.live THEN 'removed' ELSE 'none'
    END AS effect,
    if(a.live AND b.live, {cosine_sql("a.vector", "b.vector")}, NULL) AS score
FROM embedded a LEFT JOIN embedded b ON a.prev_seq = b.seq
"""

REFRESH_RUN_REPORT_SQL = f"""
WITH runs AS (
    SELECT *, lag(sent_at) OVER (PARTITION BY workspace ORDER BY sent_at) AS previous
    FROM (
        SELECT DISTINCT workspace, sent_at FROM refresh_messages WHERE message = 'RunVectorBuildJob'
    )
),
versions AS (
    SELECT DISTINCT workspace, id, seq, received_at,
        deleted IS NOT TRUE AND len({tokenize_sql("content")}) > 0 AS live
    FROM wiki_changes
),
seen AS (
    SELECT r.workspace, sent_at, id, received_at, live,
        previous IS NULL OR received_at > previous AS is_new,
        seq = max(seq) OVER (PARTITION BY r.workspace, sent_at, id) AS is_newest
    FROM runs r LEFT JOIN versions v ON v.workspace = r.workspace AND received_at <= sent_at
)
SELECT workspace, sent_at, count(id) FILTER (is_new) AS n_changes,
    count(DISTINCT id) FILTER (is_new) AS n_pages,
    (epoch_us(sent_at) - epoch_us(min(received_at) FILTER (is_new))) // 1000 AS max_wait_ms,
    count(*) FILTER (is_newest AND live) AS n_docs
FROM seen GROUP BY workspace, sent_at
"""
