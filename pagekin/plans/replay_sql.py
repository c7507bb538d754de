"""DuckDB reference query that replays served recommendations by rebuilding every snapshot."""

from pagekin.plans.inputs_sql import (
    top_k_sql,
    cosine_sql,
    tokenize_sql,
    embed_documents_sql,
)

_SCORED_CANDIDATES_SQL = f"""
    SELECT request_id, requested_at, workspace, other.id AS neighbor_id,
        {cosine_sql("own.vector", "other.vector")} AS score
    FROM requests JOIN snapshots own USING (workspace, built_at, id)
    JOIN snapshots other USING (workspace, built_at) WHERE other.id <> own.id"""

SERVED_RECOMMENDATION_REPLAY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT workspace, id, seq, received_at, {tokenize_sql("content")} AS tokens,
        coalesce(deleted IS NOT TRUE AND len(tokens) > 0, false) AS is_live
    FROM wiki_changes
),
vectors AS ({embed_documents_sql("versions", "seq")}),
requests AS (
    SELECT DISTINCT request_id, requested_at, workspace, id, (
        SELECT max(sent_at) FROM refresh_messages m
        WHERE m.workspace = r.workspace AND sent_at <= requested_at
            AND message = 'RunVectorBuildJob'
    ) AS built_at
    FROM reader_requests r WHERE id IS NOT NULL
),
snapshots AS (
    SELECT workspace, built_at, id, vector
    FROM (
        FROM (SELECT DISTINCT workspace, built_at FROM requests) JOIN versions USING (workspace)
        WHERE received_at <= built_at
        QUALIFY seq = max(seq) OVER (PARTITION BY workspace, built_at, id) AND is_live
    )
    JOIN vectors USING (seq)
),
entries AS (
    SELECT request_id, rank, neighbor_id || ':' || printf('%.4f', round(score, 4)) AS entry, (
        SELECT NOT arg_max(is_live, seq) FROM versions v
        WHERE v.workspace = best.workspace AND id = neighbor_id AND received_at <= requested_at
    ) AS is_gone
    FROM ({top_k_sql(_SCORED_CANDIDATES_SQL, "request_id", "neighbor_id", 5)}) best
),
answers AS (
    SELECT request_id, coalesce(string_agg(entry, ',' ORDER BY rank), '') AS neighbors,
        (count(*) FILTER (is_gone))::INT AS n_gone
    FROM requests JOIN snapshots USING (workspace, built_at, id)
    LEFT JOIN entries USING (request_id)
    GROUP BY request_id
)
SELECT request_id, built_at, neighbors, n_gone FROM requests LEFT JOIN answers USING (request_id)
"""
