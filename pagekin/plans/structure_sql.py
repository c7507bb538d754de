"""DuckDB reference queries for the wiki structure jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_VECTORS_CTES,
    top_k_sql,
    cosine_sql,
    rank_neighbors_sql,
    score_pairs_sql,
    sum_vectors_sql,
)

_UNIT_VECTORS_CTES = f"""{EXPORTED_VECTORS_CTES},
units AS (
    SELECT workspace, doc_id, [x / length FOR x IN vector] AS vector
    FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS length FROM vectors)
    WHERE length > 0 AND NOT isnan(length)
),
totals AS ({sum_vectors_sql("units", "workspace")})"""

SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {EXPORTED_VECTORS_CTES},
joined AS MATERIALIZED (SELECT * FROM ({score_pairs_sql("vectors")}) WHERE round(score, 9) >= 0.8),
reach AS (
    SELECT workspace, doc_id AS origin, doc_id FROM docs
    UNION
    SELECT workspace, origin, neighbor_id FROM reach JOIN joined USING (workspace, doc_id)
)
SELECT workspace, origin AS doc_id, min(reach.doc_id) AS family_id, count(*) AS n_members
FROM reach GROUP BY workspace, origin
"""

CENTRAL_DOCUMENTS_SQL = f"""
WITH RECURSIVE {EXPORTED_VECTORS_CTES},
shown AS ({rank_neighbors_sql("vectors", 10)}),
sized AS (SELECT workspace, doc_id, count(*) OVER (PARTITION BY workspace) AS size FROM docs),
flows AS MATERIALIZED (
    SELECT workspace, doc_id, neighbor_id,
        1 / count(*) OVER (PARTITION BY workspace, doc_id) AS part
    FROM shown
    UNION ALL
    SELECT workspace, a.doc_id, b.doc_id, 1 / a.size
    FROM (FROM sized ANTI JOIN shown USING (workspace, doc_id)) a JOIN sized b USING (workspace)
    UNION ALL
    SELECT workspace, doc_id, doc_id, 0 FROM sized
),
steps AS (
    SELECT 0 AS step, workspace, doc_id, size, 1 / size AS importance FROM sized
    UNION ALL
    SELECT step + 1, workspace, neighbor_id, size, 0.15 / size + 0.85 * sum(importance * part)
    FROM steps JOIN flows USING (workspace, doc_id) WHERE step < 20
    GROUP BY step, workspace, neighbor_id, size
)
SELECT workspace, doc_id, importance FROM steps WHERE step = 20
"""

NEIGHBOR_COMMUNITIES_SQL = f"""
WITH RECURSIVE {EXPORTED_VECTORS_CTES},
shown AS ({rank_neighbors_sql("vectors", 10)}),
voters AS MATERIALIZED (
    (SELECT workspace, doc_id, neighbor_id FROM shown
     INTERSECT SELECT workspace, neighbor_id, doc_id FROM shown)
    UNION ALL
    SELECT workspace, doc_id, doc_id FROM docs
),
steps AS (
    SELECT 0 AS step, workspace, doc_id, doc_id AS community FROM docs
    UNION ALL
    SELECT step + 1, workspace, neighbor_id, first(community ORDER BY votes DESC, community)
    FROM (
        SELECT step, workspace, neighbor_id, community, count(*) AS votes
        FROM steps JOIN voters USING (workspace, doc_id) WHERE step < 10 GROUP BY ALL
    )
    GROUP BY step, workspace, neighbor_id
)
SELECT workspace, doc_id, community FROM steps WHERE step = 10
"""

BROWSE_DISTANCE_SQL = f"""
WITH RECURSIVE {EXPORTED_VECTORS_CTES},
shown AS MATERIALIZED ({rank_neighbors_sql("vectors", 5)}),
starts AS (
    SELECT workspace, arg_min(doc_id, seq) AS start_id, count(*) AS size FROM docs GROUP BY ALL
),
walks AS (
    SELECT workspace, start_id AS doc_id, size, 0 AS hops FROM starts
    UNION
    SELECT workspace, neighbor_id, size, hops + 1
    FROM walks JOIN shown USING (workspace, doc_id) WHERE hops < size
)
SELECT workspace, doc_id, start_id, min(hops) AS hops
FROM docs JOIN starts USING (workspace) LEFT JOIN walks USING (workspace, doc_id) GROUP BY ALL
"""

RELATED_WORKSPACES_SQL = f"""
WITH {_UNIT_VECTORS_CTES},
scored AS (
    SELECT a.workspace, b.workspace AS other_workspace, {cosine_sql("a.vector", "b.vector")} AS score
    FROM totals a JOIN totals b ON a.workspace <> b.workspace
)
{top_k_sql("FROM scored", "workspace", "other_workspace", 5)}
"""

OFF_TOPIC_DOCUMENTS_SQL = f"""
WITH {_UNIT_VECTORS_CTES},
scored AS (
    SELECT workspace, doc_id, {cosine_sql("own", "rest")} AS score
    FROM (
        SELECT workspace, doc_id, u.vector AS own,
            [t.vector[i] - u.vector[i] FOR i IN range(1, 101)] AS rest
        FROM units u JOIN totals t USING (workspace)
    )
)
SELECT *, (row_number() OVER (PARTITION BY workspace ORDER BY round(score, 9), doc_id))::INT AS rank
FROM scored WHERE score IS NOT NULL QUALIFY rank <= 3
"""
