"""DuckDB reference queries that define the expected output of the ingestion jobs."""

from pagekin.plans.inputs_sql import RESPONSES_CTES, json_text_sql
from pagekin.sources.wiki import RECORDED_API_URL

WORKSPACE_SCAN_SQL = (
    f"WITH {RESPONSES_CTES} SELECT workspace, response_id, pos, id, href FROM listed"
)

LINKED_RECORD_FETCH_SQL = f"""
WITH {RESPONSES_CTES},
answers AS (
    SELECT href, status, body, parsed FROM responses
    QUALIFY row_number() OVER (PARTITION BY href ORDER BY response_id DESC) = 1
),
entity_links AS (
    SELECT DISTINCT href FROM listed WHERE json_type(element, '$.href') = 'VARCHAR' AND href <> ''
),
file_links AS (
    SELECT DISTINCT file ->> '$.href' AS href
    FROM (
        SELECT unnest(parsed -> '$.files[*]') AS file
        FROM entity_links JOIN answers USING (href) WHERE status = 200
    )
    WHERE json_type(file, '$.name') = 'VARCHAR' AND ends_with(file ->> '$.name', 'pdf')
        AND json_type(file, '$.href') = 'VARCHAR' AND href <> ''
)
SELECT kind, href, status, body,
    CASE WHEN status IS NULL THEN 'no_response'
         WHEN status <> 200 THEN 'http_error'
         WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    END AS error
FROM (SELECT 'entity' AS kind, href FROM entity_links UNION ALL SELECT 'file', href FROM file_links)
LEFT JOIN answers USING (href)
"""

ENTITY_INGEST_SQL = f"""
WITH {RESPONSES_CTES}
SELECT href, response_id, {json_text_sql("parsed", "content")} AS content,
    CASE coalesce(json_type(parsed, '$.content'), 'MISSING')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'MISSING' THEN 'missing'
        WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS content_type,
    coalesce(json_array_length(parsed, '$.files'), 0)::INT AS n_files
FROM responses WHERE kind = 'entity'
QUALIFY row_number() OVER (PARTITION BY href ORDER BY response_id DESC) = 1 AND error IS NULL
"""

ENTITY_CONTENT_LOOKUP_SQL = f"""
WITH {RESPONSES_CTES},
answers AS (
    SELECT regexp_extract(href, '(?s)^.*/entities/(.*)', 1) AS id, response_id, error, parsed
    FROM responses WHERE kind = 'entity' AND contains(href, '/entities/')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC) = 1
)
SELECT request_id, id,
    CASE WHEN response_id IS NULL THEN 'unknown' WHEN error IS NULL THEN 'found' ELSE 'failed' END
        AS outcome,
    if(outcome = 'found', coalesce((parsed -> '$.content')::VARCHAR, ''), NULL) AS content_json
FROM (SELECT DISTINCT request_id, id FROM reader_requests WHERE id IS NOT NULL)
LEFT JOIN answers USING (id)
"""

ENTITY_CONTENT_FETCH_SQL = f"""
WITH {RESPONSES_CTES},
answers AS (
    FROM responses QUALIFY row_number() OVER (PARTITION BY href ORDER BY response_id DESC) = 1
),
fetched AS (
    SELECT id, href, status, parsed,
        CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
             WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        END AS error
    FROM (SELECT DISTINCT id, '{RECORDED_API_URL}/entities/' || id AS href FROM reader_requests)
    LEFT JOIN answers USING (href)
    WHERE id IS NOT NULL
)
SELECT id, href, status, error,
    if(error IS NULL, coalesce((parsed -> '$.content')::VARCHAR, ''), NULL) AS content_json
FROM fetched
"""

FETCH_FAILURE_REPORT_SQL = f"""
WITH {RESPONSES_CTES}
SELECT workspace, kind, count(*) AS n_requests, count(error) AS n_failed,
    count(DISTINCT href) AS n_links,
    count(DISTINCT href) FILTER (last_error IS NOT NULL) AS links_failing,
    count(DISTINCT href) FILTER (error IS NOT NULL AND last_error IS NULL) AS links_recovered,
    max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, first(error) OVER (PARTITION BY workspace, kind, href ORDER BY response_id DESC)
        AS last_error
    FROM responses
)
GROUP BY workspace, kind
"""
