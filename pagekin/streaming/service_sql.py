"""DuckDB reference query for the expected final contents of the service's status table."""

from pagekin.plans.inputs_sql import (
    RESPONSES_CTES,
    assemble_documents_sql,
    json_text_sql,
)

# Each workspace has its own point-in-time view of the API, so hrefs are prefixed with its name.
UNATTENDED_INDEX_SERVICE_SQL = f"""
WITH {RESPONSES_CTES},
asked AS (
    SELECT workspace, max(sent_at) FILTER (message = 'RunVectorBuildJob') AS asked_at
    FROM refresh_messages GROUP BY workspace
),
listings AS (
    SELECT workspace, response_id FROM responses JOIN asked USING (workspace)
    WHERE kind = 'listing' AND error IS NULL AND fetched_at <= asked_at
),
own_listing AS (
    SELECT [response_id, pos] AS seq, workspace, id, workspace || ' ' || href AS href
    FROM listed JOIN listings USING (workspace, response_id)
),
records AS (
    SELECT asked.workspace || ' ' AS owner, href, parsed
    FROM asked JOIN responses ON fetched_at <= asked_at
    QUALIFY response_id = max(response_id) OVER (PARTITION BY owner, href)
        AND status = 200 AND json_type(parsed) = 'OBJECT'
),
own_entities AS (
    SELECT owner || href AS href, {json_text_sql("parsed", "content")} AS content,
        [
            struct_pack(name := {json_text_sql("f", "name")}, href := owner || {json_text_sql("f", "href")})
            FOR f IN json_extract(parsed, '$.files[*]')
        ] AS files
    FROM records
),
own_files AS (SELECT owner || href AS href, {json_text_sql("parsed", "summary")} AS summary FROM records),
{assemble_documents_sql("own_listing", "own_entities", "own_files")},
counts AS (
    SELECT workspace, count(seq) AS n_entries, count(seq) - count(content) AS n_failed,
        count(DISTINCT doc_id) FILTER (len(tokens) > 0) AS n_docs
    FROM (SELECT DISTINCT workspace FROM listings) LEFT JOIN entries USING (workspace)
    GROUP BY workspace
)
SELECT workspace, asked_at,
    if(asked_at IS NULL, 'idle', if(n_entries IS NULL, 'no_listing', 'published')) AS state,
    n_entries, n_failed, n_docs
FROM asked LEFT JOIN counts USING (workspace)
"""
