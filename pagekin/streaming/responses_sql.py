"""DuckDB reference query for the expected final output of the response ingestion stream."""

from pagekin.plans.inputs_sql import RESPONSES_CTES

STREAM_RESPONSE_INGEST_SQL = f"""
WITH {RESPONSES_CTES}
SELECT href, count(*) AS n_responses, max(response_id) AS last_response_id,
    first(error ORDER BY response_id DESC) AS last_error,
    max(response_id) FILTER (error IS NULL) AS good_response_id,
    arg_max(body, response_id) FILTER (error IS NULL) AS good_body
FROM responses WHERE kind <> 'listing' GROUP BY href
"""
