"""DuckDB reference queries that define the expected contents of the published indexes."""

from pagekin.plans.inputs_sql import (
    EXPORTED_VECTORS_CTES,
    RESPONSES_CTES,
    assemble_documents_sql,
    neighbor_lists_sql,
    json_text_sql,
    embed_documents_sql,
)

CRAWLED_DOCS_CTES = f"""{RESPONSES_CTES},
crawled_listing AS (SELECT [response_id, pos] AS seq, workspace, id, href FROM listed),
records AS (
    SELECT href, parsed FROM responses
    QUALIFY row_number() OVER (PARTITION BY href ORDER BY response_id DESC) = 1 AND status = 200
),
crawled_entities AS (
    SELECT href, {json_text_sql("parsed", "content")} AS content,
        [
            struct_pack(name := {json_text_sql("f", "name")}, href := {json_text_sql("f", "href")})
            FOR f IN json_extract(parsed, '$.files[*]')
        ] AS files
    FROM records
),
crawled_files AS (SELECT href, {json_text_sql("parsed", "summary")} AS summary FROM records),
{assemble_documents_sql("crawled_listing", "crawled_entities", "crawled_files")}"""

SIMILARITY_INDEX_SUPPLIED_SQL = f"""
WITH {CRAWLED_DOCS_CTES}, vectors AS ({embed_documents_sql("docs")}) {neighbor_lists_sql("vectors")}
"""

CRAWLED_INDEX_BUILD_SQL = SIMILARITY_INDEX_SUPPLIED_SQL

NEIGHBOR_LIST_EXPORT_SQL = (
    f"WITH {EXPORTED_VECTORS_CTES} {neighbor_lists_sql('vectors', 10)}"
)
