"""DuckDB reference query for the expected final index published by the scheduled rebuilds."""

from pagekin.plans.inputs_sql import (
    documents_from_changes_sql,
    neighbor_lists_sql,
    embed_documents_sql,
)

CHANGES_AT_LAST_BUILD_SUBQUERY = """(
    SELECT * FROM wiki_changes c
    WHERE received_at <= (
        SELECT max(sent_at) FROM refresh_messages m
        WHERE m.workspace = c.workspace AND message = 'RunVectorBuildJob'
    )
)"""

SCHEDULED_INDEX_REFRESH_SQL = f"""
WITH docs AS ({documents_from_changes_sql(CHANGES_AT_LAST_BUILD_SUBQUERY)}), vectors AS ({embed_documents_sql("docs")})
{neighbor_lists_sql("vectors")}
"""
