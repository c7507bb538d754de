"""DuckDB reference queries for the expected final output of the edit streams."""

from pagekin.plans.inputs_sql import (
    documents_from_changes_sql,
    neighbor_lists_sql,
    term_counts_sql,
    embed_documents_sql,
)

INDEX_REFRESH_STREAM_SQL = f"""
WITH docs AS ({documents_from_changes_sql()}), vectors AS ({embed_documents_sql("docs")}) {neighbor_lists_sql("vectors")}
"""

STREAM_DOCUMENT_VECTORS_SQL = f"""
WITH docs AS ({documents_from_changes_sql()})
SELECT workspace, doc_id, seq, unnest(range(100))::INT AS dim, unnest(vector) AS value
FROM ({embed_documents_sql("docs", "workspace, doc_id, seq")})
"""

STREAM_VOCABULARY_SQL = f"""
WITH docs AS ({documents_from_changes_sql()})
SELECT word, sum(n)::BIGINT AS n_tokens, count(*) AS n_docs,
    word IN (SELECT word FROM word_vectors) AS known
FROM ({term_counts_sql("docs")}) GROUP BY word
"""

STREAM_CHANGE_WINDOWS_SQL = """
SELECT workspace, to_timestamp(quarter * 900) AS window_start, count(*) AS n_changes,
    count(DISTINCT id) AS n_pages, count(*) FILTER (deleted) AS n_deletes,
    count(*) FILTER (epoch_us(received_at) >= (quarter + 1) * 900000000) AS n_late,
    max(seq) AS max_seq
FROM (SELECT DISTINCT *, epoch_us(changed_at) // 900000000 AS quarter FROM wiki_changes)
GROUP BY workspace, quarter
"""
