"""DuckDB reference queries for the search, suggestion and explanation jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_VECTORS_CTES,
    PHRASES_CTE,
    top_k_sql,
    cosine_sql,
    rank_neighbors_sql,
    score_pairs_sql,
    term_counts_sql,
    tokenize_sql,
    embed_documents_sql,
)

PHRASE_SEARCH_SQL = f"""
WITH {EXPORTED_VECTORS_CTES}, {PHRASES_CTE},
scored AS (
    SELECT request_id, doc_id, {cosine_sql("p.vector", "d.vector")} AS score
    FROM ({embed_documents_sql("phrases", "request_id, workspace")}) p JOIN vectors d USING (workspace)
)
{top_k_sql("FROM scored", "request_id", "doc_id", 10)}
"""

SEARCH_WORD_SYNONYMS_SQL = f"""
WITH {PHRASES_CTE},
searched AS (
    SELECT word, count(*) AS n_requests FROM ({term_counts_sql("phrases", "request_id")}) GROUP BY word
),
scored AS (
    SELECT a.word, b.word AS synonym, n_requests, {cosine_sql("a.vector", "b.vector")} AS score
    FROM searched JOIN word_vectors a USING (word) JOIN word_vectors b ON a.word <> b.word
)
SELECT word, synonym, score, rank, n_requests FROM ({top_k_sql("FROM scored", "word", "synonym", 5)})
"""

LINK_SUGGESTIONS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
unlinked AS (
    SELECT p.*, contains(b.content, '/entities/' || p.doc_id || '"') IS TRUE AS linked_back
    FROM ({score_pairs_sql("vectors")}) p
    JOIN docs a ON a.workspace = p.workspace AND a.doc_id = p.doc_id
    JOIN docs b ON b.workspace = p.workspace AND b.doc_id = p.neighbor_id
    WHERE contains(a.content, '/entities/' || p.neighbor_id || '"') IS NOT TRUE
)
SELECT workspace, doc_id, neighbor_id, score, rank, linked_back
FROM ({top_k_sql("FROM unlinked", "workspace, doc_id", "neighbor_id", 3)})
"""

ATTACHMENT_SUGGESTIONS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
own AS (SELECT workspace, doc_id, unnest(files) AS file FROM docs),
offered AS (
    SELECT DISTINCT workspace, f.href AS file_href, {tokenize_sql("summary")} AS tokens
    FROM own JOIN wiki_files f ON own.file.href = f.href WHERE ends_with(own.file.name, 'pdf')
),
scored AS (
    SELECT workspace, doc_id, file_href, {cosine_sql("d.vector", "f.vector")} AS score
    FROM vectors d JOIN ({embed_documents_sql("offered", "workspace, file_href")}) f USING (workspace)
    ANTI JOIN (SELECT workspace, doc_id, file.href AS file_href FROM own)
        USING (workspace, doc_id, file_href)
)
{top_k_sql("FROM scored", "workspace, doc_id", "file_href", 3)}
"""

MATCH_EXPLANATIONS_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
measured AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS length FROM vectors),
parts AS (
    SELECT m.workspace, m.doc_id, m.neighbor_id, t.word,
        n * list_dot_product(w.vector, b.vector) / (a.length * b.length) AS contribution
    FROM ({rank_neighbors_sql("vectors", 1)}) m
    JOIN ({term_counts_sql("docs")}) t USING (workspace, doc_id)
    JOIN word_vectors w USING (word)
    JOIN measured a USING (workspace, doc_id)
    JOIN measured b ON b.workspace = m.workspace AND b.doc_id = m.neighbor_id
)
SELECT *, (row_number() OVER by_share)::INT AS rank FROM parts
WINDOW by_share AS (PARTITION BY workspace, doc_id ORDER BY round(contribution, 9) DESC, word)
QUALIFY rank <= 5
"""
