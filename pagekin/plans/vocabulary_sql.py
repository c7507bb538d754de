"""DuckDB reference queries for the vocabulary jobs."""

from pagekin.plans.inputs_sql import (
    EXPORTED_DOCS_CTES,
    EXPORTED_VECTORS_CTES,
    term_counts_sql,
    tokenize_sql,
)

DOCUMENT_TERMS_SQL = f"""
WITH {EXPORTED_DOCS_CTES}
SELECT workspace, doc_id, word, count(*) AS n, min(pos)::INT AS first_pos
FROM (SELECT workspace, doc_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM docs)
GROUP BY ALL
"""

TRAINING_SENTENCES_SQL = f"""
WITH texts AS (SELECT doc_id, {tokenize_sql("text")} AS tokens FROM documents)
SELECT doc_id, (pos // 1000)::INT AS sentence_no, count(*)::INT AS n_tokens,
    string_agg(word, ' ' ORDER BY pos) AS sentence
FROM (SELECT doc_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM texts)
GROUP BY ALL
"""

WORKSPACE_VOCABULARY_SQL = f"""
WITH {EXPORTED_DOCS_CTES},
words AS (
    SELECT workspace, word, sum(n)::BIGINT AS n_tokens, count(*) AS n_docs
    FROM ({term_counts_sql("docs")}) GROUP BY ALL
)
SELECT *, (row_number() OVER by_count)::INT AS rank,
    sum(n_tokens) OVER by_count / sum(n_tokens) OVER (PARTITION BY workspace) AS coverage
FROM words WINDOW by_count AS (PARTITION BY workspace ORDER BY n_tokens DESC, word)
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH {EXPORTED_VECTORS_CTES},
unknown_words AS (FROM ({term_counts_sql("docs", "workspace")}) ANTI JOIN word_vectors USING (word))
SELECT workspace, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM unknown_words u WHERE u.workspace = docs.workspace)
        AS unknown_tokens,
    (SELECT count(*) FROM unknown_words u WHERE u.workspace = docs.workspace) AS unknown_words,
    (SELECT first(word ORDER BY n DESC, word) FROM unknown_words u
        WHERE u.workspace = docs.workspace) AS top_unknown,
    count(*) FILTER (list_dot_product(vector, vector) = 0) AS zero_docs,
    count(*) FILTER (isnan(list_sum(vector))) AS nan_docs
FROM docs JOIN vectors USING (workspace, doc_id) GROUP BY workspace
"""
