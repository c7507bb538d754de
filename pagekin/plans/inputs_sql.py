"""Shared SQL fragments for the brute-force DuckDB queries that define each job's expected output.

The jobs never run these reference queries. The tests compare each job's result with its query's.
"""


def clean_html_sql(html: str) -> str:
    """Return an expression that strips HTML markup and keeps only ASCII letters and spaces."""
    without_tags = f"regexp_replace({html}, '<[^>]*>', '', 'g')"
    normalized = f"replace(replace({without_tags}, '&nbsp;', ' '), chr(10), ' ')"
    return f"regexp_replace({normalized}, '[^a-zA-Z ]', '', 'g')"


def tokenize_sql(html: str) -> str:
    """Return an expression that cleans HTML and splits it into a list of tokens."""
    return f"regexp_extract_all({clean_html_sql(html)}, '[a-zA-Z]+')"


def cosine_sql(left: str, right: str) -> str:
    """Return an expression for the cosine similarity of two vectors, null where undefined."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"nullif(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 'NaN'::DOUBLE)"


def term_counts_sql(documents: str, key: str = "workspace, doc_id") -> str:
    """Return a query for the term frequency ``n`` per key and word of a relation with ``tokens``."""
    return f"""
    SELECT {key}, word, count(*) AS n
    FROM (SELECT {key}, unnest(tokens) AS word FROM {documents}) GROUP BY ALL"""


def sum_vectors_sql(relation: str, key: str, value_expr: str = "vector[dim]") -> str:
    """Return a query for the element-wise sum of ``value_expr`` per key, as ``vector``."""
    return f"""
    SELECT {key}, list(total ORDER BY dim) AS vector
    FROM (SELECT {key}, dim, sum({value_expr}) AS total FROM {relation}, range(1, 101) d(dim) GROUP BY ALL)
    GROUP BY ALL"""


def embed_documents_sql(
    documents: str, key: str = "workspace, doc_id", model: str = "word_vectors"
) -> str:
    """Return a query that sums the word vectors for each row of a relation with ``tokens``."""
    in_vocab_terms = f"({term_counts_sql(documents, key)}) JOIN {model} USING (word)"
    return f"""
    SELECT {key}, coalesce(vector, list_resize([0.0::DOUBLE], 100, 0.0)) AS vector
    FROM {documents} LEFT JOIN ({sum_vectors_sql(in_vocab_terms, key, "n * vector[dim]")}) USING ({key})"""


def top_k_sql(
    scores_query: str, key: str, tiebreaker: str, limit: int | None = None
) -> str:
    """Return a query that ranks the positive scores from ``scores_query`` within each key."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {key} ORDER BY round(score, 9) DESC, {tiebreaker}))::INT
        AS rank
    FROM ({scores_query}) WHERE round(score, 9) > 0 {f"QUALIFY rank <= {limit}" if limit else ""}"""


def score_pairs_sql(vectors: str) -> str:
    """Return a query that scores every ordered pair of distinct documents within a workspace."""
    return f"""
    SELECT a.workspace, a.doc_id, b.doc_id AS neighbor_id,
        {cosine_sql("a.vector", "b.vector")} AS score
    FROM {vectors} a JOIN {vectors} b ON a.workspace = b.workspace AND a.doc_id <> b.doc_id"""


def rank_neighbors_sql(vectors: str, limit: int | None = None) -> str:
    """Return a query that ranks each document's neighbors."""
    return top_k_sql(
        score_pairs_sql(vectors), "workspace, doc_id", "neighbor_id", limit
    )


def neighbor_lists_sql(vectors: str, limit: int | None = None) -> str:
    """Return a query that serializes each document's neighbors in the published text format."""
    entry_expr = "neighbor_id || ':' || printf('%.4f', round(score, 4))"
    return f"""
    SELECT workspace, doc_id, coalesce(string_agg({entry_expr}, ',' ORDER BY rank), '') AS neighbors
    FROM {vectors} LEFT JOIN ({rank_neighbors_sql(vectors, limit)}) USING (workspace, doc_id)
    GROUP BY workspace, doc_id"""


def assemble_documents_sql(listing: str, entities: str, files: str) -> str:
    """Return CTEs that build ``entries`` and ``docs`` from listing, entity and file relations."""
    return rf"""
attached AS (
    SELECT href, unnest(range(len(files)))::INT AS pos, unnest(files) AS file
    FROM (SELECT DISTINCT * FROM {entities})
),
summaries AS (
    SELECT a.href, string_agg(' ' || summary, '' ORDER BY pos) AS appended, count(*) AS n
    FROM attached a JOIN (SELECT DISTINCT * FROM {files}) f ON a.file.href = f.href
    WHERE ends_with(a.file.name, 'pdf') AND regexp_matches(summary, '[^\x00-\x20]')
    GROUP BY a.href
),
entries AS (
    SELECT seq, workspace, id AS doc_id, content, files, coalesce(n, 0)::INT AS n_summaries,
        concat(content, appended) AS text, {tokenize_sql("text")} AS tokens
    FROM {listing}
    LEFT JOIN (SELECT DISTINCT * FROM {entities}) USING (href) LEFT JOIN summaries USING (href)
),
docs AS (
    SELECT * FROM entries WHERE len(tokens) > 0
    QUALIFY row_number() OVER (PARTITION BY workspace, doc_id ORDER BY seq DESC) = 1
)"""


def documents_from_changes_sql(changes: str = "wiki_changes") -> str:
    """Return a query for the latest documents in a change feed, excluding deleted or blank ones."""
    return f"""
    SELECT workspace, id AS doc_id, seq, {tokenize_sql("content")} AS tokens
    FROM (
        SELECT * FROM {changes}
        QUALIFY row_number() OVER (PARTITION BY workspace, id ORDER BY seq DESC) = 1
    )
    WHERE deleted IS NOT TRUE AND len(tokens) > 0"""


def json_text_sql(json: str, field: str) -> str:
    """Return an expression for a JSON field as text, empty unless a string, number or boolean."""
    is_nested = f"json_type({json}, '$.{field}') IN ('OBJECT', 'ARRAY')"
    return f"coalesce(if({is_nested}, '', {json} ->> '$.{field}'), '')"


EXPORTED_DOCS_CTES = assemble_documents_sql(
    "wiki_listing", "wiki_entities", "wiki_files"
)

EXPORTED_VECTORS_CTES = (
    f"{EXPORTED_DOCS_CTES},\nvectors AS ({embed_documents_sql('docs')})"
)

PHRASES_CTE = f"""
phrases AS (
    SELECT DISTINCT request_id, workspace, {tokenize_sql("phrase")} AS tokens FROM reader_requests
)"""

RESPONSES_CTES = f"""
responses AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS parsed,
        CASE WHEN status IS NULL THEN 'no_response'
             WHEN status <> 200 THEN 'http_error'
             WHEN json_type(parsed) IS DISTINCT FROM if(kind = 'listing', 'ARRAY', 'OBJECT')
                 THEN 'malformed'
        END AS error
    FROM (SELECT DISTINCT * FROM api_responses)
),
listed AS (
    SELECT *, {json_text_sql("element", "id")} AS id, {json_text_sql("element", "href")} AS href
    FROM (
        SELECT workspace, response_id, unnest(parsed -> '$[*]') AS element,
            unnest(range(json_array_length(parsed)::INT))::INT AS pos
        FROM responses WHERE kind = 'listing' AND error IS NULL
    )
)"""
