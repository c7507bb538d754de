"""DuckDB reference SQL that defines the expected output of the queries with exact results."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_ALL_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n + b.n - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, unnest(
        [array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]
    ) AS passage
    FROM texts
),
repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM places
),
kept AS (
    FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""


def _top_20_neighbors_sql(vectors_sql: str, score_type: str) -> str:
    return f"""
WITH vectors AS ({vectors_sql})
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT rank,
    vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::{score_type} score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""


QUANTIZED_NEIGHBORS_SQL = _top_20_neighbors_sql(
    f"SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings WHERE {_ALL_FINITE_SQL}"
    " AND len(list_filter(embedding, lambda x: x <> 0)) > 0",
    "DOUBLE",
)

EXACT_NEIGHBORS_SQL = _top_20_neighbors_sql(
    "SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings"
    f" WHERE {_ALL_FINITE_SQL}",
    "BIGINT",
)

FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        {_WORDS_SQL.format("text")} AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(min(doc_id) OVER (PARTITION BY text) < doc_id, 'E', '')
    ) AS fails
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, letters WHERE letter NOT IN filter_order
),
steps AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS own, fails, quality, toxic,
        coalesce([n FOR n IN range(1, 6) IF filter_order[n] IN fails][1], 6) AS removed_at
    FROM judged LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
),
counts AS (
    SELECT part, filter_order, step, own,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND own IN fails) AS redundant,
        count(*) FILTER (fails = own) AS unique_fails,
        count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM counts
"""


def _nearest_entries_sql(codebooks_table: str) -> str:
    return f"""
    SELECT parts.*, entry,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, center)]) AS distance
    FROM parts JOIN {codebooks_table} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""


def _update_codebooks_sql(codebooks_table: str) -> str:
    return f"""
    WITH components AS (
        SELECT part, entry, unnest(point) AS x, generate_subscripts(point, 1) AS place
        FROM ({_nearest_entries_sql(codebooks_table)})
    ),
    floors AS (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT x FROM components GROUP BY ALL
    ),
    means AS (SELECT part, entry, list(x ORDER BY place) AS mean FROM floors GROUP BY ALL)
    SELECT part, entry, coalesce(mean, center) AS center
    FROM {codebooks_table} LEFT JOIN means USING (part, entry)
"""


VECTOR_CODES_SQL = f"""
WITH vectors AS (
    SELECT vec_id, label, embedding, (max(len(embedding)) OVER () + 15) // 16 AS width
    FROM embeddings WHERE {_ALL_FINITE_SQL}
),
parts AS (
    SELECT vec_id, label, part, [
        floor(256 * coalesce(embedding[part * width + n + 1], 0)::DOUBLE)::BIGINT
        FOR n IN range(width)
    ] AS point
    FROM vectors, range(16) AS numbers(part)
),
first_books AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS center
    FROM parts QUALIFY entry < 64
),
second_books AS ({_update_codebooks_sql("first_books")}),
final_books AS ({_update_codebooks_sql("second_books")}),
codes AS (
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM ({_nearest_entries_sql("final_books")}) GROUP BY ALL
),
digest AS (
    SELECT sha256(string_agg(array_to_string(center, ','), ',' ORDER BY part, entry)) AS digest
    FROM final_books
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    digest AS codebooks_sha256
FROM codes, digest
"""
