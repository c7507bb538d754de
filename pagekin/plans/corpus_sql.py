"""DuckDB reference queries that define the expected output of the corpus jobs."""

from pagekin.plans.inputs_sql import EXPORTED_DOCS_CTES, clean_html_sql, tokenize_sql

ATTACHMENT_SUMMARIES_SQL = rf"""
WITH {EXPORTED_DOCS_CTES}
SELECT a.href, pos, a.file.name AS name, a.file.href AS file_href,
    CASE WHEN ends_with(a.file.name, 'pdf') IS NOT TRUE THEN 'not_pdf'
         WHEN f.href IS NULL THEN 'missing'
         WHEN regexp_matches(f.summary, '[^\x00-\x20]') IS NOT TRUE THEN 'blank'
         ELSE 'used'
    END AS outcome,
    if(outcome = 'used', f.summary, NULL) AS summary
FROM attached a LEFT JOIN (SELECT DISTINCT * FROM wiki_files) f ON a.file.href = f.href
"""

DOCUMENT_ASSEMBLY_SQL = f"""
WITH {EXPORTED_DOCS_CTES} SELECT seq, workspace, doc_id, text, n_summaries FROM entries
"""

CORPUS_BUILD_SQL = f"""
WITH {EXPORTED_DOCS_CTES} SELECT workspace, doc_id, seq, {clean_html_sql("text")} AS text FROM docs
"""

CLEAN_WEB_PAGES_SQL = f"""
SELECT page_id, {clean_html_sql("html")} AS text, len({tokenize_sql("html")}) AS n_tokens
FROM pages WHERE n_tokens > 0
"""

CORPUS_STATS_SQL = f"""
WITH {EXPORTED_DOCS_CTES}
SELECT workspace, count(*) AS n_entries, count(*) FILTER (len(tokens) = 0) AS n_blank,
    count(DISTINCT doc_id) FILTER (len(tokens) > 0) AS n_docs, n_docs * n_docs AS n_pairs,
    sum(n_summaries)::BIGINT AS summaries_used,
    coalesce(sum(len([f FOR f IN files IF ends_with(f.name, 'pdf')])), 0)::BIGINT - summaries_used
        AS summaries_blank
FROM entries GROUP BY workspace
"""

EXPORT_LINK_AUDIT_SQL = f"""
WITH {EXPORTED_DOCS_CTES}, file_links AS (SELECT file.href AS href FROM attached)
SELECT 'entity_missing' AS problem, href, count(*) AS n_links
FROM wiki_listing ANTI JOIN wiki_entities USING (href) WHERE href IS NOT NULL GROUP BY href
UNION ALL
SELECT DISTINCT 'entity_unlisted', href, 0 FROM wiki_entities ANTI JOIN wiki_listing USING (href)
UNION ALL
SELECT 'file_missing', href, count(*)
FROM file_links ANTI JOIN wiki_files USING (href) WHERE href IS NOT NULL GROUP BY href
UNION ALL
SELECT DISTINCT 'file_unattached', href, 0 FROM wiki_files ANTI JOIN file_links USING (href)
"""

CLEANING_LOSS_REPORT_SQL = r"""
WITH counted AS (
    SELECT workspace,
        replace(regexp_replace(coalesce(content, ''), '<[^>]*>', '', 'g'), '&nbsp;', ' ') AS text,
        len(regexp_extract_all(text, '\p{L}')) AS letters,
        letters - len(regexp_extract_all(text, '[a-zA-Z]')) AS lost
    FROM wiki_listing LEFT JOIN (SELECT DISTINCT * FROM wiki_entities) USING (href)
)
SELECT workspace, count(*) AS n_entries, sum(letters)::BIGINT AS n_letters,
    sum(lost)::BIGINT AS lost_letters, count(*) FILTER (lost > 0) AS damaged_entries,
    count(*) FILTER (letters > 0 AND lost = letters) AS emptied_entries,
    lost_letters / nullif(n_letters, 0) AS loss_rate
FROM counted GROUP BY workspace
"""
