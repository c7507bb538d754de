"""Jobs that assemble, clean and audit the text of an exported wiki."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.text import clean_text, has_words, strip_markup, tokens
from pagekin.operators.corpus import (
    PDF_SUFFIX,
    assemble_entries,
    classify_attachments,
    explode_attachments,
)
from pagekin.operators.skew import lookup, spread
from pagekin.plans.inputs import load_exported_documents, load_exported_pages
from pagekin.scratch import resolve_output_folder
from pagekin.sources.wiki import WikiDataset
from pagekin.sources.workspace_folders import read_by_workspace, write_by_workspace


def attachment_summaries(
    spark: SparkSession, data_dir: str, *, suffix: str = PDF_SUFFIX
) -> DataFrame:
    """Return each attachment with the summary it adds to its page, or the reason it was skipped."""
    wiki = WikiDataset(spark, data_dir)
    return classify_attachments(
        wiki.table("wiki_entities"), wiki.table("wiki_files"), suffix
    )


def document_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw text of each listing entry: the page content followed by its PDF summaries."""
    wiki = WikiDataset(spark, data_dir)
    entries = assemble_entries(wiki.table("wiki_listing"), load_exported_pages(wiki))
    return entries.select("seq", "workspace", "doc_id", "text", "n_summaries")


def corpus_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workspace: str | None = None,
) -> DataFrame:
    """Write each document's cleaned text to the ``corpus`` table and return the stored table.

    If ``workspace`` is set, only that workspace's partition is rebuilt.
    """
    wiki = WikiDataset(spark, data_dir, workspace)
    path = f"{resolve_output_folder(spark, output_dir)}/corpus"
    documents = load_exported_documents(wiki, "seq")
    write_by_workspace(documents, path, wiki.table("wiki_listing"))
    return read_by_workspace(spark, path, documents.schema)


def clean_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the indexable text from raw HTML pages, dropping pages with no tokens."""
    pages = spread(
        WikiDataset(spark, data_dir).table("pages").filter(has_words("html"))
    )
    cleaned = pages.select("page_id", clean_text("html").alias("text"))
    return cleaned.withColumn("n_tokens", F.size(tokens("text")).cast("bigint"))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries, blank entries, documents, pairs and PDF summaries in each workspace."""
    wiki = WikiDataset(spark, data_dir)
    pdfs = F.filter("files", lambda file: file["name"].endswith(PDF_SUFFIX))
    pages = load_exported_pages(wiki).select(
        "href",
        "n_summaries",
        has_words("text").alias("is_kept"),
        F.array_size(pdfs).alias("n_pdfs"),
    )
    entries = lookup(wiki.table("wiki_listing"), pages, ["href"], "left")
    n_docs_expr = "count(DISTINCT if(is_kept, id, NULL))"
    return entries.groupBy("workspace").agg(
        F.expr("count(*) AS n_entries"),
        F.expr("count_if(is_kept IS NOT TRUE) AS n_blank"),
        F.expr(f"{n_docs_expr} AS n_docs"),
        F.expr(f"{n_docs_expr} * {n_docs_expr} AS n_pairs"),
        F.expr("nvl(sum(n_summaries), 0) AS summaries_used"),
        F.expr("nvl(sum(n_pdfs - n_summaries), 0) AS summaries_blank"),
    )


def export_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check an export's referential integrity, returning dangling links and orphaned records."""
    wiki = WikiDataset(spark, data_dir)
    entities = wiki.table("wiki_entities")
    file_links = explode_attachments(entities.dropDuplicates(["href"])).selectExpr(
        "file_href AS href"
    )
    listing = wiki.table("wiki_listing")
    files = wiki.table("wiki_files")
    entity_problems = _find_unmatched_links(
        listing, entities, "entity_missing", "entity_unlisted"
    )
    return entity_problems.union(
        _find_unmatched_links(file_links, files, "file_missing", "file_unattached")
    )


def _find_unmatched_links(
    links: DataFrame, records: DataFrame, missing_label: str, orphan_label: str
) -> DataFrame:
    return (
        links.selectExpr("href", "true AS is_link")
        .union(records.selectExpr("href", "false AS is_link"))
        .filter("href IS NOT NULL")
        .groupBy("href")
        .agg(
            F.expr("count_if(is_link) AS n_links"),
            F.expr("every(is_link) AS is_missing"),
        )
        .filter("is_missing OR n_links = 0")
        .selectExpr(
            f"if(is_missing, '{missing_label}', '{orphan_label}') AS problem",
            "href",
            "n_links",
        )
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many letters each workspace loses because only ASCII is indexed."""
    wiki = WikiDataset(spark, data_dir)
    letters = F.regexp_replace(strip_markup("content"), r"\P{L}+", "")
    letter_counts = (
        wiki.table("wiki_entities")
        .dropDuplicates(["href"])
        .select("href", letters.alias("letters"))
        .selectExpr(
            "href",
            "length(letters) AS total",
            "length(regexp_replace(letters, '[a-zA-Z]+', '')) AS lost",
        )
    )
    entries = lookup(wiki.table("wiki_listing"), letter_counts, ["href"], "left")
    return entries.groupBy("workspace").agg(
        F.expr("count(*) AS n_entries"),
        F.expr("nvl(sum(total), 0) AS n_letters"),
        F.expr("nvl(sum(lost), 0) AS lost_letters"),
        F.expr("count_if(lost > 0) AS damaged_entries"),
        F.expr("count_if(lost > 0 AND lost = total) AS emptied_entries"),
        F.expr("try_divide(sum(lost), sum(total)) AS loss_rate"),
    )
