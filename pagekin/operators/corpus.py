"""Build documents from a wiki's listing, pages, attachments and edits.

A document is a row of ``workspace``, ``doc_id``, ``seq`` and ``text``, where the text is cleaned
and contains at least one word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.functions.text import clean_text, has_visible_text, has_words, tokens
from pagekin.kernels.arrays import Columns, column, rank_in_runs, take
from pagekin.kernels.lexicon import split_words, iter_text_row_slices
from pagekin.operators.arrow import (
    map_batches,
    map_partitions,
    columns_except,
    build_schema,
)
from pagekin.operators.skew import latest_per_key, lookup, lookup_prepartitioned

DOCUMENT_KEY = ["workspace", "doc_id"]
# Columns that identify one version of a document.
VERSION_SCHEMA = "workspace string, doc_id string, seq bigint"

# Only attachments whose name has this suffix contribute a summary (case-sensitive, no dot needed).
PDF_SUFFIX = "pdf"


def explode_attachments(entities: DataFrame) -> DataFrame:
    """Explode each entity's ``files`` into rows of ``href, pos, name, file_href``."""
    exploded = entities.selectExpr("href", "posexplode(files) AS (pos, file)")
    return exploded.selectExpr("href", "pos", "file.name", "file.href AS file_href")


def get_file_summaries(files: DataFrame) -> DataFrame:
    """Return ``file_href, summary`` per file, deduplicating files repeated in the export."""
    return files.selectExpr("href AS file_href", "summary").dropDuplicates(
        ["file_href"]
    )


def classify_attachments(
    entities: DataFrame, files: DataFrame, suffix: str = PDF_SUFFIX
) -> DataFrame:
    """Return every attachment with its ``outcome``, and its ``summary`` if the page text uses it."""
    summaries = get_file_summaries(files).withColumn("found", F.lit(True))
    joined = lookup(
        explode_attachments(entities.dropDuplicates(["href"])),
        summaries,
        ["file_href"],
        "left",
    )
    outcome = (
        F.when(F.isnull("name") | ~F.col("name").endswith(suffix), "not_pdf")
        .when(F.isnull("found"), "missing")
        .when(has_visible_text("summary"), "used")
        .otherwise("blank")
    )
    return joined.withColumn("outcome", outcome).selectExpr(
        "href",
        "pos",
        "name",
        "file_href",
        "outcome",
        "if(outcome = 'used', summary, NULL) summary",
    )


def assemble_pages(
    entities: DataFrame, files: DataFrame, suffix: str = PDF_SUFFIX
) -> DataFrame:
    """Return one row per entity with its raw ``text``: the content followed by its PDF summaries.

    ``n_summaries`` is the number of summaries appended. They are collected per entity, so the
    aggregation is bounded by the size of the entity's file list.
    """
    pdfs = explode_attachments(entities).filter(F.col("name").endswith(suffix))
    summaries = (
        lookup(
            pdfs,
            get_file_summaries(files.filter(has_visible_text("summary"))),
            ["file_href"],
        )
        .groupBy("href")
        .agg(
            F.expr("sort_array(collect_set(struct(pos, summary))).summary AS summaries")
        )
    )
    return (
        entities.dropDuplicates(["href"])
        .join(summaries, "href", "left")
        .selectExpr(
            "href",
            "content",
            "files",
            "concat_ws(' ', coalesce(content, ''), summaries) AS text",
            "coalesce(array_size(summaries), 0) AS n_summaries",
        )
    )


def assemble_entries(listing: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join listing entries to their assembled pages. Unmatched entries get empty text."""
    entries = lookup_prepartitioned(
        listing.withColumnRenamed("id", "doc_id"), pages, ["href"], "left"
    )
    return entries.fillna({"text": "", "n_summaries": 0})


def get_listed_documents(listing: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest entry that contains words for each listed id, with its page's columns.

    A later blank entry therefore never overrides an earlier one.
    """
    entries = lookup_prepartitioned(
        listing.withColumnRenamed("id", "doc_id"),
        pages.filter(has_words("text")),
        ["href"],
    )
    return latest_per_key(entries, DOCUMENT_KEY, "seq").withColumn(
        "text", clean_text("text")
    )


def is_live() -> Column:
    """Return a predicate for change feed rows that keep their page in the index."""
    return F.coalesce(
        F.expr("deleted IS NOT TRUE") & has_words("content"), F.lit(False)
    )


def to_page_versions(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Each change as ``workspace, doc_id, seq, text``; a delete or a blank page has null text."""
    text = F.when(is_live(), clean_text("content")).alias("text")
    return changes.select(
        "workspace", F.col("id").alias("doc_id"), "seq", *extra_columns, text
    )


def get_newer_versions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each page's latest change if it is newer than the page's ``seq`` in ``stored``.

    The output columns are ``workspace, doc_id, seq, text, removed``. Late and duplicate changes
    are dropped before the text is cleaned.
    """
    page_key = ["workspace", "id"]
    stored_versions = stored.selectExpr(
        "workspace", "doc_id AS id", "seq AS stored_seq"
    )
    stored_versions = stored_versions.join(
        changes.select(*page_key).distinct(), page_key, "left_semi"
    )
    latest_changes = latest_per_key(changes, page_key, "seq").join(
        stored_versions, page_key, "left"
    )
    newer_changes = latest_changes.filter("stored_seq IS NULL OR seq > stored_seq")
    return to_page_versions(newer_changes).withColumn("removed", F.isnull("text"))


def documents_from_changes(changes: DataFrame) -> DataFrame:
    """Return the current documents of a change feed. Here, a blank version does delete its page."""
    latest_changes = latest_per_key(changes, ["workspace", "id"], "seq")
    return to_page_versions(latest_changes.filter(is_live()))


def with_token_count(documents: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of tokens including repeats."""
    return documents.withColumn("n_tokens", F.size(tokens("text")).cast("bigint"))


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Return one row per token: the document's other columns, 0-based ``pos`` and ``word``."""
    return documents.select(
        *columns_except(documents, "text"),
        F.posexplode(tokens("text")).alias("pos", "word"),
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Return one row per document and word, with its count ``n`` and its ``first_pos``.

    Each document is a single row, so its words are counted without a shuffle. A ``groupBy`` would
    buffer the terms of all of a task's documents until the last one was read.
    """

    def count_terms(batch: pa.Table) -> Columns:
        row_indices, words = split_words(column(batch, "text"))
        term_keys = (
            row_indices.astype(np.int64) << 32
            | words.dictionary_encode().indices.to_numpy()
        )
        _, first_indices, counts = np.unique(
            term_keys, return_index=True, return_counts=True
        )
        terms = {
            "word": words.take(first_indices),
            "n": counts,
            "first_pos": rank_in_runs(row_indices)[first_indices],
        }
        return take(batch, DOCUMENT_KEY, row_indices[first_indices]) | terms

    def count_partition(batches: Iterator[pa.Table]) -> Iterator[Columns]:
        return (
            count_terms(batch[row_slice])
            for batch in batches
            for row_slice in iter_text_row_slices(column(batch, "text"))
        )

    schema = build_schema(
        documents, DOCUMENT_KEY, "word string", "n bigint", "first_pos int"
    )
    return map_partitions(
        documents.select(*DOCUMENT_KEY, "text"), count_partition, schema
    )


def aggregate_word_counts(
    terms: DataFrame, n_partitions: int, whole_workspaces: bool = False
) -> DataFrame:
    """Aggregate ``term_counts`` into ``n_tokens`` and ``n_docs`` per workspace and word.

    Terms are pre-aggregated per batch to shuffle fewer rows for common words. Only the
    ``n_partitions`` post-shuffle tasks hold a word table, each for its own partition. If
    ``whole_workspaces`` is set, each workspace goes to a single task and must therefore be small.
    """
    key = ["workspace", "word"]

    def aggregate_batch(batch: pa.Table) -> Columns:
        sums = batch.group_by(key, use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")]
        )
        return take(sums, [*key, "n_sum", "n_count"])

    schema = build_schema(terms, key, "n_sum bigint", "n_count bigint")
    partition_key = ["workspace"] if whole_workspaces else key
    partial_counts = map_batches(
        terms.select(*key, "n"), aggregate_batch, schema
    ).repartition(n_partitions, *partition_key)
    return partial_counts.groupBy(*key).agg(
        F.expr("sum(n_sum) AS n_tokens"), F.expr("sum(n_count) AS n_docs")
    )


def split_sentences(documents: DataFrame, length: int) -> DataFrame:
    """Split each text into sentences of ``length`` tokens. The last sentence may be shorter.

    Returns the document's other columns with ``sentence_no``, ``n_tokens`` and ``sentence``.
    """
    if length < 1:
        raise ValueError(f"A sentence needs at least one token, not {length}")
    passthrough_columns = columns_except(documents, "text")
    starts_expr = f"if(size(words) > 0, sequence(1, size(words), {int(length)}), NULL)"
    sentences_expr = (
        f"transform({starts_expr}, start -> slice(words, start, {int(length)}))"
    )
    return (
        documents.select(*passthrough_columns, tokens("text").alias("words"))
        .selectExpr(
            *passthrough_columns,
            f"posexplode({sentences_expr}) AS (sentence_no, piece)",
        )
        .selectExpr(
            *passthrough_columns,
            "sentence_no",
            "size(piece) AS n_tokens",
            "concat_ws(' ', piece) AS sentence",
        )
    )
