"""Batch jobs that apply the page change feed and report on its effects."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.text import tokens
from pagekin.functions.vectors import cosine_similarity
from pagekin.operators.corpus import (
    DOCUMENT_KEY,
    documents_from_changes,
    is_live,
    get_newer_versions,
    to_page_versions,
)
from pagekin.operators.incremental import NeighborTable
from pagekin.operators.matching import SimilaritySearch, as_candidates
from pagekin.operators.skew import disable_broadcast, with_running_aggregates
from pagekin.plans.inputs import (
    DEFAULT_NEIGHBOR_LIMIT,
    load_exported_documents,
    load_pretrained_model,
)
from pagekin.scratch import materialize, resolve_output_folder
from pagekin.sources.tables import KeyedTable
from pagekin.sources.wiki import BUILD_MESSAGE, WikiDataset

_CORPUS_SCHEMA = (
    "workspace string, doc_id string, origin string, change_seq bigint, tokens string"
)


def corpus_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the ``merged_corpus`` table and return its contents.

    The first run bootstraps the table from the export. A change always takes precedence over the
    export, and its content replaces the whole text, since changes carry no attachments.
    """
    wiki = WikiDataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/merged_corpus"
    corpus = KeyedTable(spark, path, _CORPUS_SCHEMA, DOCUMENT_KEY)
    tokens_col = F.concat_ws(" ", tokens("text")).alias("tokens")
    if corpus.next_version() == 0:
        exported = load_exported_documents(wiki)
        corpus.merge(
            exported.select(*DOCUMENT_KEY, F.expr("'export' AS origin"), tokens_col)
        )

    stored = corpus.read(with_removed=True)
    applied_versions = stored.withColumnRenamed("change_seq", "seq")
    newer_versions = get_newer_versions(wiki.table("wiki_changes"), applied_versions)
    origin = F.expr(
        "if(origin IN ('export', 'updated'), 'updated', 'inserted') AS origin"
    )
    updates = newer_versions.join(
        stored.select(*DOCUMENT_KEY, "origin"), DOCUMENT_KEY, "left"
    )
    corpus.merge(
        updates.select(
            *DOCUMENT_KEY, origin, F.expr("seq change_seq"), tokens_col, "removed"
        )
    )
    return corpus.read()


def incremental_neighbor_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    built_before: datetime = datetime(2024, 3, 6, 18, tzinfo=UTC),
    limit: int = DEFAULT_NEIGHBOR_LIMIT,
) -> DataFrame:
    """Incrementally update the ``neighbors`` table with the changes received since it was built.

    If the table does not exist, it is first built from the changes before ``built_before``.
    """
    wiki = WikiDataset(spark, data_dir)
    changes = wiki.table("wiki_changes")
    is_before_cutoff = F.col("received_at") < built_before
    path = f"{resolve_output_folder(spark, output_dir)}/neighbors"
    table = NeighborTable(spark, path, load_pretrained_model(wiki), limit)
    if table.is_new():
        table.apply(changes.filter(is_before_cutoff))
    table.apply(changes.filter(~is_before_cutoff))
    return table.read()


def index_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old_before: datetime = datetime(2024, 3, 6, tzinfo=UTC),
    limit: int = DEFAULT_NEIGHBOR_LIMIT,
) -> DataFrame:
    """List the recommendations added, removed or re-ranked by the changes since ``old_before``."""
    wiki = WikiDataset(spark, data_dir)
    changes = wiki.table("wiki_changes")
    old_docs = documents_from_changes(changes.filter(F.col("received_at") < old_before))
    snapshots = old_docs.selectExpr("*", "false AS is_new").unionByName(
        documents_from_changes(changes).selectExpr("*", "true AS is_new")
    )
    vectors = materialize(load_pretrained_model(wiki).embed(snapshots.drop("seq")))
    search = SimilaritySearch(
        by=["workspace", "is_new"], limit=limit, differ={"doc_id": "neighbor_id"}
    )
    difference_expr = (
        "if(old_rank IS NULL, 'added', if(new_rank IS NULL, 'removed', 'moved'))"
    )
    return (
        search.matches(vectors, as_candidates(vectors))
        .groupBy(*DOCUMENT_KEY, "neighbor_id")
        .agg(
            F.expr("max(rank) FILTER (WHERE NOT is_new) AS old_rank"),
            F.expr("max(rank) FILTER (WHERE is_new) AS new_rank"),
        )
        .filter("old_rank IS DISTINCT FROM new_rank")
        .withColumn("difference", F.expr(difference_expr))
    )


def edit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edit with the page's previous version to identify edits that need reindexing."""
    wiki = WikiDataset(spark, data_dir)
    bag_of_words_hash = F.sha2(F.array_join(F.sort_array(tokens("text")), " "), 256)
    versions = to_page_versions(wiki.table("wiki_changes").dropDuplicates(["seq"]))
    versions = materialize(
        load_pretrained_model(wiki).embed(versions.withColumn("bag", bag_of_words_hash))
    )

    history = with_running_aggregates(
        versions.select("seq", *DOCUMENT_KEY),
        DOCUMENT_KEY,
        ["seq"],
        prev_seq=("max", "seq"),
    )
    versions = disable_broadcast(versions)
    prev_versions = versions.selectExpr(
        "seq AS prev_seq", "bag AS prev_bag", "vector AS prev_vector"
    )
    edits = history.join(versions.drop(*DOCUMENT_KEY), "seq")
    # Exclude first versions from the join, since their null join keys would skew one partition.
    first_versions = edits.filter("prev_seq IS NULL")
    edits = edits.join(prev_versions, "prev_seq").unionByName(
        first_versions, allowMissingColumns=True
    )
    effect_expr = """CASE
        WHEN bag IS NULL AND prev_bag IS NULL THEN 'none'
        WHEN prev_bag IS NULL THEN 'created'
        WHEN bag IS NULL THEN 'removed'
        WHEN bag = prev_bag THEN 'cosmetic'
        ELSE 'changed'
    END AS effect"""
    score = cosine_similarity("vector", "prev_vector").alias("score")
    return edits.select("seq", *DOCUMENT_KEY, "prev_seq", F.expr(effect_expr), score)


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes processed, maximum wait time and documents indexed per scheduled rebuild.

    Runs are not replayed. Each change is assigned to the first run at or after its arrival, and a
    run's document count is the running total of pages added minus pages removed.
    """
    wiki = WikiDataset(spark, data_dir)
    run_key = ["workspace", "sent_at"]
    messages = wiki.table("refresh_messages")
    runs = (
        messages.filter(F.col("message") == BUILD_MESSAGE).select(*run_key).distinct()
    )
    changes = wiki.table("wiki_changes").select(
        "workspace", "id", "seq", "received_at", is_live().cast("int").alias("live")
    )
    page_runs = (
        _with_first_run(changes.distinct(), runs)
        .groupBy(*run_key, "id")
        .agg(
            F.expr("count(*) AS n_changes"),
            F.expr("min(received_at) AS received_at"),
            F.expr("max(struct(seq, live)) AS newest"),
        )
    )
    page_history = with_running_aggregates(
        page_runs, ["workspace", "id"], ["sent_at"], before=("max", "newest")
    )
    run_stats = page_history.groupBy(*run_key).agg(
        F.expr("sum(n_changes) AS n_changes"),
        F.expr("count(*) AS n_pages"),
        F.expr(
            "(unix_micros(sent_at) - unix_micros(min(received_at))) DIV 1000 AS max_wait_ms"
        ),
        F.expr("sum(greatest(newest, before).live - nvl(before.live, 0)) AS growth"),
    )
    report = runs.join(run_stats, run_key, "left").fillna(
        0, ["n_changes", "n_pages", "growth"]
    )
    report = with_running_aggregates(
        report, ["workspace"], ["sent_at"], n_docs=("sum", "growth")
    )
    return report.withColumn("n_docs", F.expr("n_docs + growth")).drop("growth")


def _with_first_run(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``sent_at`` of the first run at or after each change, dropping changes with no such run."""
    timeline = changes.unionByName(
        runs.selectExpr("workspace", "sent_at AS received_at"), allowMissingColumns=True
    )
    # Sort newest first. On equal timestamps the run sorts before the changes, so it includes them.
    newest_first = [F.desc("received_at"), F.asc_nulls_first("seq")]
    next_run_agg = ("min", "if(seq IS NULL, received_at, NULL)")
    with_next_run = with_running_aggregates(
        timeline, ["workspace"], newest_first, sent_at=next_run_agg
    )
    return with_next_run.filter("seq IS NOT NULL AND sent_at IS NOT NULL")
