"""Vocabulary jobs for preparing, sizing and validating a word model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagekin.operators.corpus import (
    split_sentences,
    term_counts,
    explode_tokens,
    aggregate_word_counts,
)
from pagekin.operators.skew import (
    LargeGroups,
    broadcast_if_small,
    core_count,
    lookup,
    with_running_aggregates,
)
from pagekin.operators.word2vec import SkipGramConfig
from pagekin.plans.inputs import (
    load_exported_documents,
    load_plain_documents,
    load_pretrained_model,
)
from pagekin.scratch import materialize
from pagekin.sources.wiki import WikiDataset

# Target input size per task when counting and ranking a vocabulary.
_TEXT_BYTES_PER_TASK = 16 << 20
# Counting and ranking in one task uses more memory per word, so scale up the task count by this.
_IN_PLACE_TASKS_FACTOR = 4
# To limit skew, a workspace stays unsplit only if this many of its size fit in one such task.
_LEAST_WORKSPACES_PER_TASK = 4


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency and first position of each word in each document."""
    return term_counts(load_exported_documents(WikiDataset(spark, data_dir)))


def training_sentences(
    spark: SparkSession, data_dir: str, *, length: int = SkipGramConfig.sentence_length
) -> DataFrame:
    """Split the plain text table into training sentences that never cross document boundaries."""
    return split_sentences(
        load_plain_documents(WikiDataset(spark, data_dir)).drop("workspace"), length
    )


def workspace_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each workspace's words by frequency and compute their cumulative token coverage.

    A small workspace is counted and ranked in the same task. Only large workspaces need another
    shuffle, which spreads their ranking across partitions.
    """
    documents = materialize(load_exported_documents(WikiDataset(spark, data_dir)))
    total_bytes = documents.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    n_tasks = max(core_count(documents), total_bytes // _TEXT_BYTES_PER_TASK)
    n_in_place_tasks = _IN_PLACE_TASKS_FACTOR * n_tasks
    max_workspace_bytes = total_bytes // (n_in_place_tasks * _LEAST_WORKSPACES_PER_TASK)
    large_workspaces = LargeGroups.of(
        documents, ["workspace"], max_workspace_bytes, "octet_length(text)"
    )
    if large_workspaces is None:
        return _rank_small_vocabularies(documents, n_in_place_tasks)
    small_vocabularies = _rank_small_vocabularies(
        large_workspaces.outside(documents), n_in_place_tasks
    )
    return small_vocabularies.unionByName(
        _rank_large_vocabularies(large_workspaces.inside(documents), n_tasks)
    )


def _rank_small_vocabularies(documents: DataFrame, n_tasks: int) -> DataFrame:
    """Rank the vocabularies of small workspaces with a single shuffle."""
    terms = term_counts(documents.filter("workspace IS NOT NULL"))
    frequency_window = Window.partitionBy("workspace").orderBy(
        F.desc("n_tokens"), "word"
    )
    cumulative_tokens, total_tokens = (
        F.sum("n_tokens").over(
            frequency_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    word_counts = aggregate_word_counts(terms, n_tasks, whole_workspaces=True)
    return word_counts.withColumns(
        {
            "rank": F.row_number().over(frequency_window),
            "coverage": cumulative_tokens / total_tokens,
        }
    )


def _rank_large_vocabularies(documents: DataFrame, n_tasks: int) -> DataFrame:
    """Rank the vocabularies of workspaces of any size, distributing each across tasks."""
    word_counts = materialize(aggregate_word_counts(term_counts(documents), n_tasks))
    totals = word_counts.groupBy("workspace").agg(F.expr("sum(n_tokens) AS all_tokens"))
    running_totals = with_running_aggregates(
        word_counts,
        by=["workspace"],
        order=[F.desc("n_tokens"), "word"],
        n_slices=n_tasks,
        words_before=("sum", "1"),
        tokens_before=("sum", "n_tokens"),
    )
    return lookup(running_totals, broadcast_if_small(totals), ["workspace"]).selectExpr(
        *word_counts.columns,
        "int(words_before + 1) AS rank",
        "(tokens_before + n_tokens) / all_tokens AS coverage",
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary words and documents with zero or NaN vectors per workspace."""
    wiki = WikiDataset(spark, data_dir)
    model = load_pretrained_model(wiki)
    documents = materialize(load_exported_documents(wiki).drop("doc_id"))
    word_counts = explode_tokens(documents).groupBy("workspace", "word").count()
    known_words = model.vectors.selectExpr("word", "true AS is_known")
    unknown_filter = "FILTER (WHERE is_known IS NULL)"
    word_stats = (
        lookup(word_counts, known_words, ["word"], "left")
        .groupBy("workspace")
        .agg(
            F.expr("sum(count) AS n_tokens"),
            F.expr(f"nvl(sum(count) {unknown_filter}, 0) AS unknown_tokens"),
            F.expr(f"count(*) {unknown_filter} AS unknown_words"),
            F.expr(
                f"min_by(word, struct(-count, word)) {unknown_filter} AS top_unknown"
            ),
        )
    )
    document_stats = (
        model.embed(documents)
        .groupBy("workspace")
        .agg(
            F.expr("count(*) AS n_docs"),
            F.expr(
                "count_if(array_min(vector) = 0 AND array_max(vector) = 0) AS zero_docs"
            ),
            F.expr("count_if(isnan(array_max(vector))) AS nan_docs"),
        )
    )
    report = word_stats.join(document_stats, "workspace")
    return report.select(
        "workspace", "n_docs", *word_stats.columns[1:], "zero_docs", "nan_docs"
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct words per workspace and overall, without shuffling words.

    Each workspace uses a HyperLogLog sketch with ``2 ** sketch_bits`` buckets, for a relative error
    of about 1% by default. The overall estimate comes from the union of those sketches.
    """
    sketches = materialize(
        explode_tokens(load_exported_documents(WikiDataset(spark, data_dir)))
        .groupBy("workspace")
        .agg(
            F.expr("count_if(pos = 0) AS n_docs"),
            F.expr("count(*) AS n_tokens"),
            F.hll_sketch_agg("word", sketch_bits).alias("words"),
        )
    )
    per_workspace = sketches.selectExpr(
        "'workspace' AS scope",
        "workspace",
        "n_docs",
        "n_tokens",
        "hll_sketch_estimate(words) AS n_words",
    )
    overall = sketches.selectExpr(
        "'all' AS scope",
        "'' AS workspace",
        "nvl(sum(n_docs), 0) AS n_docs",
        "nvl(sum(n_tokens), 0) AS n_tokens",
        "hll_sketch_estimate(hll_union_agg(words, true)) AS n_words",
    )
    return per_workspace.unionByName(overall)
