"""Operators that score and weight the individual words of documents using a word model."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekin.functions.text import tokens
from pagekin.functions.vectors import VECTOR_FIELD_DDL
from pagekin.kernels.arrays import (
    Columns,
    column,
    norms,
    lookup_indices,
    rank_in_runs,
    take,
    to_list_array,
    to_matrix,
    to_vector_array,
)
from pagekin.kernels.lexicon import Lexicon, Terms, count_words, split_words
from pagekin.kernels.ranking import quantize_scores
from pagekin.limits import Limit
from pagekin.operators.arrow import map_parts, columns_except, build_schema
from pagekin.operators.corpus import DOCUMENT_KEY
from pagekin.operators.embedding import WordModel
from pagekin.operators.skew import broadcast_if_small, lookup
from pagekin.operators.vector_algebra import average_vectors
from pagekin.scratch import materialize


def closest_own_words(documents: DataFrame, model: WordModel, limit: int) -> DataFrame:
    """Return each document's words with the highest positive cosine similarity to the document vector.

    Replaces ``text`` with ``word``, its count ``n``, ``score`` and ``rank``.
    """

    def score_terms(batch: pa.Table, lexicon: Lexicon, terms: Terms) -> np.ndarray:
        doc_vectors = lexicon.sums(terms, batch.num_rows)
        norm_products = (
            norms(lexicon.dimensions.T)[terms.word] * norms(doc_vectors)[terms.row]
        )
        cosines = lexicon.dots(terms, doc_vectors) / norm_products
        return np.where(quantize_scores(cosines) > 0, cosines, np.nan)

    return _top_scoring_words(
        documents, columns_except(documents, "text"), model, score_terms, limit
    )


def contributing_words(documents: DataFrame, model: WordModel, limit: int) -> DataFrame:
    """Return the words that contribute most to each document's cosine similarity with ``vector``.

    ``vector`` is the embedding of the document being compared against. The contributions of all
    words sum to the cosine similarity. Replaces ``text`` and ``vector`` with ``word``, its count
    ``n``, its contribution ``score`` and ``rank``.
    """

    def score_terms(batch: pa.Table, lexicon: Lexicon, terms: Terms) -> np.ndarray:
        other_vectors = to_matrix(batch)
        norm_products = norms(lexicon.sums(terms, batch.num_rows)) * norms(
            other_vectors
        )
        return (
            terms.weight * lexicon.dots(terms, other_vectors) / norm_products[terms.row]
        )

    return _top_scoring_words(
        documents,
        columns_except(documents, "text", "vector"),
        model,
        score_terms,
        limit,
    )


def _top_scoring_words(
    documents: DataFrame,
    passthrough_cols: list[str],
    model: WordModel,
    score_fn: Callable[[pa.Table, Lexicon, Terms], np.ndarray],
    limit: int,
) -> DataFrame:
    """Return each row's top in-vocabulary words, excluding NaN scores and breaking ties by word."""

    def select_top_words(batch: pa.Table, lexicon: Lexicon) -> Columns:
        terms = lexicon.terms(column(batch, "text"))
        scores = score_fn(batch, lexicon, terms)
        order = np.lexsort((-quantize_scores(scores), terms.row))
        ranks = rank_in_runs(terms.row) + 1
        is_selected = (ranks <= limit) & ~np.isnan(scores[order])
        top_indices = order[is_selected]
        return {
            **take(batch, passthrough_cols, terms.row[top_indices]),
            "word": lexicon.words.take(terms.word[top_indices]),
            "n": terms.weight[top_indices],
            "score": scores[top_indices],
            "rank": ranks[is_selected],
        }

    schema = build_schema(
        documents, passthrough_cols, "word string, n bigint, score double, rank int"
    )
    return model.apply(documents, select_top_words, schema)


def context_vectors(documents: DataFrame, model: WordModel, window: int) -> DataFrame:
    """Compute the mean vector of the context tokens of each out-of-vocabulary word.

    Context tokens whose vector is missing or contains NaN are ignored. Returns ``word``, ``vector``
    and ``n``, the number of tokens averaged.
    """

    def average_contexts(batch: pa.Table, lexicon: Lexicon) -> Columns:
        rows, words = split_words(column(batch, "text"))
        word_ids = lexicon.find(words)
        oov_positions = np.flatnonzero(word_ids < 0)
        encoded = words.take(oov_positions).dictionary_encode()
        n_words = len(encoded.dictionary)

        nan_word_ids = np.flatnonzero(np.isnan(lexicon.dimensions).any(axis=0))
        padded_ids = np.pad(
            np.where(np.isin(word_ids, nan_word_ids), -1, word_ids),
            window,
            constant_values=-1,
        )
        windows = oov_positions[:, None] + np.arange(2 * window + 1)
        context_ids = np.where(
            np.pad(rows, window)[windows] == rows[oov_positions, None],
            padded_ids[windows],
            -1,
        )

        terms = lexicon.tally(
            encoded.indices.to_numpy().repeat(2 * window + 1), context_ids.ravel()
        )
        counts = np.bincount(terms.row, terms.weight, n_words).astype(np.int64)
        means = lexicon.sums(terms, n_words) / np.maximum(counts, 1)[:, None]
        return {
            "word": encoded.dictionary,
            "vector": to_vector_array(means),
            "n": counts,
        }

    batch_means = model.apply(
        documents.select("text"),
        average_contexts,
        f"word string, {VECTOR_FIELD_DDL}, n bigint",
    )
    return average_vectors(batch_means.filter("n > 0"), ["word"], combined=True)


def idf_weighted_vectors(documents: DataFrame, model: WordModel) -> DataFrame:
    """Compute document vectors with each token weighted by its IDF, ``ln(1 + N / df)``.

    N is the number of documents in the workspace and df is the word's document frequency there.
    Each workspace is split into blocks of bounded size. Single-block workspaces compute df within
    their task, so only the words of larger workspaces are shuffled, once per block.
    """

    def compute_idf_weights(block: pa.Table, workspace_doc_freqs: pa.Table) -> Columns:
        rows, words = split_words(column(block, "text"))
        vocabulary, terms = count_words(rows, words)
        doc_freqs = np.bincount(terms.word)
        doc_freqs[lookup_indices(column(workspace_doc_freqs, "word"), vocabulary)] = (
            workspace_doc_freqs["df"].to_numpy()
        )
        weights = np.log(1 + block["n_docs"][0].as_py() / doc_freqs)[
            lookup_indices(words, vocabulary)
        ]
        weights_per_doc = to_list_array(
            weights, np.bincount(rows, minlength=block.num_rows)
        )
        return {**take(block, passthrough_cols), "weights": weights_per_doc}

    passthrough_cols = [*DOCUMENT_KEY, "text"]
    documents = materialize(documents.select(passthrough_cols))
    n_blocks = f"1 + sum(octet_length(text)) DIV {Limit.TEXT_BLOCK_BYTES.of(documents)} AS n_blocks"
    workspace_sizes = documents.groupBy("workspace").agg(
        F.expr("count(*) AS n_docs"), F.expr(n_blocks)
    )
    blocks = lookup(documents, broadcast_if_small(workspace_sizes), ["workspace"])
    blocks = blocks.withColumn("block", F.expr("pmod(xxhash64(doc_id), n_blocks)"))
    workspace_doc_freqs = (
        blocks.filter("n_blocks > 1")
        .select(
            "workspace",
            "block",
            F.explode(F.array_distinct(tokens("text"))).alias("word"),
        )
        .groupBy("workspace", "block", "word")
        .count()
        .withColumn("df", F.sum("count").over(Window.partitionBy("word", "workspace")))
    )
    schema = build_schema(documents, passthrough_cols, "weights array<double>")
    weighted = map_parts(
        blocks, workspace_doc_freqs, ["workspace"], "block", compute_idf_weights, schema
    )
    return model.embed_weighted(weighted)
