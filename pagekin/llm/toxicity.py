"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is, so sentence scores are combined
with noisy-OR. Training must attribute each toxic document to at least one of its sentences. This
lets the model identify the offending sentences, and a toxic sentence carries the same weight
regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import Columns, column, find_run_starts, take, to_list_array
from pagekin.llm.boosted_trees import sigmoid
from pagekin.llm.examples import sample_labelled_texts, limit_to_byte_budget
from pagekin.llm.noisy_or import InstanceBags, NoisyOrModel, NoisyOrTrainer
from pagekin.llm.sentences import (
    FEATURES_PER_WORD,
    Sentences,
    compute_feature_penalties,
)
from pagekin.llm.words import iter_text_slices
from pagekin.operators.arrow import map_partitions, build_schema
from pagekin.operators.skew import spread
from pagekin.scratch import stage

_TOXICITY_RESULT_SCHEMA = (
    "score double, offending array<struct<start bigint, sentence string, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected feature hashes (``cues``) and a ``scorer`` with one weight per feature."""

    cues: np.ndarray
    scorer: NoisyOrModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 20_000,
    trainer: NoisyOrTrainer | None = None,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id, label``) on at most ``max_examples`` sampled documents.

    The sampled texts are not truncated and total at most ``max_bytes``, which bounds training
    memory. Spark counts every feature in the sample by label and selects the ``max_features`` most
    associated with toxic documents. Only the per-sentence indices of those features are collected
    to the driver. Null and conflicting labels are ignored, and examples are deduplicated by id and
    text. Without toxic examples, the model has no features and gives every text the same score, at
    most 0.5.
    """
    examples = sample_labelled_texts(docs, labels, max_examples)
    examples = stage(
        examples.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    examples = limit_to_byte_budget(examples, max_bytes)
    cues = _select_candidate_features(examples, max_features)
    schema = build_schema(examples, ["doc_id", "label"], "sentences array<array<int>>")
    encoded = (
        map_partitions(examples, partial(_encode_batches, cues), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    by_document = column(encoded, "sentences")
    by_sentence = by_document.flatten()
    doc_indices, instances = (
        np.asarray(pc.list_parent_indices(x)) for x in (by_document, by_sentence)
    )
    bags = InstanceBags(
        encoded.num_rows, doc_indices, instances, np.asarray(by_sentence.flatten())
    )
    scorer = (trainer or NoisyOrTrainer()).fit(
        bags, encoded["label"].to_numpy(), compute_feature_penalties(cues)
    )
    is_active = scorer.weights > 0
    return ToxicityModel(
        cues[is_active], replace(scorer, weights=scorer.weights[is_active])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add a document-level ``score`` and the ``offending`` sentences, replacing existing columns.

    A sentence is offending if it scores at least ``min_sentence_score``. Its ``start`` is a
    zero-based character offset. A null or empty text has no sentences and gets the model's minimum
    score. Every row is scored, and empty input produces empty output.
    """

    @F.arrow_udf(_TOXICITY_RESULT_SCHEMA)
    def toxicity(texts: pa.Array) -> pa.Array:
        score_slice = partial(_score_texts, model, min_sentence_score)
        return pa.concat_arrays(
            [score_slice(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    result_col = toxicity.asNondeterministic()("text").alias("findings")
    input_df = spread(docs.drop("score", "offending"))
    return input_df.select(F.struct("*").alias("row"), result_col).select(
        "row.*", "findings.*"
    )


def _select_candidate_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with label 1 among those that at least double its odds."""
    n_toxic, n_all = examples.agg(F.sum("label"), F.count("*")).first()
    base_rate = ((n_toxic or 0) + 1) / (n_all + 2)
    counts = map_partitions(
        examples, _count_features, "cue bigint, n_toxic bigint, n_all bigint"
    )
    totals = counts.groupBy("cue").agg(
        F.expr("sum(n_toxic) n_toxic"), F.expr("sum(n_all) n_all")
    )
    toxic_rate = F.expr("n_toxic / n_all")
    candidates = totals.filter(
        (F.col("n_toxic") >= 2) & (toxic_rate >= 2 * base_rate / (1 + base_rate))
    )
    top_features = candidates.orderBy(
        F.desc((toxic_rate - base_rate) * F.sqrt("n_all")), "cue"
    ).limit(max_features)
    return np.asarray(column(top_features.toArrow(), "cue")).view(np.uint64)


def _count_features(batches: Iterator[pa.Table]) -> Iterator[Columns]:
    """Yield each feature's total and toxic document frequency for each slice of texts."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(
            column(batch, "text"), FEATURES_PER_WORD
        ):
            sentences = Sentences(texts)
            labels = batch["label"].to_numpy()[row_slice]
            sentence_indices, hashes = sentences.all_cues()
            cues, codes = np.unique(hashes, return_inverse=True)
            pair_keys = np.sort(codes * len(texts) + sentences.owners[sentence_indices])
            codes, doc_indices = np.divmod(
                pair_keys[find_run_starts(pair_keys)], len(texts)
            )
            yield {
                "cue": cues.view(np.int64),
                "n_toxic": np.bincount(
                    codes[labels[doc_indices] > 0], minlength=len(cues)
                ),
                "n_all": np.bincount(codes),
            }


def _build_sentence_bags(
    sentences: Sentences, n_texts: int, cues: np.ndarray
) -> tuple[InstanceBags, np.ndarray]:
    """Return one bag per text of the sentences containing a feature, and those sentences' indices."""
    matched_sentences, features = sentences.find(cues)
    sentence_indices, instances = np.unique(matched_sentences, return_inverse=True)
    return (
        InstanceBags(n_texts, sentences.owners[sentence_indices], instances, features),
        sentence_indices,
    )


def _encode_batches(cues: np.ndarray, batches: Iterator[pa.Table]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(
            column(batch, "text"), FEATURES_PER_WORD
        ):
            bags, _ = _build_sentence_bags(Sentences(texts), len(texts), cues)
            features = bags.features[np.argsort(bags.instances, kind="stable")]
            sentences = to_list_array(features, np.bincount(bags.instances))
            yield {
                **take(batch[row_slice], ["doc_id", "label"]),
                "sentences": to_list_array(
                    sentences, np.bincount(bags.owners, minlength=len(texts))
                ),
            }


def _score_texts(
    model: ToxicityModel, min_sentence_score: float, texts: pa.Array
) -> pa.StructArray:
    sentences = Sentences(texts)
    bags, sentence_indices = _build_sentence_bags(sentences, len(texts), model.cues)
    logits = model.scorer.logits(bags)
    is_offending = sigmoid(logits) >= min_sentence_score
    sentence_indices = sentence_indices[is_offending]
    offending = pa.StructArray.from_arrays(
        [
            sentences.starts()[sentence_indices],
            pc.ascii_rtrim_whitespace(sentences.texts.take(sentence_indices)),
            sigmoid(logits[is_offending]),
        ],
        ["start", "sentence", "score"],
    )
    offending_by_text = to_list_array(
        offending, np.bincount(bags.owners[is_offending], minlength=len(texts))
    )
    scores = -np.expm1(-model.scorer.hazards(bags, logits))
    return pa.StructArray.from_arrays(
        [scores, offending_by_text], ["score", "offending"]
    )
