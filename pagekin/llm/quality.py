"""A boosted-tree quality classifier whose only features are document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import Columns, column, take, to_vector_array
from pagekin.llm.boosted_trees import BoostedTrees, BoostingParams
from pagekin.llm.examples import sample_labelled_texts
from pagekin.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from pagekin.operators.arrow import map_batches, build_schema
from pagekin.operators.skew import spread


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    boosting: BoostingParams | None = None,
) -> BoostedTrees:
    """Train on ``labels`` (``doc_id, label``) using a sample of at most ``max_examples`` documents.

    Text statistics are computed on the executors, so the texts are never collected to the driver.
    Null and conflicting labels are ignored, and duplicate ids count once. If there are no labels,
    the model scores every text 0.5.
    """

    def extract_features(batch: pa.Table) -> Columns:
        statistics = to_vector_array(compute_text_statistics(column(batch, "text")))
        return {**take(batch, ["doc_id", "label"]), "statistics": statistics}

    examples = sample_labelled_texts(docs, labels, max_examples)
    schema = build_schema(examples, ["doc_id", "label"], "statistics array<float>")
    train_table = (
        map_batches(examples, extract_features, schema).toArrow().sort_by("doc_id")
    )
    features = np.asarray(column(train_table, "statistics").flatten()).reshape(
        -1, len(STATISTIC_NAMES)
    )
    return (boosting or BoostingParams()).fit(features, train_table["label"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of label 1, overwriting any existing column of that name.

    Each row is scored on its full ``text``, with null treated as an empty string. Empty input
    returns an empty result.
    """
    return spread(docs).withColumn("score", _quality_score_column(model))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return spread(docs).filter(_quality_score_column(model) >= min_score)


def _quality_score_column(model: BoostedTrees) -> Column:
    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return predict_quality.asNondeterministic()("text")
