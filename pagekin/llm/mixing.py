"""Mix sources to target weights, solving each source's token budget as a subset-sum problem.

Each source is repeated in full as many times as its target allows. To fill the remainder, its
documents are counted by exact size, a bounded knapsack picks how many of each size get an extra
copy, and a seeded shuffle picks which ones. Only the size histogram is sent to Python, and a source
of n tokens has fewer than sqrt(2n) distinct sizes.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import Columns, take
from pagekin.llm.lottery import SeededShuffle
from pagekin.llm.subset_sum import fit_budget
from pagekin.llm.words import word_count
from pagekin.operators.arrow import map_groups, build_schema
from pagekin.operators.skew import with_running_aggregates
from pagekin.scratch import stage


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin in code point order, null last."""
    sources = stage(docs.select("source").distinct())
    indexed = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], place=("sum", "1")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return indexed.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_ratio: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    The budget, ``budget_ratio`` times the total document size, is split across sources by weight.
    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed
    to the other sources by weight.

    Null is treated as a separate source. Sources without a positive weight get no budget. A null or
    empty text has size 0 and gets one copy per full pass over its source. Every row counts as a
    document, including duplicates and rows with a null id. Rows are sampled by id and text, so a
    given seed yields the same mix regardless of row order or partitioning. Empty input returns an
    empty result.

    Args:
        docs: rows with ``doc_id``, ``source`` and, unless ``size`` is given, ``text``.
        weights: a mapping, or a ``source, weight`` table in which duplicate sources are summed.
        size: each document's token count; defaults to its word count.

    Returns:
        The input rows with ``size``, ``source_size``, ``target`` and ``copies``, overwriting any
        existing columns with those names.
    """
    sampled = _sample_copy_counts(docs, weights, budget_ratio, max_copies, size, seed)
    added_cols = ["size", "source_size", "target", "copies"]
    return sampled.withColumn("row", F.col("row").dropFields(*added_cols)).select(
        "row.*", *added_cols
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_ratio: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy that ``plan_mix`` assigns to it."""
    sampled = _sample_copy_counts(docs, weights, budget_ratio, max_copies, size, seed)
    return sampled.selectExpr("inline(array_repeat(row, copies))")


def _sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_ratio: float,
    max_copies: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if budget_ratio < 0 or max_copies < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one copy must be allowed"
        )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    size = (
        word_count("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", source_key, size.alias("size")
    )
    hash_cols = ["doc_id", "row.text"] if "text" in docs.columns else ["doc_id"]
    shuffle = SeededShuffle(rows, F.struct("origin", "size"), hash_cols, seed)

    histogram = shuffle.class_sizes().select("class", "class.*", "n_rows")
    source_sizes = histogram.groupBy("origin").agg(
        F.expr("sum(size * n_rows) AS source_size")
    )
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy(source_key).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    targets = _compute_source_targets(
        stage(source_sizes.join(source_weights, "origin", "left")),
        budget_ratio,
        max_copies,
    )

    classes = histogram.join(targets, "origin")
    schema = build_schema(
        classes, ["class", "source_size", "target"], "passes int", "n_extra bigint"
    )
    ranked = shuffle.draw(map_groups(classes, ["origin"], _fit_source_budget, schema))
    return ranked.withColumn("copies", F.expr("passes + int(rank < n_extra)"))


def _compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: one level per unit of weight, up to each source's cap.

    With sources ordered by when they reach their caps, each one's candidate level assumes that only
    the earlier sources are capped. No candidate exceeds the true level, so the maximum is correct.
    """
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn("cap", F.col("source_size") * float(max_copies))
    weighted = sources.filter("weight IS NOT NULL").withColumn(
        "cap_level", F.expr("cap / weight")
    )
    total_cap = weighted.agg(F.sum("cap")).first()[0] or 0.0
    order = [F.desc("cap_level"), "origin"]
    running_totals = with_running_aggregates(
        weighted, [], order, caps=("sum", "cap"), weights=("sum", "weight")
    )
    candidate_level = (budget - total_cap + F.expr("caps + cap")) / F.expr(
        "weights + weight"
    )
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least("cap", F.coalesce("weight", F.lit(0.0)) * level)
    )


def _fit_source_budget(classes: pa.Table) -> Iterator[Columns]:
    """Compute one source's number of full passes and its extra document count for each size."""
    classes = classes.sort_by([("size", "descending")])
    sizes = classes["size"].to_numpy()
    counts = classes["n_rows"].to_numpy()
    source_size = classes["source_size"][0].as_py()
    target = classes["target"][0].as_py()
    passes, remainder = divmod(round(target), max(source_size, 1))
    yield {
        **take(classes, ["class", "source_size", "target"]),
        "passes": np.full(len(sizes), passes, dtype=np.int32),
        "n_extra": fit_budget(sizes, counts, remainder),
    }
