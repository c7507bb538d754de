"""Audit how document filters overlap and what each removes under every filter ordering.

Each text is read once and reduced to the set of filters it fails. With k filters, each part of the
corpus aggregates to at most 2^k counts regardless of its size, and the results for all k!
orderings are derived from those counts alone.
"""

import json
import math
from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.llm.byte_transducer import TextCounts, compute_text_counts
from pagekin.llm.words import iter_text_slices
from pagekin.operators.skew import lookup
from pagekin.scratch import stage

# Failure condition of each filter, as a SQL predicate on the output of ``compute_text_signals``.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_later_copy",
}
# Categories of removed documents to count separately, as SQL predicates on the label columns.
STANDARD_LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}

# Seven filters already produce 35,280 rows per part.
_MAX_FILTERS = 7


def text_counts_struct(text: Column | str) -> Column:
    """Return the ``TextCounts`` of the full text as a struct. Null text is treated as empty."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in TextCounts._fields))
    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [compute_text_counts(batch) for _, batch in iter_text_slices(texts)]
        )
        return pa.StructArray.from_arrays(list(counts), TextCounts._fields)

    return compute_counts(text)


def compute_text_signals(docs: DataFrame, part: str = "source") -> DataFrame:
    """Return ``doc_id``, ``part``, the ``TextCounts`` fields and ``is_later_copy`` for each row.

    ``is_later_copy`` is true if a row in any part has a smaller ``doc_id`` and the same text,
    compared by SHA-256. Rows with the same id are not duplicates of each other, and a null id is
    neither smaller nor larger than any other. Null texts and parts are treated as empty strings.
    """
    doc_stats = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.expr("unhex(sha2(nvl(text, ''), 256)) AS digest"),
        text_counts_struct("text").alias("counts"),
    )
    doc_stats = stage(doc_stats.select("doc_id", "part", "digest", "counts.*"))
    id_ranges = doc_stats.groupBy("digest").agg(
        F.expr("min(doc_id) AS first_id"), F.expr("max(doc_id) AS last_id")
    )
    duplicate_digests = id_ranges.filter("first_id < last_id").drop("last_id")
    return lookup(doc_stats, duplicate_digests, ["digest"], "left").selectExpr(
        "doc_id",
        "part",
        *TextCounts._fields,
        "nvl(first_id < doc_id, false) AS is_later_copy",
    )


def audit_filters(
    signals: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    losses: Mapping[str, str] = STANDARD_LOSSES,
) -> DataFrame:
    """Compute removal statistics for each part, filter ordering and step.

    Every row of ``signals`` counts as a document, including duplicates. Null conditions are treated
    as false. A document matches a loss condition if any of its label rows does, so unlabelled
    documents match none. Other columns are ignored, and empty input gives an empty result.

    Args:
        signals: ``doc_id``, ``part`` and the columns the filters reference, such as the output of
            ``compute_text_signals``.
        labels: ``doc_id`` and the columns the loss conditions reference.
        filters: maps each single-character filter name to its SQL failure condition.
        losses: maps each extra count column to a SQL condition on a removed document's labels.

    Returns:
        ``part``, ``filter_order``, the 1-based ``step`` and these document counts, including zeros:
        ``kept``, remaining after the step; ``removed``, dropped by the step; ``redundant``, failing
        its filter but already removed; ``unique_fails``, failing only its filter; one column per
        loss; and ``shapley``, the filter's removals summed over all orderings, which equals its
        Shapley value times the number of orderings.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"An audit takes 1 to {_MAX_FILTERS} filters, each named by one character"
        )

    def sum_if(condition: str, value: str = "it.n") -> str:
        return f"aggregate(tallies, 0L, (total, it) -> total + if({condition}, {value}, 0))"

    fails_current = "(it.fails & own) != 0"
    is_removed = "(it.fails & (earlier | own)) = own"
    # Among the filters a document fails, each comes first in the same number of orderings.
    shapley_contribution = (
        f"it.n * ({math.factorial(len(filters))} DIV bit_count(it.fails))"
    )
    steps = _count_by_failed_filters(signals, labels, filters, losses).select(
        "*", _steps(list(filters))
    )
    return steps.selectExpr(
        "part",
        "filter_order",
        "step",
        f"{sum_if('(it.fails & (earlier | own)) = 0')} AS kept",
        f"{sum_if(is_removed)} AS removed",
        f"{sum_if(f'{fails_current} AND (it.fails & earlier) != 0')} AS redundant",
        f"{sum_if('it.fails = own')} AS unique_fails",
        *(
            f"{sum_if(is_removed, f'it.loss_{i}')} AS `{name}`"
            for i, name in enumerate(losses)
        ),
        f"{sum_if(fails_current, shapley_contribution)} AS shapley",
    )


def _count_by_failed_filters(
    signals: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str],
    losses: Mapping[str, str],
) -> DataFrame:
    """Count documents and losses per failed-filter bitmask, collected per part into ``tallies``."""

    def build_bitmask_expr(conditions: Mapping[str, str]) -> str:
        bits = (
            f"if({condition}, {1 << i}, 0)"
            for i, condition in enumerate(conditions.values())
        )
        return " | ".join(["0", *bits])

    loss_masks = labels.groupBy("doc_id").agg(
        F.expr(f"bit_or({build_bitmask_expr(losses)}) AS marks")
    )
    failure_masks = signals.selectExpr(
        "doc_id", "part", f"{build_bitmask_expr(filters)} AS fails"
    )
    loss_counts = [
        F.expr(f"count_if((marks & {1 << i}) != 0) AS loss_{i}")
        for i in range(len(losses))
    ]
    counts = (
        lookup(
            failure_masks, loss_masks.filter("doc_id IS NOT NULL"), ["doc_id"], "left"
        )
        .groupBy("part", "fails")
        .agg(F.expr("count(*) AS n"), *loss_counts)
    )
    return counts.groupBy("part").agg(
        F.collect_list(F.struct(counts.columns[1:])).alias("tallies")
    )


def _steps(filter_names: list[str]) -> Column:
    """Generate a row per ordering and step, with bitmasks of its ``own`` and ``earlier`` filters."""
    bits = {name: 1 << i for i, name in enumerate(filter_names)}
    rows = [
        ("".join(order), position + 1, bits[name], sum(map(bits.get, order[:position])))
        for order in permutations(filter_names)
        for position, name in enumerate(order)
    ]
    fields = ("filter_order", "step", "own", "earlier")
    steps_json = json.dumps([dict(zip(fields, row, strict=True)) for row in rows])
    schema = "array<struct<filter_order string, step int, own int, earlier int>>"
    return F.inline(F.from_json(F.lit(steps_json), schema))
