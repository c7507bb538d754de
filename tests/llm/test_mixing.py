"""Test source mix targets against iterative redistribution and the knapsack against brute force."""

import random
from collections import Counter
from itertools import cycle, product

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from pagekin.llm import queries
from pagekin.llm.inputs import read_table
from pagekin.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from pagekin.llm.subset_sum import fit_budget
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words
from tests.support import collect_sorted_rows, settings

SIZES = (
    st.integers(0, 60)
    | st.integers(0, 30_000)
    | st.integers(0, 30).map(lambda n: 1_000 * n)
)


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def totals(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["B", "a", "a", "a", "é", "😀", "￿", "", None, None]
    records = [
        (n, "word " * rng.randint(1, 300), rng.choice(sources)) for n in range(1_500)
    ]
    records += [(2_000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (None, "no id", "a"),
        (3_000, None, "void"),
        (3_001, "w " * 90_000, "hot"),
    ]
    return records + records[:20]


def test_each_source_meets_its_target(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)), 1.5, 2).collect()
    sizes = totals((source, len(split_words(text))) for _, text, source in rows)
    targets = expected_targets(sizes)
    assert Counter((row.doc_id, row.text, row.source) for row in plan) == Counter(rows)
    for row in plan:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 2 and row.rank == "rank"
    sampled_sizes = totals((row.source, row.size * row.copies) for row in plan)
    assert sampled_sizes == pytest.approx(targets, abs=1)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    docs = documents(spark, rows)
    weights = {"hot": 1, None: 1, "a": 0, "unknown": 9}
    mixed = mix_sources(docs, weights, 0.4)
    baseline = collect_sorted_rows(mixed, "doc_id", "source")
    assert mixed.dtypes == docs.dtypes
    assert {source for _, source in baseline} == {"hot", None}
    with settings(spark, {"spark.sql.shuffle.partitions": 13}):
        assert (
            collect_sorted_rows(
                mix_sources(docs.repartition(3), weights, 0.4), "doc_id", "source"
            )
            == baseline
        )
    assert (
        collect_sorted_rows(mix_sources(docs, weights, 0.4, seed=1), "doc_id", "source")
        != baseline
    )


def test_texts_are_shuffled_once(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mix_sources(read_table(spark, sample_dir, "documents"), {"src0": 1}).explain()
    assert capsys.readouterr().out.split("FileScan")[0].count("Exchange") == 1


def test_oversized_budget_is_capped_at_max_copies(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    plan = plan_mix(docs, {"x": 1, "y": 7}, budget_ratio=9, max_copies=3)
    assert collect_sorted_rows(plan, "doc_id", "target", "copies") == [
        (1, 6.0, 3),
        (2, 3.0, 3),
    ]


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(
    st.dictionaries(SIZES, st.integers(1, 4), min_size=1, max_size=6), st.data()
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    sizes, counts = np.array(sorted(histogram.items(), reverse=True)).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ choice - budget) for choice in product(*map(range, counts + 1))
    )
    assert (0 <= selected).all() and (selected <= counts).all()
    assert abs(sizes @ selected - budget) == min_error


@pytest.mark.parametrize(
    "histogram, budget, nearest",
    [
        ({20_000: 1, 18_000: 1, 10_000: 1, 5_000: 1, 4_000: 1}, 28_500, 28_000),
        ({1_001: 10**9, 1_000: 10**9}, 10**12 + 500, 10**12 + 500),
        ({30_000: 10**8, 20_000: 10**8, 1: 2}, 10**12 + 7, 10**12 + 2),
    ],
)
def test_fit_budget_is_optimal_for_few_distinct_sizes_at_any_budget(
    histogram, budget, nearest
):
    sizes, counts = np.array(list(histogram.items())).T
    assert sizes @ fit_budget(sizes, counts, budget) == nearest


def test_sampling_with_null_ids_is_independent_of_row_order(spark):
    rows = [(None, f"text {n}", "a") for n in range(40)]
    forward, backward = (
        mix_sources(documents(spark, data), {"a": 1}, 0.5)
        for data in (rows, rows[::-1])
    )
    assert collect_sorted_rows(forward, "text") == collect_sorted_rows(backward, "text")


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(5_000, 0, -1)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, abs=0.001)


def test_query_upsamples_corpus_to_150_percent(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    targets = expected_targets(totals((row.source, row.size) for row in plan))
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert totals((row.source, row.taken) for row in plan) == pytest.approx(
        targets, abs=1
    )
    assert all(row.taken <= 2 * row.size for row in plan)
