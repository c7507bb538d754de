"""Test the grouped prefix-filter join and connected components against all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from pagekin.llm import queries
from pagekin.llm.components import find_connected_components
from pagekin.llm.inputs import read_table
from pagekin.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import collect_sorted_rows


def make_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if left and min(len(left), len(right)) >= 0.4 * max(len(left), len(right)):
            overlap = len(left & right)
            similarity = Fraction(overlap, len(left) + len(right) - overlap)
            if similarity >= Fraction(str(threshold)):
                yield left_id, right_id, similarity


def expected_components(rows, width, threshold):
    shingle_sets = [(doc_id, make_shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in brute_force_similar_pairs(
        [entry for entry in shingle_sets if entry[0] is not None], threshold
    ):
        low, high = sorted((labels[left_id], labels[right_id]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        ((doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets),
        key=repr,
    )


def make_edge_case_corpus():
    rng, texts = random.Random(1), []
    original = random_words(rng, 120)
    omitted_original = random_words(rng, 90)
    passage = random_words(rng, 60)
    texts += [original] * 30 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(90)
    ]
    texts += [
        apply_random_edits(rng, omitted_original, rng.randint(1, 3)) for _ in range(60)
    ]
    texts += [passage + random_words(rng, rng.randint(0, 12)) for _ in range(40)]
    texts += [random_words(rng, rng.randint(1, 40), vocabulary=2) for _ in range(60)]
    window_source = random_words(rng, 400)
    texts += [window_source[start : start + 100] for start in range(0, 300, 4)]
    texts += [
        long_doc := random_words(rng, 60_000),
        apply_random_edits(rng, long_doc, 50),
        long_doc[:40_000],
    ]
    texts = [
        *map(" ".join, texts),
        " ".join(original).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(3, 0.9, 200_000), (5, 0.8, 4_000)]
)
def test_components_match_brute_force(spark, width, threshold, tile):
    rows = make_edge_case_corpus()
    rows += [rows[0], (None, rows[0][1]), (None, None), (rows[130][0], rows[200][1])]
    actual = find_near_duplicate_components(
        documents(spark, rows), width, threshold, tile
    )
    assert collect_sorted_rows(actual) == expected_components(rows, width, threshold)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_edge_case_corpus())
    canonical_ids = {make_shingles(text, 4): doc_id for doc_id, text in reversed(rows)}
    expected = brute_force_similar_pairs(
        sorted((doc_id, shingles) for shingles, doc_id in canonical_ids.items()), 0.7
    )
    pairs, membership = find_similar_pairs(
        documents(spark, rows), 4, 0.7, tile_shingles=5_000
    )
    assert collect_sorted_rows(pairs) == sorted(
        ((a, b, float(score)) for a, b, score in expected), key=repr
    )
    expected_membership = {
        (doc_id, canonical_ids[make_shingles(text, 4)])
        for doc_id, text in rows
        if split_words(text)
    }
    assert (
        {(a, b) for a, b in expected_membership if a != b}
        <= set(collect_sorted_rows(membership))
        <= expected_membership
    )
    edges = brute_force_similar_pairs(
        [(doc_id, make_shingles(text, 4)) for doc_id, text in rows], 0.7
    )
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    assert (
        dict(collect_sorted_rows(count_links(pairs, membership).filter("n_links > 0")))
        == degrees
    )


def test_templated_page_components_match_brute_force(spark):
    rng, rows = random.Random(6), []
    template = random_words(rng, 200)
    for doc_id in range(700):
        slots = {pos: f"slot{pos}-{rng.randrange(3)}" for pos in range(5, 125, 10)}
        rows.append(
            (
                doc_id,
                " ".join(
                    slots.get(*indexed_word) for indexed_word in enumerate(template)
                ),
            )
        )
    actual = collect_sorted_rows(
        find_near_duplicate_components(
            documents(spark, rows), 3, 0.9, tile_shingles=20_000
        )
    )
    assert (
        actual == expected_components(rows, 3, 0.9)
        and 10 < len({row[2] for row in actual}) < 600
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(2), 22)
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[3:]))]
    actual = find_near_duplicate_components(documents(spark, rows), 3, 0.9)
    assert collect_sorted_rows(actual) == [(1, 20, 1), (2, 18, 1), (3, 17, 3)]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(3), 80))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, ""),
        (8, ""),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "rank") == [
        (doc_id, "rank") for doc_id in (2, 7, 8, None)
    ]


def test_long_chain_forms_single_component(spark):
    ids = random.Random(4).sample(range(1, 999), 200)
    edges = spark.createDataFrame(
        list(zip(ids, ids[1:])), "doc_id bigint, other_id bigint"
    )
    assert dict(collect_sorted_rows(find_connected_components(edges))) == dict.fromkeys(
        sorted(ids)[1:], min(ids)
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_sorted_rows(actual) == expected_components(rows, 3, 0.9)
