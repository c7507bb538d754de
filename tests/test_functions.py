"""Tests for the text, JSON, vector and score column expressions."""

import math
import re
import time

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings, strategies
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pagekin.functions.text import clean_text, has_visible_text, has_words, tokens
from pagekin.functions.vectors import cosine_similarity, dot, has_direction, norm
from pagekin.plans.corpus import clean_web_pages, corpus_build
from tests.support import append_rows

CLEANING_CASES = {
    "<p>a</p><p>b</p>": "ab",
    "R&amp;D": "RampD",
    "Größe café": "Gre caf",
    "a\tb\r\nc": "ab c",
    "1 < 2 and 3 > 2": "  ",
    "a < b": "a  b",
    "<script>var x=1;</script>hi": "var xhi",
    "don't e-mail": "dont email",
    "a&nb<i>sp;b": "a b",
    "<a\nhref=x>$1 \\d<": " d",
}
TEXT_FRAGMENTS = [
    "<",
    ">",
    "<b>",
    "&nbsp;",
    "&n",
    "b",
    "sp;",
    "&",
    " ",
    "\n",
    "\t",
    "7",
    "é",
    "😀",
    "Z",
]


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to values of the given type."""

    def apply_function(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return apply_function


def test_cleaning_cases(evaluate):
    assert evaluate(clean_text, CLEANING_CASES) == list(CLEANING_CASES.values())


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(strategies.randoms(use_true_random=True))
def test_text_functions_match_reference_implementation(evaluate, rng):
    def apply_text_functions(html):
        text = clean_text(html)
        return F.struct(text, clean_text(text), tokens(text), has_words(html))

    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7))) for _ in range(2000)
    ]
    for html, results in zip(texts, evaluate(apply_text_functions, texts), strict=True):
        without_markup = (
            re.sub("<[^>]*>", "", html).replace("&nbsp;", " ").replace("\n", " ")
        )
        text = re.sub("[^a-zA-Z ]", "", without_markup)
        assert tuple(results) == (text, text, text.split(), bool(text.split()))


def test_very_long_texts_are_not_truncated(evaluate):
    assert evaluate(has_words, ["<i>1 &nbsp;" * 200_000 + "a"]) == [True]
    assert evaluate(clean_text, ["a" + "<" * 500_000 + "b"]) == ["ab"]


def test_unclosed_brackets_are_cleaned_within_time_limit(spark, tmp_path):
    text = "< " * 500_000 + "a"
    start = time.monotonic()
    export_tables = {
        "wiki_listing": [(0, "w", "p", "h")],
        "wiki_entities": [("h", text, [])],
    }
    data_dir = append_rows(
        tmp_path, pages=[(0, "url", text)], wiki_files=[], **export_tables
    )
    for job in (clean_web_pages, corpus_build):
        assert len(job(spark, data_dir).collect()) == 1
    assert time.monotonic() - start < 60


def test_only_spaces_and_control_characters_are_invisible(evaluate):
    texts = ["", " \t\r\n\x00", "1", " ", None]
    assert evaluate(has_visible_text, texts) == [False, False, True, True, None]


def test_vector_with_null_element_has_no_direction(evaluate):
    assert not any(evaluate(has_direction, [[1.0, None], [None]], "array<float>"))


def test_vector_functions(evaluate):
    def apply_vector_functions(vector):
        ones = F.array(F.lit(1.0), F.lit(1.0))
        return F.struct(
            norm(vector), cosine_similarity(vector, ones), has_direction(vector)
        )

    vectors = [[-3.0, -4.0], [0.0, 0.0], [math.nan, 1.0], None]
    assert [
        tuple(row) for row in evaluate(apply_vector_functions, vectors, "array<double>")
    ] == [
        (5.0, pytest.approx(-7 / 5 / math.sqrt(2)), True),
        (0.0, None, False),
        (None, None, False),
        (None, None, None),
    ]


def test_dot_raises_on_length_mismatch(evaluate):
    with pytest.raises(SparkRuntimeException, match="differ in length"):
        evaluate(
            lambda vector: dot(vector, F.array(F.lit(1.0))),
            [[1.0, 2.0]],
            "array<double>",
        )
