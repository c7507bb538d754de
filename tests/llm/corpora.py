"""Builders for small synthetic test corpora, and a pure-Python reference word splitter."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket circle class copies count kind length line lines lookup_key n_lines n_removed"
    " n_replaced offending offset origin rank row row_id score shared site size target text_length"
    " ticket value vector findings weight width counts cut digest entries fails given_id kept"
    " limits marks part spans text_hash"
).split()

# Null, blank and very short texts, plus whitespace separators and characters that resemble them.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "one two",
    "a\x0bb\x0cc\rd",
    "a b\x1cc",
    "Ünï 😀 ü",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add the conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, "doc_id bigint, text string, source string")
    return with_conflicting_columns(df)


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type: str = "float"
) -> DataFrame:
    df = spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    return with_conflicting_columns(df)


def make_clustered_points(seed: int, n_points: int, width: int) -> np.ndarray:
    """Generate points with varying norms around 20 cluster centers."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(20, width)) * rng.uniform(0.2, 2, size=(20, 1))
    points = centers[rng.integers(20, size=n_points)] + 0.1 * rng.normal(
        size=(n_points, width)
    )
    return points.astype(np.float32)
