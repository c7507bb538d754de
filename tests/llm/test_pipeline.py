"""Test each pipeline stage, and run every query on empty and all-null tables."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagekin.llm import queries
from pagekin.llm.inputs import read_table
from pagekin.scratch import stage
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    split_words,
)
from tests.support import append_rows, collect_sorted_rows

QUERIES = [
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.source_mix,
    queries.sequence_packing,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.personal_data_surrogates,
    queries.site_boilerplate_removal,
    queries.repeated_string_removal,
    queries.quantized_neighbors,
    queries.exact_neighbors,
    queries.vector_codes,
    corpus_pipeline.run,
    queries.filter_interactions,
]


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    quality_docs = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    words = split_words(
        quality_docs.filter("n_chars BETWEEN 2000 AND 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # Synthetic rows: a text, its exact and near duplicates, junk, and five pages sharing a footer.
    shuffled_texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(6)
    ]
    extra_texts = [
        shuffled_texts[0],
        shuffled_texts[0],
        f"{shuffled_texts[0]} more",
        shuffled_texts[0].replace(" ", "$$$ "),
    ]
    extra_texts += [f"{text}\nAll rights reserved." for text in shuffled_texts[1:]]
    rows = [
        (9_000 + n, text, "en", "src1", len(text)) for n, text in enumerate(extra_texts)
    ]
    tables = [docs.union(spark.createDataFrame(rows, docs.schema))]
    for _, apply_stage in corpus_pipeline.STAGES:
        tables.append(stage(apply_stage(spark, tables[-1], sample_dir)))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])

    _, filtered, cleaned, deduplicated, mixed = (
        collect_sorted_rows(t, "doc_id", "text") for t in tables[:-1]
    )
    assert [n for n, _ in filtered if n >= 9_000] == [
        9_000,
        9_001,
        9_002,
        *range(9_004, 9_009),
    ]
    assert (
        len(set(collect_sorted_rows(quality_docs, "doc_id", "text")) - set(filtered))
        <= 0.01 * quality_docs.count()
    )
    assert [text for n, text in cleaned if n >= 9_004] == shuffled_texts[1:]
    assert tables[2].filter("n_chars != length(text)").isEmpty()
    assert [n for n, _ in deduplicated if n >= 9_000] == [9_000, *range(9_004, 9_009)]
    assert (
        len({text for _, text in deduplicated})
        == len(deduplicated)
        > 0.8 * len(cleaned)
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(split_words(text)) for _, text in stage_rows)
        for stage_rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.001)
    assert collect_sorted_rows(
        tables[-1].filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(tables[-2], "doc_id")


def test_pipeline_handles_duplicates_long_texts_and_conflicting_columns(
    spark, sample_dir
):
    labels = read_table(spark, sample_dir, "labels")
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text", "source")
    quality_docs = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    articles = [
        text
        for (text,) in collect_sorted_rows(
            quality_docs.filter("length(text) > 1000"), "text"
        )
    ]
    # Synthetic rows: four copies of one article in a small source, and a very long text.
    duplicate_text = " ".join(reversed(split_words(articles[0])))
    extra_rows = [(9_000 + n, duplicate_text, "small") for n in range(4)] + [
        (9_004, articles[1], "small")
    ]
    extra_rows += [
        (9_005, " ".join(articles), "long"),
        *((None, text, None) for text in EDGE_CASE_TEXTS),
    ]
    tables = [documents(spark, collect_sorted_rows(docs) + extra_rows)]
    for _, apply_stage in corpus_pipeline.STAGES:
        tables.append(stage(apply_stage(spark, tables[-1], sample_dir)))

    for table in tables[:-1]:
        assert collect_sorted_rows(
            table.select(CONFLICTING_COLUMN_NAMES).distinct()
        ) == [tuple(CONFLICTING_COLUMN_NAMES)]
    assert collect_sorted_rows(
        tables[3].filter(tables[3].text == duplicate_text), "doc_id"
    ) == [(9_000,)]
    assert tables[-1].filter("doc_id = 9005").count() > 100


@pytest.mark.parametrize("n_rows", [0, 3])
def test_queries_handle_empty_and_all_null_tables(spark, sample_dir, tmp_path, n_rows):
    for name in ("documents", "embeddings", "labels", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        column_types = dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string()) | {
            f.name: f.type for f in schema
        }
        null_table = pa.table(
            {column: pa.nulls(n_rows, dtype) for column, dtype in column_types.items()}
        )
        append_rows(tmp_path, **{name: null_table})
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda query: len(query(spark, str(tmp_path)).collect()), QUERIES
        )
    assert list(counts) == [n_rows] * 9 + [0] * 4 + [600 * bool(n_rows)]
