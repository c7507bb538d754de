"""Tests for the end-to-end indexing job and the index files it publishes."""

import json

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pagekin.sources.index_files import (
    publish_index,
    read_and_validate_index,
    read_index,
)
from tests.support import timestamp_at_minute, collect_sorted_rows, settings

NEIGHBOR_LISTS_SCHEMA = "workspace string, doc_id string, neighbors string"
MODEL = [
    ("cat", [1, 0, 0]),
    ("dog", [0, 1, 0]),
    ("fish", [0, 0, 1]),
    ("anti", [-1, 0, 0]),
]
SUMMARIES = {
    "a.pdf": "fish",
    "b.PDF": "cat",
    "c.txt": "cat",
    "notespdf": "dog",
    "e.pdf": " \t",
}
PAGES = {
    "d1": {"content": "<p>cat&nbsp;dog</p>"},
    "d2": {"content": "cat\ncat, dog!"},
    "d3": {
        "content": "",
        "files": [{"name": name, "href": f"f/{name}"} for name in SUMMARIES],
    },
    "d4": {"content": "123 <br/> !!"},
    "d5": {"content": "Cat"},
    "d6": {"content": "anti"},
    "d7": {"content": "dog cat"},
    "d8": {},
}


def make_crawl_responses() -> list[tuple]:
    """Build responses for three workspaces: one with pages, one empty, one whose listing failed."""
    responses = [
        ("zoo", "listing", "w/zoo", 200, [{"id": i, "href": f"e/{i}"} for i in PAGES])
    ]
    responses += [
        ("bare", "listing", "w/bare", 200, []),
        ("down", "listing", "w/down", 503, []),
    ]
    responses += [("zoo", "entity", f"e/{i}", 200, page) for i, page in PAGES.items()]
    responses += [
        ("zoo", "file", f"f/{n}", 200, {"summary": s}) for n, s in SUMMARIES.items()
    ]
    return [
        (
            response_id,
            workspace,
            kind,
            href,
            timestamp_at_minute(0),
            status,
            json.dumps(body),
        )
        for response_id, (workspace, kind, href, status, body) in enumerate(responses)
    ]


def read_published_indexes(index_dir) -> dict:
    return {path.name: json.loads(path.read_text()) for path in index_dir.iterdir()}


def test_failed_publish_leaves_index_unchanged_and_can_be_retried(spark, tmp_path):
    index_dir = tmp_path / "an index 100%"
    old_df = spark.createDataFrame(
        [("a", "d", "old"), ("b", "d", "old")], NEIGHBOR_LISTS_SCHEMA
    )
    new_df = spark.createDataFrame(
        [("a", f"d{n}", "new") for n in range(40)], NEIGHBOR_LISTS_SCHEMA
    )
    failing_df = new_df.withColumn(
        "neighbors", F.expr("if(doc_id = 'd39', raise_error('stop'), '')")
    )

    publish_index(old_df, old_df, index_dir)
    with pytest.raises(PySparkException, match="stop"):
        publish_index(failing_df, new_df, index_dir)
    assert read_published_indexes(index_dir) == {
        "a.json": {"d": "old"},
        "b.json": {"d": "old"},
    }

    publish_index(new_df, new_df, index_dir)
    updated_index = {f"d{n}": "new" for n in range(40)}
    assert read_published_indexes(index_dir) == {
        "a.json": updated_index,
        "b.json": {"d": "old"},
    }


def test_task_retry_publishes_each_document_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    lists_df = spark.range(0, 4000, numPartitions=2).selectExpr(
        "'w'", "string(id)", "''"
    )
    lists_df = lists_df.toDF("workspace", "doc_id", "neighbors")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        publish_index(
            lists_df.mapInArrow(fail_first_attempt, NEIGHBOR_LISTS_SCHEMA),
            lists_df,
            tmp_path,
        )
    assert (
        len(read_published_indexes(tmp_path)["w.json"])
        == read_index(spark, tmp_path).count()
        == 4000
    )


def test_path_traversal_in_workspace_name_is_rejected(spark, tmp_path):
    lists_df = spark.createDataFrame([("../escaped", "d", "")], NEIGHBOR_LISTS_SCHEMA)
    with pytest.raises(PySparkException, match="cannot be a file name"):
        publish_index(lists_df, lists_df, tmp_path / "index")
    assert [path.name for path in tmp_path.rglob("*")] == ["index"]


@pytest.mark.parametrize("task_bytes", [16, 10**6], ids=["split", "whole"])
def test_ids_with_special_characters_round_trip(spark, tmp_path, task_bytes):
    ids = ["", 'a"b', "back\\", "line\nfeed", "}", "ü😀", "a,b", " "]
    ids += [",", '",', '\\",[']
    lists_df = spark.createDataFrame(
        [("007", doc_id, f"{doc_id}:1.0000") for doc_id in ids], NEIGHBOR_LISTS_SCHEMA
    )
    publish_index(lists_df, lists_df, tmp_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        assert collect_sorted_rows(
            read_and_validate_index(spark, tmp_path).rows
        ) == collect_sorted_rows(lists_df)
    assert collect_sorted_rows(read_index(spark, tmp_path)) == collect_sorted_rows(
        lists_df
    )
