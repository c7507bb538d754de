"""Test that streaming results are independent of input order, batching and restarts."""

import json
import random
import threading
import time
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagekin.plans.inputs_sql import RESPONSES_CTES
from pagekin.sources.tables import KeyedTable
from pagekin.streaming import responses
from tests.support import append_rows, assert_same_rows, timestamp_at_minute, run_sql

MODEL = [("cat", [1, 0]), ("dog", [0, 1])]


def make_change_row(
    seq: int, workspace: str, page: str, content: str | None, deleted=None
) -> tuple:
    return (
        seq,
        workspace,
        page,
        content,
        deleted,
        timestamp_at_minute(seq),
        timestamp_at_minute(seq),
    )


def read_index_file(output_dir: Path, workspace: str) -> dict:
    return json.loads((output_dir / "index" / f"{workspace}.json").read_text())


def inject_failure_after_first_merge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make the next batch fail once it has written its first table."""
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped in the middle of a batch")

    monkeypatch.setattr(KeyedTable, "merge", merge_then_fail)


def test_each_invalid_response_is_quarantined_once(spark, awkward_dir, tmp_path):
    rows = pq.read_table(f"{awkward_dir}/api_responses.parquet")
    for _ in range(2):
        data_dir = append_rows(tmp_path / "wiki", api_responses=rows)
        responses.stream_response_ingest(spark, data_dir, tmp_path)
    invalid_sql = "SELECT response_id, error FROM responses WHERE kind <> 'listing' AND error IS NOT NULL"
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*").select(
        "response_id", "error"
    )
    assert_same_rows(
        quarantined_df, run_sql(awkward_dir, f"WITH {RESPONSES_CTES} {invalid_sql}")
    )
