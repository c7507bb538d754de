"""Test stored tables: atomic versioning, merges, workspace partitioning and idempotent reruns."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pagekin.limits import Limit
from pagekin.operators.incremental import NeighborTable
from pagekin.plans.changes import corpus_merge_changes
from pagekin.plans.changes_sql import INCREMENTAL_NEIGHBOR_UPDATE_SQL
from pagekin.plans.corpus import corpus_build
from pagekin.plans.ingest import entity_ingest
from pagekin.plans.inputs import load_exported_pages, load_pretrained_model
from pagekin.sources.tables import KeyedTable, SnapshotTable, StateTable
from pagekin.sources.wiki import WikiDataset
from tests.support import (
    assert_same_rows,
    timestamp_at_minute,
    collect_sorted_rows,
    run_sql,
    settings,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_keyed_table_upserts_and_deletes_like_dict(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], snapshot_every=3)
    rng = random.Random(4)
    states = [{}]
    for version in range(8):
        rows = [
            (key, f"v{version}", rng.random() < 0.3) for key in rng.sample(range(12), 5)
        ]
        table.merge(spark.createDataFrame(rows, f"{KEY_VALUE_SCHEMA}, removed boolean"))
        merged = {
            **states[-1],
            **{key: None if removed else value for key, value, removed in rows},
        }
        states.append({key: value for key, value in merged.items() if value})

    for version in (0, 1, 4, 5, 8):
        assert dict(collect_sorted_rows(table.read(before=version))) == states[version]
    lookup_keys = spark.createDataFrame([(1,), (2,), (2,)], "key int")
    assert dict(collect_sorted_rows(table.read(matching=lookup_keys))).keys() == states[
        -1
    ].keys() & {1, 2}
    assert {folder.split("/")[-1][:8] for folder in table.superseded()} == {
        f"{version:08}" for version in range(6)
    }


def test_single_workspace_read_prunes_other_buckets(spark, tmp_path):
    table = KeyedTable(
        spark,
        tmp_path,
        f"workspace string, {KEY_VALUE_SCHEMA}",
        ["workspace", "key"],
        2,
    )
    with settings(spark, {Limit.BUCKET_BYTES.setting: 3_000}):
        for value in "abcd":
            df = spark.range(99).selectExpr(
                "string(id) workspace", "1 key", f"'{value}' value"
            )
            table.merge(df)
    df = table.read(matching=spark.sql("SELECT '7' AS workspace"))
    assert collect_sorted_rows(df) == [("7", 1, "d")] and table.read().count() == 99
    scanned_buckets, all_buckets = (
        {Path(path).parent for path in x.inputFiles()} for x in (df, table.read())
    )
    assert (
        len(scanned_buckets)
        == len({bucket.parent for bucket in all_buckets})
        <= len(all_buckets) / 4
    )


def test_bucket_count_scales_with_table_size_and_is_persisted(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            tmp_path,
            f"workspace string, {KEY_VALUE_SCHEMA}",
            ["workspace", "key"],
        )

    bucket_counts = []
    with settings(spark, {Limit.BUCKET_BYTES.setting: 40_000}):
        for n_rows in (100, 3_000, 40_000):
            df = spark.range(n_rows).selectExpr(
                "string(id % 100) workspace", "int(id) key"
            )
            open_table().merge(df.selectExpr("*", "md5(string(key)) AS value"))
            bucket_counts.append(int(max(tmp_path.iterdir()).name.split("buckets")[1]))
    assert bucket_counts[0] == 1 and bucket_counts[1] >= 4 and bucket_counts[2] >= 32
    workspace_df = open_table().read(matching=spark.sql("SELECT '7' AS workspace"))
    assert workspace_df.count() == 400 and len(workspace_df.inputFiles()) == 1
    assert (
        open_table().read(before=2, matching=workspace_df.select("workspace")).count()
        == 30
    )


def test_legacy_table_without_bucket_count_defaults_to_sixteen(spark, tmp_path):
    df = spark.range(40).selectExpr("string(id) workspace", "1 key", "false removed")
    bucketed = df.selectExpr(
        "*", "0L version", "pmod(hash(workspace), 16) AS bucket"
    ).coalesce(1)
    bucketed.write.partitionBy("bucket").parquet(f"{tmp_path}/00000000-changes-abc")
    table = KeyedTable(
        spark, tmp_path, f"workspace string, {KEY_VALUE_SCHEMA}", ["workspace", "key"]
    )
    lookup_keys = table.merge(spark.sql("SELECT '7' AS workspace, 2 AS key")).select(
        "workspace"
    )
    assert collect_sorted_rows(table.read(matching=lookup_keys), "key") == [(1,), (2,)]


def test_append_only_table_bounds_read_and_write_amplification(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], snapshot_every=3, append_only=True
    )
    for version in range(13):
        table.append_new(spark.range(version + 1).selectExpr("int(id) AS key"), version)
    for before in (2, 3, 8, 9, 13):
        assert sorted(collect_sorted_rows(table.read(before), "key")) == [
            (key,) for key in range(before)
        ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert spark.read.parquet(f"{tmp_path}/*").count() == 13 + 3 * 3 + 9


def test_state_table_deletes_only_versions_written_by_same_instance(spark, tmp_path):
    for versions in (range(2), range(2, 9)):
        table = StateTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], snapshot_every=2)
        for version in versions:
            table.merge(spark.sql(f"SELECT {version} AS key"), version)
    assert {int(folder.name[:8]) for folder in tmp_path.iterdir()} == {0, 1, 6, 7, 8}
    assert (table.read().count(), table.read(before=8).count()) == (9, 8)


def test_replayed_or_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.merge(spark.sql("SELECT 1 AS key, 'first' AS value"), version=0)
    replayed_df = table.merge(spark.sql("SELECT 1 AS key, 'again' AS value"), version=0)
    failing_df = spark.range(8).selectExpr(
        "int(id) key", "if(id = 7, raise_error('stop'), '') value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        table.merge(failing_df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(replayed_df, "key", "value")
        == [(1, "first")]
    )


def test_rejects_batch_id_from_another_stream(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    df = spark.sql("SELECT 1 AS key")
    table.merge(df, version=5)
    with pytest.raises(ValueError, match="already has version 5"):
        table.merge(df, version=0)


def test_replaced_snapshot_stays_readable(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert (table.read().count(), table.read(version=0).count()) == (3, 2)


def test_workspace_rebuild_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    expected = collect_sorted_rows(corpus_build(spark, awkward_dir, tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        collect_sorted_rows(corpus_build(spark, awkward_dir, tmp_path, workspace="007"))
        == expected
    )
    assert {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {"workspace=007"}


def test_single_workspace_load_pushes_down_page_filters(spark, sample_dir, capsys):
    (workspace,) = (
        WikiDataset(spark, sample_dir)
        .table("wiki_listing")
        .selectExpr("min(workspace)")
        .first()
    )
    wiki = WikiDataset(spark, sample_dir, workspace)
    pages = load_exported_pages(wiki)
    assert (
        set()
        < set(collect_sorted_rows(pages, "href"))
        <= set(collect_sorted_rows(wiki.table("wiki_listing"), "href"))
    )
    pages.explain("formatted")
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert len(filters) == 3 and all("In(href" in line for line in filters)


def test_reingest_overwrites_typed_tables(spark, awkward_dir, tmp_path):
    entity_ingest(spark, awkward_dir, tmp_path)
    entities = entity_ingest(spark, awkward_dir, tmp_path)
    names = ("entities", "files", "quarantine")
    tables = {name: SnapshotTable(spark, tmp_path / name).read() for name in names}
    links = run_sql(
        awkward_dir, "SELECT DISTINCT href FROM api_responses WHERE kind <> 'listing'"
    )
    assert collect_sorted_rows(
        tables["entities"], "href", "content"
    ) == collect_sorted_rows(entities, "href", "content")
    assert sum(table.count() for table in tables.values()) == len(links)


def test_corpus_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = corpus_merge_changes(spark, awkward_dir, tmp_path).toArrow()
    assert_same_rows(corpus_merge_changes(spark, awkward_dir, tmp_path), first_result)


def test_incremental_updates_match_full_rebuild_and_write_only_changed_rows(
    spark, sample_dir, tmp_path
):
    wiki = WikiDataset(spark, sample_dir)
    changes = wiki.table("wiki_changes")
    table = NeighborTable(spark, tmp_path, load_pretrained_model(wiki), limit=10)
    for hour in (20, 21, 23):
        table.apply(
            changes.filter(changes.received_at < timestamp_at_minute(60 * hour))
        )
    table.apply(changes)
    table.apply(changes)

    assert_same_rows(table.read(), run_sql(sample_dir, INCREMENTAL_NEIGHBOR_UPDATE_SQL))
    latest_by_key = {}
    for folder in sorted(tmp_path.iterdir()):
        written_rows = pq.read_table(folder).to_pylist()
        for row in written_rows:
            key = (row["workspace"], row["doc_id"])
            assert latest_by_key.get(key) != (row["seq"], row["matches"])
            latest_by_key[key] = (row["seq"], row["matches"])
    assert not written_rows
