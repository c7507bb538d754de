"""Test that hot keys are spread across tasks and that query plans avoid Cartesian products."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagekin.limits import Limit
from pagekin.operators.corpus import get_file_summaries
from pagekin.operators.embedding import WordModel
from pagekin.operators.matching import neighbor_lists, neighbors
from pagekin.operators.skew import (
    lookup,
    lookup_prepartitioned,
    with_running_aggregates,
    rank_within_groups,
)
from pagekin.operators.tiles import pair_tiles, search_tiles
from pagekin.operators.vector_algebra import average_vectors
from tests.brute_force import l2_normalize
from tests.support import assert_same_rows, collect_sorted_rows, settings

SMALL_BLOCKS = {
    Limit.SEARCH_BLOCK_ROWS.setting: 500,
    Limit.FULL_LIST_ROWS.setting: 500,
    Limit.PAIR_BLOCK_ROWS.setting: 500,
}


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.fixture(scope="module")
def skewed(spark):
    """9,000 documents, of which a third are in one workspace."""
    return spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', concat('w', id % 200)) AS workspace",
        "id AS doc_id",
        "array(sin(id), cos(id * id), 1D) AS vector",
    )


def test_lookup_splits_skewed_partition(spark):
    skewed_key_expr = "string(if(id % 3 = 0, 0, id)) AS file_href"
    links = spark.range(90_000).selectExpr(skewed_key_expr, "md5(string(id)) AS href")
    files = spark.range(90_000).selectExpr("string(id) AS href", "'text' AS summary")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup(links, get_file_summaries(files), ["file_href"], "left")
        assert "skew=true" in get_final_plan(joined)


@pytest.mark.parametrize("link, shuffles", [("id", 2), ("if(id % 3 = 0, 0, id)", 3)])
def test_prepartitioned_lookup_reshuffles_only_for_hot_key(spark, link, shuffles):
    links = spark.range(30_000).selectExpr(f"string({link}) AS file_href")
    files = spark.range(30_000).selectExpr(
        "string(id) AS href", "md5(string(id)) AS summary"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = lookup_prepartitioned(links, get_file_summaries(files), ["file_href"])
        assert (
            get_final_plan(joined).count("Exchange") == shuffles
            and joined.count() == 30_000
        )


@pytest.mark.parametrize("kind", ["search", "pairs"])
def test_tile_size_is_bounded_for_large_workspace(spark, skewed, kind):
    def count_rows(tile):
        yield {"n_rows": [tile.num_rows]}

    with settings(spark, SMALL_BLOCKS):
        if kind == "search":
            candidates = skewed.withColumnRenamed("doc_id", "neighbor_id")
            tiles = search_tiles(
                skewed, candidates, ["workspace"], ["doc_id", "neighbor_id"]
            )
        else:
            tiles = pair_tiles(skewed, ["workspace"], "doc_id")
    assert (
        tiles.apply(count_rows, "n_rows int").agg(F.max("n_rows")).first()[0]
        < 1.2 * 2 * 500
    )


def test_large_groups_are_not_split_when_parallelism_is_sufficient(spark):
    n_groups = 2 * spark.sparkContext.defaultParallelism
    queries = spark.range(5_000 * n_groups).selectExpr(f"id % {n_groups} AS team", "id")
    candidates = queries.withColumnRenamed("id", "other_id")
    assert (
        search_tiles(queries, candidates, ["team"], ["id", "other_id"]).n_heavy
        == n_groups
    )
    assert (
        search_tiles(queries.limit(0), candidates, [], ["id", "other_id"]).n_heavy
        <= n_groups
    )


def test_tiled_search_finds_exact_neighbors_without_cross_join(spark, skewed):
    hot_df = skewed.filter("workspace = 'hot'")
    ids, vectors = zip(*hot_df.select("doc_id", "vector").collect(), strict=True)
    scores = (l2_normalize(vectors) @ l2_normalize(vectors).T).round(9) - 2 * np.eye(
        len(ids)
    )
    top_ids = np.array(ids)[np.argsort(-scores, kind="stable")[:, :3]]
    expected = {
        (ids[row], position + 1): neighbor_id
        for (row, position), neighbor_id in np.ndenumerate(top_ids)
    }
    for limits in ({}, SMALL_BLOCKS):
        with settings(spark, limits):
            actual = neighbors(hot_df, limit=3)
        assert {
            (row.doc_id, row.rank): row.neighbor_id for row in actual.collect()
        } == expected
        assert "NestedLoop" not in get_final_plan(
            actual
        ) and "Cartesian" not in get_final_plan(actual)


def test_full_neighbor_lists_merge_across_tiles_without_exploding_pairs(spark, skewed):
    with_ties = skewed.withColumn("vector", F.expr("array(sin(doc_id % 700), 0.5D)"))
    expected = neighbor_lists(with_ties).toArrow()
    with settings(spark, SMALL_BLOCKS):
        merged = neighbor_lists(with_ties)
    assert_same_rows(merged, expected)
    assert "Window" not in get_final_plan(merged.selectExpr("length(neighbors)"))


def test_rank_limit_is_applied_before_shuffle(skewed):
    plan = get_final_plan(
        rank_within_groups(skewed, ["workspace"], ["doc_id"], limit=2)
    )
    assert plan.index("Exchange") < plan.index("2, Partial")


def test_running_aggregates_carry_across_partitions(skewed):
    totals = with_running_aggregates(
        skewed,
        ["workspace"],
        [F.desc("doc_id")],
        above=("sum", "doc_id"),
        next=("min", "doc_id"),
    )
    rows = totals.filter("workspace = 'hot'").orderBy(F.desc("doc_id")).collect()
    ids = [row.doc_id for row in rows]
    assert [row.above for row in rows] == list(accumulate(ids[:-1], initial=0))
    assert [row.next for row in rows] == [None, *ids[:-1]]


def test_key_spanning_arrow_batches_is_averaged_once(spark, skewed):
    df = skewed.selectExpr("workspace", "array(double(doc_id), 1D) AS vector", "1 AS n")
    expected = df.groupBy("workspace").agg(
        F.expr("count(*) n"), F.expr("avg(vector[0]) first")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        means = average_vectors(df, ["workspace"])
        assert_same_rows(
            means.selectExpr("workspace", "n", "vector[0] AS first"), expected
        )


def test_broadcast_and_joined_models_give_identical_embeddings(spark):
    rng = np.random.default_rng(1)
    words = ["a" * length for length in range(1, 40)]
    model = spark.createDataFrame(
        zip(words[1:], rng.normal(size=(38, 5)).tolist(), strict=True),
        ["word", "vector"],
    )
    tokens = rng.choice(words, 200)
    texts = [(" ".join(rng.permutation(tokens)),) for _ in range(30)] + [
        (None,),
        (" a ",),
    ]
    texts = spark.createDataFrame(texts, "text string")

    broadcast = WordModel(model).embed(texts)
    assert "Exchange" not in get_final_plan(broadcast)
    with settings(spark, {Limit.MODEL_BROADCAST_BYTES.setting: 100}):
        joined = WordModel(model).embed(texts)
    assert (
        collect_sorted_rows(joined) == collect_sorted_rows(broadcast)
        and joined.distinct().count() == 2
    )
