"""PageRank, label propagation and breadth-first search over each workspace's recommendations.

A graph is an adjacency list with one row per document: ``workspace``, ``doc_id`` and ``links``, a
short array of the documents it recommends. Most workspaces are small, and running all their
iterations in one task costs one shuffle instead of dozens. A workspace that exceeds
``Limit.GRAPH_TASK_EDGES`` iterates with distributed joins and aggregations instead. Both
implementations give the same result.
"""

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import (
    Columns,
    column,
    lookup_indices,
    find_run_starts,
    take,
)
from pagekin.limits import Limit
from pagekin.operators.arrow import map_groups, columns_except, build_schema
from pagekin.operators.corpus import DOCUMENT_KEY
from pagekin.operators.skew import lookup, split_by_group_size
from pagekin.scratch import IterationCheckpointer, materialize, stage


class _LocalGraph(NamedTuple):
    """One workspace's rows sorted by id, and its edges as source and target row indices."""

    rows: pa.Table
    source: np.ndarray
    target: np.ndarray


def _run_graph_algorithm(
    graph: DataFrame,
    output_col: str,
    data_type: str,
    run_local: Callable[[_LocalGraph], pa.Array | np.ndarray],
    run_distributed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace ``links`` with ``output_col``, choosing the implementation by workspace size."""
    passthrough_cols = columns_except(graph, "links")

    def process_workspace(rows: pa.Table) -> Iterator[Columns]:
        rows = rows.sort_by("doc_id")
        links = column(rows, "links")
        source = pc.list_parent_indices(links).to_numpy()
        target = lookup_indices(links.flatten(), column(rows, "doc_id")).astype(
            np.int64
        )
        yield {
            **take(rows, passthrough_cols),
            output_col: run_local(_LocalGraph(rows, source, target)),
        }

    max_edges = Limit.GRAPH_TASK_EDGES.of(graph)
    small_df, large_df = split_by_group_size(
        materialize(graph), ["workspace"], max_edges, "size(links) + 1"
    )
    schema = build_schema(graph, passthrough_cols, f"{output_col} {data_type}")
    result = map_groups(small_df, ["workspace"], process_workspace, schema)
    return (
        result
        if large_df is None
        else result.unionByName(
            run_distributed(large_df).select(*passthrough_cols, output_col)
        )
    )


def page_rank(graph: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each document's PageRank as ``importance``, which sums to 1 per workspace.

    A dangling node (a document without links) distributes its importance evenly over the workspace.
    """

    def run_local(local_graph: _LocalGraph) -> np.ndarray:
        n_nodes = local_graph.rows.num_rows
        out_degree = np.bincount(local_graph.source, minlength=n_nodes)
        importance = np.full(n_nodes, 1 / n_nodes)
        for _ in range(iterations):
            contributions = (
                importance[local_graph.source] / out_degree[local_graph.source]
            )
            dangling_mass = importance[out_degree == 0].sum()
            incoming = (
                np.bincount(local_graph.target, contributions, n_nodes)
                + dangling_mass / n_nodes
            )
            importance = (1 - damping) / n_nodes + damping * incoming
        return importance

    def run_distributed(large_df: DataFrame) -> DataFrame:
        node_counts = large_df.groupBy("workspace").agg(
            F.expr("double(count(*)) AS size")
        )
        nodes = stage(lookup(large_df, node_counts, ["workspace"]))
        checkpointer = IterationCheckpointer()
        ranks = nodes.selectExpr("*", "1 / size AS importance")
        incoming = F.expr("coalesce(linked, 0) + coalesce(stranded, 0) / size")
        importance = (1 - damping) / F.col("size") + damping * incoming
        for _ in range(iterations):
            contributions = ranks.selectExpr(
                "workspace",
                "explode(links) AS doc_id",
                "importance / size(links) AS share",
            )
            contribution_sums = contributions.groupBy(*DOCUMENT_KEY).agg(
                F.expr("sum(share) AS linked")
            )
            dangling_nodes = ranks.filter("size(links) = 0").groupBy("workspace")
            dangling_mass = dangling_nodes.agg(F.expr("sum(importance) AS stranded"))
            ranks = nodes.join(contribution_sums, DOCUMENT_KEY, "left")
            ranks = lookup(ranks, dangling_mass, ["workspace"], "left")
            ranks = checkpointer.advance(
                ranks.select(*nodes.columns, importance.alias("importance"))
            )
        return ranks

    return _run_graph_algorithm(
        graph, "importance", "double", run_local, run_distributed
    )


def propagate_labels(graph: DataFrame, iterations: int) -> DataFrame:
    """Assign each document a ``community`` by label propagation over mutual links.

    Each document starts with its own id as its label. In every iteration it takes the most frequent
    label among itself and its mutual neighbors, with ties going to the smallest label.
    """

    def run_local(local_graph: _LocalGraph) -> pa.Array:
        n_nodes = local_graph.rows.num_rows
        is_mutual = np.isin(
            local_graph.source * n_nodes + local_graph.target,
            local_graph.target * n_nodes + local_graph.source,
        )
        labels = np.arange(n_nodes)
        sources = np.concatenate([local_graph.source[is_mutual], labels])
        targets = np.concatenate([local_graph.target[is_mutual], labels])
        for _ in range(iterations):
            node_label_keys, counts = np.unique(
                targets * n_nodes + labels[sources], return_counts=True
            )
            node_label_keys = node_label_keys[
                np.lexsort((-counts, node_label_keys // n_nodes))
            ]
            labels = (
                node_label_keys[find_run_starts(node_label_keys // n_nodes)] % n_nodes
            )
        return column(local_graph.rows, "doc_id").take(labels)

    def run_distributed(large_df: DataFrame) -> DataFrame:
        edges = large_df.selectExpr(
            *DOCUMENT_KEY, "explode(array_append(links, doc_id)) AS voter"
        )
        reversed_edges = edges.selectExpr(
            "workspace", "voter AS doc_id", "doc_id AS voter"
        )
        mutual_edges = stage(edges.join(reversed_edges, edges.columns, "left_semi"))
        checkpointer = IterationCheckpointer()
        labels = large_df.selectExpr(*DOCUMENT_KEY, "doc_id AS community")
        most_frequent_label = F.mode("community", deterministic=True).alias("community")
        for _ in range(iterations):
            neighbor_labels = mutual_edges.join(
                labels.withColumnRenamed("doc_id", "voter"), ["workspace", "voter"]
            )
            labels = checkpointer.advance(
                neighbor_labels.groupBy(*DOCUMENT_KEY).agg(most_frequent_label)
            )
        return large_df.join(labels, DOCUMENT_KEY)

    return _run_graph_algorithm(
        graph, "community", dict(graph.dtypes)["doc_id"], run_local, run_distributed
    )


def count_hops(graph: DataFrame) -> DataFrame:
    """Compute ``hops``, the BFS distance from the workspace's ``start_id``; null if unreachable."""

    def run_local(local_graph: _LocalGraph) -> pa.Array:
        is_start = pc.equal(
            local_graph.rows["doc_id"], local_graph.rows["start_id"]
        ).to_numpy()
        hops = np.where(is_start, 0, -1)
        for distance in count():
            next_frontier = local_graph.target[
                (hops[local_graph.source] == distance) & (hops[local_graph.target] < 0)
            ]
            if len(next_frontier) == 0:
                return pa.array(hops, mask=hops < 0)
            hops[next_frontier] = distance + 1

    def run_distributed(large_df: DataFrame) -> DataFrame:
        visited = frontier = large_df.filter("doc_id = start_id").selectExpr(
            *DOCUMENT_KEY, "0 AS hops"
        )
        checkpointer = IterationCheckpointer()
        for distance in count(1):
            if frontier.isEmpty():
                return large_df.join(visited, DOCUMENT_KEY, "left")
            successors = large_df.join(frontier, DOCUMENT_KEY, "left_semi").selectExpr(
                "workspace", "explode(links) AS doc_id", f"{distance} AS hops"
            )
            next_frontier = successors.distinct().join(
                visited, DOCUMENT_KEY, "left_anti"
            )
            visited = checkpointer.advance(
                visited.unionByName(next_frontier).hint("rebalance")
            )
            frontier = visited.filter(f"hops = {distance}")

    return _run_graph_algorithm(graph, "hops", "int", run_local, run_distributed)
