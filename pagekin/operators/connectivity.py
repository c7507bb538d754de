"""Connected components and maximum spanning forests of undirected graphs, one per workspace.

Edges are rows of ``workspace, doc_id, neighbor_id, score`` with the lower id first. A workspace
with more than ``Limit.GRAPH_TASK_EDGES`` edges is contracted with joins until it fits in a single
task. Each step merges about a quarter of its components, regardless of the graph's diameter.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.scores import quantize_score
from pagekin.kernels.arrays import Columns, column, repeat_group_key, take
from pagekin.kernels.forest import spanning_forest_from_edges
from pagekin.limits import Limit
from pagekin.operators.arrow import map_groups, build_schema
from pagekin.operators.skew import lookup, split_by_group_size
from pagekin.scratch import materialize, stage

_EDGE_COLUMNS = ["workspace", "doc_id", "neighbor_id", "score"]
_BEST_EDGE_EXPR = "min(struct(weakness, doc_id, neighbor_id, score, target)) AS best"


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the maximum spanning forest, breaking ties by lowest ids."""
    merges, remaining_edges = _contract_graph(edges)

    def select_forest_edges(graph: pa.Table) -> Iterator[Columns]:
        graph = graph.sort_by(
            [(name, "ascending") for name in ("weakness", *_EDGE_COLUMNS[1:3])]
        )
        _, _, in_forest = _local_spanning_forest(graph)
        yield take(graph, _EDGE_COLUMNS, in_forest)

    local_forests = map_groups(
        remaining_edges,
        ["workspace"],
        select_forest_edges,
        build_schema(edges, _EDGE_COLUMNS),
    )
    return reduce(
        DataFrame.unionByName,
        [step.select(*_EDGE_COLUMNS) for step in merges],
        local_forests,
    )


def connected_components(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each document with its component's lowest id, ``family_id``, and size, ``n_members``."""
    merges, remaining_edges = _contract_graph(edges)

    def resolve_roots(graph: pa.Table) -> Iterator[Columns]:
        labels, roots, _ = _local_spanning_forest(graph)
        label_mapping = {"component": labels, "target": labels.take(roots)}
        yield {**repeat_group_key(graph, ["workspace"], len(labels)), **label_mapping}

    schema = build_schema(remaining_edges, ["workspace", "component", "target"])
    members = documents.selectExpr("workspace", "doc_id", "doc_id AS component")
    for step in [
        *merges,
        map_groups(remaining_edges, ["workspace"], resolve_roots, schema),
    ]:
        members = _relabel(members, "component", step)
    members = materialize(members)
    component_stats = members.groupBy("workspace", "component").agg(
        F.expr("min(doc_id) AS family_id"), F.expr("count(*) AS n_members")
    )
    return lookup(members, component_stats, ["workspace", "component"]).drop(
        "component"
    )


def _local_spanning_forest(graph: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the graph's distinct labels, each label's root and the rows in its spanning forest."""
    endpoints = pa.concat_arrays([column(graph, "component"), column(graph, "target")])
    endpoints = endpoints.dictionary_encode()
    sources, targets = endpoints.indices.to_numpy().reshape(2, -1)
    return endpoints.dictionary, *spanning_forest_from_edges(
        len(endpoints.dictionary), sources, targets
    )


def _contract_graph(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Contract until every workspace fits in one task. Return per-step merges and remaining edges.

    Each edge connects the labels ``component`` and ``target``. Each merge is the edge along which
    its ``component`` was merged into its ``target``.
    """
    max_edges = Limit.GRAPH_TASK_EDGES.of(edges)
    labeled = edges.selectExpr(
        *_EDGE_COLUMNS, "doc_id AS component", "neighbor_id AS target"
    )
    large_graphs = materialize(labeled.withColumn("weakness", -quantize_score("score")))
    merges, remaining_edges = [], []
    while True:
        small_graphs, large_graphs = split_by_group_size(
            large_graphs, ["workspace"], max_edges
        )
        remaining_edges.append(small_graphs)
        if large_graphs is None:
            return merges, reduce(DataFrame.unionByName, remaining_edges)
        merges.append(stage(_choose_merges(large_graphs, step=len(merges))))
        relabeled = _relabel(
            _relabel(large_graphs, "component", merges[-1]), "target", merges[-1]
        )
        large_graphs = stage(
            _deduplicate_edges(relabeled.filter("component != target"))
        )


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    """Select each component's best edge, if their hashes mark it to merge and its target to stay."""
    reversed_edges = edges.withColumns(
        {"component": F.col("target"), "target": F.col("component")}
    )
    best_edges = (
        edges.unionByName(reversed_edges)
        .groupBy("workspace", "component")
        .agg(F.expr(_BEST_EDGE_EXPR))
    )
    return best_edges.select("workspace", "component", "best.*").filter(
        f"xxhash64({step}, component) < 0 AND xxhash64({step}, target) >= 0"
    )


def _relabel(df: DataFrame, label_column: str, merges: DataFrame) -> DataFrame:
    label_mapping = merges.selectExpr(
        "workspace", f"component AS {label_column}", "target AS moved_to"
    )
    joined = lookup(df, label_mapping, ["workspace", label_column], "left")
    return joined.withColumn(label_column, F.coalesce("moved_to", label_column)).drop(
        "moved_to"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("component", "target")
    canonical_edges = edges.withColumns(
        {"component": F.least(*endpoints), "target": F.greatest(*endpoints)}
    )
    best_edges = canonical_edges.groupBy("workspace", *endpoints).agg(
        F.expr(_BEST_EDGE_EXPR)
    )
    return best_edges.select("workspace", "component", "best.*")
