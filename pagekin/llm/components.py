"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join whose hot keys can be split, so no task has to hold an entire
component. The number of steps is logarithmic in the size of the largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.operators.skew import lookup
from pagekin.scratch import stage


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for every vertex except the smallest id in each component.

    ``pairs`` has columns ``doc_id`` and ``other_id``. Pairs are undirected and may be duplicated.
    """
    endpoint_exprs = (
        "greatest(doc_id, other_id) AS high",
        "least(doc_id, other_id) AS low",
    )
    edges = pairs.selectExpr(*endpoint_exprs).filter("high != low")
    while not _is_star_forest(edges := stage(edges.distinct())):
        edges = _small_star(_large_star(edges))
    return edges.toDF("doc_id", "component_id")


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that vertex's minimum neighbor, if smaller."""
    min_neighbors = _find_min_neighbors(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbors, ["low"], "left").selectExpr(
        "high", "least(low, lowest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbors to the smallest of them."""
    return lookup(edges, _find_min_neighbors(edges), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (vertex, is_high)"
    )
    is_inner = F.expr("any(is_high) AND count(*) > 1 AS is_inner")
    return endpoints.groupBy("vertex").agg(is_inner).filter("is_inner").count() == 0
