"""Exact top-k inner-product search using a distributed dual-tree traversal.

Each hash-partitioned block spans the whole vector space, so every query block must be compared
with every candidate block. When the queries fill several blocks, both sides are therefore
partitioned spatially:

1. One hash block of candidates serves as a bounded-size pilot sample. The upper nodes of its cover
   tree divide the space into regions, and every vector is assigned to the nearest region.
2. Each query searches the pilot sample. Its k-th score there is a lower bound (``floor``) on its
   final k-th score.
3. Regions are sorted in tree order and split into equal-sized blocks, so a dense region spans
   several. Queries are split into smaller groups. Each block or group gets a cover tree, whose
   upper nodes form its summary (``outline``).
4. Only the outlines are cross-joined. A group is routed to a block if the covering radii show that
   a node of the block can reach the minimum lower bound in a node of the group. The groups routed
   to a block are packed into as few tiles as possible, where traversal resumes from those bounds.

The sample affects how many tiles are pruned, but never the result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagekin.kernels.arrays import (
    Columns,
    repeat_group_key,
    rank_in_runs,
    take,
    to_matrix,
)
from pagekin.llm.cover_tree import (
    NO_SCORE,
    SATURATED_SCORE,
    build_tree,
    outline,
    compute_score_bounds,
    search_trees,
)
from pagekin.llm.vector_blocks import (
    BLOCK_VALUES,
    Blocks,
    BlockSearch,
    Index,
    all_finite,
    select_top_matches,
    replicate_to_all_tiles,
    limit_duplicate_vectors,
    map_tiles,
    deserialize_index,
)
from pagekin.operators.arrow import map_parts, build_schema
from pagekin.operators.skew import lookup, disable_broadcast, task_count
from pagekin.scratch import materialize, stage

_MAX_REGIONS = 1_024
_OUTLINE_NODES = 256
# Large leaves are faster to search, but small leaves give tighter regions and query nodes.
_FINE_LEAF_POINTS = 16
_GROUPS_PER_TILE = 8
# Number of block outlines batched together, which reduces their shuffle by the same factor.
_OUTLINES_PER_SIDE = 64
_STRIP_ROWS = 2_048


def quantize_vector(vector: Column | str, steps: int) -> Column:
    """Quantize each component x to floor(steps * x) as a double, preserving null and non-finite."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * steps
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantize)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    limit: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top matches, excluding its own id.

    Both inputs need ``vec_id`` and an integer-valued ``embedding``; other columns are ignored.
    Scores are exact at any magnitude, and ties are broken by the smaller id. The search fails only
    if a returned score would overflow 64 bits. Zero vectors are included. Rows with a null id, a
    null vector, or a null or non-finite component are skipped. For duplicate ids, the minimum
    vector is used. Only vectors of the same dimension are compared. The result is empty if either
    input is empty. ``block_values`` only controls task size.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        valid_df = df.filter(all_finite(F.col("embedding")))
        return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")

    search = TreeSearch(build_tree, search_trees, "bigint")
    matches = search.run(
        select_valid_vectors(queries),
        select_valid_vectors(candidates),
        limit,
        block_values,
    )
    overflow_error = "raise_error(format_string('The score of %d and %d overflows', query_id, vec_id))"
    return matches.withColumn(
        "score", F.expr(f"if(abs(score) < {SATURATED_SCORE}, score, {overflow_error})")
    )


class TreeSearch(BlockSearch):
    """Cover tree search that prunes entire tiles before the shuffle."""

    def tiles(self, asking: Blocks, stored: Blocks, limit: int) -> DataFrame:
        """Return the query and candidate sides of each tile that may contain a top-k match."""
        if asking.most_blocks() <= 1:
            # Each candidate is shuffled to just one tile, which is cheaper than spatial partitioning.
            return super().tiles(asking, stored, limit)
        sample = Blocks(stored.rows.filter("block = 0"), stored.counts)
        pilots = _build_block_trees(
            sample, partial(_build_pilot_tree, limit + 1)
        ).rows.drop("block")
        query_groups = _build_block_trees(
            _partition_by_region(asking, pilots, _GROUPS_PER_TILE, limit),
            _build_query_tree,
        )
        partitions = _build_block_trees(
            _partition_by_region(stored, pilots.drop("index")),
            partial(_build_partition_tree, limit + 1),
        )

        outlines = replicate_to_all_tiles(
            _coalesce_outlines(query_groups), _coalesce_outlines(partitions)
        )
        routes = map_tiles(
            outlines, _route_query_groups, "width int, visitor bigint, part bigint"
        )
        group_rank = (
            F.row_number().over(Window.partitionBy("width", "part").orderBy("visitor"))
            - 1
        )
        routes = stage(
            routes.withColumn("asking", F.floor(group_rank / _GROUPS_PER_TILE))
        )

        def assign_to_tiles(
            trees: Blocks, join_key: str, side: str, assignments: DataFrame
        ) -> DataFrame:
            keyed_trees = trees.rows.selectExpr(
                "width", f"block AS {join_key}", f"'{side}' AS side", "index"
            )
            return disable_broadcast(keyed_trees).join(assignments, ["width", join_key])

        queries = assign_to_tiles(query_groups, "visitor", "asking", routes).drop(
            "visitor"
        )
        return queries.unionByName(
            assign_to_tiles(
                partitions, "part", "part", routes.drop("visitor").distinct()
            )
        )


def _build_block_trees(
    blocks: Blocks, summarize: Callable[[pa.Table], list[Index]]
) -> Blocks:
    """Build and materialize each block's tree (``index``) and its ``outline``."""
    return Blocks(
        materialize(blocks.summarized(summarize, "index", "outline").rows),
        blocks.counts,
    )


def _build_pilot_tree(max_copies: int, members: pa.Table) -> list[Index]:
    points = limit_duplicate_vectors(members, max_copies)
    return [
        build_tree(*points),
        outline(build_tree(*points, _FINE_LEAF_POINTS), _MAX_REGIONS),
    ]


def _build_partition_tree(max_copies: int, members: pa.Table) -> list[Index]:
    tree = build_tree(*limit_duplicate_vectors(members, max_copies))
    return [
        tree,
        outline(tree, _OUTLINE_NODES) | {"block": members["block"].to_numpy()[0]},
    ]


def _build_query_tree(members: pa.Table) -> list[Index]:
    """Build a group's tree with per-query lower bounds, and an outline with per-node minimums."""
    ids = members["vec_id"].to_numpy()
    vectors = to_matrix(members)
    search_tree = build_tree(ids, vectors)
    fine_tree = build_tree(ids, vectors, _FINE_LEAF_POINTS)
    for tree in (search_tree, fine_tree):
        tree["floors"] = members["floor"].to_numpy()[np.searchsorted(ids, tree["ids"])]
    nodes = outline(fine_tree, _OUTLINE_NODES) | {
        "block": members["block"].to_numpy()[0]
    }
    return [
        search_tree,
        nodes | {"floors": np.minimum.reduceat(fine_tree["floors"], nodes["starts"])},
    ]


def _partition_by_region(
    hash_blocks: Blocks, pilots: DataFrame, split_factor: int = 1, limit: int = 0
) -> Blocks:
    """Repartition vectors by region into ``split_factor`` times as many blocks.

    A nonzero ``limit`` also adds each vector's score lower bound as ``floor``.
    """
    rows = hash_blocks.rows
    n_tasks = task_count(hash_blocks.rows)
    # Replicate each pilot to its blocks in two steps so that no single task writes every copy.
    pilot_relays = lookup(pilots, hash_blocks.counts, ["width"]).selectExpr(
        "*", f"explode(sequence(0, least(n_blocks, {n_tasks}) - 1)) AS relay"
    )
    pilot_replicas = pilot_relays.repartition(n_tasks, "width", "relay").selectExpr(
        *pilots.columns, f"explode(sequence(relay, n_blocks - 1, {n_tasks})) AS block"
    )
    extra_fields = ["region int", "floor double"] if limit else ["region int"]
    schema = build_schema(rows, ["width", "vec_id", "vector"], *extra_fields)
    with_regions = stage(
        map_parts(
            rows,
            pilot_replicas,
            ["width"],
            "block",
            partial(_assign_regions, limit),
            schema,
        )
    )

    width_window = Window.partitionBy("width")
    block_counts = hash_blocks.counts.withColumn(
        "n_blocks", F.col("n_blocks") * split_factor
    )
    region_sizes = lookup(
        with_regions.groupBy("width", "region").count(), block_counts, ["width"]
    )
    offset_columns = {
        "start": F.sum("count").over(width_window.orderBy("region")) - F.col("count"),
        "block_rows": F.ceil(F.sum("count").over(width_window) / F.col("n_blocks")),
    }
    with_offsets = lookup(
        with_regions,
        stage(region_sizes.withColumns(offset_columns)),
        ["width", "region"],
    )
    block_expr = "(start + pmod(xxhash64(vec_id), count)) DIV block_rows AS block"
    return Blocks(
        with_offsets.selectExpr(*with_regions.columns, block_expr).drop("region"),
        block_counts,
    )


def _assign_regions(limit: int, members: pa.Table, pilots: pa.Table) -> Columns:
    """Add each vector's region and score lower bound, or 0 and ``NO_SCORE`` without a pilot."""
    members = members.sort_by("vec_id")
    regions = np.zeros(members.num_rows, np.int32)
    lower_bounds = np.full(members.num_rows, NO_SCORE)
    if members.num_rows and pilots.num_rows:
        (pilot,), vectors = pilots.to_pylist(), to_matrix(members)
        centers = deserialize_index(pilot["outline"])["points"].astype(np.float64)
        half_squared_norms = np.einsum("ij,ij->i", centers, centers) / 2
        for start in range(0, len(vectors), _STRIP_ROWS):
            batch = slice(start, start + _STRIP_ROWS)
            regions[batch] = (vectors[batch] @ centers.T - half_squared_norms).argmax(
                axis=1
            )
        if limit:
            lower_bounds = _floors(
                members["vec_id"].to_numpy(),
                vectors,
                deserialize_index(pilot["index"]),
                limit,
            )
    return {
        **take(members, ["width", "vec_id", "vector"]),
        "region": regions,
        "floor": lower_bounds,
    }


def _floors(
    ids: np.ndarray, vectors: np.ndarray, pilot_tree: Index, limit: int
) -> np.ndarray:
    """Return a lower bound on each query's ``limit``-th best score. ``ids`` must be sorted."""
    lower_bounds = np.full(len(ids), NO_SCORE)
    for matches in search_trees(build_tree(ids, vectors), pilot_tree, limit):
        query_ids, _, scores = select_top_matches(matches, limit)
        is_lower_bound = (rank_in_runs(query_ids) == limit - 1) & (
            scores > -SATURATED_SCORE
        )
        lower_bounds[np.searchsorted(ids, query_ids[is_lower_bound])] = scores[
            is_lower_bound
        ]
    return lower_bounds


def _coalesce_outlines(trees: Blocks) -> Blocks:
    """Regroup the outlines into fewer, larger blocks, with each outline as an ``index``."""
    batch_size = _OUTLINES_PER_SIDE
    return Blocks(
        trees.rows.selectExpr(
            "width", f"block DIV {batch_size} AS block", "outline AS index"
        ),
        trees.counts.selectExpr("width", f"ceil(n_blocks / {batch_size}) AS n_blocks"),
    )


def _route_query_groups(
    tile: pa.Table, asking: list[Index], stored: list[Index]
) -> Iterator[Columns]:
    """Pair each query group (``visitor``) with every partition (``part``) it cannot prune."""
    for query_outline in asking:
        partition_ids = [
            int(nodes["block"])
            for nodes in stored
            if _may_contain_matches(query_outline, nodes)
        ]
        group_ids = [int(query_outline["block"])] * len(partition_ids)
        yield repeat_group_key(tile, ["width"], len(partition_ids)) | {
            "visitor": group_ids,
            "part": partition_ids,
        }


def _may_contain_matches(queries: Index, stored: Index) -> bool:
    _, upper_bounds = compute_score_bounds(
        (queries["points"], queries["radii"][:, None], queries["longest"][:, None]),
        (stored["points"], stored["radii"], stored["longest"]),
    )
    return not (upper_bounds < queries["floors"][:, None]).all()
