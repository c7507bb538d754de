"""Partition a group's pairs across tasks without materializing a row per pair.

The rows of a group are hashed into blocks of bounded size, and each pair of blocks is a tile that
one task scores as a matrix product. A small group is one tile. A heavily skewed group is split into
many tiles, so per-task input stays bounded as the data grows. For a very large group, ``cones``
forms the blocks by vector direction instead, which leaves most tiles empty.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import Columns
from pagekin.limits import Limit
from pagekin.operators.arrow import map_groups
from pagekin.operators.skew import (
    broadcast_if_small,
    core_count,
    repartition_round_robin,
    lookup,
    task_count,
)

# With many heavy tiles, use up to this multiple of the default task count to avoid stragglers.
_MAX_TASKS_FACTOR = 4


@dataclass(frozen=True)
class Tiles:
    """Rows replicated to every tile that needs them.

    A tile is keyed by the group columns and ``tile_no``. ``is_left`` marks a row's side in it.

    Attributes:
        n_heavy: the total number of tiles in groups that are large enough to be split.
        is_right_split: whether the right side of any group has more than one block.
    """

    rows: DataFrame
    by: Sequence[str]
    n_heavy: int
    is_right_split: bool

    def apply(
        self,
        kernel: Callable[[pa.Table], Iterable[Columns]],
        schema: str,
        chunked: bool = False,
    ) -> DataFrame:
        """Apply ``kernel`` to each tile, whose rows form a single chunk unless ``chunked``."""
        key = [*self.by, "tile_no"]
        if not self.n_heavy:
            return map_groups(self.rows, key, kernel, schema, chunked)
        default_tasks = task_count(self.rows)
        n_tasks = min(
            max(2 * self.n_heavy, default_tasks), _MAX_TASKS_FACTOR * default_tasks
        )
        partitioned = repartition_round_robin(self.rows, self.by, "tile_no", n_tasks)
        return map_groups(partitioned, [*key, "task"], kernel, schema, chunked)


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    id_columns: Sequence[str],
    row_weight: str = "1",
    candidate_limit: Limit = Limit.SEARCH_BLOCK_ROWS,
    self_join: bool = False,
) -> Tiles:
    """Build tiles that pair each query (left) with each candidate in its group exactly once.

    Candidates are split only as much as memory requires, since a query compared with all of them
    in one tile needs no merge afterwards. Queries are split further to keep all cores busy, but
    only in proportion to their group's share of the work, as each split replicates the candidates.

    Args:
        id_columns: the columns, from either side, that uniquely identify a row within a group.
        row_weight: a SQL expression for the relative size of a row, where one vector is 1.
        candidate_limit: the limit on the number of candidates per tile.
        self_join: whether the candidates are the queries under other column names. If so, only the
            queries are shuffled, once per tile, and ``expand_shared_rows`` completes each tile.
    """
    max_rows = Limit.SEARCH_BLOCK_ROWS.of(queries)
    min_rows = Limit.MIN_BLOCK_ROWS.of(queries)
    max_right_rows = candidate_limit.of(queries)
    df = queries.selectExpr("*", "true AS is_left")
    if not self_join:
        right_df = candidates.selectExpr("*", "false AS is_left")
        df = df.unionByName(right_df, allowMissingColumns=True)
    is_right = "true" if self_join else "NOT is_left"
    sizes = df.groupBy(*by).agg(
        F.expr(f"sum(if(is_left, {row_weight}, 0)) AS n_left"),
        F.expr(f"sum(if({is_right}, {row_weight}, 0)) AS n_right"),
    )
    right_blocks = f"greatest(ceil(n_right / {max_right_rows}), 1)"
    parallel_blocks = (
        f"least(ceil(n_left / {min_rows}), round(n_cores / {right_blocks}))"
    )
    left_blocks = f"greatest(ceil(n_left / {max_rows}), {parallel_blocks}, 1)"
    heavy_groups = sizes.filter(
        f"n_left > {min(min_rows, max_rows)} OR n_right > {max_right_rows}"
    )
    df, split_stats = _with_block_counts(
        df, by, heavy_groups, left_blocks, right_blocks
    )
    replicated = (
        _replicate_both_sides(df, id_columns)
        if self_join
        else _replicate_one_side(df, id_columns)
    )
    return Tiles(replicated.drop("left_blocks", "right_blocks"), by, *split_stats)


def expand_shared_rows(tile: pa.Table) -> pa.Table:
    """Append a right-side copy of each row that was shuffled once for both sides of a tile."""
    shared_rows = tile.filter(pc.and_(tile["is_left"], tile["is_right"]))
    side_index = tile.schema.get_field_index("is_left")
    right_rows = shared_rows.set_column(
        side_index, tile.field(side_index), pc.invert(shared_rows[side_index])
    )
    return pa.concat_tables([tile, right_rows])


def _replicate_one_side(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Replicate each row to every tile that pairs its block with a block of the other side."""
    own_block = f"pmod(xxhash64({', '.join(id_columns)}), if(is_left, left_blocks, right_blocks))"
    other_block = "explode(sequence(0, if(is_left, right_blocks, left_blocks) - 1))"
    tile_no = F.expr("if(is_left, own, other) * right_blocks + if(is_left, other, own)")
    replicated = df.selectExpr("*", f"{own_block} AS own", f"{other_block} AS other")
    return replicated.withColumn("tile_no", tile_no).drop("own", "other")


def _replicate_both_sides(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Replicate each row once to every tile in which it ``is_left``, ``is_right`` or both."""
    id_hash = (
        f"xxhash64({', '.join(name for name in id_columns if name in df.columns)})"
    )
    blocks = df.selectExpr(
        "*",
        f"pmod({id_hash}, left_blocks) AS own_left",
        f"pmod({id_hash}, right_blocks) AS own_right",
    )
    left_tiles = "sequence(own_left * right_blocks, (own_left + 1) * right_blocks - 1)"
    right_tiles = "sequence(own_right, left_blocks * right_blocks - 1, right_blocks)"
    replicated = blocks.selectExpr(
        "*", f"explode(array_union({left_tiles}, {right_tiles})) AS tile_no"
    )
    side_flags = {
        "is_left": F.expr("tile_no DIV right_blocks = own_left"),
        "is_right": F.expr("tile_no % right_blocks = own_right"),
    }
    return replicated.withColumns(side_flags).drop("own_left", "own_right")


def pair_tiles(vectors: DataFrame, by: Sequence[str], id_column: str) -> Tiles:
    """Build tiles that cover each unordered pair of a group's rows exactly once.

    In a tile that pairs a block with itself, marked ``is_diagonal``, all rows are on the left.
    """
    max_rows = Limit.PAIR_BLOCK_ROWS.of(vectors)
    min_rows = Limit.MIN_BLOCK_ROWS.of(vectors)
    sizes = vectors.groupBy(*by).agg(
        F.expr("count(*) AS n_left"), F.expr("count(*) AS n_right")
    )
    parallel_blocks = f"least(ceil(n_left / {min_rows}), ceil(sqrt(4 * n_cores)))"
    n_blocks = f"greatest(ceil(n_left / {max_rows}), {parallel_blocks}, 1)"
    heavy_groups = sizes.filter(f"n_left > {min(min_rows, max_rows)}")
    df, split_stats = _with_block_counts(vectors, by, heavy_groups, n_blocks, n_blocks)
    replicated = df.selectExpr(
        *vectors.columns,
        f"pmod(xxhash64({id_column}), left_blocks) AS own",
        "explode(sequence(0, right_blocks - 1)) AS other",
    )
    return Tiles(assign_pair_tiles(replicated, vectors.columns), by, *split_stats)


def assign_pair_tiles(
    replicated: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Assign each row to the tile that pairs its ``own`` block with the ``other`` block."""
    return replicated.selectExpr(
        *passthrough_columns,
        "own <= other AS is_left",
        "own = other AS is_diagonal",
        "greatest(own, other) * (greatest(own, other) + 1) DIV 2 + least(own, other) AS tile_no",
    )


def _with_block_counts(
    df: DataFrame,
    by: Sequence[str],
    heavy_groups: DataFrame,
    left_blocks: str,
    right_blocks: str,
) -> tuple[DataFrame, tuple[int, bool]]:
    """Return the rows with their group's block counts added, and ``(n_heavy, is_right_split)``.

    The counts are SQL expressions over ``n_left`` and ``n_right`` of ``heavy_groups``, and over
    ``n_cores``, the cores allocated to a group in proportion to its share of those groups' pairs.
    """
    heavy_groups = broadcast_if_small(heavy_groups)
    count_columns = ["left_blocks", "right_blocks"]
    if heavy_groups.isEmpty():
        return df.withColumns(dict.fromkeys(count_columns, F.lit(1))), (0, False)
    n_pairs = F.expr("double(greatest(n_left, 1)) * greatest(n_right, 1)")
    n_cores = core_count(df) * n_pairs / heavy_groups.agg(F.sum(n_pairs)).first()[0]
    block_counts = heavy_groups.withColumn("n_cores", n_cores).selectExpr(
        *by,
        f"bigint({left_blocks}) AS left_blocks",
        f"bigint({right_blocks}) AS right_blocks",
    )
    agg_exprs = (
        "sum(left_blocks * right_blocks)",
        "max(left_blocks)",
        "max(right_blocks)",
    )
    n_tiles, max_left, max_right = block_counts.selectExpr(*agg_exprs).first()
    if by:
        return lookup(df, block_counts, by, "left").fillna(1, count_columns), (
            n_tiles,
            max_right > 1,
        )
    df = df.selectExpr(
        "*", f"{max_left} AS left_blocks", f"{max_right} AS right_blocks"
    )
    return df, (n_tiles, max_right > 1)
