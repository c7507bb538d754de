"""Partition vectors into blocks by direction to prune most tiles of a large group before shuffling.

Each vector is assigned to the cone of its nearest axis. Cones are ordered so that similar ones are
adjacent, and the resulting sequence is split into equal-sized blocks. A block therefore holds
several small cones or part of a large one, and its size is bounded regardless of skew. Each row is
sent only to blocks with a cone that could contain a match. If the vectors do not cluster, it is
sent to every block, and there are as many blocks as with hash partitioning.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekin.functions.hashing import hash_to_unit_interval
from pagekin.functions.vectors import VECTOR_FIELD_DDL, has_direction
from pagekin.kernels.arrays import (
    Columns,
    repeat_group_key,
    take,
    to_list_array,
    to_matrix,
    to_vector_array,
    normalize_rows,
)
from pagekin.kernels.cones import (
    merge_block_ranges,
    order_by_nearest_neighbor,
    find_candidate_cones,
)
from pagekin.kernels.kmeans import fit_centers
from pagekin.limits import Limit
from pagekin.operators.arrow import map_groups, columns_except, build_schema
from pagekin.operators.skew import LargeGroups, join_group_columns
from pagekin.operators.tiles import Tiles, pair_tiles, assign_pair_tiles, search_tiles
from pagekin.scratch import materialize

_MAX_CONES = 1_024
_CONES_PER_BLOCK = 64
_SAMPLE_ROWS_PER_CONE = 16
_STRIP_ROWS = 2_048
# Each batch allocates several rows-by-cones matrices, so more cones mean fewer rows per batch.
_STRIP_CELLS = 1 << 18


@dataclass(frozen=True)
class Cones:
    """Each group's vectors, partitioned into blocks by direction.

    Attributes:
        table: one row per non-empty cone, with the group columns, its axis as ``vector``, the
            minimum member-to-axis cosine as ``edge``, and its position in the group's blocks.
        members: the rows whose vector has a direction, each with its ``block``.
    """

    by: Sequence[str]
    table: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, vectors: DataFrame, by: Sequence[str], block_rows: int) -> "Cones":
        """Fit the cone axes on a bounded sample and assign every row to a block.

        The sample only affects pruning efficiency. Cone bounds are computed from all rows.
        """
        axes = materialize(
            _fit_cone_axes(vectors.filter(has_direction("vector")), by, block_rows)
        )
        assigned = _map_with_cones(
            vectors, axes, by, _find_nearest_cones, "cone int", "edge double"
        )
        assigned = materialize(assigned.dropna(subset="edge"))

        group_window = Window.partitionBy(*by or [F.lit(0)])
        total = F.sum("count").over(group_window)
        layout_columns = {
            "start": F.sum("count").over(group_window.orderBy("cone")) - F.col("count"),
            "block_rows": F.ceil(total / F.ceil(total / block_rows)),
        }
        cone_stats = assigned.groupBy(*by, "cone").agg(
            F.expr("count(*) AS count"), F.expr("min(edge) AS edge")
        )
        table = materialize(
            join_group_columns(
                axes, cone_stats.withColumns(layout_columns), [*by, "cone"]
            )
        )
        with_layout = join_group_columns(
            assigned, table.drop("vector", "edge"), [*by, "cone"]
        )
        block_expr = (
            f"(start + pmod({_salt_expr(vectors)}, count)) DIV block_rows AS block"
        )
        return cls(by, table, with_layout.selectExpr(*vectors.columns, block_expr))

    def at_home(self, queries: DataFrame) -> DataFrame:
        """Assign each query to a ``block`` of its nearest cone."""

        def assign_block(rows: pa.Table, cones: pa.Table) -> Columns:
            nearest_cones = cones.take(_find_nearest_cones(rows, cones)["row"])
            start, count, block_rows = (
                nearest_cones[name].to_numpy()
                for name in ("start", "count", "block_rows")
            )
            return {"block": (start + rows["draw"].to_numpy() % count) // block_rows}

        salted = queries.selectExpr("*", f"{_salt_expr(queries)} AS draw")
        assigned = _map_with_cones(
            salted, self.table, self.by, assign_block, "block bigint"
        )
        return assigned.drop("draw").fillna({"block": 0})

    def away(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``other`` block where it could score at least ``floor``."""

        def find_block_ranges(batch: pa.Table, cones: pa.Table) -> Columns:
            unit_vectors = _to_unit_matrix(batch)
            min_scores = batch["floor"].to_numpy()
            is_candidate = find_candidate_cones(
                unit_vectors, min_scores, to_matrix(cones), cones["edge"].to_numpy()
            )
            start, count, block_rows = (
                cones[name].to_numpy() for name in ("start", "count", "block_rows")
            )
            row_indices, *bounds = merge_block_ranges(
                is_candidate, start // block_rows, (start + count - 1) // block_rows
            )
            ranges = pa.StructArray.from_arrays(bounds, ["first", "last"])
            return {
                "ranges": to_list_array(
                    ranges, np.bincount(row_indices, minlength=batch.num_rows)
                )
            }

        ranges_field = "ranges array<struct<first bigint, last bigint>>"
        blocks_expr = "flatten(transform(ranges, it -> sequence(it.first, it.last)))"
        return _map_with_cones(
            rows, self.table, self.by, find_block_ranges, ranges_field
        ).selectExpr(
            *rows.columns, f"explode(array_remove({blocks_expr}, block)) AS other"
        )


def close_pair_tiles(
    vectors: DataFrame, by: Sequence[str], id_column: str, min_score: float
) -> Tiles:
    """Build tiles like ``pair_tiles``, but allow pruning pairs that cannot reach ``min_score``."""
    tiles = pair_tiles(vectors, by, id_column)
    can_prune = tiles.n_heavy and min_score > 0
    large_groups = (
        LargeGroups.of(vectors, by, Limit.HASHED_GROUP_ROWS.of(vectors))
        if can_prune
        else None
    )
    if large_groups is None:
        return tiles
    cones = Cones.of(
        large_groups.inside(vectors), by, Limit.PAIR_BLOCK_ROWS.of(vectors)
    )
    replicas = cones.away(cones.members.withColumn("floor", F.lit(float(min_score))))
    block_assignments = cones.members.withColumn("other", F.col("block")).unionByName(
        replicas.drop("floor")
    )
    tiled_rows = assign_pair_tiles(
        block_assignments.withColumnRenamed("block", "own"), vectors.columns
    )
    small_group_tiles = pair_tiles(large_groups.outside(vectors), by, id_column)
    return Tiles(
        tiled_rows.unionByName(small_group_tiles.rows),
        by,
        tiles.n_heavy,
        is_right_split=True,
    )


def _salt_expr(rows: DataFrame) -> str:
    """Return a salt expression that spreads out a cone's rows, even those with equal vectors."""
    return f"xxhash64({', '.join(columns_except(rows, 'vector'))})"


def _fit_cone_axes(vectors: DataFrame, by: Sequence[str], block_rows: int) -> DataFrame:
    """Return the group columns, ``cone`` and axis ``vector``. A group's axes fit in one tile."""

    def fit_group(sample: pa.Table) -> Iterator[Columns]:
        unit_vectors = _to_unit_matrix(sample.sort_by("draw"))
        axes = order_by_nearest_neighbor(
            fit_centers(
                unit_vectors, sample["n_cones"][0].as_py(), np.random.default_rng(0)
            )
        )
        axis_columns = {"cone": np.arange(len(axes)), "vector": to_vector_array(axes)}
        yield {**repeat_group_key(sample, by, len(axes)), **axis_columns}

    max_cones = min(_MAX_CONES, Limit.SEARCH_BLOCK_ROWS.of(vectors))
    hashed = vectors.select(
        *by, "vector", hash_to_unit_interval(F.expr(_salt_expr(vectors))).alias("draw")
    )
    group_stats = hashed.groupBy(*by).agg(
        F.expr(
            f"least(ceil(count(*) * {_CONES_PER_BLOCK} / {block_rows}), {max_cones}) AS n_cones"
        ),
        F.expr(f"try_divide(n_cones * {_SAMPLE_ROWS_PER_CONE}, count(*)) AS share"),
        F.expr("min(draw) AS lowest_draw"),
    )
    sample = join_group_columns(hashed, group_stats, by).filter(
        "draw <= greatest(share, lowest_draw)"
    )
    return map_groups(
        sample, by, fit_group, build_schema(vectors, by, "cone int", VECTOR_FIELD_DDL)
    )


def _to_unit_matrix(rows: pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(rows).astype(np.float64, copy=False))


def _find_nearest_cones(rows: pa.Table, cones: pa.Table) -> Columns:
    """Return each row's nearest ``cone``, its index as ``row`` and their cosine as ``edge``."""
    similarities = _to_unit_matrix(rows) @ to_matrix(cones).T
    nearest = similarities.argmax(axis=1)
    return {
        "row": nearest,
        **take(cones, ["cone"], nearest),
        "edge": similarities.max(axis=1),
    }


def _map_with_cones(
    rows: DataFrame,
    cones: DataFrame,
    by: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    *extra_fields: str,
) -> DataFrame:
    """Append the columns that ``kernel`` computes from a batch of rows and their group's cones.

    Cones are shuffled to the rows' tiles rather than broadcast. The new columns are null for groups
    without cones.
    """
    input_columns = rows.columns
    extra_columns = [field.split()[0] for field in extra_fields]

    def process_tile(tile: pa.Table) -> Iterator[Columns]:
        group_cones = tile.filter(pc.invert(tile["is_left"])).sort_by("cone")
        batch_size = min(_STRIP_ROWS, _STRIP_CELLS // max(group_cones.num_rows, 1))
        for start in range(0, tile.num_rows, batch_size):
            batch = tile.slice(start, batch_size)
            batch = batch.filter(batch["is_left"])
            if batch.num_rows == 0:
                continue
            result = kernel(batch, group_cones) if group_cones.num_rows else {}
            nulls = [None] * batch.num_rows
            yield {
                **take(batch, input_columns),
                **{name: result.get(name, nulls) for name in extra_columns},
            }

    tiles = search_tiles(rows, cones, by, columns_except(rows, "vector"))
    return tiles.apply(
        process_tile, build_schema(rows, input_columns, *extra_fields), chunked=True
    )
