"""Shared framework for both inner-product searches: blocking, tiling and top-k merging.

Queries and candidates are partitioned into blocks of bounded size, and each block is indexed once.
A query block and a candidate block form a tile, which yields one sorted match list per query, so
vector pairs are never materialized as rows. Each query's lists are combined with a heap merge, in
rounds of bounded fan-in.
"""

import heapq
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import (
    Columns,
    repeat_group_key,
    rank_in_runs,
    to_list_array,
    to_matrix,
)
from pagekin.operators.arrow import map_groups, map_partitions
from pagekin.operators.skew import core_count, lookup, task_count
from pagekin.scratch import stage

Index = dict[str, np.ndarray]
# Parallel arrays of query ids, candidate ids and scores, with one element per match.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maximum number of values (vector count times dimension) per block.
BLOCK_VALUES = 2 << 20
# Blocks are not split below this size just to increase parallelism.
_MIN_BLOCK_ROWS = 512
_FAN_IN = 256
_LIST_KEY = ("query_id", "part")
_BLOCK_KEY = ("width", "block")
_TILE_KEY = ("width", "asking", "part")


def all_finite(vector: Column) -> Column:
    """Return whether no component is null, NaN or infinite, or null for a null vector."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def select_top_matches(matches: Matches, limit: int) -> Matches:
    """Return each query's top matches in order, excluding itself. Ties go to the smaller id."""
    query_ids, ids, scores = matches
    order = np.lexsort((ids, -scores, query_ids))
    order = order[query_ids[order] != ids[order]]
    order = order[rank_in_runs(query_ids[order]) < limit]
    return query_ids[order], ids[order], scores[order]


class Blocks(NamedTuple):
    """Rows partitioned into blocks of bounded size, numbered separately for each vector width.

    Attributes:
        rows: ``width``, ``block``, and either the block's vectors or an ``index`` built from them.
        counts: ``n_blocks`` for each ``width``. Some of those blocks may be empty.
    """

    rows: DataFrame
    counts: DataFrame

    @classmethod
    def hashed(cls, df: DataFrame, block_values: int, target_blocks: int) -> "Blocks":
        """Deduplicate by ``vec_id``, keeping the minimum ``vector``, and hash-partition by id."""
        vectors = df.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector"))
        vectors = stage(
            vectors.toDF("vec_id", "vector").withColumn("width", F.size("vector"))
        )
        blocks_for_size = f"ceil(count(*) * greatest(width, 16) / {int(block_values)})"
        blocks_for_parallelism = (
            f"least({target_blocks}, ceil(count(*) / {_MIN_BLOCK_ROWS}))"
        )
        n_blocks = F.expr(
            f"greatest({blocks_for_size}, {blocks_for_parallelism}) AS n_blocks"
        )
        counts = stage(vectors.groupBy("width").agg(n_blocks))
        members = lookup(vectors, counts, ["width"]).selectExpr(
            "width", "pmod(xxhash64(vec_id), n_blocks) AS block", "vec_id", "vector"
        )
        return cls(members, counts)

    def most_blocks(self) -> int:
        """Return the maximum block count across all widths."""
        return self.counts.agg(F.max("n_blocks")).first()[0] or 0

    def summarized(
        self, summarize: Callable[[pa.Table], list[Index]], *names: str
    ) -> "Blocks":
        """Aggregate each block into one row, storing the ``summarize`` outputs as named columns."""

        def summarize_block(members: pa.Table) -> Iterator[Columns]:
            values = (
                [serialize_index(index)]
                for index in summarize(members.sort_by("vec_id"))
            )
            yield repeat_group_key(members, _BLOCK_KEY, 1) | dict(
                zip(names, values, strict=True)
            )

        schema = ", ".join(
            ["width int, block bigint", *(f"{name} binary" for name in names)]
        )
        partitioned = self.rows.repartition(task_count(self.rows), *_BLOCK_KEY)
        return Blocks(
            map_groups(partitioned, _BLOCK_KEY, summarize_block, schema), self.counts
        )


def serialize_index(index: Index) -> bytes:
    """Serialize an index to bytes for storage in a binary column."""
    np.savez(buffer := io.BytesIO(), **index)
    return buffer.getvalue()


def deserialize_index(data: bytes) -> Index:
    """Deserialize an index produced by ``serialize_index``."""
    return dict(np.load(io.BytesIO(data)))


def limit_duplicate_vectors(
    members: pa.Table, max_copies: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and matrix, keeping at most ``max_copies`` copies of each vector."""
    ids = members["vec_id"].to_numpy()
    matrix = to_matrix(members)
    if max_copies and matrix.size:
        row_bytes = matrix.view(np.dtype((np.void, matrix[0].nbytes))).ravel()
        order = np.argsort(row_bytes, kind="stable")
        keep_indices = np.sort(order[rank_in_runs(row_bytes[order]) < max_copies])
        ids = ids[keep_indices]
        matrix = matrix[keep_indices]
    return ids, matrix


def replicate_to_all_tiles(asking: Blocks, stored: Blocks) -> DataFrame:
    """Replicate each ``index`` per block of the other ``side``, keyed by ``width, asking, part``."""

    def replicate(
        blocks: Blocks, other_blocks: Blocks, side: str, other_side: str
    ) -> DataFrame:
        return lookup(blocks.rows, other_blocks.counts, ["width"]).selectExpr(
            "width",
            "index",
            f"'{side}' AS side",
            f"block AS {side}",
            f"explode(sequence(0, n_blocks - 1)) AS {other_side}",
        )

    queries = replicate(asking, stored, "asking", "part")
    return queries.unionByName(replicate(stored, asking, "part", "asking"))


def map_tiles(
    tile_inputs: DataFrame,
    kernel: Callable[[pa.Table, list[Index], list[Index]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each tile and its query and candidate indexes, if it has both."""

    def process_tile(tile: pa.Table) -> Iterator[Columns]:
        indexes = {"asking": [], "part": []}
        for row in tile.to_pylist():
            indexes[row["side"]].append(deserialize_index(row["index"]))
        if all(indexes.values()):
            yield from kernel(tile, *indexes.values())

    tiles = tile_inputs.repartition(task_count(tile_inputs), *_TILE_KEY)
    return map_groups(tiles, _TILE_KEY, process_tile, schema)


@dataclass(frozen=True)
class BlockSearch:
    """A block-wise top-k search strategy.

    Attributes:
        build: builds an index from the ids and matrix of one block.
        search: takes a query index, a candidate index and a limit, and yields batches of matches.
            All matches for a query must be in the same batch and must include its top matches.
        score_type: the SQL type of the scores.
    """

    build: Callable[[np.ndarray, np.ndarray], Index]
    search: Callable[[Index, Index, int], Iterator[Matches]]
    score_type: str

    def run(
        self, queries: DataFrame, candidates: DataFrame, limit: int, block_values: int
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` given two ``vec_id, vector`` DataFrames."""
        if limit < 1:
            raise ValueError("A search returns at least one match per query")
        query_blocks = Blocks.hashed(queries, block_values, 1)
        candidate_blocks = Blocks.hashed(
            candidates, block_values, core_count(candidates)
        )
        schema = f"query_id bigint, part bigint, ids array<bigint>, scores array<{self.score_type}>"
        tile_inputs = self.tiles(query_blocks, candidate_blocks, limit)
        match_lists = map_tiles(
            tile_inputs, partial(_search_tile, self.search, limit), schema
        )
        n_parts = candidate_blocks.most_blocks()
        while n_parts > 1:
            match_lists = match_lists.withColumn("part", F.expr(f"part DIV {_FAN_IN}"))
            partitioned = match_lists.repartition(*_LIST_KEY).sortWithinPartitions(
                *_LIST_KEY
            )
            match_lists = map_partitions(
                partitioned, partial(_merge_match_lists, limit), schema
            )
            n_parts = -(-n_parts // _FAN_IN)
        return match_lists.selectExpr(
            "query_id", "posexplode(arrays_zip(ids, scores))"
        ).selectExpr(
            "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
        )

    def tiles(self, asking: Blocks, stored: Blocks, limit: int) -> DataFrame:
        """Return the query and candidate indexes of every tile. Subclasses may prune tiles."""
        build = self.build

        def build_indexes(blocks: Blocks, max_copies: int | None) -> Blocks:
            return blocks.summarized(
                lambda block: [build(*limit_duplicate_vectors(block, max_copies))],
                "index",
            )

        # Only the first `limit` copies of a vector can rank, plus one in case it is the query.
        return replicate_to_all_tiles(
            build_indexes(asking, None), build_indexes(stored, limit + 1)
        )


def _search_tile(
    search: Callable,
    limit: int,
    tile: pa.Table,
    asking: list[Index],
    stored: list[Index],
) -> Iterator[Columns]:
    top_matches = [
        select_top_matches(m, limit)
        for query_index in asking
        for m in search(query_index, *stored, limit)
    ]
    if not top_matches:
        return
    query_ids, ids, scores = map(np.concatenate, zip(*top_matches, strict=True))
    is_first = rank_in_runs(query_ids) == 0
    lengths = np.diff(np.flatnonzero(is_first), append=len(query_ids))
    yield {
        "query_id": query_ids[is_first],
        "part": pa.repeat(tile["part"][0], len(lengths)),
        "ids": to_list_array(ids, lengths),
        "scores": to_list_array(scores, lengths),
    }


def _merge_match_lists(limit: int, batches: Iterator[pa.Table]) -> Iterator[Columns]:
    """Merge consecutive sorted match lists that share the same ``query_id`` and ``part``."""

    def iter_merged_rows() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(rows, itemgetter(*_LIST_KEY)):
            runs = [zip(row["ids"], row["scores"], strict=True) for row in group]
            top_matches = islice(
                heapq.merge(*runs, key=lambda match: (-match[1], match[0])), limit
            )
            yield *key, *zip(*top_matches, strict=True)

    results = iter_merged_rows()
    while batch := list(islice(results, 1_000)):
        columns = map(list, zip(*batch, strict=True))
        yield dict(zip(("query_id", "part", "ids", "scores"), columns, strict=True))
