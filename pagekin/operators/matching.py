"""Exact similarity search: find the highest-scoring candidates in each query's group."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.scores import MIN_POSITIVE_SCORE, quantize_score
from pagekin.kernels.arrays import Columns, column, sort_table, take, to_list_array
from pagekin.kernels.cosines import vector_cosines
from pagekin.kernels.neighbor_text import format_neighbors
from pagekin.kernels.ranking import (
    ExclusionFilter,
    MatchCriteria,
    ValidityFilter,
    Patch,
    merge_ranked_lists,
)
from pagekin.kernels.word_counts import word_count_cosines
from pagekin.limits import Limit
from pagekin.operators.arrow import map_batches, columns_except, build_schema
from pagekin.operators.cones import Cones
from pagekin.operators.skew import LargeGroups, rank_within_groups, split_by_group_size
from pagekin.operators.tiles import Tiles, expand_shared_rows, search_tiles
from pagekin.scratch import materialize

ListFormatter = Callable[[pa.ListArray], pa.Array]

# Direction-based blocks target this fraction of a tile's side, since their sizes vary randomly.
_BLOCK_FILL_RATIO = 0.9


@dataclass(frozen=True)
class SimilarityMeasure:
    """Defines how a query is scored against a candidate.

    Attributes:
        column: the column to compare.
        kernel: scores the queries and candidates of one tile.
        outputs: the schema of the kernel's output, starting with ``score``.
        row_weight: an SQL expression for a row's relative size in a tile.
    """

    column: str
    kernel: Callable[[pa.Table, pa.Table, MatchCriteria], Iterator[Patch]]
    outputs: str = "score double"
    row_weight: str = "1"


VECTOR_COSINE = SimilarityMeasure("vector", vector_cosines)
WORD_COUNT_COSINE = SimilarityMeasure(
    "text",
    word_count_cosines,
    "score double, shared_words bigint",
    "2 + octet_length(text) / 400",
)


@dataclass(frozen=True)
class SimilaritySearch:
    """A configured search. Scores are compared to nine decimals; ties go to the lower candidate id.

    Queries and candidates both contain the ``by`` columns and the measure's column, usually
    ``vector``. Their other columns must have distinct names; they identify the rows and pass
    through to the result. Those of the candidates also break ties, in column order. Both inputs are
    read more than once, so pass tables or materialized DataFrames.

    Attributes:
        by: the join keys; a query is compared only with candidates that match on these columns.
        limit: the maximum number of matches per query, or None for all.
        min_score: the lowest score to keep.
        differ: maps a query column to a candidate column that must not equal it. If the query
            column is an array, the candidate column must not be among its elements.
        measure: how a pair is scored.
        keep_vector: whether to keep the queries' compared column in the result.
        at_query_time: whether a query is compared only with candidates whose validity interval
            ``[since, until)`` contains its ``time``.
        same_rows: whether this is a self-join, i.e. the candidates are the queries with columns
            renamed as in ``differ``. A row on both sides of a tile is then shuffled only once.
    """

    by: Sequence[str] = ()
    limit: int | None = None
    min_score: float = MIN_POSITIVE_SCORE
    differ: Mapping[str, str] = field(default_factory=dict)
    measure: SimilarityMeasure = VECTOR_COSINE
    keep_vector: bool = False
    at_query_time: bool = False
    same_rows: bool = False

    def __post_init__(self):
        if self.limit is not None and self.limit < 1:
            raise ValueError(
                f"The number of matches must be at least 1, not {self.limit}"
            )
        if not -1 <= self.min_score <= 1:
            raise ValueError(
                f"The minimum score must lie in [-1, 1], not {self.min_score}"
            )

    def matches(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return one row per query and match, with its ``score`` and 1-based ``rank``."""
        match_lists = self.lists(queries, candidates)
        key_cols = columns_except(match_lists, "matches")
        exploded = match_lists.selectExpr(
            *key_cols, "posexplode(matches) AS (place, match)"
        )
        return exploded.selectExpr(*key_cols, "match.*", "place + 1 AS rank")

    def lists(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        to_text: ListFormatter | None = None,
    ) -> DataFrame:
        """Return one row per query with its ``matches`` array, best first and possibly empty.

        ``to_text`` formats each array as a string, within the tile's task where possible. If the
        candidates span several tiles, each tile's array is shuffled as one value and then merged.
        """
        tiles = self._tiles(queries, candidates)
        large_groups = (
            self._worth_steering(queries, candidates) if tiles.is_right_split else None
        )
        if large_groups is None:
            return self._in_tiles(tiles, queries, candidates, to_text)
        partial_lists = self._by_direction(
            large_groups.inside(queries), large_groups.inside(candidates)
        )
        small_inputs = large_groups.outside(queries), large_groups.outside(candidates)
        small_lists = self._in_tiles(self._tiles(*small_inputs), *small_inputs, to_text)
        return small_lists.unionByName(
            self._merged(partial_lists, queries, candidates, to_text)
        )

    def rank(
        self, scored_pairs: DataFrame, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Rank and limit scored pairs combined from several partial searches, per query."""
        order_by = [quantize_score("score").desc(), *self._ids(candidates)]
        return rank_within_groups(
            scored_pairs, [*self._ids(queries), *self.by], order_by, self.limit
        )

    @property
    def _is_selective(self) -> bool:
        return self.limit is not None or self.min_score > MIN_POSITIVE_SCORE

    def _in_tiles(
        self,
        tiles: Tiles,
        queries: DataFrame,
        candidates: DataFrame,
        to_text: ListFormatter | None,
    ) -> DataFrame:
        """Search all tiles and return one match list per query."""
        if not tiles.is_right_split:
            return self._search(tiles, queries, candidates, to_text)
        return self._merged(
            self._search(tiles, queries, candidates), queries, candidates, to_text
        )

    def _worth_steering(
        self, queries: DataFrame, candidates: DataFrame
    ) -> LargeGroups | None:
        """Return the groups large enough on both sides to benefit from blocking by direction."""
        if not self._is_selective or self.measure != VECTOR_COSINE:
            return None
        max_rows = Limit.HASHED_GROUP_ROWS.of(queries)
        large_groups = LargeGroups.of(candidates, self.by, max_rows)
        return large_groups and LargeGroups.of(
            large_groups.inside(queries), self.by, max_rows
        )

    def _by_direction(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return one or more partial lists per query, pruning blocks that cannot contain a match.

        Each query first searches its home block, the one for its own direction. Its k-th best score
        there (or ``min_score`` if there is none) is a lower bound for its final list, so it then
        probes only the other blocks that could reach that bound.
        """
        has_array_exclusions = any(
            dict(queries.dtypes)[name].startswith("array") for name in self.differ
        )
        if not has_array_exclusions and not self.at_query_time:
            candidates = drop_excess_duplicates(self, candidates)
        block_rows = math.ceil(_BLOCK_FILL_RATIO * Limit.SEARCH_BLOCK_ROWS.of(queries))
        cones = Cones.of(candidates, self.by, block_rows)
        block_search = replace(self, by=[*self.by, "block"], same_rows=False)

        inputs = materialize(cones.at_home(queries)), cones.members
        home_search = replace(block_search, keep_vector=True)
        home_matches = materialize(
            home_search._in_tiles(home_search._tiles(*inputs), *inputs, None)
        )
        kth_score_expr = (
            f"get(matches, {self.limit - 1}).score" if self.limit else "NULL"
        )
        lower_bound = F.coalesce(F.expr(kth_score_expr), F.lit(float(self.min_score)))
        probes = cones.away(
            home_matches.withColumn("floor", lower_bound).drop("matches")
        )
        probes = materialize(probes.withColumn("block", F.col("other")).drop("other"))

        probed_blocks = LargeGroups.of(probes, block_search.by, 0)
        home_lists = home_matches.select(*self._kept(queries), "matches")
        if probed_blocks is None:
            return home_lists
        inputs = probes, probed_blocks.inside(cones.members)
        probe_lists = block_search._search(
            block_search._tiles(*inputs), *inputs, floor="floor"
        )
        return home_lists.unionByName(
            probe_lists.filter("size(matches) > 0").select(*home_lists.columns)
        )

    def _merged(
        self,
        partial_lists: DataFrame,
        queries: DataFrame,
        candidates: DataFrame,
        to_text: ListFormatter | None,
    ) -> DataFrame:
        """Merge each query's partial match lists into one."""
        key_cols = columns_except(partial_lists, "matches")
        limit = self.limit
        candidate_ids = self._ids(candidates)

        def merge_batch(batch: pa.Table) -> Columns:
            matches = merge_ranked_lists(column(batch, "matches"), candidate_ids, limit)
            return {
                **take(batch, key_cols),
                "matches": to_text(matches) if to_text else matches,
            }

        # Repartition first: a query appears once per tile, so map-side aggregation would not help.
        by_query = partial_lists.repartition(*self._ids(queries), *self.by).groupBy(
            *key_cols
        )
        collected = by_query.agg(F.expr("collect_list(matches) AS matches"))
        matches_type = "string" if to_text else dict(partial_lists.dtypes)["matches"]
        return map_batches(
            collected,
            merge_batch,
            build_schema(partial_lists, key_cols, f"matches {matches_type}"),
        )

    def _kept(self, queries: DataFrame) -> list[str]:
        """Return the query columns that pass through to the result."""
        return (
            queries.columns
            if self.keep_vector
            else columns_except(queries, self.measure.column)
        )

    def _ids(self, df: DataFrame) -> list[str]:
        """Return the columns that identify a row within its group."""
        array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
        return columns_except(df, *self.by, self.measure.column, *array_cols)

    def _tiles(self, queries: DataFrame, candidates: DataFrame) -> Tiles:
        id_cols = [*self._ids(queries), *self._ids(candidates)]
        # Merging full lists shuffles every pair, so their candidates are split at a higher limit.
        row_limit = (
            Limit.SEARCH_BLOCK_ROWS if self._is_selective else Limit.FULL_LIST_ROWS
        )
        weight_expr = self.measure.row_weight
        return search_tiles(
            queries,
            candidates,
            self.by,
            id_cols,
            weight_expr,
            row_limit,
            self.same_rows,
        )

    def _search(
        self,
        tiles: Tiles,
        queries: DataFrame,
        candidates: DataFrame,
        to_text: ListFormatter | None = None,
        floor: str | None = None,
    ) -> DataFrame:
        """Return one row per query and tile, with the query's top ``matches`` in that tile.

        ``floor`` is the name of a query column that holds a per-query minimum score.
        """
        passthrough_cols = self._kept(queries)
        candidate_ids = self._ids(candidates)
        criteria = MatchCriteria(self.min_score, self.limit)
        scoring_args = self.measure, criteria, self.differ, self.at_query_time
        tile_search = _TileSearch(
            *scoring_args,
            passthrough_cols,
            candidate_ids,
            to_text,
            floor,
            self.same_rows,
        )
        match_schema = build_schema(candidates, candidate_ids, self.measure.outputs)
        matches_field = (
            "matches string" if to_text else f"matches array<struct<{match_schema}>>"
        )
        return tiles.apply(
            tile_search.lists,
            build_schema(queries, passthrough_cols, matches_field),
            chunked=True,
        )


@dataclass(frozen=True)
class _TileSearch:
    """The per-tile search logic that is serialized and sent to the executors."""

    measure: SimilarityMeasure
    goal: MatchCriteria
    differ: Mapping[str, str]
    at_query_time: bool
    kept: Sequence[str]
    candidate_ids: Sequence[str]
    to_text: ListFormatter | None
    floor: str | None
    same_rows: bool = False

    def lists(self, tile: pa.Table) -> Iterator[Columns]:
        """Yield the tile's queries in batches, each query with its ``matches``."""
        queries, candidates = self._sides(tile)
        del tile
        if queries.num_rows == 0 or candidates.num_rows == 0:
            empty_matches = ["" if self.to_text else []] * queries.num_rows
            yield {**take(queries, self.kept), "matches": empty_matches}
            return
        criteria = self._goal_of(queries, candidates)
        patches = self.measure.kernel(queries, candidates, criteria)
        for query_indices, candidate_indices, values in (
            band for patch in patches for band in patch.bands()
        ):
            top_rows, top_cols = criteria.best_cells(
                values["score"], query_indices, candidate_indices
            )
            fields = take(candidates, self.candidate_ids, candidate_indices[top_cols])
            fields.update(
                {name: matrix[top_rows, top_cols] for name, matrix in values.items()}
            )
            matches = pa.StructArray.from_arrays(fields.values(), names=list(fields))
            matches = to_list_array(
                matches, np.bincount(top_rows, minlength=len(query_indices))
            )
            matches = self.to_text(matches) if self.to_text else matches
            yield {**take(queries, self.kept, query_indices), "matches": matches}

    def _sides(self, tile: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the queries and the id-sorted candidates as views of a single copy of the tile."""
        sort_keys = [(name, "ascending") for name in self.candidate_ids]
        if self.same_rows:
            for query_col, candidate_col in self.differ.items():
                tile = tile.append_column(candidate_col, tile[query_col])
            if all(
                column(tile, flag_col).false_count == 0
                for flag_col in ("is_left", "is_right")
            ):
                sorted_tile = sort_table(tile, sort_keys)
                return sorted_tile, sorted_tile
            tile = expand_shared_rows(tile)
        sorted_tile = sort_table(tile, [("is_left", "descending"), *sort_keys])
        n_queries = column(tile, "is_left").true_count
        return sorted_tile[:n_queries], sorted_tile[n_queries:]

    def _goal_of(self, queries: pa.Table, candidates: pa.Table) -> MatchCriteria:
        exclusions = [
            ExclusionFilter(
                column(queries, query_col), column(candidates, candidate_col)
            )
            for query_col, candidate_col in self.differ.items()
        ]
        if self.at_query_time:
            time_columns = queries["time"], candidates["since"], candidates["until"]
            exclusions.append(
                ValidityFilter(*(timestamps.to_numpy() for timestamps in time_columns))
            )
        min_scores = queries[self.floor].to_numpy() if self.floor else None
        return self.goal._replace(exclusions=exclusions, floors=min_scores)


def drop_excess_duplicates(
    search: SimilaritySearch, candidates: DataFrame
) -> DataFrame:
    """Drop duplicate vectors that can never appear in the results of a top-k search.

    Ties go to the lower ids, so only the first few duplicates of a vector can be a match. Without
    this step, all duplicates would land in the same block and be compared pairwise.
    """
    if search.limit is None:
        return candidates
    id_cols = columns_except(candidates, *search.by, "vector", "cell")

    def limit_duplicates(df: DataFrame, extra_keys: list[str], limit: int) -> DataFrame:
        return rank_within_groups(
            df, ["fingerprint", "vector", *search.by, *extra_keys], id_cols, limit
        ).drop("rank")

    # The hash only detects large groups. Duplicates are identified by comparing full vectors.
    max_duplicates = (len(search.differ) + 1) * (search.limit + 1)
    hashed = candidates.withColumn("fingerprint", F.xxhash64("vector"))
    small_df, large_df = split_by_group_size(
        hashed, [*search.by, "fingerprint"], max_duplicates
    )
    if large_df is None:
        return candidates
    # A query may exclude all duplicates that share a value, so no one value may fill every slot.
    for candidate_col in search.differ.values():
        if [candidate_col] != id_cols:
            large_df = limit_duplicates(large_df, [candidate_col], search.limit + 1)
    return small_df.unionByName(
        materialize(limit_duplicates(large_df, [], max_duplicates))
    ).drop("fingerprint")


def neighbor_search(limit: int | None = None, **options) -> SimilaritySearch:
    """Build a search that matches each document against the others in its workspace."""
    return SimilaritySearch(
        by=["workspace"], limit=limit, differ={"doc_id": "neighbor_id"}, **options
    )


def as_candidates(documents: DataFrame) -> DataFrame:
    """Rename ``doc_id`` to ``neighbor_id`` so the documents can be used as candidates."""
    return documents.withColumnRenamed("doc_id", "neighbor_id")


def neighbors(
    vectors: DataFrame, limit: int | None = None, min_score: float = MIN_POSITIVE_SCORE
) -> DataFrame:
    """Each document's neighbors as ``workspace, doc_id, neighbor_id, score, rank``."""
    vectors = vectors.select("workspace", "doc_id", "vector")
    return neighbor_search(limit, min_score=min_score).matches(
        vectors, as_candidates(vectors)
    )


def neighbor_ids(vectors: DataFrame, limit: int) -> DataFrame:
    """Return every document with ``links``, an array of its nearest neighbors' ids, best first."""
    vectors = vectors.select("workspace", "doc_id", "vector")
    match_lists = neighbor_search(limit, same_rows=True).lists(
        vectors, as_candidates(vectors)
    )
    return match_lists.selectExpr("workspace", "doc_id", "matches.neighbor_id AS links")


def neighbor_lists(
    vectors: DataFrame, limit: int | None = None, min_score: float = MIN_POSITIVE_SCORE
) -> DataFrame:
    """Return every document with its ``neighbors`` in the published text format; empty if none."""
    vectors = vectors.select("workspace", "doc_id", "vector")
    search = neighbor_search(limit, min_score=min_score, same_rows=True)
    match_lists = search.lists(vectors, as_candidates(vectors), format_neighbors)
    return match_lists.withColumnRenamed("matches", "neighbors")
