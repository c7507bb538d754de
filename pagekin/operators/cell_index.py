"""Approximate nearest neighbor search that compares a query only with its nearest cells' vectors."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagekin.functions.hashing import hash_to_unit_interval
from pagekin.functions.scores import NO_SCORE_THRESHOLD
from pagekin.functions.vectors import VECTOR_FIELD_DDL, has_direction
from pagekin.kernels.arrays import (
    Columns,
    repeat_group_key,
    to_matrix,
    to_vector_array,
    normalize_rows,
)
from pagekin.kernels.kmeans import fit_centers
from pagekin.operators.arrow import map_groups, columns_except, build_schema
from pagekin.operators.matching import SimilaritySearch, drop_excess_duplicates
from pagekin.operators.skew import broadcast_if_small, lookup, rank_within_groups
from pagekin.scratch import materialize
from pagekin.sources.tables import SnapshotTable

# Target cell size for a group with ``total`` rows.
_ROWS_PER_CELL_EXPR = "least(greatest(4 * sqrt(total), 128), 4096)"
_TRAINING_ROWS_PER_CELL = 32
# Number of standard errors by which the sampled recall must exceed the target recall.
_CONFIDENCE_Z_SCORE = 2
_MIN_PROBES = 2
_INITIAL_TRIAL_PROBES = 32


@dataclass(frozen=True)
class CellIndex:
    """An index that partitions vectors into cells using one hierarchical k-means tree per group.

    The tree gains a level whenever cells would otherwise exceed their target size, so query cost
    is logarithmic in the group size. Centers are stored in a table like the vectors, and each
    level is traversed by an exact search over a cell's children, so centers are never broadcast.

    Attributes:
        centers: the group columns, ``level``, the parent ``cell``, its ``child`` and a ``vector``.
        members: all indexed rows, including duplicates, each with its leaf ``cell``.
        probes: the number of cells to search per query, as set by ``tuned``.
    """

    by: Sequence[str]
    depth: int
    centers: DataFrame
    members: DataFrame
    probes: int | None = None

    @classmethod
    def build(
        cls, vectors: DataFrame, by: Sequence[str] = (), fanout: int = 1024
    ) -> "CellIndex":
        """Index the vectors that have a direction, with at most ``fanout`` children per cell."""
        members = materialize(
            vectors.filter(has_direction("vector")).selectExpr("*", "0L AS cell")
        )
        group_sizes = members.groupBy(*by).agg(F.expr("count(*) AS total"))
        max_rows, max_cells = group_sizes.selectExpr(
            "max(total)", f"max(total / {_ROWS_PER_CELL_EXPR})"
        ).first()
        depth = math.ceil(math.log(max(max_cells or 0, 2), fanout))
        total = F.sum("count").over(Window.partitionBy(*by)) if by else F.lit(max_rows)

        levels = []
        for level in range(depth):
            n_children = f"least(ceil(pow(count / {_ROWS_PER_CELL_EXPR}, 1 / {depth - level})), {fanout})"
            cells = members.groupBy(*by, "cell").count().withColumn("total", total)
            cells = cells.selectExpr(
                *by, "cell", "count", f"{n_children} AS n_children"
            )
            centers = materialize(_fit_child_centers(members, by, cells, fanout))
            members = materialize(
                _assign_child_cells(members, centers, by, probes=1).drop(
                    "score", "rank"
                )
            )
            levels.append(centers.withColumn("level", F.lit(level)))
        return cls(by, depth, reduce(DataFrame.unionByName, levels), members)

    def save(self, path: str) -> None:
        """Save the index as a new version under ``path``."""
        spark = self.members.sparkSession
        members_table = SnapshotTable(spark, f"{path}/members")
        version = members_table.next_version()
        members_table.replace(
            self.members.sortWithinPartitions(*self.by, "cell"), version
        )
        metadata = {"by": list(self.by), "depth": self.depth, "version": version}
        metadata["probes"] = self.probes
        SnapshotTable(spark, f"{path}/centers").replace(
            self.centers.withMetadata("level", metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CellIndex":
        """Load the latest complete index under ``path``."""
        centers = SnapshotTable(spark, f"{path}/centers").read()
        metadata = centers.schema["level"].metadata
        members = SnapshotTable(spark, f"{path}/members").read(metadata["version"])
        return cls(
            metadata["by"], metadata["depth"], centers, members, metadata.get("probes")
        )

    def tuned(
        self, search: SimilaritySearch, queries: DataFrame, recall: float
    ) -> "CellIndex":
        """Return a copy with ``probes`` tuned for ``recall``. The value is saved with the index."""
        probes = self.probes_for(
            search, queries.filter(has_direction("vector")), recall
        )
        return replace(self, probes=probes)

    def matches(
        self, search: SimilaritySearch, queries: DataFrame, recall: float | None = None
    ) -> DataFrame:
        """Approximate ``search.matches`` at roughly the target ``recall``, with exact scores.

        If ``recall`` is omitted, a tuned index uses its stored ``probes`` and skips tuning.
        """
        index = replace(self, members=drop_excess_duplicates(search, self.members))
        probes = (
            self.probes
            if recall is None
            else index.tuned(search, queries, recall).probes
        )
        if probes is None:
            raise ValueError("An index that has not been tuned needs the wanted recall")
        routed = self._route(queries, probes).drop("probe")
        cell_search = replace(search, by=[*self.by, "cell"])
        candidates = cell_search.matches(materialize(routed), index.members).drop(
            "cell", "rank"
        )
        return search.rank(candidates, queries, self.members.drop("cell"))

    def probes_for(
        self, search: SimilaritySearch, queries: DataFrame, recall: float
    ) -> int:
        """Estimate the probes needed for ``recall`` from an exact search on sampled queries.

        This maintains recall on any data: poor clustering increases runtime instead.
        """
        cell_counts = (
            self.centers.filter(f"level = {self.depth - 1}").groupBy(*self.by).count()
        )
        # Exclude groups that are always searched exhaustively, as they would inflate the estimate.
        large_groups = broadcast_if_small(cell_counts.filter(f"count > {_MIN_PROBES}"))
        if large_groups.isEmpty():
            return _MIN_PROBES
        queries = (
            lookup(queries, large_groups, self.by, "left_semi") if self.by else queries
        )
        sample, exact_counts, margin = self._trial(search, queries, recall)

        join_key, probes = [
            *columns_except(queries, "vector"),
            "cell",
        ], _INITIAL_TRIAL_PROBES
        while True:
            probed_counts = exact_counts.join(
                self._route(sample, probes), join_key, "left"
            )
            hits_by_probe = dict(probed_counts.groupBy("probe").sum("count").collect())
            cumulative_hits = np.cumsum(
                [hits_by_probe.get(probe, 0) for probe in range(probes + 1)]
            )
            if (
                required_probes := cumulative_hits.searchsorted(
                    (recall + margin) * sum(hits_by_probe.values())
                )
            ) <= probes:
                return max(int(required_probes), _MIN_PROBES)
            probes *= 4

    def _trial(
        self, search: SimilaritySearch, queries: DataFrame, recall: float
    ) -> tuple[DataFrame, DataFrame, float]:
        """Return sampled queries, their exact match counts per cell and the recall margin of error.

        The sample grows until the Wilson margin, computed over queries with at least one match, is
        at most half of the allowed miss rate. The margin is zero if all queries are sampled.
        """
        id_columns = columns_except(queries, "vector")
        n_queries = queries.count()
        min_matched = (
            4 * _CONFIDENCE_Z_SCORE**2 * recall / (1 - recall)
            if recall < 1
            else n_queries
        )
        sample_size = 1.25 * min_matched + 1
        while True:
            sample = materialize(
                queries.filter(
                    hash_to_unit_interval(*id_columns) * n_queries <= sample_size
                )
            )
            exact_counts = materialize(
                search.matches(sample, self.members)
                .groupBy(*id_columns, "cell")
                .count()
            )
            if sample_size >= n_queries:
                return sample, exact_counts, 0.0
            if (
                n_matched := exact_counts.select(*id_columns).distinct().count()
            ) > min_matched:
                return (
                    sample,
                    exact_counts,
                    _CONFIDENCE_Z_SCORE * math.sqrt(recall * (1 - recall) / n_matched),
                )
            sample_size *= 4

    def _route(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return one row per query and probed cell, with the cell's 1-based rank as ``probe``."""
        id_columns = columns_except(queries, "vector")
        routed = queries.selectExpr("*", "0L AS cell")
        for level in range(self.depth):
            centers = self.centers.filter(f"level = {level}").drop("level")
            routed = _assign_child_cells(
                routed.drop("score", "rank"), centers, self.by, probes
            )
            if level > 0:
                routed = rank_within_groups(
                    routed, id_columns, [F.desc("score"), "cell"], probes
                )
        return routed.drop("score").withColumnRenamed("rank", "probe")


def _fit_child_centers(
    members: DataFrame, by: Sequence[str], cells: DataFrame, fanout: int
) -> DataFrame:
    """Fit each cell's child centers on a sample whose size is bounded by ``fanout``."""
    key = [*by, "cell"]

    def fit_cell(sample: pa.Table) -> Iterator[Columns]:
        unit_vectors = normalize_rows(to_matrix(sample.sort_by("draw")))
        centers = fit_centers(
            unit_vectors, sample["n_children"][0].as_py(), np.random.default_rng(0)
        )
        child_ids = sample["cell"][0].as_py() * fanout + np.arange(len(centers))
        center_columns = {"child": child_ids, "vector": to_vector_array(centers)}
        yield {**repeat_group_key(sample, key, len(centers)), **center_columns}

    hashed = members.select(
        *key, "vector", hash_to_unit_interval(*members.columns).alias("draw")
    )
    is_sampled = f"draw * count <= n_children * {_TRAINING_ROWS_PER_CELL}"
    sample = lookup(hashed, broadcast_if_small(cells), key).filter(is_sampled)
    return map_groups(
        sample,
        key,
        fit_cell,
        build_schema(members, key, "child bigint", VECTOR_FIELD_DDL),
    )


def _assign_child_cells(
    df: DataFrame, centers: DataFrame, by: Sequence[str], probes: int
) -> DataFrame:
    """Reassign each row from its ``cell`` to that cell's ``probes`` nearest children."""
    child_search = SimilaritySearch(
        by=[*by, "cell"], limit=probes, min_score=NO_SCORE_THRESHOLD, keep_vector=True
    )
    return (
        child_search.matches(df, centers)
        .drop("cell")
        .withColumnRenamed("child", "cell")
    )
