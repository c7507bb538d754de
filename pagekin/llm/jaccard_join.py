"""Exact Jaccard similarity join on word shingles via the grouped prefix join (Bouros et al., 2012).

1. Identical sets are deduplicated, and sets with the same size and prefix are grouped.
2. A pair of groups passes the prefix filter if their prefixes intersect early enough to reach the
   overlap required for their sizes.
3. Candidate pairs are expanded into their members, which are verified on their full sets.

Near-duplicates would make step 2 produce a quadratic number of rows. Each group is therefore
assigned a leader, the most typical set its prefix intersects, and groups with the same leader form
a cluster (the ``circle`` column). Spark filters cluster pairs using the loosest bounds of their
groups and splits the remaining pairs into bounded tiles, where steps 2 and 3 run on arrays. Pages
from the same template all have intersecting prefixes, so each tile first prunes pairs with a bitmap
filter of a few machine words per set (Sandes et al., 2020).

Shingles are compared by 64-bit hash. Text is lowercased (A-Z only) and split on ASCII whitespace.
A text shorter than the shingle width yields a single shingle of all its words. Null or blank text
has an empty set and matches nothing, and rows with a null ``doc_id`` match nothing either. Rows
that share a ``doc_id`` are versions of one document, which gets the links of all of them. Empty
input gives an empty result.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.kernels.arrays import Columns, InvertedIndex, column
from pagekin.llm.components import find_connected_components
from pagekin.llm.shingles import build_shingle_profiles
from pagekin.llm.words import spans
from pagekin.operators.arrow import map_groups
from pagekin.operators.skew import (
    broadcast_if_small,
    lookup,
    rank_within_groups,
    filter_by_keys,
)
from pagekin.scratch import stage

TILE_SHINGLES = 200_000
# Fixed weight added to each set's shingle count, which bounds the number of sets per tile.
_SET_WEIGHT = 100
# Once a grid exceeds _FULL_GRID tiles per side, tiles grow by a factor of up to _MOST_GROWTH.
_FULL_GRID, _MOST_GROWTH = 4, 8
# Bitmap bits allocated for each shingle by which two linked sets may differ.
_BITS_PER_DIFFERENCE = 8
_PREFIX_EXPR = "slice(shared, 1, n_prefix)"


def find_near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Documents are linked when
    the Jaccard similarity of their ``width``-word shingle sets is greater than or equal to
    ``threshold``. Pairs already known to be connected skip verification, so a cluster of
    near-duplicates of one original takes linear time. See the module docstring for edge cases.
    Other columns are ignored, and ``tile_shingles`` only controls task size.
    """
    ratio = _threshold_to_fraction(width, threshold)
    profiles, sets = _build_distinct_sets(docs, width, ratio)
    members = stage(_verify_against_leaders(_assign_leaders(sets), sets, ratio))
    links = (
        _find_links_by_tile(members, ratio, tile_shingles, every_link=False)
        .select("doc_id", "other_id")
        .union(members.select("doc_id", "vertex"))
        .union(_map_docs_to_representatives(profiles, sets))
    )
    return lookup(
        profiles, find_connected_components(links), ["doc_id"], "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets and map documents to their representatives.

    Returns:
        The pairs as ``doc_id, other_id, jaccard``, with the lower id first and each set represented
        by its smallest id; and ``doc_id, representative_id`` for every document that has an
        identical set or may have a similar one. Unlike components, pairs can grow quadratically.
    """
    ratio = _threshold_to_fraction(width, threshold)
    profiles, sets = _build_distinct_sets(docs, width, ratio)
    cluster_expr = "named_struct('leader', leader, 'is_settled', false) AS circle"
    members = stage(
        _assign_leaders(sets).selectExpr("*", cluster_expr, "doc_id AS vertex")
    )
    pairs = _find_links_by_tile(members, ratio, tile_shingles, every_link=True)
    return pairs.distinct(), _map_docs_to_representatives(profiles, sets).distinct()


def count_links(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Return ``doc_id, n_links`` from ``find_similar_pairs`` output, counting exact duplicates."""
    copy_counts = (
        membership.groupBy("representative_id").count().toDF("other_id", "n_copies")
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) (own, other_id)"
    )
    neighbors = lookup(
        symmetric_pairs.union(copy_counts.select("other_id", "other_id")),
        copy_counts,
        ["other_id"],
    )
    link_counts = (
        neighbors.groupBy("own")
        .agg(F.sum("n_copies") - 1)
        .toDF("representative_id", "n_links")
    )
    return lookup(membership, link_counts, ["representative_id"]).select(
        "doc_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    components = find_near_duplicate_components(docs, width, threshold).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = components.groupBy("doc_id").agg(
        F.expr("min(component_id) = doc_id AS is_first"), F.expr("count(*) AS n_rows")
    )
    affected_ids = broadcast_if_small(
        stage(id_stats.filter("NOT is_first OR n_rows > 1"))
    )
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    duplicate_id_rows = filter_by_keys(
        rows, affected_ids.filter("is_first").select("doc_id")
    )
    deduplicated_rows = rank_within_groups(
        duplicate_id_rows, ["doc_id"], ["row.text"], limit=1
    )
    unaffected_rows = lookup(rows, affected_ids, ["doc_id"], "left_anti")
    return unaffected_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _threshold_to_fraction(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies in (0, 1]"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_threshold(overlap, total_size, ratio: Fraction):
    """Check the Jaccard threshold given two sets' overlap and total size, as columns or arrays."""
    return (
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )


def _build_distinct_sets(
    docs: DataFrame, width: int, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return per-row profiles and the distinct linkable sets with their smallest id and group."""
    profiles = stage(build_shingle_profiles(docs, width, ratio))
    set_columns = [F.first(name).alias(name) for name in ("size", "shared", "n_prefix")]
    sets = (
        _filter_linkable_profiles(profiles)
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *set_columns)
    )
    return profiles, stage(
        sets.selectExpr("*", f"xxhash64(size, {_PREFIX_EXPR}) AS group_id")
    )


def _filter_linkable_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.filter("set_id IS NOT NULL AND doc_id IS NOT NULL")


def _map_docs_to_representatives(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    representatives = sets.selectExpr("set_id", "doc_id AS representative_id")
    membership = lookup(
        _filter_linkable_profiles(profiles), representatives, ["set_id"]
    )
    return membership.select("doc_id", "representative_id")


def _assign_leaders(sets: DataFrame) -> DataFrame:
    """Return the sets whose prefix intersects another set's, each with its group's ``leader``.

    The leader is the set with the fewest unshared shingles, typically the original document in a
    cluster of near-duplicates.
    """
    groups = sets.groupBy("group_id", F.expr(f"{_PREFIX_EXPR} AS prefix")).agg(
        F.expr("min(struct(size - size(shared) AS n_own, doc_id)) AS best"),
        F.expr("count(*) AS n_sets"),
    )
    postings = groups.selectExpr(
        "explode(prefix) AS shingle", "group_id", "best", "n_sets"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(best) AS best"), F.expr("sum(n_sets) AS n_sets")
    )
    shared_postings = lookup(
        postings.select("shingle", "group_id"),
        shingle_stats.filter("n_sets > 1"),
        ["shingle"],
    )
    leaders = shared_postings.groupBy("group_id").agg(
        F.expr("min(best).doc_id AS leader")
    )
    return lookup(sets, leaders, ["group_id"])


def _verify_against_leaders(
    members: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Verify each set against its leader and merge matching sets into the leader's ``vertex``."""
    leaders = (
        sets.selectExpr(
            "doc_id AS leader", "size AS leader_size", "shared AS leader_shared"
        )
        .join(members.select("leader").distinct(), "leader", "left_semi")
        .groupBy("leader")
        .agg(F.expr("max(struct(leader_size, leader_shared)) AS led_by"))
    )
    overlap = F.expr("bigint(size(array_intersect(shared, led_by.leader_shared)))")
    matches_leader = _meets_threshold(
        overlap, F.expr("size + led_by.leader_size"), ratio
    )
    return (
        lookup(members, leaders, ["leader"])
        .withColumn("circle", F.struct("leader", matches_leader.alias("is_settled")))
        .selectExpr("*", "if(circle.is_settled, leader, doc_id) AS vertex")
        .drop("led_by")
    )


def _find_candidate_cluster_pairs(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the cluster pairs ``one, other`` whose groups may pass the prefix filter."""
    postings = members.selectExpr(
        "circle",
        "size",
        "size(shared) AS n_shared",
        f"posexplode({_PREFIX_EXPR}) AS (place, shingle)",
    )
    bounds = postings.groupBy("shingle", "circle").agg(
        F.expr("min(size) AS size"), F.expr("bigint(max(n_shared - place)) AS rest")
    )
    left, right = (
        bounds.toDF("shingle", side, f"{side}_size", f"{side}_rest")
        for side in ("one", "other")
    )
    max_overlap = F.least("one_rest", "other_rest")
    min_total_size = F.expr("one_size + other_size")
    return (
        left.join(right, "shingle")
        .filter("one < other OR (one = other AND NOT one.is_settled)")
        .filter(_meets_threshold(max_overlap, min_total_size, ratio))
        .select("one", "other")
        .distinct()
    )


def _find_links_by_tile(
    members: DataFrame, ratio: Fraction, tile_shingles: int, every_link: bool
) -> DataFrame:
    """Find links between vertices by joining candidate cluster pairs on a grid of tiles.

    In each pair, the cluster with the larger weight is the build side (``host``) and the other is
    the probe side (``guest``).
    """
    weights = members.groupBy("circle").agg(F.sum(F.size("shared") + _SET_WEIGHT))
    pairs = _find_candidate_cluster_pairs(members, ratio)
    for side in ("one", "other"):
        pairs = lookup(pairs, weights.toDF(side, f"{side}_weight"), [side])
    side_structs = ", ".join(
        f"struct({side}_weight AS weight, {side} AS circle)"
        for side in ("one", "other")
    )
    oriented_pairs = stage(
        pairs.selectExpr(
            f"greatest({side_structs}) AS host", f"least({side_structs}) AS guest"
        ).selectExpr(
            "host.circle AS host",
            "host.weight AS host_weight",
            "guest.circle",
            "guest.weight",
        )
    )
    target_tile_size = f"least(max(host_weight), sum(weight)) / {_FULL_GRID}"
    tile_size = f"least(greatest({target_tile_size}, {int(tile_shingles)}), {_MOST_GROWTH * tile_shingles})"
    grids = oriented_pairs.groupBy("host").agg(
        F.expr(f"ceil(max(host_weight) / {tile_size}) AS n_rows"),
        F.expr(f"ceil(sum(weight) / {tile_size}) AS n_columns"),
    )

    common_columns = ["host", "vertex", "size", "shared", "n_prefix", "group_id"]
    build_side = lookup(
        members, grids.withColumn("circle", F.col("host")), ["circle"]
    ).selectExpr(
        *common_columns,
        "true AS is_host",
        "pmod(xxhash64(set_id), n_rows) AS tile_row",
        "explode(sequence(0, n_columns - 1)) AS tile_column",
    )
    probe_side = members.join(
        lookup(oriented_pairs, grids, ["host"]), "circle"
    ).selectExpr(
        *common_columns,
        "false AS is_host",
        "explode(sequence(0, n_rows - 1)) AS tile_row",
        "pmod(xxhash64(set_id), n_columns) AS tile_column",
    )
    return map_groups(
        build_side.unionByName(probe_side),
        ["host", "tile_row", "tile_column"],
        partial(_join_tile, ratio, every_link),
        "doc_id bigint, other_id bigint, jaccard double",
    )


class _Tile:
    """A tile's dictionary-encoded shingle sets, split into build (host) and probe (guest) sides."""

    def __init__(self, tile: pa.Table, ratio: Fraction):
        shared = column(tile, "shared")
        encoded = shared.flatten().dictionary_encode()
        self._ratio = ratio
        self._codes = encoded.indices.to_numpy()
        self._lengths = shared.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._is_marked = np.zeros(len(encoded.dictionary), dtype=bool)
        self.sizes, self._n_prefix, self._groups, is_build_side = (
            tile[name].to_numpy()
            for name in ("size", "n_prefix", "group_id", "is_host")
        )
        self.hosts = np.flatnonzero(is_build_side)
        self._guests = np.flatnonzero(~is_build_side)
        self._bitmaps = self._make_bitmaps()
        self._host_bitmaps = self._bitmaps[:, self.hosts].copy()
        self._index_host_groups()

    def guest_groups(self) -> list[np.ndarray]:
        """Return the row indices of each probe-side group."""
        probe_rows = self._guests[np.argsort(self._groups[self._guests])]
        return np.split(
            probe_rows, np.unique(self._groups[probe_rows], return_index=True)[1]
        )[1:]

    def hosts_alike(self, row: int) -> np.ndarray:
        """Return the build-side rows that pass the bitmap filter for ``row``."""
        differing_bits = np.bitwise_count(
            self._host_bitmaps ^ self._bitmaps[:, row, None]
        )
        lengths = self._lengths[row] + self._lengths[self.hosts]
        max_overlaps = (lengths - differing_bits.sum(axis=0, dtype=np.int32)) >> 1
        total_sizes = self.sizes[row] + self.sizes[self.hosts]
        return self.hosts[_meets_threshold(max_overlaps, total_sizes, self._ratio)]

    def hosts_passing(self, probe_row: int) -> np.ndarray:
        """Return a row mask of the build-side groups passing the prefix filter for ``probe_row``."""
        positions, matched_entries = self._index.join(
            self._set(probe_row)[: self._n_prefix[probe_row]]
        )
        max_overlaps = np.minimum(
            self._lengths[probe_row] - positions, self._entry_rests[matched_entries]
        )
        matched_rows = self._entry_heads[matched_entries]
        prefix_mask = np.zeros(len(self.sizes), dtype=bool)
        total_sizes = self.sizes[probe_row] + self.sizes[matched_rows]
        prefix_mask[
            matched_rows[_meets_threshold(max_overlaps, total_sizes, self._ratio)]
        ] = True
        return prefix_mask[self._heads]

    def _index_host_groups(self) -> None:
        """Build an inverted index on the prefix of one representative per build-side group."""
        groups = np.unique_all(self._groups[self.hosts])
        representatives, self._heads = self.hosts[groups.indices], np.arange(
            len(self.sizes)
        )
        self._heads[self.hosts] = representatives[groups.inverse_indices]
        entries = spans(self._starts[representatives], self._n_prefix[representatives])
        self._entry_heads = np.repeat(representatives, self._n_prefix[representatives])
        self._entry_rests = (self._starts + self._lengths)[self._entry_heads] - entries
        self._index = InvertedIndex(self._codes[entries], len(self._is_marked))

    def _make_bitmaps(self) -> np.ndarray:
        """Build one bitmap per set, indexed by (word, row).

        The Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
        """
        allowed_differences = (
            2 * self._lengths.mean() * float((1 - self._ratio) / (1 + self._ratio))
        )
        n_words = int(_BITS_PER_DIFFERENCE * allowed_differences) // 64 + 1
        bitmaps = np.zeros((n_words, len(self.sizes)), np.uint64)
        rows = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self._lengths)
        flat_indices = self._codes // 64 % len(bitmaps) * len(self.sizes) + rows
        np.bitwise_or.at(
            bitmaps.ravel(),
            flat_indices,
            np.uint64(1) << (self._codes % 64).astype("u1"),
        )
        return bitmaps

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that ``row`` has in common with each candidate."""
        lengths = self._lengths[candidates]
        self._is_marked[self._set(row)] = True
        is_common = self._is_marked[
            self._codes[spans(self._starts[candidates], lengths)]
        ]
        self._is_marked[self._set(row)] = False
        return np.add.reduceat(is_common, np.cumsum(lengths) - lengths, dtype=np.int64)

    def _set(self, row: int) -> np.ndarray:
        return self._codes[self._starts[row] : self._starts[row] + self._lengths[row]]


def _join_tile(ratio: Fraction, every_link: bool, rows: pa.Table) -> Iterator[Columns]:
    """Yield all of the tile's links if ``every_link``, otherwise enough to preserve connectivity."""
    tile = _Tile(rows, ratio)
    vertices = rows["vertex"].to_numpy()
    components = vertices.copy()
    for probe_rows in tile.guest_groups():
        prefix_mask = None
        for probe_row in probe_rows:
            candidates = tile.hosts_alike(probe_row)
            if (
                len(
                    candidates := candidates[
                        components[candidates] != components[probe_row]
                    ]
                )
                == 0
            ):
                continue
            prefix_mask = (
                tile.hosts_passing(probe_row) if prefix_mask is None else prefix_mask
            )
            if len(candidates := candidates[prefix_mask[candidates]]) == 0:
                continue
            overlaps = tile.overlaps(probe_row, candidates)
            total_sizes = tile.sizes[probe_row] + tile.sizes[candidates]
            matches = np.flatnonzero(_meets_threshold(overlaps, total_sizes, ratio))
            if len(matches) == 0:
                continue
            if not every_link:
                merged_components, first_indices = np.unique(
                    components[candidates[matches]], return_index=True
                )
                components[np.isin(components, merged_components)] = components[
                    probe_row
                ]
                matches = matches[first_indices]
            yield {
                "doc_id": np.minimum(
                    vertices[probe_row], vertices[candidates[matches]]
                ),
                "other_id": np.maximum(
                    vertices[probe_row], vertices[candidates[matches]]
                ),
                "jaccard": overlaps[matches] / (total_sizes - overlaps)[matches],
            }
