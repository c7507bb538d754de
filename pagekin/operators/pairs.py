"""All-pairs similarity operators over the unordered document pairs of each workspace.

Each tile of pairs is scored and reduced within its task, so only the results are emitted as rows.
The input, ``workspace, doc_id, vector``, is read more than once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagekin.functions.scores import NO_SCORE_THRESHOLD, SCORE_SCALE, quantize_score
from pagekin.functions.vectors import has_direction
from pagekin.kernels.arrays import (
    Columns,
    column,
    repeat_group_key,
    to_matrix,
    normalize_rows,
)
from pagekin.kernels.cosines import iter_cosine_patches
from pagekin.kernels.forest import (
    argsort_edges_by_score,
    spanning_forest_from_edges,
    spanning_forest_from_matrix,
)
from pagekin.kernels.ranking import NO_SCORE, MatchCriteria, Patch, quantize_scores
from pagekin.kernels.screening import CandidatePrefilter, should_prefilter
from pagekin.operators.arrow import map_groups, build_schema
from pagekin.operators.cones import close_pair_tiles
from pagekin.operators.copies import deduplicate_vectors
from pagekin.operators.hyperplanes import hyperplane_buckets
from pagekin.operators.skew import broadcast_if_small, lookup
from pagekin.operators.tiles import pair_tiles
from pagekin.scratch import materialize

_PATCH_SIZE = 1024
_SCORES_PER_BLOCK = 1000


class _Pairs(NamedTuple):
    """Scored document pairs, stored as row indices into a tile sorted by document id."""

    lower: np.ndarray
    higher: np.ndarray
    score: np.ndarray

    @classmethod
    def at(cls, patch: Patch, row: np.ndarray, col: np.ndarray) -> "_Pairs":
        left, right = patch.rows[row], patch.columns[col]
        return cls(
            np.minimum(left, right),
            np.maximum(left, right),
            patch.values["score"][row, col],
        )


def _score_patches(tile: pa.Table, min_score: float) -> Iterator[Patch]:
    """Score a tile in patches. Each pair scoring at least ``min_score`` appears exactly once."""
    is_left = column(tile, "is_left").to_numpy(zero_copy_only=False)
    is_diagonal = tile["is_diagonal"][0].as_py()
    left = np.flatnonzero(is_left)
    right = left if is_diagonal else np.flatnonzero(~is_left)
    matrices = to_matrix(tile)[left], to_matrix(tile)[right]

    if should_prefilter(len(left), len(right), MatchCriteria(min_score)):
        patch_indices = CandidatePrefilter(
            *matrices, MatchCriteria(min_score)
        ).contenders()
    else:
        patch_indices = product(
            _patch_index_ranges(len(left)), _patch_index_ranges(len(right))
        )
    if is_diagonal:
        patch_indices = (
            (rows, columns) for rows, columns in patch_indices if rows[0] < columns[-1]
        )
    for rows, columns, values in iter_cosine_patches(*matrices, patch_indices):
        if is_diagonal:
            values["score"][rows[:, None] >= columns] = NO_SCORE
        yield Patch(left[rows], right[columns], values)


def _patch_index_ranges(size: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + _PATCH_SIZE, size))
        for start in range(0, size, _PATCH_SIZE)
    ]


def _select_edges(
    vectors: DataFrame,
    min_score: float,
    select_pairs: Callable[[pa.Table, Iterator[Patch]], Iterable[_Pairs]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs that ``select_pairs`` yields for each tile, with the lower id first.

    ``within`` lists columns that already bucket similar vectors, so blocking by direction is
    skipped when it is given.
    """

    def emit_edges(tile: pa.Table) -> Iterator[Columns]:
        tile = tile.sort_by("doc_id")
        ids = column(tile, "doc_id")
        for lower, higher, scores in select_pairs(
            tile, _score_patches(tile, min_score)
        ):
            pairs = {
                "doc_id": ids.take(lower),
                "neighbor_id": ids.take(higher),
                "score": scores,
            }
            yield {**repeat_group_key(tile, ["workspace"], len(scores)), **pairs}

    neighbor_id_ddl = f"neighbor_id {dict(vectors.dtypes)['doc_id']}"
    schema = build_schema(
        vectors, ["workspace", "doc_id"], neighbor_id_ddl, "score double"
    )
    if within:
        return pair_tiles(vectors, ["workspace", *within], "doc_id").apply(
            emit_edges, schema
        )
    return close_pair_tiles(vectors, ["workspace"], "doc_id", min_score).apply(
        emit_edges, schema
    )


def find_similar_pairs(vectors: DataFrame, min_score: float) -> DataFrame:
    """Every pair that scores at least ``min_score``: ``workspace, doc_id, neighbor_id, score``."""
    return _select_edges(
        vectors, min_score, lambda _, patches: _filter_close_pairs(patches, min_score)
    )


def find_similar_pairs_lsh(
    vectors: DataFrame, min_score: float, recall: float, seed: int = 0
) -> DataFrame:
    """Approximate ``find_similar_pairs``, finding each pair with probability at least ``recall``.

    Only pairs that share an LSH bucket are scored, and each is emitted only by the first band in
    which it collides. Identical vectors collide in every band.
    """

    def select_new_pairs(tile: pa.Table, patches: Iterator[Patch]) -> Iterator[_Pairs]:
        earlier_bands = to_matrix(tile, "buckets").T[: tile["band"][0].as_py()]
        for pairs in _filter_close_pairs(patches, min_score):
            for buckets in earlier_bands:
                is_new = buckets[pairs.lower] != buckets[pairs.higher]
                pairs = _Pairs(*(values[is_new] for values in pairs))
            yield pairs

    bucketed = hyperplane_buckets(vectors, min_score, recall, seed)
    return _select_edges(
        bucketed, min_score, select_new_pairs, within=["band", "bucket"]
    )


def _filter_close_pairs(patches: Iterator[Patch], min_score: float) -> Iterator[_Pairs]:
    for patch in patches:
        is_close = quantize_scores(patch.values["score"]) >= quantize_scores(min_score)
        yield _Pairs.at(patch, *np.nonzero(is_close))


def find_spanning_pairs(vectors: DataFrame, min_score: float) -> DataFrame:
    """Return a connectivity-preserving subset of the pairs scoring at least ``min_score``.

    Each tile returns its own maximum spanning forest. Their union has the same connected
    components and maximum spanning forest as the full graph, but a group of duplicates forms a
    star instead of a clique. A heavily duplicated vector is scored only once.
    """

    def build_patch_forest(patch: Patch) -> _Pairs:
        weights = np.maximum(
            quantize_scores(patch.values["score"]) - (quantize_scores(min_score) - 1), 0
        )
        return _Pairs.at(
            patch, *spanning_forest_from_matrix(weights, patch.rows, patch.columns)
        )

    def select_forest_edges(_: pa.Table, patches: Iterator[Patch]) -> Iterator[_Pairs]:
        if forests := list(map(build_patch_forest, patches)):
            lower, higher, scores = map(np.concatenate, zip(*forests, strict=True))
            order = argsort_edges_by_score(quantize_scores(scores), lower, higher)
            _, selected = spanning_forest_from_edges(
                higher.max(initial=0) + 1, lower[order], higher[order]
            )
            yield _Pairs(
                lower[order[selected]], higher[order[selected]], scores[order[selected]]
            )

    originals, duplicates = deduplicate_vectors(vectors)
    edges = _select_edges(originals.drop("n_copies"), min_score, select_forest_edges)
    if duplicates is None:
        return edges
    # Link each duplicate to the lowest id with the same direction, whose magnitude may differ.
    edges = materialize(edges)
    same_direction_edges = edges.filter(quantize_score("score") >= SCORE_SCALE)
    hubs = same_direction_edges.groupBy(
        "workspace", F.expr("neighbor_id AS original_id")
    )
    hubs = hubs.agg(F.expr("min(doc_id) AS hub_id"))
    star_edges = lookup(duplicates, hubs, ["workspace", "original_id"], "left")
    return edges.union(
        star_edges.selectExpr("workspace", "nvl(hub_id, original_id)", "doc_id", "1D")
    )


def count_pairs_by_score(vectors: DataFrame, steps: int) -> DataFrame:
    """Count each workspace's pairs in score buckets of width ``1 / steps``, indexed from ``-steps``.

    Returns ``workspace, bucket, n_pairs, pairs_at_or_above``. A score of 1 falls in the top bucket.
    A heavily duplicated vector is scored once, and its pairs are weighted by its duplicate count.
    """

    def compute_histogram(tile: pa.Table) -> Iterator[Columns]:
        counts = np.zeros(2 * steps, dtype=np.int64)
        weights = tile["n_copies"].to_numpy()
        for rows, columns, values in _score_patches(tile, NO_SCORE_THRESHOLD):
            is_scored = values["score"] != NO_SCORE
            quantized = quantize_scores(values["score"][is_scored]).astype(np.int64)
            buckets = np.minimum(quantized * steps // int(SCORE_SCALE), steps - 1)
            np.add.at(
                counts,
                buckets + steps,
                np.outer(weights[rows], weights[columns])[is_scored],
            )
        if tile["is_diagonal"][0].as_py():
            counts[-1] += (weights * (weights - 1) // 2).sum()
        nonempty = np.flatnonzero(counts)
        histogram = {"bucket": nonempty - steps, "n_pairs": counts[nonempty]}
        yield {**repeat_group_key(tile, ["workspace"], len(nonempty)), **histogram}

    schema = build_schema(vectors, ["workspace"], "bucket int", "n_pairs bigint")
    originals = deduplicate_vectors(vectors).originals
    tile_counts = pair_tiles(originals, ["workspace"], "doc_id").apply(
        compute_histogram, schema
    )
    descending_window = Window.partitionBy("workspace").orderBy(F.desc("bucket"))
    return (
        tile_counts.groupBy("workspace", "bucket")
        .agg(F.expr("sum(n_pairs) AS n_pairs"))
        .withColumn("pairs_at_or_above", F.sum("n_pairs").over(descending_window))
    )


def estimate_score_profile(vectors: DataFrame, block_rows: int = 400) -> DataFrame:
    """Estimate each workspace's count of positive-score pairs and the p50 and p90 of all scores.

    Each document is hashed to one block of about ``block_rows`` rows and only pairs within a
    block are scored, so the cost is linear. A single-block workspace has all its pairs scored.
    Returns ``workspace, n_pairs, est_edges, p50, p90``, counting ordered pairs.
    """

    def sample_scores(block: pa.Table) -> Iterator[Columns]:
        unit_vectors = normalize_rows(to_matrix(block))
        scores = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        scores = np.sort(quantize_scores(scores)) / SCORE_SCALE
        # Evenly spaced order statistics are enough to represent the block's score distribution.
        stride = block["stride"][0].as_py()
        scores = scores[stride // 2 :: stride]
        yield {
            **repeat_group_key(block, ["workspace", "n_pairs"], len(scores)),
            "score": scores,
        }

    valid_vectors = vectors.filter(has_direction("vector"))
    sizes = valid_vectors.groupBy("workspace").agg(
        F.expr("count(*) * (count(*) - 1) AS n_pairs"),
        F.expr(f"ceil(count(*) / {int(block_rows)}) AS n_blocks"),
    )
    blocks = lookup(valid_vectors, broadcast_if_small(sizes), ["workspace"]).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), n_blocks) AS block",
        f"greatest(n_pairs DIV (n_blocks * n_blocks * {2 * _SCORES_PER_BLOCK}), 1) AS stride",
    )
    schema = build_schema(blocks, ["workspace", "n_pairs"], "score double")
    return (
        map_groups(blocks, ["workspace", "block"], sample_scores, schema)
        .groupBy("workspace", "n_pairs")
        .agg(
            F.expr("bigint(round(n_pairs * avg(int(score > 0)))) AS est_edges"),
            F.expr("percentile_approx(score, array(0.5, 0.9), 1000) AS marks"),
        )
        .selectExpr(
            "workspace", "n_pairs", "est_edges", "marks[0] AS p50", "marks[1] AS p90"
        )
    )
