"""Exact top-k inner-product search over two cover trees (Curtin and Ram, 2014).

Queries and candidates are both indexed. Each node is centered on a point, with all its descendants
within its covering radius, so a pair of nodes bounds every score between their points. The search
descends both trees together and prunes a pair of nodes when that bound is below the worst k-th
score among the node's queries. How much is pruned depends on the intrinsic dimension of the data.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from pagekin.llm.vector_blocks import Index, Matches
from pagekin.llm.words import spans

# The factor by which the covering radius shrinks from a node to its children.
_BASE = 2.0
# In high dimensions nearly every point would become a child, so the fan-out is capped.
_MAX_CHILDREN = 16
_LEAF_POINTS = 128
NO_SCORE = -np.inf
# Larger scores are clamped to this value until it is known whether they would be returned.
SATURATED_SCORE = 2**63 - 1
# Relative margin applied to every bound to cover rounding errors.
_TOLERANCE = 1e-6

# A batch of nodes: their centers, covering radii and the maximum point norm in each subtree.
Nodes = tuple[np.ndarray, np.ndarray | float, np.ndarray | float]


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_points: int = _LEAF_POINTS
) -> Index:
    """Build an array-backed cover tree in which each node's points are contiguous.

    Children are selected by farthest-first traversal from the node's center, which gives the
    nesting, covering and separation invariants. Points that cannot be split this way are assigned
    round-robin, which preserves only the covering invariant.
    """
    points = vectors.astype(np.float64)
    order = np.arange(len(ids))
    norms = np.linalg.norm(points, axis=1)
    centers, starts, sizes = [0], [0], [len(ids)]
    radii = []
    max_norms = []
    first_child = []
    n_children = []
    # The lists grow during iteration, so nodes are numbered in breadth-first order.
    for center, start, size in zip(centers, starts, sizes, strict=True):
        members = order[start : start + size]
        offsets = points[members] - points[center]
        sq_distances = np.einsum("ij,ij->i", offsets, offsets)
        radii.append(np.sqrt(sq_distances.max()))
        max_norms.append(norms[members].max())
        first_child.append(len(centers))
        if size > max(leaf_points, _MAX_CHILDREN):
            children, assignments = _select_children(offsets, sq_distances)
            counts = np.bincount(assignments)
            centers.extend(members[children])
            starts.extend(start + np.cumsum(counts) - counts)
            sizes.extend(counts)
            order[start : start + size] = members[
                np.argsort(assignments, kind="stable")
            ]
        n_children.append(len(centers) - first_child[-1])
    min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
    return {
        "ids": ids[order],
        "points": vectors[order].astype(
            vectors.dtype if min_dtype.hasobject else min_dtype
        ),
        "centers": np.argsort(order)[centers],
        "starts": np.array(starts),
        "sizes": np.array(sizes),
        "radii": np.array(radii),
        "longest": np.array(max_norms),
        "first_child": np.array(first_child),
        "n_children": np.array(n_children),
    }


def _select_children(
    offsets: np.ndarray, sq_distances: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select child centers from a node's points and assign each point to its nearest child."""
    children = [int(sq_distances.argmin())]
    min_sq_distances = sq_distances.copy()
    assignments = np.zeros(len(sq_distances), dtype=np.int64)
    while (
        len(children) < _MAX_CHILDREN
        and min_sq_distances.max() > sq_distances.max() / _BASE**2
    ):
        farthest = int(min_sq_distances.argmax())
        new_sq_distances = (
            sq_distances + sq_distances[farthest] - 2 * (offsets @ offsets[farthest])
        )
        assignments[new_sq_distances < min_sq_distances] = len(children)
        np.minimum(min_sq_distances, new_sq_distances, out=min_sq_distances)
        children.append(farthest)
    if min_sq_distances.max() >= sq_distances.max() / _BASE**2 and np.bincount(
        assignments
    ).max() > 0.9 * len(assignments):
        # Duplicate or equidistant points neither split nor shrink the radius, degenerating the tree.
        return list(range(_MAX_CHILDREN)), np.arange(len(sq_distances)) % _MAX_CHILDREN
    return children, assignments


def outline(tree: Index, max_nodes: int) -> Index:
    """Return at most ``max_nodes`` nodes that partition the tree's points, in point order.

    Nodes with the largest radius are expanded first, so outliers do not loosen the other bounds.
    """
    heap, selected = [(-tree["radii"][0], 0)], []
    while heap:
        _, node = heapq.heappop(heap)
        first_child = tree["first_child"][node]
        n_children = tree["n_children"][node]
        if n_children and len(heap) + len(selected) + n_children <= max_nodes:
            for child in range(first_child, first_child + n_children):
                heapq.heappush(heap, (-tree["radii"][child], child))
        else:
            selected.append(node)
    nodes = np.array(selected)[np.argsort(tree["starts"][selected])]
    node_fields = {name: tree[name][nodes] for name in ("starts", "radii", "longest")}
    return {"points": tree["points"][tree["centers"][nodes]], **node_fields}


def compute_score_bounds(
    queries: Nodes, stored: Nodes
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the scores between each query node and each stored node.

    For multiple query nodes, pass the radii and maximum norms as column vectors.
    """
    (query_centers, query_radii, query_max_norms), (
        stored_centers,
        stored_radii,
        stored_max_norms,
    ) = (queries, stored)
    query_centers = np.asarray(query_centers, np.float64)
    stored_centers = np.asarray(stored_centers, np.float64)
    query_norms = np.linalg.norm(query_centers, axis=-1, keepdims=True)
    stored_norms = np.linalg.norm(stored_centers, axis=1)
    products = query_centers @ stored_centers.T
    max_deviation = (
        query_radii * stored_norms
        + stored_radii * query_norms
        + query_radii * stored_radii
    )
    # The minimum distance between the nodes and their maximum norms give a second upper bound.
    sq_norm_sums = query_max_norms**2 + stored_max_norms**2
    distances = np.sqrt(np.maximum(query_norms**2 + stored_norms**2 - 2 * products, 0))
    distance_bound = (
        sq_norm_sums - np.maximum(distances - query_radii - stored_radii, 0) ** 2
    ) / 2
    margin = _TOLERANCE * sq_norm_sums
    return (
        products - max_deviation - margin,
        np.minimum(products + max_deviation, distance_bound) + margin,
    )


class DualTreeSearch:
    """A single dual-tree traversal of a query tree and a candidate tree.

    The query tree may include ``floors``: the minimum score to return for each query point.

    Attributes:
        n_scored: the number of point pairs scored so far.
    """

    def __init__(self, queries: Index, stored: Index, limit: int):
        self._queries, self._stored = queries, stored
        # Keep one extra match, since the query's own row may be in the top k.
        self._depth = limit + 1
        # Matrix products are fast only in floating point, where small integers are still exact.
        max_score = queries["longest"][0] * stored["longest"][0]
        dtype = np.float32 if 0 < max_score < 2**23 else np.float64
        # For larger scores, the error is at most this fraction of the product of the vector norms.
        self._error = (
            0 if max_score < 2**52 else 2.0**-50 * (stored["points"].shape[1] + 2)
        )
        self._query_points = queries["points"].astype(dtype)
        self._stored_points = stored["points"].astype(dtype)
        self._stored_centers = stored["points"][stored["centers"]].astype(np.float64)
        self._floors = queries.get("floors", np.full(len(queries["ids"]), NO_SCORE))
        self.n_scored = 0

    def matches(self) -> Iterator[Matches]:
        """Yield, for each query leaf, a superset of the top-k matches of its queries."""
        queries, stored = self._queries, self._stored
        stack = [(0, np.array([0]), NO_SCORE)]
        while stack:
            node, candidate_nodes, threshold = stack.pop()
            center = queries["points"][queries["centers"][node]]
            radius = queries["radii"][node]
            lower_bounds, upper_bounds = self._bounds(
                center, radius, queries["longest"][node], candidate_nodes
            )
            threshold = max(
                threshold,
                self._floors_below(node).min(),
                self._assured_score(candidate_nodes, lower_bounds),
            )
            candidate_nodes = candidate_nodes[upper_bounds >= threshold]
            if len(candidate_nodes) == 0:
                continue

            # Expand the side with the larger radius first.
            first_child, n_children = (
                queries["first_child"][node],
                queries["n_children"][node],
            )
            has_larger_radius = stored["radii"][candidate_nodes] >= (
                radius if n_children else 0
            )
            should_expand = has_larger_radius & (
                stored["n_children"][candidate_nodes] > 0
            )
            if should_expand.any():
                parents = candidate_nodes[should_expand]
                children = spans(
                    stored["first_child"][parents], stored["n_children"][parents]
                )
                stack.append(
                    (
                        node,
                        np.concatenate([candidate_nodes[~should_expand], children]),
                        threshold,
                    )
                )
            elif n_children:
                stack.extend(
                    (first_child + child, candidate_nodes, threshold)
                    for child in range(n_children)
                )
            else:
                yield self._score_leaves(node, candidate_nodes)

    def _bounds(
        self,
        centers: np.ndarray,
        radius: float,
        max_norms: np.ndarray,
        candidate_nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return score bounds between queries within ``radius`` of a center and each candidate."""
        stored = self._stored
        nodes = (
            self._stored_centers[candidate_nodes],
            stored["radii"][candidate_nodes],
            stored["longest"][candidate_nodes],
        )
        return compute_score_bounds((centers, radius, max_norms), nodes)

    def _floors_below(self, node: int) -> np.ndarray:
        start = self._queries["starts"][node]
        return self._floors[start : start + self._queries["sizes"][node]]

    def _assured_score(
        self, candidate_nodes: np.ndarray, lower_bounds: np.ndarray
    ) -> float:
        """Return a lower bound on the k-th best score of every query in the current query node."""
        order = np.argsort(-lower_bounds)
        cutoff = np.searchsorted(
            np.cumsum(self._stored["sizes"][candidate_nodes[order]]), self._depth
        )
        return lower_bounds[order[cutoff]] if cutoff < len(order) else NO_SCORE

    def _score_leaves(self, node: int, leaves: np.ndarray) -> Matches:
        """Score candidate leaves best-first in growing batches until the rest can be pruned.

        The query leaf is expanded too: each query is treated as a node with zero radius.
        """
        stored = self._stored
        start = self._queries["starts"][node]
        points = self._query_points[start : start + self._queries["sizes"][node]]
        query_norms = np.linalg.norm(points.astype(np.float64), axis=1, keepdims=True)
        _, upper_bounds = self._bounds(points, 0, query_norms, leaves)
        order = np.argsort(
            (upper_bounds.max(axis=1, keepdims=True) - upper_bounds).min(axis=0)
        )
        top_scores = np.tile(self._floors_below(node)[:, None], self._depth).astype(
            points.dtype
        )
        order = order[~(upper_bounds[:, order] < top_scores[:, :1]).all(axis=0)]
        leaves = leaves[order]
        upper_bounds = upper_bounds[:, order]
        match_batches = [
            (np.empty(0, int), np.empty(0, int), np.empty(0, points.dtype))
        ]
        batch_size = 2
        while len(leaves):
            active_rows = np.flatnonzero(
                upper_bounds[:, :batch_size].max(axis=1) >= top_scores[:, 0]
            )
            stored_rows = spans(
                stored["starts"][leaves[:batch_size]],
                stored["sizes"][leaves[:batch_size]],
            )
            scores = points[active_rows] @ self._stored_points[stored_rows].T
            self.n_scored += scores.size
            lower_bounds = scores
            if self._error:
                stored_norms = np.linalg.norm(self._stored_points[stored_rows], axis=1)
                errors = self._error * query_norms[active_rows] * stored_norms
                lower_bounds = scores - errors
                scores = scores + errors
            merged = np.partition(
                np.hstack([top_scores[active_rows], lower_bounds]), -self._depth
            )
            top_scores[active_rows] = merged[:, -self._depth :]
            rows, columns = np.nonzero(scores >= top_scores[active_rows, :1])
            match_batches.append(
                (active_rows[rows], stored_rows[columns], scores[rows, columns])
            )
            needs_scoring = (upper_bounds >= top_scores[:, :1]).any(axis=0)
            needs_scoring[:batch_size] = False
            leaves = leaves[needs_scoring]
            upper_bounds = upper_bounds[:, needs_scoring]
            batch_size = min(4 * batch_size, 128)
        rows, stored_rows, scores = map(
            np.concatenate, zip(*match_batches, strict=True)
        )
        meets_threshold = scores >= top_scores[rows, 0]
        rows = start + rows[meets_threshold]
        stored_rows = stored_rows[meets_threshold]
        scores = scores[meets_threshold]
        if self._error:
            pairs = self._queries["points"][rows], stored["points"][stored_rows]
            scores = np.fromiter(map(_exact_score, *pairs), np.int64, len(rows))
        return (
            self._queries["ids"][rows],
            stored["ids"][stored_rows],
            scores.astype(np.int64),
        )


def _exact_score(query: np.ndarray, candidate: np.ndarray) -> int:
    return max(
        min(math.sumprod(map(int, query), map(int, candidate)), SATURATED_SCORE),
        -SATURATED_SCORE,
    )


def search_trees(queries: Index, stored: Index, limit: int) -> Iterator[Matches]:
    """Yield batches of matches that include the top ``limit`` matches of every query."""
    return DualTreeSearch(queries, stored, limit).matches()
