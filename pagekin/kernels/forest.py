"""Boruvka's algorithm for maximum spanning forests of graphs that fit in a single task.

Vertex ids start at 0. Edges are ranked by descending score, with ties broken by lower endpoint ids.
"""

import numpy as np


def _boruvka_step(
    component: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each component along its first edge; return the new labels and those edge indices."""
    endpoints = np.column_stack([component[src], component[dst]]).ravel()
    active_components, first_indices = np.unique(endpoints, return_index=True)
    vertex_ids = np.arange(len(component))
    parent = vertex_ids.copy()
    parent[active_components] = endpoints[first_indices ^ 1]
    # Two components that select the same edge form a cycle. Break it by making the lower id the root.
    parent = np.where(
        parent[parent] == vertex_ids, np.minimum(vertex_ids, parent), parent
    )
    while not np.array_equal(parent, grandparent := parent[parent]):
        parent = grandparent
    return parent[component], np.unique(first_indices // 2)


def spanning_forest_from_edges(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertex's root and the forest's edge indices. Edges must be sorted best first."""
    component = np.arange(n_vertices)
    in_forest = np.zeros(len(src), dtype=bool)
    crossing_edges = np.flatnonzero(src != dst)
    while len(crossing_edges):
        component, best_edges = _boruvka_step(
            component, src[crossing_edges], dst[crossing_edges]
        )
        in_forest[crossing_edges[best_edges]] = True
        crossing_edges = crossing_edges[
            component[src[crossing_edges]] != component[dst[crossing_edges]]
        ]
    return component, np.flatnonzero(in_forest)


def argsort_edges_by_score(
    score_keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return indices that sort edges by descending score key, then by lower and higher endpoint."""
    return np.lexsort((np.maximum(src, dst), np.minimum(src, dst), -score_keys))


def spanning_forest_from_matrix(
    weights: np.ndarray, row_vertices: np.ndarray, column_vertices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the forest's edges in an integer weight matrix.

    Only positive entries are edges. Both vertex arrays must be sorted in ascending order.
    """
    # Scanning rows is several times faster than scanning columns, so keep both memory layouts.
    by_row = weights.astype(np.int32)
    by_column = weights.T.astype(np.int32, order="C")
    component = np.arange(max(row_vertices[-1], column_vertices[-1]) + 1)
    forest_edges = [np.empty((2, 0), dtype=np.int64)]
    while True:
        rows = np.concatenate([np.arange(len(by_row)), by_column.argmax(axis=1)])
        columns = np.concatenate([by_row.argmax(axis=1), np.arange(len(by_column))])
        candidate_weights = by_row[rows, columns].astype(np.int64)
        order = argsort_edges_by_score(
            candidate_weights, row_vertices[rows], column_vertices[columns]
        )
        order = order[: np.count_nonzero(candidate_weights > 0)]
        if len(order) == 0:
            return tuple(np.concatenate(forest_edges, axis=1))
        rows, columns = rows[order], columns[order]
        component, best_edges = _boruvka_step(
            component, row_vertices[rows], column_vertices[columns]
        )
        forest_edges.append(np.stack([rows[best_edges], columns[best_edges]]))
        row_components = component[row_vertices]
        column_components = component[column_vertices]
        by_row *= row_components[:, None] != column_components
        by_column *= column_components[:, None] != row_components
