"""NumPy reference implementations for job results that cannot be expressed in SQL."""

from collections import Counter
from typing import NamedTuple

import numpy as np

from pagekin.plans.inputs_sql import EXPORTED_DOCS_CTES, EXPORTED_VECTORS_CTES
from tests.support import run_sql


class DocumentVectors(NamedTuple):
    """Keys and unit vectors of the scorable documents, sorted by workspace and document ID."""

    keys: list[tuple[str, str]]
    units: np.ndarray

    def by_key(self) -> dict[tuple[str, str], np.ndarray]:
        return dict(zip(self.keys, self.units, strict=True))

    def by_workspace(self) -> dict[str, tuple[list[str], np.ndarray]]:
        workspaces = np.array([workspace for workspace, _ in self.keys])
        return {
            name: (
                [i for w, i in self.keys if w == name],
                self.units[workspaces == name],
            )
            for name in set(workspaces.tolist())
        }


def l2_normalize(vectors) -> np.ndarray:
    vectors = np.array(vectors, dtype=float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def load_document_vectors(data_dir: str) -> DocumentVectors:
    norm_filter = "list_dot_product(vector, vector) BETWEEN 1e-300 AND 1e300"
    sql = f"WITH {EXPORTED_VECTORS_CTES} FROM vectors WHERE {norm_filter} ORDER BY workspace, doc_id"
    rows = run_sql(data_dir, sql).to_pylist()
    keys = [(row["workspace"], row["doc_id"]) for row in rows]
    return DocumentVectors(keys, l2_normalize([row["vector"] for row in rows]))


def tokens_by_document(
    data_dir: str, sql: str = f"WITH {EXPORTED_DOCS_CTES} FROM docs"
) -> dict:
    rows = run_sql(
        data_dir, f"SELECT workspace, doc_id, tokens FROM ({sql})"
    ).to_pylist()
    return {(row["workspace"], row["doc_id"]): row["tokens"] for row in rows}


def word_count_cosine(left: list[str], right: list[str]) -> float:
    left_counts = Counter(left)
    right_counts = Counter(right)
    dot = sum(n * right_counts[word] for word, n in left_counts.items())
    return (
        dot
        / np.linalg.norm(list(left_counts.values()))
        / np.linalg.norm(list(right_counts.values()))
    )


def parse_index(rows) -> dict[tuple[str, str], dict[str, float]]:
    """Parse published neighbor lists into a neighbor-to-score map per document, preserving order."""
    return {
        (workspace, doc_id): {
            entry[:-7]: float(entry[-6:]) for entry in neighbors.split(",") if entry
        }
        for workspace, doc_id, neighbors in rows
    }


def assert_consistent_index(index: dict, tokens: dict) -> None:
    """Assert the index invariants that hold regardless of the word vectors used."""
    assert index.keys() == tokens.keys()
    for (workspace, doc_id), scores in index.items():
        assert doc_id not in scores
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        assert all(
            index[workspace, neighbor_id][doc_id] == score
            for neighbor_id, score in scores.items()
        )
    for (workspace, doc_id), words in tokens.items():
        duplicate_ids = [
            i
            for (w, i), other_words in tokens.items()
            if w == workspace and other_words == words
        ]
        assert all(
            index[workspace, doc_id][other_id] == 1
            for other_id in duplicate_ids
            if other_id != doc_id
        )


def maximum_spanning_forest(ids: list, scores: np.ndarray) -> list[tuple]:
    """Return the maximum spanning forest over positive-score edges. IDs must be sorted ascending."""
    edges = [(-round(scores[a, b], 9), a, b) for b in range(len(ids)) for a in range(b)]
    component, forest = list(range(len(ids))), []
    for neg_score, a, b in sorted(edges):
        if neg_score < 0 and component[a] != component[b]:
            component = [
                component[a] if label == component[b] else label for label in component
            ]
            forest.append((ids[a], ids[b]))
    return forest
