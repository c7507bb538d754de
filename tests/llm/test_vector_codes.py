"""Test product quantization against pure-Python integer k-means, and bounds against brute force."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pagekin.llm import queries
from pagekin.llm.adaptive_bounds import init_bounds, next_bounds, squared_distances
from pagekin.llm.vector_codes import Codebooks, compress_vectors
from tests.llm.corpora import make_clustered_points, embeddings
from tests.support import TINY_LIMITS, append_rows, collect_sorted_rows, settings


def expected_codes(
    rows: list[tuple], n_parts: int, n_entries: int, n_rounds: int
) -> tuple:
    """Return the expected (id, code, error) of each valid row, along with the codebooks."""
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvector_dim = -(-max(len(vector) for _, vector in valid_rows) // n_parts)
    int_vectors = [
        [math.floor(256 * x) for x in vector] + [0] * n_parts * subvector_dim
        for _, vector in valid_rows
    ]

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        sq_distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid, strict=True))
            for centroid in codebook
        ]
        return sq_distances.index(min(sq_distances)), min(sq_distances)

    codebooks, assignments = [], []
    for part in range(n_parts):
        points = [
            vector[part * subvector_dim : (part + 1) * subvector_dim]
            for vector in int_vectors
        ]
        codebook = points[:n_entries]
        for _ in range(n_rounds):
            clusters = [[] for _ in codebook]
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[0]].append(point)
            means = (
                [sum(xs) // len(xs) for xs in zip(*cluster, strict=True)]
                for cluster in clusters
            )
            codebook = [
                mean or centroid for mean, centroid in zip(means, codebook, strict=True)
            ]
        codebooks.append(codebook)
        assignments.append([find_nearest_centroid(point, codebook) for point in points])
    row_assignments = (
        zip(*parts, strict=True) for parts in zip(*assignments, strict=True)
    )
    codes = [
        (vec_id, bytes(code), sum(errors))
        for (vec_id, _), (code, errors) in zip(valid_rows, row_assignments)
    ]
    return sorted(codes, key=repr), codebooks


@pytest.mark.parametrize(
    "spread, n_tracked", [(3, 2), (3, 15), (400, 0), (400, 4), (10**8, 4)]
)
def test_bounds_never_prune_the_nearest_centroid(spread, n_tracked):
    rng = np.random.default_rng(spread)
    points = rng.integers(spread, size=(3_000, 3))
    codebook = rng.integers(spread, size=(16, 3))
    bounds = init_bounds(points, codebook, n_tracked)
    for _ in range(12):
        shifts = rng.integers(-spread // 40, spread // 40 + 2, size=codebook.shape)
        previous_codebook = codebook
        codebook = codebook + shifts * (rng.random((16, 1)) < 0.5)
        bounds, depths = next_bounds(points, codebook, previous_codebook, bounds)
        nearest = squared_distances(points[:, None], codebook).argmin(axis=1)
        assert (bounds.entries[:, 0] == nearest).all()
    assert spread == 3 or (depths == 0).mean() > 0.5


def test_codes_match_reference_k_means_and_fewer_bounds_are_tracked_as_it_converges(
    spark,
):
    points = make_clustered_points(12, 400, 8)
    rows = list(enumerate(points.tolist()))
    codes_df, codebooks, comparisons = compress_vectors(
        embeddings(spark, rows), 2, 64, n_rounds=5
    )
    expected, expected_codebooks = expected_codes(rows, 2, 64, 5)
    assert (
        collect_sorted_rows(codes_df) == expected
        and codebooks.entries.tolist() == expected_codebooks
    )
    assert len(comparisons[-1]) < len(comparisons[0])
    assert all(
        depth_counts.sum() == 800 and depth_counts[-1] < 400
        for depth_counts in comparisons
    )

    decoded = np.array(
        [row.embedding for row in codebooks.decode(codes_df).sort("vec_id").collect()]
    )
    assert np.abs(decoded - points).mean() < 0.1 * np.abs(points).mean()


@pytest.mark.parametrize("n_entries", [1, 3, 64])
def test_edge_case_vectors_match_reference_codes(spark, n_entries):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 0.0]]
    vectors = [
        *invalid_vectors,
        [],
        [0.0] * 5,
        [-0.001] * 5,
        [0.5, 0.25],
        [4e7] * 5,
        [-(2.0**120), 1.0],
    ]
    rows = [
        *enumerate(vectors),
        (7, [0.5, 0.25]),
        (4, [-1.0]),
        (None, [2.0] * 5),
        (None, [2.0]),
    ]
    with settings(spark, TINY_LIMITS):
        codes_df, codebooks, _ = compress_vectors(
            embeddings(spark, rows, "double"), 3, n_entries
        )
        expected, expected_codebooks = expected_codes(rows, 3, n_entries, 2)
        expected_int64 = [
            (vec_id, code, error if error < 2**63 else None)
            for vec_id, code, error in expected
        ]
        assert collect_sorted_rows(codes_df) == sorted(expected_int64, key=repr)
    assert codebooks.entries.tolist() == expected_codebooks


@pytest.mark.parametrize("largest", [1.0, 2.0**80])
def test_reloaded_codebooks_produce_the_same_codes(spark, tmp_path, largest):
    rows = [
        *enumerate(make_clustered_points(3, 60, 6).tolist()),
        (-1, [largest]),
        (70, None),
    ]
    embeddings_df = embeddings(spark, rows, "double")
    codes_df, codebooks, _ = compress_vectors(
        embeddings_df, 3, 8, n_rounds=1, keep=("part",)
    )
    codebooks.save(spark, tmp_path)
    loaded = Codebooks.load(spark, tmp_path)
    assert loaded.entries.tolist() == codebooks.entries.tolist()
    assert collect_sorted_rows(
        loaded.encode(embeddings_df, ("part",))
    ) == collect_sorted_rows(codes_df)
    assert collect_sorted_rows(loaded.encode(embeddings_df.limit(0))) == []


def test_encode_rejects_oversized_vectors_and_empty_codebooks(spark):
    embeddings_df = embeddings(spark, [(0, [0.0] * 7)])
    with pytest.raises(Exception, match="cover only 6 components"):
        Codebooks(np.zeros((3, 1, 2), np.int64), 256).encode(embeddings_df).collect()
    with pytest.raises(ValueError, match="without entries"):
        Codebooks(np.zeros((3, 0, 2), np.int64), 256).encode(embeddings_df)


def test_query_sums_errors_by_label_and_hashes_codebooks(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").slice(0, 150)
    rows = [
        row | ({} if row["vec_id"] % 7 else {"label": None})
        for row in table.to_pylist()
    ]
    data_dir = append_rows(tmp_path, embeddings=table.from_pylist(rows, table.schema))
    codes, codebooks = expected_codes(
        [(row["vec_id"], row["embedding"]) for row in rows], 16, 64, 2
    )
    label_by_id = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[label_by_id[vec_id]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[label_by_id[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert collect_sorted_rows(queries.vector_codes(spark, data_dir)) == sorted(
        expected, key=repr
    )
