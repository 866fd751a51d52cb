import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from shelfscope.llm import queries, vector_codes
from shelfscope.llm.vector_codes import (
    QuantisationConfig,
    compress_vectors,
    nearest_entries,
    update_assignments,
)
from tests.llm.corpus import (
    collect_column_by_id,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, sample_dir


def reference_kmeans(vectors: list[list[float]], config: QuantisationConfig):
    """Return (codes, errors, codebooks) from pure-Python full-scan k-means on id-ordered vectors."""

    def find_nearest(subvector, centroids):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, c)), i)
            for i, c in enumerate(centroids)
        )

    subvector_dim = len(vectors[0]) // config.n_parts
    matches = []
    codebooks = []
    scaled_vectors = [
        [math.floor(config.scale * x) for x in vector] for vector in vectors
    ]
    for start in range(0, len(vectors[0]), subvector_dim):
        subvectors = [
            vector[start : start + subvector_dim] for vector in scaled_vectors
        ]
        centroids = subvectors[: config.n_entries]
        for _ in range(config.rounds):
            assignments = [
                find_nearest(subvector, centroids)[1] for subvector in subvectors
            ]
            for cluster in set(assignments):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == cluster
                ]
                centroids[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        matches.append([find_nearest(subvector, centroids) for subvector in subvectors])
        codebooks.append(centroids)
    codes = [bytes(cluster for _, cluster in row) for row in zip(*matches)]
    return (
        codes,
        [sum(distance for distance, _ in row) for row in zip(*matches)],
        codebooks,
    )


def table(spark, vectors, *output_columns):
    df = frame(spark, "vec_id long, embedding array<double>", enumerate(vectors))
    return with_conflicting_columns(
        df, "vector", "distances", *output_columns
    ).repartition(3)


@pytest.mark.parametrize("spread", [2, 100, 2**28])
def test_incremental_assignment_matches_full_scan(spread):
    rng = np.random.default_rng(spread)
    subvectors, centroids = (rng.integers(-spread, spread, (n, 3)) for n in (400, 12))
    codes, distances = nearest_entries(subvectors, centroids)
    for moved_fraction in (0, 0.1, 0.5, 1):
        moved = rng.random(len(centroids)) < moved_fraction
        centroids[moved] = rng.integers(-spread, spread, (moved.sum(), 3))
        update_assignments(subvectors, centroids, moved, codes, distances)
        distance_matrix = ((subvectors[:, None] - centroids) ** 2).sum(2)
        assert (codes == distance_matrix.argmin(1)).all() and (
            distances == distance_matrix.min(1)
        ).all()


def test_subvector_with_unchanged_centroid_is_compared_only_to_moved_centroids(
    monkeypatch,
):
    subvectors = np.array([[0], [10], [11], [30]])
    centroids = np.array([[0], [10], [30]])
    codes, distances = nearest_entries(subvectors, centroids)
    calls = []

    def spy_nearest_entries(scanned_subvectors, scanned_centroids):
        calls.append(
            (scanned_subvectors.ravel().tolist(), scanned_centroids.ravel().tolist())
        )
        return nearest_entries(scanned_subvectors, scanned_centroids)

    monkeypatch.setattr(vector_codes, "nearest_entries", spy_nearest_entries)
    centroids[0] = 12
    update_assignments(
        subvectors, centroids, np.array([True, False, False]), codes, distances
    )
    assert calls == [([0], [12, 10, 30]), ([10, 11, 30], [12])]
    assert codes.tolist() == [1, 1, 0, 2] and distances.tolist() == [100, 0, 1, 0]


def test_compression_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = random.Random(1)
    config = QuantisationConfig(n_parts=2, n_entries=5, rounds=4, scale=4)
    valid = [[rng.randrange(-9, 9) / 8 for _ in range(4)] for _ in range(60)]
    valid = [valid[0], *valid, *valid[:9], [5e7, -0.0, 0.0, -1e-300]]
    invalid = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 6,
        *([0.0, x, 0.0, 0.0] for x in (None, math.nan, 1e30)),
    ]
    invalid.append([-math.inf] * 4)
    compressed = compress_vectors(
        table(spark, invalid + valid, "code", "error"), config
    )
    codes, errors, codebooks = reference_kmeans(valid, config)
    assert compressed.codebooks.tolist() == codebooks
    assert (
        collect_column_by_id(compressed.rows, "code", "vec_id")
        == [None] * len(invalid) + codes
    )
    assert (
        collect_column_by_id(compressed.rows, "error", "vec_id")
        == [None] * len(invalid) + errors
    )

    decompressed = collect_column_by_id(
        compressed.decompress(compressed.rows), "embedding", "vec_id"
    )
    assert decompressed[: len(invalid)] == [None] * len(invalid)
    for vector, decoded, error in zip(valid, decompressed[len(invalid) :], errors):
        assert (
            sum((math.floor(4 * x) - int(4 * y)) ** 2 for x, y in zip(vector, decoded))
            == error
        )


def test_small_input_with_null_and_duplicate_ids_becomes_the_codebook(spark):
    rows = [(None, [0.0]), (7, [3.0]), (7, [2.0])]
    vectors = frame(spark, "vec_id long, embedding array<float>", rows)
    compressed = compress_vectors(vectors, QuantisationConfig(n_parts=1, scale=1))
    assert compressed.codebooks.tolist() == [[[2], [3], [0]]]
    assert_rows(compressed.rows, [(None, b"\2", 0), (7, b"\1", 0), (7, b"\0", 0)])


@pytest.mark.parametrize("vectors", [[], [None, [math.nan] * 16]])
def test_codes_are_null_without_valid_vectors(spark, vectors):
    compressed = compress_vectors(table(spark, vectors))
    assert compressed.codebooks.size == 0
    assert collect_column_by_id(compressed.rows, "code", "vec_id") == [None] * len(
        vectors
    )


def test_vector_codes_matches_reference_implementation(spark):
    rows = sorted(read_sample_rows("embeddings", "vec_id", "embedding", "label"))
    codes, errors, codebooks = reference_kmeans(
        [vector for _, vector, _ in rows], QuantisationConfig()
    )
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    assert_rows(
        queries.vector_codes(spark, sample_dir("sf0.01")),
        [
            (vec_id, code.hex(), error, error_by_label[label], digest)
            for (vec_id, _, label), code, error in zip(rows, codes, errors)
        ],
    )
