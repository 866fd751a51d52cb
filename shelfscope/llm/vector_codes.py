"""Product quantisation, trained with Lloyd's algorithm and incremental reassignment.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest
centroid (codebook entry) in its subspace. The exact distance to that centroid is stored in a
materialized table. An update step may move only some of the centroids:

- If a subvector's centroid did not move, no other unchanged centroid can be closer, so only the
  distances to the moved centroids are compared with the stored distance.
- If its centroid moved, the whole codebook is scanned again.

Both cases break ties by lowest index, so the codes match those of a full scan. All arithmetic is
on integers, so the result is independent of partitioning and task retries. Vectors are never
shuffled: each task emits one partial sum per codebook component, and only the codebooks are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    unpack_list_array,
    to_list_array,
)
from shelfscope.llm.frames import Steps
from shelfscope.llm.workers import map_partitions, with_computed_columns

# Integers below this limit are exact in float64, which allows much faster BLAS multiplication.
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class QuantisationConfig:
    """Components are floored to multiples of 1 / `scale`. A code has one byte per subvector."""

    n_parts: int = 16
    n_entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.n_entries <= 256:
            raise ValueError("a codebook has 1 to 256 entries")


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded rows and their integer codebooks, indexed by (subspace, centroid, dimension)."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def decompress(self, df: DataFrame) -> DataFrame:
        """Add `embedding`, the vector reconstructed from `code`, or null if `code` is null."""
        centroids = self.codebooks / self.scale
        n_parts, _, subvector_dim = centroids.shape

        def decode(codes: pa.Array):
            offsets, centroid_ids = unpack_binary_array(codes)
            subvectors = centroids[
                np.arange(n_parts), centroid_ids.reshape(-1, n_parts)
            ]
            return [
                pc.if_else(
                    codes.is_valid(),
                    to_list_array(offsets * subvector_dim, subvectors.ravel()),
                    None,
                )
            ]

        return with_computed_columns(df, ["code"], decode, "embedding array<double>")


def nearest_entries(
    subvectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid (first on ties) and exact squared distance."""
    subvector_sq_norms, centroid_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (subvectors, entries)
    )
    fits_float64 = (
        4 * int(max(subvector_sq_norms.max(initial=0), centroid_sq_norms.max()))
        < _MAX_EXACT_DOUBLE_INT
    )
    dtype = np.float64 if fits_float64 else np.int64
    partial_distances = centroid_sq_norms.astype(dtype) - 2 * (
        subvectors.astype(dtype) @ entries.astype(dtype).T
    )
    return partial_distances.argmin(1), subvector_sq_norms + partial_distances.min(
        1
    ).astype(np.int64)


def update_assignments(
    subvectors: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Update one subspace's `codes` and `distances` in place, given a mask of `moved` centroids."""
    is_stale = moved[codes]
    moved_ids = np.flatnonzero(moved)
    if not len(moved_ids):
        return
    codes[is_stale], distances[is_stale] = nearest_entries(
        subvectors[is_stale], entries
    )

    stable_rows = np.flatnonzero(~is_stale)
    nearest, new_distances = nearest_entries(
        subvectors[stable_rows], entries[moved_ids]
    )
    new_codes = moved_ids[nearest]
    old_distances = distances[stable_rows]
    is_better = (new_distances < old_distances) | (
        (new_distances == old_distances) & (new_codes < codes[stable_rows])
    )
    codes[stable_rows[is_better]], distances[stable_rows[is_better]] = (
        new_codes[is_better],
        new_distances[is_better],
    )


def _parts(vectors: pa.ListArray, codebooks: np.ndarray) -> np.ndarray:
    """Reshape the non-null vectors into subvectors, indexed by (row, subspace, dimension)."""
    n_parts, _, subvector_dim = codebooks.shape
    return (
        unpack_list_array(vectors)[1]
        .astype(np.int64)
        .reshape(-1, n_parts, subvector_dim)
    )


def _assign_codes(
    codebooks: np.ndarray,
    moved: np.ndarray,
    vectors: pa.ListArray,
    old_codes: pa.Array,
    old_distances: pa.ListArray,
) -> list[pa.Array]:
    subvectors, (offsets, distances) = _parts(vectors, codebooks), unpack_list_array(
        old_distances
    )
    codes = unpack_binary_array(old_codes)[1].reshape(subvectors.shape[:2]).copy()
    distances = distances.reshape(codes.shape).copy()
    for subspace, centroids in enumerate(codebooks):
        index = np.s_[:, subspace]
        update_assignments(
            subvectors[index],
            centroids,
            moved[subspace],
            codes[index],
            distances[index],
        )
    return [
        to_binary_array(offsets, codes.ravel()),
        to_list_array(offsets, distances.ravel()),
    ]


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return codebooks with each non-empty cluster's centroid set to its floored mean."""
    n_parts, n_entries, subvector_dim = codebooks.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]):
        totals, counts = np.zeros((2, codebooks.size), np.int64)
        for batch in batches:
            codes = unpack_binary_array(batch["code"])[1].reshape(-1, n_parts)
            centroid_ids = codes + n_entries * np.arange(n_parts)
            flat_indices = (
                centroid_ids[:, :, None] * subvector_dim + np.arange(subvector_dim)
            ).ravel()
            np.add.at(totals, flat_indices, _parts(batch["vector"], codebooks).ravel())
            counts += np.bincount(flat_indices, minlength=len(counts))
        used_indices = np.flatnonzero(counts)
        yield [used_indices, totals[used_indices], counts[used_indices]]

    partial_sums = map_partitions(
        state.select("vector", "code"), sum_partition, "cell long, total long, n long"
    )
    total = F.sum(F.col("total").cast("decimal(28, 0)"))
    n = F.sum("n")
    mean = F.call_function("div", total - F.pmod(total, n), n)
    flat_indices, values = partial_sums.groupBy("cell").agg(mean).toArrow().columns
    new_codebooks = codebooks.copy()
    new_codebooks.put(flat_indices.to_numpy(), values.to_numpy())
    return new_codebooks


def _quantise_embedding(config: QuantisationConfig) -> Column:
    """Convert `embedding` to fixed point; null if it can't split evenly or may overflow int64."""

    def scale_component(component: Column) -> Column:
        return component.cast("double") * config.scale

    # A null component makes the norm null, and Spark orders NaN above every number.
    sq_norm = F.aggregate(
        "embedding",
        F.lit(0.0),
        lambda acc, x: acc + scale_component(x) * scale_component(x),
    )
    size = F.array_size("embedding")
    is_valid = (
        (sq_norm < 2.0**61 / config.n_parts) & (size > 0) & (size % config.n_parts == 0)
    )
    return F.when(
        is_valid,
        F.transform("embedding", lambda x: F.floor(scale_component(x)).cast("int")),
    )


def _init_codebooks(state: DataFrame, config: QuantisationConfig) -> np.ndarray:
    valid_rows = state.filter(F.isnotnull("vector")).orderBy(
        F.asc_nulls_last("row.vec_id"), "vector"
    )
    seeds = (
        valid_rows.limit(config.n_entries)
        .select("vector")
        .toArrow()[0]
        .combine_chunks()
    )
    subvectors = unpack_list_array(seeds)[1].reshape(len(seeds), config.n_parts, -1)
    return np.ascontiguousarray(subvectors.swapaxes(0, 1), np.int64)


def _train_codebooks(
    state: DataFrame, steps: Steps, config: QuantisationConfig
) -> tuple[DataFrame, np.ndarray]:
    """Run Lloyd's algorithm. All centroids start marked as moved to force an initial full scan."""
    codebooks = _init_codebooks(state, config)
    moved = np.ones(codebooks.shape[:2], bool)
    for rounds_left in range(config.rounds, -1, -1):
        assign = partial(_assign_codes, codebooks, moved)
        input_cols = ["vector", "code", "distances"]
        assigned = with_computed_columns(
            state, input_cols, assign, "code binary, distances array<long>"
        )
        state, _ = steps.save(assigned)
        new_codebooks = (
            _update_centroids(state, codebooks) if rounds_left else codebooks
        )
        codebooks, moved = new_codebooks, (new_codebooks != codebooks).any(2)
        if not moved.any():
            break
    return state, codebooks


def compress_vectors(
    vectors: DataFrame, config: QuantisationConfig = QuantisationConfig()
) -> CompressedVectors:
    """Replace `embedding` with `code` (binary) and `error` (squared distance, in fixed point).

    The codebooks are seeded from the `n_entries` valid vectors with the smallest `vec_id`, or from
    all valid vectors if there are fewer. Ties on id are broken by vector, and null ids sort last.
    A centroid with no assigned subvectors is left unchanged.

    All rows and other columns are preserved, and duplicate rows each contribute to training.
    `code` and `error` are null for invalid vectors. A vector is invalid if it is null or empty, has
    a null or non-finite component, is large enough for its error to overflow 64 bits, or differs
    from the most common length divisible by `n_parts`. With no valid vectors, the codebooks are
    empty.
    """
    steps, vector = Steps(), F.col("vector")
    row = F.struct("*").dropFields("embedding").alias("row")
    state, metrics = steps.save(
        vectors.select(row, _quantise_embedding(config).alias("vector")),
        length=F.mode(F.array_size(vector), deterministic=True),
    )
    has_expected_length = F.array_size(vector) == F.lit(metrics["length"])
    initial_cols = {
        "vector": vector,
        "code": F.lit(bytes(config.n_parts)),
        "distances": F.array_repeat(F.lit(0).cast("long"), config.n_parts),
    }
    state = state.withColumns(
        {name: F.when(has_expected_length, initial_cols[name]) for name in initial_cols}
    )
    codebooks = np.zeros((config.n_parts, 0, 0), np.int64)
    if metrics["length"]:
        state, codebooks = _train_codebooks(state, steps, config)

    error = F.aggregate("distances", F.lit(0).cast("long"), lambda acc, x: acc + x)
    row = F.col("row")
    for name, value in {"code": F.col("code"), "error": error}.items():
        row = row.withField(name, F.when(vector.isNotNull(), value))
    return CompressedVectors(
        state.select(row.alias("row")).select("row.*"), codebooks, config.scale
    )
