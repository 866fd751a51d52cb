"""Latent semantic analysis of TF-IDF passages, using a distributed randomised SVD.

Implements subspace iteration from Halko, Martinsson and Tropp, "Finding Structure with
Randomness" (2011). Each pass multiplies a thin basis by the Gram matrix of all passages. Each task
computes the product for its own passages and the results are summed by tree aggregation, so the
amount of data collected does not grow with the corpus.

Work shared by all passes is precomputed: the passages' term counts are stored, and the Gram matrix
columns of the most frequent terms are cached. Each pass then multiplies only the remaining terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    unpack_list_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from shelfscope.llm.workers import map_partitions

# Term id for out-of-vocabulary words.
OTHER = -1
PASSAGE_WORDS, PASSAGE_STRIDE = 64, 32
OVERSAMPLING = 8
# Number of matrix rows gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_ROWS = 256
# Fraction of nonzero entries above which a column is faster to multiply in dense form.
MIN_DENSE_FRACTION = 0.05
# Number of terms whose Gram matrix columns are cached; the cache is about the size of the basis.
COMMON_TERMS = 256
_ROWS_PER_SLAB = 1024
# Number of partial products summed per task in the tree aggregation.
FAN_IN = 32

# Serialized text: its term ids, the distinct term count per passage, and those terms with their counts.
PACKED_SCHEMA = "terms binary, n_cells binary, cell_terms binary, cell_counts binary"
_COUNT_COLUMNS = ("n_cells", "cell_terms", "cell_counts")


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: row `i` spans `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of nonzeros."""
        lengths = np.diff(self.offsets)
        order = np.argsort(lengths, kind="stable")
        product = np.zeros((len(lengths), dense.shape[1]), np.float32)
        for group_start, group_end in pairwise(run_offsets(lengths[order]).tolist()):
            rows = order[group_start:group_end]
            length = lengths[order[group_start]]
            indices = self.offsets[rows, None] + np.arange(length)
            columns = self.columns[indices]
            values = self.values[indices][:, None, :]
            batch_size = max(_GATHER_BATCH_ROWS // max(length, 1), 1)
            for start in range(0, len(rows) if length else 0, batch_size):
                batch = slice(start, start + batch_size)
                product[rows[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product

    def only(self, mask: np.ndarray) -> SparseRows:
        """Return a matrix with the same rows, keeping only the entries selected by `mask`."""
        indices = np.flatnonzero(mask)
        offsets = np.searchsorted(indices, self.offsets)
        return SparseRows(offsets, self.columns[indices], self.values[indices])

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=n_columns))
        return SparseRows(
            offsets, parent_indices(self.offsets)[order], self.values[order]
        )


class HybridMatrix:
    """A matrix that stores its `common` columns in a `dense` block and its `rare` columns as CSR.

    A few terms account for most nonzeros of a TF-IDF matrix, and BLAS can multiply those without a
    gather. `is_common` selects them; it defaults to the columns denser than MIN_DENSE_FRACTION.
    """

    def __init__(self, rows: SparseRows, is_common: np.ndarray | None = None):
        n_rows = len(rows.offsets) - 1
        if is_common is None:
            is_common = np.bincount(rows.columns) > MIN_DENSE_FRACTION * n_rows
        self.common = np.flatnonzero(is_common)
        in_block = is_common[rows.columns]
        block = rows.only(in_block)
        self.rare = rows.only(~in_block)
        dense_columns = (np.cumsum(is_common) - 1)[block.columns]
        self.dense = np.zeros((n_rows, len(self.common)), np.float32)
        self.dense[parent_indices(block.offsets), dense_columns] = block.values

    def __matmul__(self, basis: np.ndarray) -> np.ndarray:
        product = self.rare @ basis
        product += self.dense @ basis[self.common]
        return product

    def transposed_times(self, columns: np.ndarray, n_terms: int) -> np.ndarray:
        product = self.rare.transposed(n_terms) @ columns
        product[self.common] += self.dense.T @ columns
        return product


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF rows, with sublinear (logarithmic) term frequencies."""
    rows = parent_indices(counts.offsets)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(np.bincount(rows, values * values)).astype(np.float32)
    return SparseRows(counts.offsets, counts.columns, values / norms[rows])


def _term_dtype(n_terms: int) -> np.dtype:
    return np.min_scalar_type(OTHER - n_terms)


def _unpack_counts(batch: pa.RecordBatch, n_terms: int) -> SparseRows:
    n_cells, terms, counts = (
        unpack_binary_array(batch[name])[1] for name in _COUNT_COLUMNS
    )
    columns = terms.view(_term_dtype(n_terms)).astype(np.intp)
    return SparseRows(lengths_to_offsets(n_cells), columns, counts.astype(np.float32))


class Passages:
    """Overlapping sliding windows over texts given as lists of term ids.

    Passage `i` starts at `terms[starts[i]]` and belongs to text `owners[i]`. `counts` is the term
    frequency matrix, which is computed if not provided. It has at most `n_columns` columns; larger
    term ids wrap around modulo `n_columns`.
    """

    def __init__(
        self,
        texts: pa.ListArray,
        n_columns: int = 2**31 - 1,
        counts: SparseRows | None = None,
    ):
        self.offsets, self.terms = unpack_list_array(texts)
        self._n_columns = n_columns
        lengths = np.diff(self.offsets)
        n_extra_passages = -(-np.maximum(lengths - PASSAGE_WORDS, 0) // PASSAGE_STRIDE)
        passages_per_text = n_extra_passages + (lengths > 0)
        self.owners = parent_indices(lengths_to_offsets(passages_per_text))
        window_indices = concat_ranges(
            np.zeros_like(passages_per_text), passages_per_text
        )
        self.starts = self.offsets[self.owners] + PASSAGE_STRIDE * window_indices
        self.counts = counts or self._count_terms()

    def _count_terms(self) -> SparseRows:
        ends = np.minimum(self.starts + PASSAGE_WORDS, self.offsets[self.owners + 1])
        in_vocab_indices = np.flatnonzero(self.terms != OTHER)
        lower = np.searchsorted(in_vocab_indices, self.starts)
        upper = np.searchsorted(in_vocab_indices, ends)
        terms = (self.terms[in_vocab_indices] % self._n_columns)[
            concat_ranges(lower, upper - lower)
        ]
        cell_keys = np.sort(
            parent_indices(lengths_to_offsets(upper - lower)) << 32 | terms
        )
        runs = run_offsets(cell_keys)
        cell_keys = cell_keys[runs[:-1]]
        offsets = np.searchsorted(cell_keys, np.arange(len(self.starts) + 1) << 32)
        return SparseRows(
            offsets, cell_keys & 0xFFFFFFFF, np.diff(runs).astype(np.float32)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def tf_idf(self, idf: np.ndarray) -> HybridMatrix:
        return HybridMatrix(_tf_idf(self.counts, idf))

    def packed(self, n_terms: int) -> list[pa.BinaryArray]:
        """Serialize to the columns of PACKED_SCHEMA, with one row per text."""
        counts = self.counts
        term_dtype = _term_dtype(n_terms)
        column_dtype = _term_dtype(min(n_terms, self._n_columns))
        passage_offsets = np.searchsorted(self.owners, np.arange(len(self.offsets)))
        cell_offsets = counts.offsets[passage_offsets]
        return [
            to_binary_array(self.offsets, self.terms.astype(term_dtype)),
            to_binary_array(passage_offsets, np.diff(counts.offsets).astype(np.uint8)),
            to_binary_array(cell_offsets, counts.columns.astype(column_dtype)),
            to_binary_array(cell_offsets, counts.values.astype(np.uint8)),
        ]

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch, n_terms: int, n_columns: int) -> Passages:
        offsets, data = unpack_binary_array(batch["terms"])
        terms = data.view(_term_dtype(n_terms))
        texts = to_list_array(offsets // terms.itemsize, terms)
        return cls(texts, n_columns, _unpack_counts(batch, n_columns))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: passage-level IDF weights and right singular vectors, one row per term."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return L2-normalised embeddings, so that dot products are cosine similarities.

        A passage with no terms gets a zero vector.
        """
        vectors = passages.tf_idf(self.idf) @ self.basis
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
            :, None
        ]
        return vectors


def _passage_frequencies(
    texts_df: DataFrame, n_terms: int
) -> tuple[np.ndarray, int, int]:
    """Return each term's passage frequency, the total passage count and the number of tasks."""

    def count_partition(batches: Iterator[pa.RecordBatch]):
        frequencies = np.zeros(n_terms, np.int64)
        n_passages = 0
        for batch in batches:
            counts = _unpack_counts(batch, n_terms)
            frequencies += np.bincount(counts.columns, minlength=n_terms)
            n_passages += len(counts.offsets) - 1
        totals = np.append(frequencies, [n_passages, 1])
        yield [np.flatnonzero(totals), totals[totals > 0]]

    counts_table = (
        map_partitions(texts_df, count_partition, "term int, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(n_terms + 2, np.int64)
    totals[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return totals[:-2], int(totals[-2]), int(totals[-1])


def _sum_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        total += (
            unpack_list_array(batch["cells"])[1]
            .reshape(len(batch), -1)
            .sum(0, dtype=np.float64)
        )
    cells = to_list_array([0, len(total)], total.astype(np.float32))
    yield pa.record_batch(
        {"slab": batch["slab"][:1], "cells": cells, "part": batch["part"][:1]}
    )


def _tree_sum(slabs_df: DataFrame, n_tasks: int) -> DataFrame:
    """Sum each slab (block of matrix rows) across tasks, merging FAN_IN partial sums at a time."""
    slabs_df = slabs_df.withColumn("part", F.spark_partition_id())
    while True:
        n_tasks = -(-n_tasks // FAN_IN)
        bucketed_df = slabs_df.withColumn("part", F.col("part") % n_tasks)
        slabs_df = bucketed_df.groupBy("slab", "part").applyInArrow(
            _sum_slabs, bucketed_df.schema
        )
        if n_tasks == 1:
            return slabs_df


class GramMatrix:
    """Distributed Gram matrix of the TF-IDF passages of PACKED_SCHEMA texts, read by `n_tasks` tasks.

    Each text's contribution is scaled by the `weight` column, if present.
    """

    def __init__(self, texts_df: DataFrame, n_tasks: int, idf: np.ndarray):
        if "weight" not in texts_df.columns:
            texts_df = texts_df.withColumn("weight", F.lit(1.0))
        self._texts = texts_df
        self._n_tasks = n_tasks
        self._idf = idf
        self._is_common = is_common = np.zeros(len(idf), bool)
        is_common[np.argsort(idf, kind="stable")[:COMMON_TERMS]] = True

        def compute_common_columns(rows: SparseRows) -> np.ndarray:
            hybrid = HybridMatrix(rows, is_common)
            return hybrid.transposed_times(hybrid.dense, len(idf))

        self._common_columns = self._sum(
            compute_common_columns, np.count_nonzero(is_common)
        )

    def _sum(
        self, compute_partial: Callable[[SparseRows], np.ndarray], width: int
    ) -> np.ndarray:
        """Sum `compute_partial` over all batches into a matrix with one row per term."""
        idf, n_terms = self._idf, len(self._idf)

        def sum_partition(batches: Iterator[pa.RecordBatch]):
            total = np.zeros((n_terms, width), np.float32)
            for batch in batches:
                weights = batch["weight"].to_numpy()
                for start, end in pairwise(run_offsets(weights)):
                    rows = _tf_idf(_unpack_counts(batch[start:end], n_terms), idf)
                    rows.values[:] *= np.float32(weights[start] ** 0.5)
                    total += compute_partial(rows)
            for start in range(0, n_terms, _ROWS_PER_SLAB):
                cells = total[start : start + _ROWS_PER_SLAB].ravel()
                yield [[start], to_list_array([0, len(cells)], cells)]

        slabs_df = map_partitions(
            self._texts, sum_partition, "slab int, cells array<float>"
        )
        sums_table = _tree_sum(slabs_df, self._n_tasks).toArrow().sort_by("slab")
        return unpack_list_array(sums_table["cells"].combine_chunks())[1].reshape(
            n_terms, width
        )

    def __matmul__(self, basis: np.ndarray) -> np.ndarray:
        """Multiply by `basis`, computing only the rare-term block from the corpus.

        The cached common-term columns, and by symmetry the matching rows, cover the rest.
        """
        is_rare = ~self._is_common
        broadcast_basis = self._texts.sparkSession.sparkContext.broadcast(basis)

        def multiply_rare_terms(rows: SparseRows) -> np.ndarray:
            rare = rows.only(is_rare[rows.columns])
            return rare.transposed(len(is_rare)) @ (rare @ broadcast_basis.value)

        product = self._common_columns @ basis[self._is_common]
        product[self._is_common] += self._common_columns[is_rare].T @ basis[is_rare]
        product += self._sum(multiply_rare_terms, basis.shape[1])
        broadcast_basis.unpersist()
        return product


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    n_terms: int,
    rank: int,
    passes: int,
    seed: int = 0,
) -> LatentSpace:
    """Fit a truncated SVD on the passages of `corpus` and `queries`, using the corpus IDF.

    Both inputs use PACKED_SCHEMA and get equal total weight. Otherwise the few queries would barely
    affect the leading singular vectors, and the latent space could not distinguish between them.
    """
    frequencies, n_passages, n_tasks = _passage_frequencies(
        corpus.select(*_COUNT_COLUMNS), n_terms
    )
    idf = np.log1p((n_passages + 1) / (frequencies + 1)).astype(np.float32)
    n_query_passages = queries.agg(F.sum(F.length("n_cells"))).first()[0]
    corpus, queries = (
        df.select(*_COUNT_COLUMNS, F.lit(1 / (n or 1)).alias("weight"))
        for df, n in ((corpus, n_passages), (queries, n_query_passages))
    )
    gram = GramMatrix(corpus.union(queries), max(n_tasks, 1), idf)
    shape = (n_terms, min(rank + OVERSAMPLING, n_terms))
    sketch = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(passes):
        sketch = gram @ np.ascontiguousarray(np.linalg.qr(sketch).Q)
    singular_vectors = np.linalg.svd(sketch, full_matrices=False).U
    return LatentSpace(idf, np.ascontiguousarray(singular_vectors[:, :rank]))
