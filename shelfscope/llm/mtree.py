"""A paged M-tree for maximum inner product search (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so stored vectors are augmented with one extra coordinate that
places them all on a sphere, and queries are padded with 0. Euclidean distance then decreases as the
inner product increases (Bachrach et al., 2014), which reduces the problem to nearest neighbor search.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, fields

import numpy as np

from shelfscope.llm.arrays import parent_indices, concat_ranges, run_offsets

NO_CHILD = -1
# Pruning bounds are relaxed by this fraction of the vector norms, well above any rounding error.
TOLERANCE = 1e-6


def _l2_norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points, points))


def partition_by_proximity(
    points: np.ndarray, indices: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    """Split `indices` into equal-sized partitions by recursively bisecting between distant pivots."""
    if n_parts <= 1:
        return [indices]
    subset = points[indices]
    pivot_a = subset[np.argmax(_l2_norms(subset - subset[0]))]
    pivot_b = subset[np.argmax(_l2_norms(subset - pivot_a))]
    indices = indices[np.argsort(subset @ (pivot_b - pivot_a), kind="stable")]
    n_left = n_parts // 2
    split_idx = len(indices) * n_left // n_parts
    left_parts = partition_by_proximity(points, indices[:split_idx], n_left)
    return left_parts + partition_by_proximity(
        points, indices[split_idx:], n_parts - n_left
    )


class _TopKCandidates:
    """The running top `k` (score, id) pairs for each query in a batch."""

    def __init__(self, n_queries: int, k: int, dtype: np.dtype):
        self._unfilled = -np.iinfo(dtype).max if dtype.kind == "i" else -np.inf
        self.scores = np.full((n_queries, k), self._unfilled, dtype)
        self.ids = np.zeros((n_queries, k), np.int64)

    @property
    def filled(self) -> np.ndarray:
        return self.scores != self._unfilled

    def scores_to_beat(self, query_idx: np.ndarray) -> np.ndarray:
        kth_scores = self.scores[query_idx, -1]
        return np.where(kth_scores == self._unfilled, -np.inf, kth_scores)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top `k`. The candidates must be sorted by query index."""
        k = self.scores.shape[1]
        updated = query_idx[run_offsets(query_idx)[:-1]]
        query_idx = np.concatenate([query_idx, np.repeat(updated, k)])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            concat_ranges(run_offsets(query_idx[order])[:-1], np.full(len(updated), k))
        ]
        self.scores[updated] = scores[top_k].reshape(-1, k)
        self.ids[updated] = ids[top_k].reshape(-1, k)


@dataclass(frozen=True)
class SearchResult:
    """Rows of (query index, id, score), plus the number of distance computations performed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_distances: int


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as parallel arrays of entries, sorted by page. Page 0 is the root.

    An entry is either a stored vector or a routing vector whose `child` page lies within its
    covering `radius`. `parent_distance` is the distance from an entry to its page's routing vector.
    The root page uses the origin as its routing vector.
    """

    page: np.ndarray
    child: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def column_names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, page_size: int, fanout: int
    ) -> MTree:
        """Bulk-load the tree top-down, with at most `page_size` vectors per leaf page."""
        sq_norms = _l2_norms(vectors.astype(np.float64)) ** 2
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        queue = [(np.arange(len(ids)), np.zeros(points.shape[1]))]
        pages = []
        for indices, routing_vector in queue:
            entries, children, radii = (
                indices,
                [NO_CHILD] * len(indices),
                [0.0] * len(indices),
            )
            if len(indices) > page_size:
                entries, children, radii = [], [], []
                n_parts = min(fanout, math.ceil(len(indices) / page_size))
                for part in partition_by_proximity(points, indices, n_parts):
                    subset = points[part]
                    center_idx = np.argmin(_l2_norms(subset - subset.mean(axis=0)))
                    entries.append(part[center_idx])
                    children.append(len(queue))
                    radii.append(_l2_norms(subset - subset[center_idx]).max())
                    queue.append((part, points[part[center_idx]]))
            pages.append(
                (entries, children, radii, _l2_norms(points[entries] - routing_vector))
            )
        page = parent_indices(np.cumsum([0, *(len(entries) for entries, *_ in pages)]))
        entries, children, radii, distances = map(np.concatenate, zip(*pages))
        return cls(page, children, ids[entries], vectors[entries], radii, distances)

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> SearchResult:
        """Return the top `k` matches per query, skipping that query's id in `exclude_ids`.

        Ties go to the smaller id. All queries share one best-first traversal, which always visits
        the page with the lowest distance bound next. A query prunes a branch once that bound
        exceeds the distance to its current k-th best match.
        """
        points = queries.astype(np.float64)
        page_offsets = run_offsets(self.page)
        sphere_radius = self.parent_distance[0]
        norms = _l2_norms(points)
        sq_norm_sums = norms**2 + sphere_radius**2
        slack = TOLERANCE * (norms + sphere_radius)
        top_k = _TopKCandidates(len(queries), k, queries.dtype)
        n_distances = 0

        all_queries = np.arange(len(queries))
        heap = [(0.0, 0, all_queries, norms, np.zeros(len(queries)))]
        while heap:
            _, page, active, routing_dist, bounds = heapq.heappop(heap)
            cutoff = np.sqrt(
                np.maximum(sq_norm_sums[active] - 2 * top_k.scores_to_beat(active), 0)
            )
            cutoff += slack[active]
            is_active = bounds <= cutoff
            active = active[is_active]
            routing_dist = routing_dist[is_active]
            cutoff = cutoff[is_active, None]

            # Prune with the triangle inequality on stored distances before computing any new ones.
            entries = np.arange(page_offsets[page], page_offsets[page + 1])
            dist_diffs = np.abs(routing_dist[:, None] - self.parent_distance[entries])
            is_candidate = dist_diffs - self.radius[entries] <= cutoff
            has_candidate = is_candidate.any(axis=1)
            active = active[has_candidate]
            cutoff = cutoff[has_candidate]
            entries = entries[is_candidate.any(axis=0)]
            if not len(entries):
                continue

            products = points[active] @ self.vector[entries].astype(np.float64).T
            distances = np.sqrt(
                np.maximum(sq_norm_sums[active, None] - 2 * products, 0)
            )
            n_distances += distances.size
            bounds = distances - self.radius[entries]
            in_range = bounds <= cutoff
            if self.child[entries[0]] == NO_CHILD:
                if exclude_ids is not None:
                    in_range &= exclude_ids[active, None] != self.vec_id[entries]
                rows, columns = np.nonzero(in_range)
                query_idx, hits = active[rows], entries[columns]
                exact_scores = np.einsum(
                    "ij,ij->i", queries[query_idx], self.vector[hits]
                )
                top_k.offer(query_idx, exact_scores, self.vec_id[hits])
                continue
            for column in np.flatnonzero(in_range.any(axis=0)):
                query_mask = in_range[:, column]
                child = self.child[entries[column]]
                child_state = (
                    active[query_mask],
                    distances[query_mask, column],
                    bounds[query_mask, column],
                )
                heapq.heappush(heap, (child_state[-1].min(), child, *child_state))

        filled = top_k.filled
        return SearchResult(
            np.nonzero(filled)[0], top_k.ids[filled], top_k.scores[filled], n_distances
        )
