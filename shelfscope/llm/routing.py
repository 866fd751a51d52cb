"""Routing index for a forest of M-trees: maps the ball around each pivot to the trees storing it.

No vector within `radius` of a pivot p has a larger inner product with q than q·p + |q| radius. A
query can therefore prune every tree whose balls all have an upper bound below its score threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfscope.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from shelfscope.llm.mtree import TOLERANCE, partition_by_proximity

# Number of rows compared against all pivots in one matrix multiplication.
_DISTANCE_BATCH_ROWS = 256


def select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, ordered so that nearby pivots are adjacent."""
    points, selected = sample.astype(np.float64), [0]
    sq_norms = np.einsum("ij,ij->i", points, points)
    sq_dists = np.full(len(points), np.inf)
    while len(selected) < min(n_pivots, len(points)):
        sq_dists = np.minimum(
            sq_dists,
            sq_norms - 2 * (points @ points[selected[-1]]) + sq_norms[selected[-1]],
        )
        selected.append(np.argmax(sq_dists))
    distinct = np.unique(selected)
    return points[
        np.concatenate(partition_by_proximity(points, distinct, len(distinct)))
    ]


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest pivot and distance to it. Points may have extra dimensions."""
    residuals = points.astype(np.float64)
    sq_norms = np.einsum("ij,ij->i", pivots, pivots)
    shared_dims = residuals[:, : pivots.shape[1]]
    batches = np.array_split(shared_dims, len(points) // _DISTANCE_BATCH_ROWS + 1)
    nearest = np.concatenate(
        [(sq_norms - 2 * batch @ pivots.T).argmin(1) for batch in batches]
    )
    shared_dims -= pivots[nearest]
    return nearest, np.linalg.norm(residuals, axis=1)


@dataclass(frozen=True)
class RoutingIndex:
    """Maps balls to trees by ordering vectors by ball and splitting them into `tree_size` ranges.

    This keeps trees equal in size, co-locates nearby vectors and spreads a large ball across trees.
    """

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    tree_size: int

    def trees_in(self, balls: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Select one tree for each ball, using the corresponding random salt."""
        return (
            lengths_to_offsets(self.sizes)[balls] + salts % self.sizes[balls]
        ) // self.tree_size

    def _first_trees(self, pivot_scores: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return self.trees_in(
            np.where(self.sizes > 0, pivot_scores, -np.inf).argmax(1), salts
        )

    def visits(
        self,
        queries: np.ndarray,
        salts: np.ndarray,
        thresholds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and the trees to search, as parallel arrays.

        Without `thresholds`, route each query to one tree of the ball whose pivot scores highest.
        Otherwise, route it to every remaining tree whose upper bound meets its score threshold.
        """
        offsets = lengths_to_offsets(self.sizes)
        first_tree = offsets[:-1] // self.tree_size
        last_tree = (offsets[1:] - 1) // self.tree_size
        for rows in np.array_split(
            np.arange(len(queries)), len(queries) // _DISTANCE_BATCH_ROWS + 1
        ):
            points = queries[rows].astype(np.float64)
            pivot_scores = points[:, : self.pivots.shape[1]] @ self.pivots.T
            initial_trees = self._first_trees(pivot_scores, salts[rows])
            if thresholds is None:
                yield rows, initial_trees
                continue
            padded_radii = self.radii + TOLERANCE * (
                self.radii + np.linalg.norm(self.pivots, axis=1)
            )
            bounds = pivot_scores + np.outer(
                np.linalg.norm(points, axis=1), padded_radii
            )
            query_idx, balls = np.nonzero(
                (bounds >= thresholds[rows, None]) & (self.sizes > 0)
            )
            n_trees = last_tree[balls] - first_tree[balls] + 1
            query_idx = np.repeat(query_idx, n_trees)
            trees = concat_ranges(first_tree[balls], n_trees)
            unique_idx = run_offsets(query_idx, trees)[:-1]
            unique_idx = unique_idx[
                trees[unique_idx] != initial_trees[query_idx[unique_idx]]
            ]
            yield rows[query_idx[unique_idx]], trees[unique_idx]
