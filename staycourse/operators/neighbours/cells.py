"""Voronoi cells and the distance bounds used to prune them for a query.

The same geometry is used both to route queries to partitions and to prune most of a partition
within a task. The bounds are from Lu et al., "Efficient Processing of k Nearest Neighbor
Joins using MapReduce", PVLDB 5(10), 2012.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from staycourse.operators.matrices import squared_row_norms

_KMEANS_ITERATIONS = 4
SAMPLES_PER_CELL = 24
MAX_CHUNK_VALUES = 1 << 20
SKETCH_DIM = 64
_SKETCH_SAMPLES, _POWER_STEPS = 512, 3


def chunk_slices(
    num_rows: int, values_per_row: int, max_values: int = MAX_CHUNK_VALUES
) -> Iterator[slice]:
    """Return row slices of at most `max_values` values each, with at least one row per slice."""
    chunk_size = max(1, max_values // max(1, values_per_row))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of `left` and `right`."""
    result = left @ (-2 * right.T)
    result += squared_row_norms(right)
    result += squared_row_norms(left)[:, None]
    return np.maximum(result, 0, out=result)


def assign_to_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the distance to it."""
    cell_ids = np.empty(len(vectors), np.int32)
    distances = np.empty(len(vectors))
    for chunk in chunk_slices(len(vectors), max(centroids.shape)):
        cell_ids[chunk] = squared_distances(vectors[chunk], centroids).argmin(axis=1)
        distances[chunk] = np.sqrt(
            squared_row_norms(vectors[chunk] - centroids[cell_ids[chunk]])
        )
    return cell_ids, distances


def fit_centroids(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Run a few k-means iterations on a seeded sample. Centroids affect speed, not exact results."""
    sample_idx = np.random.default_rng(0).permutation(len(vectors))[
        : num_cells * SAMPLES_PER_CELL
    ]
    # Round off the low mantissa bits so floating-point noise doesn't change the cells, and with
    # them the approximate results.
    mantissas, exponents = np.frexp(vectors[sample_idx])
    sample = np.ldexp(mantissas.astype(np.float32).astype(np.float64), exponents)
    centroids = sample[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids, _ = assign_to_centroids(sample, centroids)
        order = np.argsort(cell_ids, kind="stable")
        _, starts, sizes = np.unique(
            cell_ids[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(sample[order], starts) / sizes[:, None]
    return centroids


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: centroid, item count, radius and maximum item norm."""

    centroids: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def slack(self, queries: np.ndarray) -> np.ndarray:
        """Return a per-query cost tolerance that covers floating-point error and ties."""
        scale = 1 + np.sqrt(squared_row_norms(queries)) + self.longest.max()
        return 4e-9 * scale + 1e-12 * scale**2

    def nearest(self, distances: np.ndarray, min_items: np.ndarray | int) -> np.ndarray:
        """Return a mask of each query's nearest cells, enough to cover `min_items` items."""
        distances = distances.copy()
        mask = np.zeros(distances.shape, bool)
        remaining = np.minimum(
            np.broadcast_to(min_items, len(distances)), self.sizes.sum()
        )
        while len(query_rows := np.flatnonzero(remaining > 0)):
            cell_ids = distances[query_rows].argmin(axis=1)
            mask[query_rows, cell_ids], distances[query_rows, cell_ids] = True, np.inf
            remaining[query_rows] -= self.sizes[cell_ids]
        return mask

    def reachable(
        self, queries: np.ndarray, bounds: np.ndarray, by_distance: bool
    ) -> np.ndarray:
        """Return a mask of the cells that may contain an item within each query's cost bound.

        The cost is the squared distance if `by_distance`, otherwise -2 times the inner product.
        Either way, qualifying items lie in a ball around the query. A cell is pruned if that ball
        does not intersect the cell's bounding ball, or does not reach the hyperplane separating
        the cell from the query's nearest cell.
        """
        slack = self.slack(queries)[:, None]
        sq_radius = bounds[:, None] + slack
        if not by_distance:
            sq_radius = (
                sq_radius + squared_row_norms(queries)[:, None] + self.longest**2
            )
        radius = np.sqrt(np.maximum(sq_radius, slack))
        sq_dists = squared_distances(queries, self.centroids)
        nearest_cells, inverse_idx = np.unique(
            sq_dists.argmin(axis=1), return_inverse=True
        )
        centroid_dists = np.sqrt(
            squared_distances(self.centroids[nearest_cells], self.centroids)[
                inverse_idx
            ]
            + slack
        )
        overlaps_cell = sq_dists - slack <= (radius + self.radii) ** 2
        crosses_boundary = sq_dists - (
            sq_dists.min(axis=1, keepdims=True) + slack
        ) <= centroid_dists * (2 * radius)
        return overlaps_cell & crosses_boundary & (self.sizes > 0)


class ProjectionSketch:
    """Low-dimensional item sketches whose dot product with a query sketch lower-bounds the cost.

    Each vector is split into its principal components and a residual, and the bound treats the
    two residuals as parallel. The choice of components affects speed, not results.
    """

    def __init__(self, items: np.ndarray, by_distance: bool) -> None:
        sample = items[:: max(1, len(items) // _SKETCH_SAMPLES)]
        self.mean = sample.mean(axis=0)
        self.by_distance = by_distance
        self.basis = np.random.default_rng(0).normal(size=(items.shape[1], SKETCH_DIM))
        centred = sample - self.mean
        for _ in range(_POWER_STEPS):
            self.basis = np.linalg.qr(centred.T @ (centred @ self.basis)).Q
        self.items = np.ones((len(items), SKETCH_DIM + 3))
        for chunk in chunk_slices(*items.shape):
            self.items[chunk, :-1] = np.column_stack(self._cut(items[chunk]))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the query sketches to multiply with the item sketches in `items`."""
        projection, residual_norms, cost_offsets = self._cut(queries)
        return np.column_stack(
            [-2 * projection, -2 * residual_norms, np.ones(len(queries)), cost_offsets]
        )

    def _cut(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        centred = vectors - self.mean
        projection = centred @ self.basis
        squared_norms = squared_row_norms(centred)
        # The margin prevents rounding error from underestimating the residual norm.
        residual_norms = np.sqrt(
            np.maximum(squared_norms * (1 + 1e-10) - squared_row_norms(projection), 0)
        )
        return (
            projection,
            residual_norms,
            (
                squared_norms
                if self.by_distance
                else squared_norms - squared_row_norms(vectors)
            ),
        )
