"""Task-local top-k search for a batch of queries over a bounded block of items.

Query-item pairs are computed only in small tiles of a matrix product. The task emits only the hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycourse.functions.numbers import SORT_KEY_SCALE
from staycourse.operators.matrices import squared_row_norms, to_matrix, normalise_rows
from staycourse.operators.neighbours.cells import (
    SKETCH_DIM,
    MAX_CHUNK_VALUES,
    CellStats,
    ProjectionSketch,
    assign_to_centroids,
    chunk_slices,
    fit_centroids,
    squared_distances,
)

METRICS = ("cosine", "dot_product", "euclidean", "squared_euclidean")
_PROBED_ITEMS, _PROBED_ITEMS_PER_HIT = 768, 16
_MIN_CELL_ITEMS = 96
_TILE_VALUES = 1 << 17

CandidatePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSpec:
    """Search settings: the metric and the item columns used as ascending tie-breakers.

    With `skip_self`, queries have a numeric ID in `_query` and items in `_item`, and a query never
    matches the item with the same ID. An `approximate` search probes only a query's nearest cells,
    up to an item budget that is independent of the total number of items.
    """

    metric: str
    ties: tuple[str, ...]
    approximate: bool = False
    skip_self: bool = False

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {', '.join(METRICS)}, not {self.metric!r}"
            )

    @property
    def by_distance(self) -> bool:
        """Whether a lower score is better."""
        return self.metric.endswith("euclidean")

    def points(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the `vector` column as a matrix, normalised if the metric is cosine."""
        return self.as_points(to_matrix(batch["vector"]))

    def as_points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors if the metric is cosine; otherwise return them unchanged."""
        return normalise_rows(vectors) if self.metric == "cosine" else vectors

    def wanted(self, queries: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the number of candidates each query needs: `_k`, plus one with `skip_self`."""
        return queries["_k"].to_numpy().astype(np.int64) + self.skip_self

    def order(self, scores: np.ndarray) -> np.ndarray:
        """Return a rounded sort key that orders scores best first and is equal for ties."""
        return np.rint(
            scores * (SORT_KEY_SCALE if self.by_distance else -SORT_KEY_SCALE)
        )

    def gaps(self, cells: CellStats, points: np.ndarray) -> np.ndarray:
        """Return a proxy distance from each point to each centroid, valid only for ranking."""
        if self.metric == "dot_product":
            return -(points @ cells.centroids.T)
        return squared_distances(points, cells.centroids)


class ItemBlock:
    """A block of items that fits in a worker's memory, sorted by Voronoi cell."""

    def __init__(self, items: pa.Table, spec: SearchSpec) -> None:
        tie_break_order = pc.sort_indices(
            items, [(name, "ascending") for name in spec.ties]
        ).to_numpy()
        # The two extra columns let a single matrix product compute squared distances.
        self.factors = np.ones((len(items), len(items["vector"][0]) + 2))
        points = self.factors[:, :-2]
        squared_norms = self.factors[:, -2]
        self.rule = spec
        self._arrange(items, tie_break_order)
        num_cells = max(1, min(math.isqrt(len(points)), len(points) // _MIN_CELL_ITEMS))
        centroids = fit_centroids(points, num_cells)
        cell_ids, distances = assign_to_centroids(points, centroids)
        cell_order = np.argsort(cell_ids, kind="stable")
        non_empty_cells, starts, sizes = np.unique(
            cell_ids[cell_order], return_index=True, return_counts=True
        )
        self._arrange(items, tie_break_order[cell_order])
        squared_norms[:] = squared_row_norms(points)
        radii = np.maximum.reduceat(distances[cell_order], starts)
        max_norms = np.sqrt(np.maximum.reduceat(squared_norms, starts))
        self.columns = items.drop_columns("vector").take(tie_break_order[cell_order])
        self.tie_order = cell_order
        self.starts = starts
        self.cells = CellStats(centroids[non_empty_cells], sizes, radii, max_norms)
        use_sketch = not spec.approximate and min(points.shape) >= 4 * SKETCH_DIM
        self.sketch = ProjectionSketch(points, spec.by_distance) if use_sketch else None

    def _arrange(self, items: pa.Table, order: np.ndarray) -> None:
        """Write the points to `factors` in the given order, in chunks to avoid a second copy."""
        positions = np.argsort(order)
        for chunk in chunk_slices(*self.factors.shape, _TILE_VALUES):
            self.factors[positions[chunk], :-2] = self.rule.points(items[chunk])

    def answer(self, queries: pa.Table) -> Iterator[pa.Table]:
        """Yield each query's top `_k` items, excluding those whose cost exceeds its `_bound`."""
        if not len(queries):
            return
        vectors = to_matrix(queries["vector"])
        bounds = queries["_bound"].to_numpy()
        depths = np.minimum(self.rule.wanted(queries), len(self.factors))
        query_attrs = queries.drop_columns(["vector", "_bound"])
        for depth in np.unique(depths):
            same_depth_rows = np.flatnonzero(depths == depth)
            for chunk in chunk_slices(
                len(same_depth_rows), max(depth, len(self.starts), vectors.shape[1])
            ):
                query_rows = same_depth_rows[chunk]
                query_idx, item_idx, costs = self._search(
                    vectors[query_rows], depth, bounds[query_rows]
                )
                yield self._hits(query_attrs, query_rows[query_idx], item_idx, costs)

    def _search(
        self, vectors: np.ndarray, depth: int, bounds: np.ndarray
    ) -> CandidatePairs:
        """Search once per distinct query, then replicate its hits for any duplicates."""
        unique_idx, inverse_idx = _deduplicate_rows(np.column_stack([vectors, bounds]))
        points = self.rule.as_points(vectors[unique_idx])
        unique_query_idx, item_idx, costs = _TopKScanner(
            self, points, depth, bounds[unique_idx]
        ).run()
        starts, ends = (
            np.searchsorted(unique_query_idx, inverse_idx, side)
            for side in ("left", "right")
        )
        query_idx = np.repeat(np.arange(len(vectors)), ends - starts)
        hit_idx = starts[query_idx] + rank_within_groups(query_idx) - 1
        return query_idx, item_idx[hit_idx], costs[hit_idx]

    def _hits(
        self,
        queries: pa.Table,
        query_idx: np.ndarray,
        item_idx: np.ndarray,
        costs: np.ndarray,
    ) -> pa.Table:
        if self.rule.skip_self:
            mask = (
                queries["_query"].to_numpy()[query_idx]
                != self.columns["_item"].to_numpy()[item_idx]
            )
            mask[mask] = (
                rank_within_groups(query_idx[mask])
                <= queries["_k"].to_numpy()[query_idx[mask]]
            )
            query_idx = query_idx[mask]
            item_idx = item_idx[mask]
            costs = costs[mask]
        tables = (queries.take(query_idx), self.columns.take(item_idx))
        columns = {name: table[name] for table in tables for name in table.column_names}
        hit_columns = {
            "rank": rank_within_groups(query_idx),
            "score": _costs_to_scores(costs, self.rule.metric),
            "_cost": costs,
        }
        return pa.table(columns | hit_columns)


class _TopKScanner:
    """Collects the top `depth` items for each query, tightening its cost bound cell by cell."""

    def __init__(
        self, block: ItemBlock, points: np.ndarray, depth: int, bounds: np.ndarray
    ):
        self.block = block
        self.points = points
        self.depth = depth
        norm_terms = np.column_stack([np.ones(len(points)), squared_row_norms(points)])
        self.factors = np.hstack([-2 * points, norm_terms * block.rule.by_distance])
        self.sketched = block.sketch.of_queries(points) if block.sketch else None
        self.slack = block.cells.slack(points)
        self.limits = bounds + self.slack
        self.lowest = np.full((len(points), depth), np.inf)
        self.found: list[CandidatePairs] = [
            (np.empty(0, int), np.empty(0, int), np.empty(0))
        ]
        self.unsettled = 0

    def run(self) -> CandidatePairs:
        """Return the hits' query indices, item indices and costs, sorted by query and then rank."""
        cells, spec = self.block.cells, self.block.rule
        cell_distances = spec.gaps(cells, self.points)
        initial_mask = cells.nearest(cell_distances, self.depth)
        self._visit(initial_mask)
        remaining_mask = (
            cells.reachable(self.points, self.limits, spec.by_distance) & ~initial_mask
        )
        if spec.approximate:
            remaining_mask &= cells.nearest(
                cell_distances, _PROBED_ITEMS + _PROBED_ITEMS_PER_HIT * self.depth
            )
        self._visit(remaining_mask)
        return self._settle()

    def _visit(self, probe_mask: np.ndarray) -> None:
        block = self.block
        for cell_id, (start, size) in enumerate(
            zip(block.starts, block.cells.sizes, strict=True)
        ):
            cell_queries = np.flatnonzero(probe_mask[:, cell_id])
            item_factors = block.factors[start : start + size]
            for tile in chunk_slices(len(cell_queries), size, _TILE_VALUES):
                query_rows = cell_queries[tile]
                if block.sketch:
                    lower_bounds = (
                        block.sketch.items[start : start + size]
                        @ self.sketched[query_rows].T
                    )
                    query_rows = query_rows[
                        lower_bounds.min(axis=0) <= self.limits[query_rows]
                    ]
                self._shortlist(
                    query_rows, start, item_factors @ self.factors[query_rows].T
                )

    def _shortlist(
        self, query_rows: np.ndarray, item_offset: int, costs: np.ndarray
    ) -> None:
        """Collect the pairs in an (items x queries) cost tile that can still reach the top k."""
        has_candidates = costs.min(axis=0) <= self.limits[query_rows]
        if not has_candidates.any():
            return
        query_rows = query_rows[has_candidates]
        costs = costs.T[has_candidates]
        merged_costs = np.partition(
            np.hstack([self.lowest[query_rows], costs]), self.depth - 1, axis=1
        )
        self.lowest[query_rows] = merged_costs[:, : self.depth]
        self.limits[query_rows] = np.minimum(
            self.limits[query_rows],
            self.lowest[query_rows, -1] + self.slack[query_rows],
        )
        query_idx, item_idx = np.nonzero(costs <= self.limits[query_rows, None])
        self.found.append(
            (query_rows[query_idx], item_offset + item_idx, costs[query_idx, item_idx])
        )
        self.unsettled += len(query_idx)
        if self.unsettled > MAX_CHUNK_VALUES:
            self.found, self.unsettled = [self._settle()], 0

    def _settle(self) -> CandidatePairs:
        """Re-rank the candidate pairs exactly and keep the top `depth` for each query."""
        spec = self.block.rule
        query_idx, item_idx, costs = map(np.concatenate, zip(*self.found, strict=True))
        mask = costs <= self.limits[query_idx]
        query_idx = query_idx[mask]
        item_idx = item_idx[mask]
        costs = costs[mask]
        if spec.by_distance:
            # Recompute from differences: the matrix product loses precision for small distances.
            for chunk in chunk_slices(len(query_idx), self.points.shape[1]):
                differences = (
                    self.points[query_idx[chunk]]
                    - self.block.factors[item_idx[chunk], :-2]
                )
                costs[chunk] = squared_row_norms(differences)
        sort_key = spec.order(_costs_to_scores(costs, spec.metric))
        order = np.lexsort((self.block.tie_order[item_idx], sort_key, query_idx))
        top_idx = order[rank_within_groups(query_idx[order]) <= self.depth]
        return query_idx[top_idx], item_idx[top_idx], costs[top_idx]


def _deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct rows and the inverse mapping from every row to them."""
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    return np.unique(row_bytes, return_index=True, return_inverse=True)[1:]


def _costs_to_scores(costs: np.ndarray, metric: str) -> np.ndarray:
    if metric == "squared_euclidean":
        return costs
    return np.sqrt(costs) if metric == "euclidean" else 0.0 - costs / 2


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its run of consecutive equal values."""
    positions = np.arange(len(group_ids), dtype=np.int32)
    starts = np.where(np.diff(group_ids, prepend=-1) != 0, positions, 0)
    return positions - np.maximum.accumulate(starts) + 1
