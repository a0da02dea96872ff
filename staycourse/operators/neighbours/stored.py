"""Disk-backed partitioned search that shuffles each query once, however many leaves it probes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.operators.batches import BatchRows
from staycourse.operators.neighbours.block import SearchSpec, rank_within_groups
from staycourse.operators.neighbours.leaves import LeafStore
from staycourse.operators.neighbours.partitioned import (
    NUM_PROBES,
    PartitionedSearch,
    nearest_cells,
    within_bound,
)
from staycourse.operators.neighbours.search import (
    INTERNAL_COLUMNS,
    hit_schema,
    with_query_k,
)
from staycourse.operators.sizing import block_bytes
from staycourse.operators.vectors import weighted_sum_rows
from staycourse.session import broadcast_object, task_count

_ROUTE_BYTES, _SCORE_BYTES = 16, 24


class DiskBackedSearch(PartitionedSearch):
    """Partitions queries by their nearest leaf and runs both passes without another shuffle.

    Each task holds a size-limited group of queries and their running top-k hits. It reads only
    the leaves that cannot be pruned for that group, one block at a time.
    """

    def __init__(self, items: DataFrame, rule: SearchSpec, width: int) -> None:
        super().__init__(items, rule, width)
        self.leaves = broadcast_object(self.spark, LeafStore(self.tree))

    def nearest_to_sums(
        self,
        weights: DataFrame,
        vectors: DataFrame,
        on: str,
        by: Sequence[str],
        k: int | str,
    ) -> DataFrame:
        """Search by weighted sums, running the first search step in the worker that sums each shard."""
        query_sums = weighted_sum_rows(
            with_query_k(weights, k), vectors, on, [*by, "_k"]
        )
        return self._search(query_sums).drop(*INTERNAL_COLUMNS)

    def _hits(self, queries: DataFrame) -> DataFrame:
        return self._search(BatchRows.of(queries))

    def _search(self, queries: BatchRows) -> DataFrame:
        rule = self.rule
        leaf_store = self.leaves
        memory_budget = block_bytes(self.spark) // 2
        num_items = self.count
        hit_bytes = self.hit_bytes + _SCORE_BYTES
        schema = hit_schema(queries.frame, self.items)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            routes_per_query = (
                NUM_PROBES**2 if rule.approximate else len(leaf_store.value.parts)
            )
            for batch in filter(len, batches):
                query_bytes = np.minimum(rule.wanted(batch), num_items) * hit_bytes
                query_bytes += (
                    batch.nbytes // len(batch) + routes_per_query * _ROUTE_BYTES
                )
                groups = np.unique(
                    query_bytes.cumsum() // memory_budget,
                    return_index=True,
                    return_counts=True,
                )
                for _, start, size in zip(*groups, strict=True):
                    query_group = pa.table(batch.slice(start, size))
                    for hits in search_leaves(leaf_store.value, rule, query_group):
                        yield from hits.select(schema.names).to_batches()

        if self.tree.levels:
            return self._by_leaf(queries).mapInArrow(search_batches, schema)
        return queries.map(search_batches, schema)

    def _by_leaf(self, queries: BatchRows) -> DataFrame:
        """Co-locate queries by nearest leaf. Salted range partitioning splits up hot leaves."""
        leaf_store = self.leaves
        selector = partial(nearest_cells, self.rule)

        def assign_nearest_leaf(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf_ids = np.zeros(len(batch), np.int64)
                for cell_id, query_indices in leaf_store.value.route(
                    pa.table(batch), selector, 1
                ):
                    leaf_ids[query_indices] = cell_id
                yield batch.append_column("_cell", pa.array(leaf_ids))

        assigned_df = queries.map(
            assign_nearest_leaf,
            queries.frame.selectExpr("*", "bigint(NULL) AS _cell").schema,
        )
        salt = F.xxhash64(*queries.frame.drop("vector").columns)
        num_partitions = max(task_count(self.spark), queries.shards)
        partitioned_df = assigned_df.repartitionByRange(num_partitions, "_cell", salt)
        return partitioned_df.sortWithinPartitions("_cell").drop("_cell")


def search_leaves(
    leaf_store: LeafStore, rule: SearchSpec, queries: pa.Table
) -> Iterator[pa.Table]:
    """Yield the top hits from each query's nearest leaves and the other leaves within its bound."""
    top_hits = _TopKHits(leaf_store, rule, queries)
    first_pass_routes = dict(
        leaf_store.route(top_hits.asked(), partial(nearest_cells, rule))
    )
    if not first_pass_routes:
        return
    for cell_id, query_indices in first_pass_routes.items():
        top_hits.visit(cell_id, query_indices)
    top_hits.settle()
    beam = NUM_PROBES if rule.approximate else None
    for cell_id, query_indices in leaf_store.route(
        top_hits.asked(), partial(within_bound, rule), beam
    ):
        if len(
            remaining_indices := np.setdiff1d(
                query_indices, first_pass_routes.get(cell_id, []), assume_unique=True
            )
        ):
            top_hits.visit(cell_id, remaining_indices)
    hits = top_hits.settle()
    query_payload = queries.drop_columns(top_hits.needed).take(hits["_row"])
    yield pa.table(
        [*query_payload.columns, *hits.columns],
        [*query_payload.column_names, *hits.column_names],
    )


class _TopKHits:
    """Tracks each query's running top-k hits and the resulting pruning bound."""

    def __init__(
        self, leaf_store: LeafStore, rule: SearchSpec, queries: pa.Table
    ) -> None:
        self.leaves, self.rule = leaf_store, rule
        self.needed = ["vector", "_k", *(["_query"] if rule.skip_self else [])]
        query_indices = pa.array(np.arange(len(queries)))
        self.queries = queries.select(self.needed).append_column("_row", query_indices)
        self.bounds = np.full(len(queries), np.inf)
        self.found: list[pa.Table] = []
        self.settled = self.unsettled = 0

    def asked(self) -> pa.Table:
        """Return the queries with their current `_bound`."""
        return self.queries.append_column("_bound", pa.array(self.bounds.copy()))

    def visit(self, cell_id: int, query_indices: np.ndarray) -> None:
        """Search a leaf with the queries at the given indices."""
        for part in range(self.leaves.parts[cell_id]):
            for hits in self.leaves.block(cell_id, part).answer(
                self.asked().take(query_indices)
            ):
                self.found.append(hits.drop_columns("rank"))
                self.unsettled += len(hits)
            if self.unsettled > self.settled:
                self.settle()
            # Arrow keeps freed buffers for reuse, but the next leaf needs buffers of different sizes.
            pa.default_memory_pool().release_unused()

    def settle(self) -> pa.Table:
        """Keep each query's top `_k` hits, update its bound and return the hits with their `rank`."""
        hits = pa.concat_tables(self.found).combine_chunks()
        if self.unsettled:
            keyed_hits = hits.append_column(
                "_key", pa.array(self.rule.order(hits["score"].to_numpy()))
            )
            sort_keys = [
                (name, "ascending") for name in ("_row", "_key", *self.rule.ties)
            ]
            hits = hits.take(pc.sort_indices(keyed_hits, sort_keys))
        query_indices = hits["_row"].to_numpy()
        k_values = hits["_k"].to_numpy()
        ranks = rank_within_groups(query_indices)
        self.bounds[query_indices[ranks == k_values]] = hits["_cost"].to_numpy()[
            ranks == k_values
        ]
        hits = hits.filter(ranks <= k_values)
        self.found, self.settled, self.unsettled = [hits], len(hits), 0
        return hits.append_column("rank", pa.array(ranks[ranks <= k_values]))
