"""Nearest-neighbour search over item sets too large to fit in a single task."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycourse.functions.numbers import rounded_sort_key
from staycourse.operators.neighbours.block import ItemBlock, SearchSpec
from staycourse.operators.neighbours.cells import CellStats
from staycourse.operators.neighbours.search import (
    INFINITE_BOUND_EXPR,
    QUERY_ID_EXPR,
    VectorSearch,
    hit_schema,
)
from staycourse.operators.neighbours.tree import CellTree, cogroup_by_cell
from staycourse.operators.ranking import top_k
from staycourse.operators.sizing import estimate_size, row_bytes_expr
from staycourse.session import materialise

NUM_PROBES = 8


class PartitionedSearch(VectorSearch):
    """Two-pass search over items partitioned into the leaves of a `CellTree`.

    The first pass probes a query's nearest leaves, giving an upper bound on the cost of its k-th
    hit. The second pass probes the remaining leaves within that bound: all of them in an exact
    search, or only the nearest `NUM_PROBES` cells per level in an approximate search.
    """

    def __init__(self, items: DataFrame, rule: SearchSpec, width: int) -> None:
        super().__init__(items, rule)
        self.width = width
        self.tree = CellTree(items, rule)
        size = estimate_size(items.drop("vector"))
        self.count = size.rows
        self.hit_bytes = size.bytes // size.rows

    def _hits(self, queries: DataFrame) -> DataFrame:
        rule = self.rule
        if not rule.skip_self:
            queries = materialise(queries.selectExpr("*", QUERY_ID_EXPR))
        schema = hit_schema(queries, self.items)
        max_k = queries.selectExpr("coalesce(max(_k), 1)").first()[0]
        unbounded_queries = queries.selectExpr("*", INFINITE_BOUND_EXPR)
        first_pass_routes = self.tree.route(
            unbounded_queries, partial(nearest_cells, rule)
        )
        first_pass_hits = self._merge(self._visit(first_pass_routes, schema), max_k)
        if not self.tree.levels:
            return first_pass_hits
        first_pass_hits = materialise(first_pass_hits)
        # A query with fewer than `_k` hits has already been compared with every item.
        bounds = first_pass_hits.filter("rank = _k").selectExpr(
            "_query", "_cost AS _bound"
        )
        visited_cells = first_pass_routes.groupBy("_query").agg(
            F.collect_list("_cell").alias("_visited")
        )
        bounded_queries = queries.join(
            bounds.join(visited_cells, "_query").hint("shuffle_hash"), "_query"
        )
        beam = NUM_PROBES if rule.approximate else None
        routes = self.tree.route(
            materialise(bounded_queries), partial(within_bound, rule), beam
        )
        second_pass_hits = self._visit(
            routes.filter("NOT array_contains(_visited, _cell)"), schema
        )
        return self._merge(first_pass_hits.unionByName(second_pass_hits), max_k)

    def _visit(self, routes: DataFrame, schema: StructType) -> DataFrame:
        """Return each query's top hits from every partition of every leaf it is routed to."""
        probes = routes.drop("_visited", "_split", "_gap")
        hit_bytes_expr = (
            f"({row_bytes_expr(probes.drop('vector').schema)} + {self.hit_bytes})"
        )
        probe_bytes_expr = f"{row_bytes_expr(probes.schema)} + least(_k, {self.tree.room}) * {hit_bytes_expr}"
        return cogroup_by_cell(
            probes,
            ["_query"],
            probe_bytes_expr,
            self.tree.placed,
            partial(_search_block, self.rule),
            schema,
        )

    def _merge(self, hits: DataFrame, max_k: int) -> DataFrame:
        score_order = (
            f"{rounded_sort_key('score')} {'ASC' if self.rule.by_distance else 'DESC'}"
        )
        return top_k(hits, ["_query"], [score_order, *self.rule.ties], max_k).filter(
            "rank <= _k"
        )


def nearest_cells(
    rule: SearchSpec, cells: CellStats, _: np.ndarray, queries: pa.Table
) -> np.ndarray:
    """Select each query's nearest cells until they contain enough candidate items."""
    distances = rule.gaps(cells, rule.points(queries))
    return np.where(cells.nearest(distances, rule.wanted(queries)), distances, np.inf)


def within_bound(
    rule: SearchSpec, cells: CellStats, tie_places: np.ndarray, queries: pa.Table
) -> np.ndarray:
    """Select the cells that may contain an item within each query's `_bound`."""
    points = rule.points(queries)
    candidate_mask = cells.reachable(
        points, queries["_bound"].to_numpy(), rule.by_distance
    )
    if not rule.by_distance:
        # All items tie for a zero query vector, so its hits are the first in tie-break order.
        is_zero = ~points.any(axis=1)
        candidate_mask[is_zero] &= tie_places < rule.wanted(queries)[is_zero, None]
    return np.where(candidate_mask, rule.gaps(cells, points), np.inf)


def _search_block(rule: SearchSpec, queries: pa.Table, items: pa.Table) -> pa.Table:
    return pa.concat_tables(ItemBlock(items, rule).answer(queries))
