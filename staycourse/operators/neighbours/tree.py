"""A tree of Voronoi cells in which oversized cells are split recursively until each fits a block.

Cells are stored in DataFrames and rows are routed level by level, so the number of cells is
unlimited. Each vector dimension has its own root. A row assigned to a cell carries the cell ID
(`_cell`), the number of blocks its items fill (`_parts`) and whether the cell is split (`_split`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from staycourse.functions.draws import random_uniform
from staycourse.functions.sql import to_columns
from staycourse.operators import sizing
from staycourse.operators.frames import union_all
from staycourse.operators.lookup import LookupTable
from staycourse.operators.matrices import (
    matrix_to_list_array,
    squared_row_norms,
    to_matrix,
)
from staycourse.operators.neighbours.block import SearchSpec
from staycourse.operators.neighbours.cells import (
    SAMPLES_PER_CELL,
    CellStats,
    assign_to_centroids,
    fit_centroids,
)
from staycourse.operators.ranking import top_k
from staycourse.operators.sizing import block_bytes, row_bytes_expr
from staycourse.session import materialise, spread

BLOCK_BYTES_CONF = sizing.BLOCK_SETTING
APPROXIMATE_BLOCK_ROWS = 1 << 15
_APPROXIMATE_BLOCK_BYTES = 64 << 20
_FAN_OUT_EXPR = "least(3 * _parts, 256)"
_ROOT_CELL_EXPR = "bigint(size(vector)) AS _cell"

CogroupFunc = Callable[[pa.Table, pa.Table], pa.Table]
CellSelector = Callable[[CellStats, np.ndarray, pa.Table], np.ndarray]


def block_rows(spark: SparkSession, rule: SearchSpec) -> str:
    """Return a SQL expression for the number of items per task, given the dimension of `vector`.

    Blocks determine the candidates of an approximate search, so in that mode their size must not
    depend on configuration.
    """
    max_bytes = _APPROXIMATE_BLOCK_BYTES if rule.approximate else block_bytes(spark)
    max_rows_expr = f"greatest(1, {max_bytes} DIV (8 * size(vector) + 64))"
    return (
        f"least({max_rows_expr}, {APPROXIMATE_BLOCK_ROWS})"
        if rule.approximate
        else max_rows_expr
    )


class CellTree:
    """Holds the child cells at each depth (`levels`) and the items assigned to leaves (`placed`)."""

    def __init__(self, items: DataFrame, rule: SearchSpec) -> None:
        self.rule = rule
        self.room = block_rows(items.sparkSession, rule)
        num_parts = F.expr(f"ceil(count(*) / max({self.room})) AS _parts")
        roots = items.groupBy(F.expr(_ROOT_CELL_EXPR)).agg(num_parts)
        self.roots = LookupTable(
            materialise(roots.selectExpr("*", "_parts > 1 AS _split")), "_cell"
        )
        self.levels: list[DataFrame] = []
        rows = self._at_roots(items)
        cells = self.roots.table
        leaf_dfs = []
        while not cells.where("_split").isEmpty():
            leaf_dfs.append(rows.where("NOT _split"))
            rows, cells = self._split(rows.where("_split"))
            self.levels.append(cells)
        part_expr = f"pmod(xxhash64({', '.join(rule.ties)}), _parts) AS _part"
        self.placed = union_all([*leaf_dfs, rows]).selectExpr(
            *items.columns, "_cell", part_expr
        )

    def route(
        self, queries: DataFrame, choose: CellSelector, beam: int | None = None
    ) -> DataFrame:
        """Route materialised queries down the tree, returning one row per query and leaf reached.

        Given a cell's children and their tie-break ranks, `choose` returns the distance from each
        query to each child, or infinity to prune that child. If `beam` is set, each query descends
        into at most that many cells per level.
        """
        rows = self._at_roots(queries).selectExpr("*", "0D AS _gap")
        leaf_dfs = []
        for level in self.levels:
            leaf_dfs.append(rows.where("NOT _split"))
            bytes_expr = f"{row_bytes_expr(rows.schema)} * least({_FAN_OUT_EXPR}, {beam or 'NULL'})"
            pending_df = rows.where("_split")
            descend_func = partial(_descend, choose, beam)
            rows = self._at_children(
                pending_df, ["_query"], bytes_expr, level, descend_func, rows.schema
            )
            if beam:
                rows = top_k(rows, ["_query"], ["_gap", "_cell"], beam, "_near").drop(
                    "_near"
                )
            rows = materialise(rows)
        return union_all([*leaf_dfs, rows])

    def _at_roots(self, rows: DataFrame) -> DataFrame:
        return self.roots.join(rows.selectExpr("*", _ROOT_CELL_EXPR))

    def _split(self, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split oversized cells, returning the reassigned items and one metadata row per child."""
        centroids = self._fit_centroids(crowded)
        items = crowded.drop("_parts", "_split")
        schema = items.selectExpr(
            "*", "0L AS _child", "0D AS _offset", "0D AS _length"
        ).schema
        assign_func = partial(_place, self.rule)
        bytes_expr = row_bytes_expr(items.schema)
        assigned_df = materialise(
            self._at_children(
                items, self.rule.ties, bytes_expr, centroids, assign_func, schema
            )
        )
        child_stats = assigned_df.groupBy("_child").agg(
            *to_columns(
                "count(*) AS size", "max(_offset) AS radius", "max(_length) AS longest"
            ),
            F.min(F.struct(*self.rule.ties)).alias("first_item"),
        )
        # A child with nearly all of its parent's items holds duplicates, which no split can separate.
        size_reduced_expr = "size <= 0.9 * sum(size) OVER (PARTITION BY _cell)"
        children = materialise(
            centroids.join(child_stats, "_child").selectExpr(
                "* EXCEPT (first_item)",
                "row_number() OVER (PARTITION BY _cell ORDER BY first_item) - 1 AS tie_place",
                f"ceil(size / {self.room}) AS _parts",
                f"size > {self.room} AND {size_reduced_expr} AS _split",
            )
        )
        child_items = LookupTable(
            children.select("_child", "_parts", "_split"), "_child"
        ).join(assigned_df)
        return (
            child_items.withColumn("_cell", F.col("_child")).select(*crowded.columns),
            children,
        )

    def _fit_centroids(self, crowded: DataFrame) -> DataFrame:
        """Fit the child centroids on a deterministic sample that depends only on the item keys."""
        rule = self.rule

        def fit_cell(sample: pa.Table) -> pa.Table:
            centroids = fit_centroids(
                rule.points(sample.sort_by("draw")), sample["count"][0].as_py()
            )
            columns = [
                sample["_cell"][: len(centroids)],
                np.arange(len(centroids)),
                matrix_to_list_array(centroids),
            ]
            return pa.table(columns, ["_cell", "number", "vector"])

        random_expr = random_uniform(len(self.levels), "centroid", rule.ties)
        candidates_df = crowded.selectExpr(
            "_cell", "_parts", "vector", f"{_FAN_OUT_EXPR} count", f"{random_expr} draw"
        )
        sample_df = candidates_df.where(
            f"draw * (_parts - 1) * {self.room} < count * {SAMPLES_PER_CELL}"
        )
        centroids_df = sample_df.groupBy("_cell").applyInArrow(
            fit_cell, "_cell bigint, number bigint, vector array<double>"
        )
        return materialise(
            centroids_df.selectExpr(
                "_cell", "xxhash64(_cell, number) AS _child", "vector"
            )
        )

    @staticmethod
    def _at_children(
        rows: DataFrame,
        key: Sequence[str],
        bytes_expr: str,
        children: DataFrame,
        func: CogroupFunc,
        schema: StructType,
    ) -> DataFrame:
        single_part_df = children.selectExpr("*", "0L AS _part")
        return cogroup_by_cell(
            rows.withColumn("_parts", F.expr("1L")),
            key,
            bytes_expr,
            single_part_df,
            func,
            schema,
        )


def cogroup_by_cell(
    probe_df: DataFrame,
    key: Sequence[str],
    bytes_expr: str,
    build_df: DataFrame,
    func: CogroupFunc,
    schema: StructType,
) -> DataFrame:
    """Apply `func` to each cell's `probe_df` rows paired with each `_part` of its `build_df` rows.

    `probe_df` is read twice. Its rows are hashed by `key` into shards of about one block each,
    with `bytes_expr` estimating the bytes needed per row.
    """
    num_shards_expr = (
        f"ceil(sum({bytes_expr}) / {block_bytes(probe_df.sparkSession)}) AS _shards"
    )
    shard_counts = LookupTable(
        materialise(probe_df.groupBy("_cell").agg(F.expr(num_shards_expr))), "_cell"
    )
    left = shard_counts.join(probe_df).selectExpr(
        "*",
        f"pmod(xxhash64(_cell, {', '.join(key)}), _shards) AS _shard",
        "explode(sequence(0L, _parts - 1)) AS _part",
    )
    right = shard_counts.join(build_df).selectExpr(
        "*", "explode(sequence(0L, _shards - 1)) AS _shard"
    )
    group_cols = ("_cell", "_shard", "_part")
    empty_table = to_arrow_schema(schema.toNullable()).empty_table()

    def process_group(probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        if not len(probe_table) or not len(build_table):
            return empty_table
        return (
            func(probe_table, build_table)
            .select(empty_table.column_names)
            .cast(empty_table.schema)
        )

    # Both sides share lineage, so one needs new attribute IDs to avoid ambiguous column references.
    right = right.toDF(*right.columns)
    left, right = (
        spread(side, *group_cols).groupBy(*group_cols) for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(process_group, schema.toNullable())


def _place(rule: SearchSpec, items: pa.Table, centroids: pa.Table) -> pa.Table:
    points = rule.points(items)
    centroids = centroids.sort_by("_child")
    centroid_indices, distances = assign_to_centroids(
        points, to_matrix(centroids["vector"])
    )
    child_ids = centroids["_child"].take(centroid_indices)
    norms = np.sqrt(squared_row_norms(points))
    return _with_columns(items, _child=child_ids, _offset=distances, _length=norms)


def select_child_cells(
    choose: CellSelector, beam: int | None, queries: pa.Table, children: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, child indices and distances of the selected query-child pairs."""
    stat_arrays = (children[name].to_numpy() for name in ("size", "radius", "longest"))
    cell_stats = CellStats(to_matrix(children["vector"]), *stat_arrays)
    distances = choose(cell_stats, children["tie_place"].to_numpy(), queries)
    if beam:
        np.put_along_axis(
            distances, np.argsort(distances, kind="stable")[:, beam:], np.inf, axis=1
        )
    query_indices, child_indices = np.nonzero(np.isfinite(distances))
    return query_indices, child_indices, distances[query_indices, child_indices]


def _descend(
    choose: CellSelector, beam: int | None, queries: pa.Table, children: pa.Table
) -> pa.Table:
    children = children.sort_by("_child")
    query_indices, child_indices, distances = select_child_cells(
        choose, beam, queries, children
    )
    cell_ids, num_parts, is_split = (
        children[name].take(child_indices) for name in ("_child", "_parts", "_split")
    )
    return _with_columns(
        queries.take(query_indices),
        _cell=cell_ids,
        _parts=num_parts,
        _split=is_split,
        _gap=distances,
    )


def _with_columns(table: pa.Table, **columns: pa.ChunkedArray | np.ndarray) -> pa.Table:
    return pa.table({name: table[name] for name in table.column_names} | columns)
