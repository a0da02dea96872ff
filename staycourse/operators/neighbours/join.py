"""Entry points for the nearest-neighbour join, which choose a strategy based on item data size.

Items within the broadcast threshold are broadcast and searched in the queries' partitions. Larger
item sets are partitioned by Voronoi cell, and each query probes only cells that may contain a hit.
Tasks read those cells from the shared checkpoint directory; if Arrow cannot open it, the queries
are shuffled to the cells instead. An approximate search is broadcast only if its items fit in a
single block, which every strategy searches identically, so the threshold never affects results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.operators.neighbours.block import SearchSpec
from staycourse.operators.neighbours.leaves import can_open
from staycourse.operators.neighbours.partitioned import PartitionedSearch
from staycourse.operators.neighbours.search import (
    QUERY_ID_EXPR,
    BroadcastSearch,
    EmptySearch,
    VectorSearch,
)
from staycourse.operators.neighbours.stored import DiskBackedSearch
from staycourse.operators.neighbours.tree import block_rows
from staycourse.operators.ranking import top_k
from staycourse.operators.sizing import row_bytes_expr, vector_limit
from staycourse.session import get_checkpoint_dir, materialise, spread


def vector_search(
    items_df: DataFrame,
    tie_break_cols: Sequence[str],
    metric: str = "cosine",
    approximate: bool = False,
) -> VectorSearch:
    """Build a vector search over `items_df`, in which `tie_break_cols` must form a unique key.

    `items_df` is scanned more than once, so it should be persisted or materialised. An approximate
    search returns as many hits as an exact one, with exact scores, but may miss a few better ones.
    """
    return _build_search(
        items_df,
        SearchSpec(metric, tuple(tie_break_cols), approximate),
        any_width=False,
    )


def nearest_others(
    rows: DataFrame,
    key: Mapping[str, str],
    k: int,
    metric: str = "cosine",
    approximate: bool = False,
    asking: str = "true",
) -> DataFrame:
    """Self-join each row matching the `asking` predicate to its `k` nearest other rows.

    Only vectors of the same dimension are compared, and rows with identical vectors count as
    neighbours. `key` maps the unique key columns to their aliases on the neighbour side.
    """
    indexed_df = materialise(rows.selectExpr("*", QUERY_ID_EXPR))
    aliases = {"_query": "_item", **key}
    items_df = indexed_df.selectExpr(
        "vector", *(f"{name} AS {alias}" for name, alias in aliases.items())
    )
    # Ties are broken by key, so only the first k + 1 duplicates of a vector can be neighbours.
    # Dropping the rest avoids pairwise comparisons within large groups of duplicates.
    tie_break_cols = tuple(key.values())
    items_df = top_k(
        items_df, ["xxhash64(vector)", "vector"], tie_break_cols, k + 1, "_copy"
    ).drop("_copy")
    spec = SearchSpec(metric, tie_break_cols, approximate, skip_self=True)
    search = _build_search(materialise(items_df), spec, any_width=True)
    return search.nearest(spread(indexed_df.filter(asking), "_query"), k)


def _build_search(
    items_df: DataFrame, spec: SearchSpec, any_width: bool
) -> VectorSearch:
    spark = items_df.sparkSession
    size_bytes, fits_one_block, min_dim, max_dim = items_df.selectExpr(
        f"sum({row_bytes_expr(items_df.schema)})",
        f"count(*) <= min({block_rows(spark, spec)})",
        "min(size(vector))",
        "max(size(vector))",
    ).first()
    if size_bytes is None:
        return EmptySearch(items_df, spec)
    if min_dim < max_dim and not any_width:
        raise ValueError(
            f"vectors must have the same number of values, not {min_dim}-{max_dim}"
        )
    can_broadcast = min_dim == max_dim and size_bytes <= vector_limit(spark)
    if can_broadcast and (fits_one_block or not spec.approximate):
        return BroadcastSearch(items_df, spec)
    if can_open(get_checkpoint_dir(spark)):
        return DiskBackedSearch(items_df, spec, max_dim)
    return PartitionedSearch(items_df, spec, max_dim)
