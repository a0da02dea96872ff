"""The vector search interface, and an implementation for item sets small enough to broadcast.

Queries and items both have a `vector` column with finite values and the same dimension; their
other column names must not overlap. Each result row holds the non-vector columns of the query and
the matched item, a 1-based `rank` and a `score`. Hits are ordered by score rounded to nine decimal
places, best first, then by the tie-break columns.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from staycourse.operators.frames import create_local_df
from staycourse.operators.neighbours.block import ItemBlock, SearchSpec
from staycourse.operators.vectors import weighted_sums
from staycourse.session import broadcast_object

INFINITE_BOUND_EXPR = "double('inf') AS _bound"
QUERY_ID_EXPR = "monotonically_increasing_id() AS _query"
INTERNAL_COLUMNS = ("_k", "_cost", "_query", "_item")


class VectorSearch(ABC):
    """A reusable search index over item vectors of dimension `width`."""

    width: int | None = None

    def __init__(self, items: DataFrame, rule: SearchSpec) -> None:
        self.spark = items.sparkSession
        self.rule = rule
        self.items = items

    def nearest(self, queries: DataFrame, k: int | str) -> DataFrame:
        """Return the top `k` items per query. `k` may be a SQL expression over the query columns."""
        return self._hits(with_query_k(queries, k)).drop(*INTERNAL_COLUMNS)

    def nearest_to_sums(
        self,
        weights: DataFrame,
        vectors: DataFrame,
        on: str,
        by: Sequence[str],
        k: int | str,
    ) -> DataFrame:
        """Run `nearest` with `weighted_sums` as the queries. `k` may reference only `by` columns."""
        return self.nearest(weighted_sums(weights, vectors, on, by), k)

    @abstractmethod
    def _hits(self, queries: DataFrame) -> DataFrame:
        """Return the hits, including internal columns."""


class EmptySearch(VectorSearch):
    def _hits(self, queries: DataFrame) -> DataFrame:
        return create_local_df(self.spark, [], hit_schema(queries, self.items))


class BroadcastSearch(VectorSearch):
    """Broadcasts all items to every task to avoid shuffling the queries."""

    def __init__(self, items: DataFrame, rule: SearchSpec) -> None:
        super().__init__(items, rule)
        block = ItemBlock(items.toArrow(), rule)
        self.width = block.cells.centroids.shape[1]
        self.block = broadcast_object(self.spark, block)

    def _hits(self, queries: DataFrame) -> DataFrame:
        broadcast_block = self.block

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for hits in broadcast_block.value.answer(pa.table(batch)):
                    yield from hits.to_batches()

        schema = hit_schema(queries, self.items)
        return queries.selectExpr("*", INFINITE_BOUND_EXPR).mapInArrow(
            search_batches, schema
        )


def with_query_k(queries: DataFrame, k: int | str) -> DataFrame:
    """Add the requested number of hits as `_k`, keeping only queries where it is positive."""
    return queries.selectExpr("*", f"int({k}) AS _k").filter("_k > 0")


def hit_schema(queries: DataFrame, items: DataFrame) -> StructType:
    passthrough_fields = [
        *queries.drop("vector", "_bound").schema,
        *items.drop("vector").schema,
    ]
    schema = StructType(
        [StructField(field.name, field.dataType) for field in passthrough_fields]
    )
    return schema.add("rank", "integer").add("score", "double").add("_cost", "double")
