"""Chain Arrow batch transforms so that they run in a single Python worker.

Spark starts a separate worker for each Python step in a task, and keeps those workers and their
memory for later stages. Fusing the steps requires only one worker per core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class BatchRows:
    """A DataFrame (`frame`) and the transform (`step`) that produces it from `source` batches.

    Rows that were split into `shards` to fit in a task should stay in at least that many partitions.
    """

    frame: DataFrame
    source: DataFrame
    step: BatchTransform
    shards: int = 1

    @classmethod
    def of(cls, df: DataFrame) -> BatchRows:
        """Wrap a DataFrame with the identity transform."""
        return cls(df, df, iter)

    def map(self, transform: BatchTransform, schema: StructType) -> DataFrame:
        """Apply `transform` like `frame.mapInArrow`, but in the worker that produces the rows."""
        upstream = self.step
        return self.source.mapInArrow(
            lambda batches: transform(upstream(batches)), schema
        )
