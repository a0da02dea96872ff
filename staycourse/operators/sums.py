"""Element-wise sums of fixed-size arrays, such as gradients and scatter matrices, over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of a non-empty DataFrame and sum the resulting 1-D arrays.

    Each partition computes a partial sum, and a shuffle on array position combines them, so the
    driver collects only one array regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.atleast_1d(sum(map(batch_fn, batches), start=0.0))
        yield pa.record_batch(
            {"position": np.arange(len(partial_sum)), "x": partial_sum}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "position long, x double")
        .groupBy("position")
        .agg(F.expr("sum(x) AS x"))
    )
    return sums_df.toArrow().sort_by("position")["x"].to_numpy()
