"""Shared utilities for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staycourse.session import conf_defaults
from staycourse.settings import StreamSettings
from staycourse.sources.files import FileSystem
from staycourse.sources.tables import KeyedTable

# State grows with the number of enrolments, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def pin_parameters(spark: SparkSession, folder: str, **parameters: object) -> None:
    """Persist the parameters a stream's state depends on, and raise if they differ on restart."""
    fs = FileSystem(spark, folder)
    path = f"{folder}/parameters.txt"
    if not fs.exists(path):
        fs.write_text(path, repr(parameters))
    elif fs.read_text(path) != repr(parameters):
        raise ValueError(
            f"this stream was started under {path}; use a new folder to change that"
        )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Run a `foreachBatch` query until it catches up or, with a trigger interval, until stopped."""
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
    )
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with conf_defaults(stream.sparkSession, _STATE_STORE_DEFAULTS):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    aggregate: DataFrame, key: Sequence[str], folder: str, settings: StreamSettings
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a table and return its contents."""
    table = KeyedTable(aggregate.sparkSession, f"{folder}/table", key, aggregate.schema)
    run_stream(aggregate, table.upsert, folder, settings, "update")
    return table.read()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive.

    Streaming deduplication shuffles every row, so duplicates are first removed map-side. A hot key
    then contributes only one row per Arrow batch to the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(key))
