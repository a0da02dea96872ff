"""The input contract shared by all operators, and helpers that enforce it.

A document is a row with an integer `doc_id` and a `text`. Rows with a null id are dropped, rows are
deduplicated by id, and null text is treated as empty. Other columns are never read, so they may
have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest `order_col` for each key.

    Uniqueness is checked first, so a table without duplicate keys is not shuffled.
    """
    df = df.filter(f"{key} IS NOT NULL")
    if df.selectExpr(f"count(*) = count(DISTINCT {key})").first()[0]:
        return df
    row_structs = df.select(F.struct("*").alias("row"))
    max_row = F.expr(
        f"max_by(row, struct(row.{order_col}, xxhash64(to_json(row)))) AS chosen"
    )
    return row_structs.groupBy(f"row.{key}").agg(max_row).select("chosen.*")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select a unique `doc_id` and a non-null `text` for each document."""
    return deduplicate_by_id(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that each holds at most `max_bytes` of `text`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
        )
        for start, n_rows in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, n_rows)
