"""Estimate the size of a DataFrame before broadcasting it.

Spark's size estimates count an array as one element and ignore filters, so they are inaccurate for
tables of vectors. These helpers compute the size from the actual data instead.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from staycourse.functions.sql import quoted

BROADCAST_BYTES_CONF = "spark.staycourse.broadcastBytes"
VECTOR_BROADCAST_BYTES_CONF = "spark.staycourse.vectorBroadcastBytes"
BLOCK_SETTING = "spark.staycourse.searchBlockBytes"
_DEFAULT_BROADCAST_BYTES = 256 << 20
_DEFAULT_VECTOR_BYTES = 16 << 20
_DEFAULT_BLOCK_BYTES = 32 << 20
_WORD_BYTES = 8


class SizeEstimate(NamedTuple):
    """Row count and approximate in-memory size of a DataFrame."""

    rows: int
    bytes: int


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def vector_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes for vectors, which are copied to every worker."""
    configured_limit = int(
        spark.conf.get(VECTOR_BROADCAST_BYTES_CONF, str(_DEFAULT_VECTOR_BYTES))
    )
    return min(configured_limit, broadcast_limit(spark))


def block_bytes(spark: SparkSession) -> int:
    """Return the approximate limit, in bytes, on the vectors a task holds in memory at once."""
    return int(spark.conf.get(BLOCK_SETTING, str(_DEFAULT_BLOCK_BYTES)))


def row_bytes_expr(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates the size of a row in bytes."""
    size_exprs = [
        _value_bytes_expr(prefix + quoted(field.name), field.dataType)
        for field in schema
    ]
    return f"({' + '.join([f'{_WORD_BYTES}L', *size_exprs])})"


def _value_bytes_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return row_bytes_expr(data_type, f"{column}.")
    if isinstance(data_type, StringType | BinaryType):
        payload_expr = f"octet_length({column})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_expr = f"{_WORD_BYTES}L * array_size({column})"
    elif isinstance(data_type, ArrayType | MapType):
        payload_expr = f"octet_length(to_json({column}))"
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({payload_expr}, 0)"


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Scan a DataFrame to count its rows and estimate its size in bytes."""
    return SizeEstimate(
        *df.selectExpr("count(*)", f"nvl(sum({row_bytes_expr(df.schema)}), 0)").first()
    )


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a DataFrame fits within `max_bytes`, which defaults to the broadcast limit."""
    return estimate_size(df).bytes <= (
        broadcast_limit(df.sparkSession) if max_bytes is None else max_bytes
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame for broadcast to Python workers, or return None if it is too large."""
    return df.toArrow() if is_small(df) else None
