"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from staycourse.functions.numbers import finite_or_zero
from staycourse.functions.sql import quoted


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid running a Spark job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill missing values in all columns except those in `keep`.

    Null, NaN and infinite numbers become 0, null strings become '' and null booleans become false.
    """

    def build_fill_expr(field: StructField) -> str:
        name = quoted(field.name)
        if field.name in keep:
            return name
        if isinstance(field.dataType, DoubleType | FloatType):
            return f"CAST({finite_or_zero(name)} AS {field.dataType.simpleString()}) AS {name}"
        if isinstance(field.dataType, NumericType):
            return f"coalesce({name}, 0Y) AS {name}"
        if isinstance(field.dataType, StringType):
            return f"coalesce({name}, '') AS {name}"
        if isinstance(field.dataType, BooleanType):
            return f"coalesce({name}, false) AS {name}"
        return name

    return df.selectExpr(*map(build_fill_expr, df.schema.fields))


def add_missing_rows(
    summary_df: DataFrame, column: str, values: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each value missing from `column`, with 0 in `count_cols` and null elsewhere."""
    expected_df = create_local_df(
        summary_df.sparkSession, zip(values), f"{column} string"
    )
    return (
        summary_df.join(expected_df, column, "full")
        .fillna(0, list(count_cols))
        .select(*summary_df.columns)
    )
