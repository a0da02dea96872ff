"""Skew-resistant ranks and running totals that avoid processing a whole group in one task.

A plain window function sorts each group on one core. Here each group is split into ordered buckets.
Running totals are computed within each bucket, and only the bucket totals are accumulated across
the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycourse.functions.draws import random_int64
from staycourse.functions.sql import bigint_array_literal
from staycourse.session import materialise, shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, ordered by SQL sort expressions and ranked from 1.

    Spark also applies a constant rank limit before the shuffle, so a hot group shuffles at most
    `k` rows from each input partition.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"
    return df.withColumn(output_col, F.expr(f"row_number() OVER ({window})")).filter(
        f"{output_col} <= {k}"
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    weight: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    Buckets are range partitions of the sort order, so they are evenly sized regardless of skew.
    Range bounds come from sampling, so the bucketed rows are materialised before being read twice.
    """
    bucketed_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    totals_df = bucketed_running_total(
        materialise(bucketed_df), group_cols, "_range", order_by, weight, output_col
    )
    return totals_df.drop("_range")


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    return running_total(df, group_cols, order_by, "1", output_col)


def with_shuffled_index(
    df: DataFrame, key_cols: Sequence[str], seed: int = 0, output_col: str = "ordinal"
) -> DataFrame:
    """Add a contiguous 0-based index in a random order determined only by `seed` and `key_cols`.

    `df` is read twice, so it should be stored or materialised.
    """
    random_expr = random_int64(seed, "ordinal", key_cols)
    bucket_expr, num_buckets = random_bucket_expr(df.sparkSession, random_expr)
    bucketed_df = df.selectExpr("*", f"{bucket_expr} AS _bucket")
    bucket_sizes = dict(bucketed_df.groupBy("_bucket").count().collect())
    offsets_expr = bigint_array_literal(
        accumulate((bucket_sizes.get(i, 0) for i in range(num_buckets)), initial=0)
    )
    row_number_expr = f"row_number() OVER (PARTITION BY _bucket ORDER BY {random_expr}, {', '.join(key_cols)})"
    return bucketed_df.selectExpr(
        "*", f"{offsets_expr}[_bucket] + {row_number_expr} - 1 AS {output_col}"
    ).drop("_bucket")


def random_bucket_expr(spark: SparkSession, random_expr: str) -> tuple[str, int]:
    """Return a SQL expression for the 0-based bucket of a random 64-bit value, and the bucket count.

    There are a few buckets per shuffle partition. Bucketing preserves the order of the values, so
    the bucket count does not affect the sort order.
    """
    num_bits = (_BUCKETS_PER_PARTITION * shuffle_partitions(spark)).bit_length()
    return (
        f"int(shiftright({random_expr}, {64 - num_bits})) + {2 ** (num_bits - 1)}",
        2**num_bits,
    )


def bucketed_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_by: Sequence[str | Column],
    weight: str,
    output_col: str,
) -> DataFrame:
    """Add a running total by `bucket_col`, then `order_by`. Buckets per group must be bounded."""
    preceding_buckets_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*group_cols, bucket_col)
        .agg(F.expr(f"sum({weight}) AS _offset"))
        .withColumn("_offset", F.sum("_offset").over(preceding_buckets_window))
    )
    within_bucket_window = (
        Window.partitionBy(*group_cols, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, F.expr(f"sum({weight})").over(within_bucket_window))
        .join(offsets_df, [*group_cols, bucket_col], "left")
        .withColumn(output_col, F.expr(f"{output_col} + coalesce(_offset, 0)"))
        .drop("_offset")
    )
