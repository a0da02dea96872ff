"""Descriptive statistics and data-quality counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from staycourse.functions.sql import (
    double,
    double_array_literal,
    to_columns,
    quoted,
    text,
)
from staycourse.operators.frames import add_missing_rows, union_all
from staycourse.operators.ranking import running_total

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_SKETCH_ACCURACY = 1000


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null, NaN, infinite and empty values in every column in one scan."""

    def build_counts_expr(field: StructField) -> str:
        column = quoted(field.name)
        is_floating_point = isinstance(field.dataType, DoubleType | FloatType)
        conditions = {
            "num_rows": "true",
            "num_null": f"{column} IS NULL",
            "num_nan": f"isnan({column})" if is_floating_point else None,
            "num_infinite": (
                f"abs({column}) = double('inf')" if is_floating_point else None
            ),
            "num_empty": (
                f"{column} = ''" if isinstance(field.dataType, StringType) else None
            ),
        }
        count_exprs = [
            f"{f'count_if({c})' if c else '0L'} AS {name}"
            for name, c in conditions.items()
        ]
        return f"struct({text(field.name)} AS column_name, {', '.join(count_exprs)})"

    struct_exprs = ", ".join(map(build_counts_expr, df.schema.fields))
    return df.selectExpr(f"array({struct_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )


def count_rows_by_key(
    key_cols: Sequence[str], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows per key in each source, with one count column named after each source.

    Rows are partially aggregated before the shuffle, so a hot key costs no more than any other.
    """
    tagged_dfs = [
        df.selectExpr(*key_cols, f"{i} AS _source")
        for i, df in enumerate(sources.values())
    ]
    count_exprs = [
        f"count_if(_source = {i}) AS {name}" for i, name in enumerate(sources)
    ]
    return union_all(tagged_dfs).groupBy(*key_cols).agg(*to_columns(*count_exprs))


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `feature` and `value` rows, keeping `id_cols`."""
    stack_args = ", ".join(f"{text(name)}, double({quoted(name)})" for name in columns)
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact interpolated quartiles.

    Spark's exact `percentile` collects a whole column in one task. Instead, this sorts the distinct
    values across the cluster and uses cumulative counts to locate each quartile. `df` is read
    twice, so it should be stored or materialised.
    """
    values_df = unpivot_numeric_columns(df, columns).filter("value IS NOT NULL")
    aggregations = {
        "num_values": "count(*)",
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    summary_df = values_df.groupBy("feature").agg(
        *to_columns(*(f"{expr} AS {name}" for name, expr in aggregations.items()))
    )
    value_counts = values_df.groupBy("feature", "value").agg(
        F.expr("count(*) AS copies")
    )
    cumulative_counts = running_total(
        value_counts, ["feature"], ["value"], "copies", "upto"
    )

    def build_quartile_expr(name: str, quantile: float) -> str:
        position = f"({double(quantile)} * (num_values - 1))"
        lower, upper = (
            f"min(if(upto > {func}({position}), value, NULL))"
            for func in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower}) AS {name}"

    # The summary has only one row per column, so it is safe to broadcast.
    stats_df = (
        cumulative_counts.join(F.broadcast(summary_df), "feature")
        .groupBy("feature", *aggregations)
        .agg(
            *to_columns(
                *(
                    build_quartile_expr(name, quantile)
                    for name, quantile in _QUARTILES.items()
                )
            )
        )
    )
    return add_missing_rows(stats_df, "feature", columns, ["num_values"]).select(
        "feature",
        "num_values",
        "mean_value",
        "std_value",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact count, mean, min and max per group, and quartiles with at most 0.1% rank error."""
    quartiles_expr = f"percentile_approx(value, {double_array_literal(_QUARTILES.values())}, {_SKETCH_ACCURACY})"
    return (
        unpivot_numeric_columns(df, columns, group_cols)
        .groupBy(*group_cols, "feature")
        .agg(
            *to_columns("count(value) AS num_values", "avg(value) AS mean_value"),
            F.expr("min(value) AS min_value"),
            *to_columns(
                *(
                    f"{quartiles_expr}[{i}] AS {name}"
                    for i, name in enumerate(_QUARTILES)
                )
            ),
            F.expr("max(value) AS max_value"),
        )
    )


def vector_statistics(
    df: DataFrame, vector_col: str, blocks: Mapping[str, slice], default_width: int
) -> DataFrame:
    """Compute the min, max, mean and population stddev over all vector elements in each block.

    Blocks are slices of each vector, so a negative bound counts from the end. If there are no
    vectors, `num_dims` is derived from `default_width`.
    """

    def build_bound_expr(bound: int | None, default: str) -> str:
        return (
            default
            if bound is None
            else f"(width + {bound})" if bound < 0 else str(bound)
        )

    def build_stats_expr(name: str, block: slice) -> str:
        start = build_bound_expr(block.start, "0")
        stop = build_bound_expr(block.stop, "width")
        element = f"if(position >= {start} AND position < {stop}, x, NULL)"
        return f"""struct(
            {text(name)} AS block, count_if(position = 0) AS num_vectors,
            coalesce(max({stop} - {start}), {len(range(default_width)[block])}) AS num_dims,
            min({element}) AS min_value, max({element}) AS max_value,
            avg({element}) AS mean_value, stddev_pop({element}) AS std_value)"""

    struct_exprs = ", ".join(
        build_stats_expr(name, block) for name, block in blocks.items()
    )
    return (
        df.selectExpr(f"size({vector_col}) AS width", vector_col)
        .selectExpr("width", f"posexplode({vector_col}) AS (position, x)")
        .selectExpr(f"array({struct_exprs}) AS blocks")
        .selectExpr("inline(blocks)")
    )
