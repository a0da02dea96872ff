"""Ordinal encoding of string columns, where each code is the value's index in sorted order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import quoted, text, string_array_literal
from staycourse.operators.frames import create_local_df
from staycourse.operators.ranking import with_row_number
from staycourse.session import materialise

UNKNOWN_CODE = -1
CODES_SCHEMA = "column_name string, category string, code int"
_MAX_INLINE_CATEGORIES = 256


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per category of each column in a single scan, treating null as ''."""
    stack_args = ", ".join(
        f"{text(name)}, coalesce({quoted(name)}, '')" for name in columns
    )
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, category)")
        .groupBy("column_name", "category")
        .agg(F.expr("count(*) AS num_rows"))
    )


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of zero-based category codes per column, in code point order."""
    ranked_df = with_row_number(
        count_categories(df, columns), ["column_name"], ["category"]
    )
    return ranked_df.selectExpr(
        "column_name", "category", "int(rank - 1) AS code", "num_rows"
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted ordinal encoder. Small lookup tables are inlined as literals; large ones are joined."""

    codes: DataFrame
    inline: Mapping[str, Sequence[str]] | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Fit the encoder on the categories of the given columns."""
        inline = _collect_inline_categories(count_categories(df, columns))
        if inline is None:
            return cls(
                materialise(build_category_codes(df, columns).drop("num_rows")), None
            )
        rows = [
            (name, value, code)
            for name in inline
            for code, value in enumerate(inline[name])
        ]
        return cls(
            create_local_df(df.sparkSession, rows, CODES_SCHEMA).coalesce(1), inline
        )

    @classmethod
    def from_codes(cls, codes: DataFrame) -> CategoryEncoder:
        """Restore an encoder from its stored `codes`."""
        return cls(codes, _collect_inline_categories(codes))

    def transform(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add each column's code under its output name; unseen values get `UNKNOWN_CODE`."""
        value_exprs = {name: f"coalesce({quoted(name)}, '')" for name in output_cols}
        if self.inline is not None:
            code_exprs = (
                f"int(array_position({string_array_literal(self.inline.get(name, ()))}, {value_exprs[name]}) - 1)"
                f" AS {quoted(output_col)}"
                for name, output_col in output_cols.items()
            )
            return df.selectExpr("*", *code_exprs)
        for name, output_col in output_cols.items():
            lookup_df = self.codes.filter(f"column_name = {text(name)}").selectExpr(
                "category AS _category", "code AS _code"
            )
            df = (
                df.join(lookup_df, F.expr(f"{value_exprs[name]} = _category"), "left")
                .withColumn(output_col, F.expr(f"coalesce(_code, {UNKNOWN_CODE})"))
                .drop("_category", "_code")
            )
        return df


def _collect_inline_categories(categories_df: DataFrame) -> dict[str, list[str]] | None:
    rows = categories_df.select("column_name", "category").take(
        _MAX_INLINE_CATEGORIES + 1
    )
    if len(rows) > _MAX_INLINE_CATEGORIES:
        return None
    inline: dict[str, list[str]] = {}
    for name, category in sorted(rows):
        inline.setdefault(name, []).append(category)
    return inline
