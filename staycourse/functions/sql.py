"""Helpers for escaping SQL literals and identifiers and converting SQL strings to columns."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .<=-]*")


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to columns for `groupBy`, `agg` and `orderBy`, which do not parse SQL."""
    return [F.expr(expression) for expression in expressions]


def prevent_pushdown(expression: str) -> str:
    """Wrap an expression to block predicate pushdown through it, without changing its value.

    Otherwise Spark inlines the expression and its dependencies into every filter, which can take
    minutes to optimise for a large expression. Only one of these is allowed per projection.
    """
    return f"explode(array({expression}))"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoding values with special characters to prevent SQL injection."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS string)"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an `array<string>` literal."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an `IN` predicate over the given strings; always false if `choices` is empty."""
    in_list = ", ".join(map(text, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def double(value: float) -> str:
    """Build a finite, full-precision `double` literal; a bare 0.4 would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def double_array_literal(values: Iterable[float]) -> str:
    """Build an `array<double>` literal."""
    return f"array({', '.join(map(double, values))})"


def bigint_array_literal(values: Iterable[int]) -> str:
    """Build a non-empty `array<bigint>` literal from one string, so long arrays parse quickly."""
    return f"CAST(split('{','.join(str(int(value)) for value in values)}', ',') AS array<bigint>)"
