"""SQL expressions for vectors stored as numeric arrays."""

from __future__ import annotations

from collections.abc import Iterable

from staycourse.functions.numbers import is_finite
from staycourse.functions.sql import quoted

_SUM_OF_SQUARES = "0D, (total, x) -> total + double(x) * x"


def assemble_vector(columns: Iterable[str]) -> str:
    """Assemble the given columns into an `array<double>`."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product; null if the vectors have different dimensions."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"


def l2_norm(vector: str) -> str:
    """Compute the Euclidean (L2) norm."""
    return f"sqrt(aggregate({vector}, {_SUM_OF_SQUARES}))"


def unit_vector(vector: str) -> str:
    """L2-normalise a vector; a zero vector stays zero."""
    normalise = f"total -> transform({vector}, x -> if(total > 0, x / sqrt(total), 0D))"
    return f"aggregate({vector}, {_SUM_OF_SQUARES}, {normalise})"


def is_valid_vector(vector: str, width: int | None = None) -> str:
    """Check that a vector is non-empty, all finite and, if given, of size `width`. Never null."""
    checks = [
        f"size({vector}) > 0" if width is None else f"size({vector}) = {width}",
        is_finite(f"array_min({vector})"),
        is_finite(f"array_max({vector})"),
        # Null check: for an absent value, array_contains returns null only if an element is null.
        f"NOT array_contains({vector}, float('inf'))",
    ]
    return f"coalesce({' AND '.join(checks)}, false)"
