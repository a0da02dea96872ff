"""Numeric expressions that safely handle null, NaN, infinite and zero inputs."""

from __future__ import annotations

# Scores are compared to nine decimals, so that floating-point noise cannot break a tie.
SORT_KEY_SCALE = 1e9


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinities with 0."""
    return f"coalesce({finite_or_null(value)}, 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_sort_key(score: str) -> str:
    """Build a sort key that treats scores as tied if they are equal to nine decimal places."""
    return f"rint(({score}) * {SORT_KEY_SCALE}D)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability. NaN (e.g. from opposite infinite terms) maps to 0.5."""
    return f"(1D / (1D + exp(-nanvl({log_odds}, 0D))))"
