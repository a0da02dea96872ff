"""Deterministic pseudo-random number expressions.

Each value is a hash of the seed, a salt naming its purpose, and the row's key. It does not depend
on row order or partitioning, so reruns and task retries produce the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from staycourse.functions.sql import double, text


def random_int64(seed: int, salt: str, key: Sequence[str]) -> str:
    """Generate a uniformly distributed signed 64-bit integer."""
    return f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(key)})"


def random_int_below(bound: int | str, seed: int, salt: str, key: Sequence[str]) -> str:
    """Generate a uniformly distributed integer from 0 to `bound - 1`."""
    return f"pmod({random_int64(seed, salt, key)}, {bound})"


def random_uniform(seed: int, salt: str, key: Sequence[str]) -> str:
    """Generate a uniformly distributed double in [0, 1)."""
    return (
        f"(shiftrightunsigned({random_int64(seed, salt, key)}, 11) * {double(2**-53)})"
    )
