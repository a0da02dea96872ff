"""Standard and min-max scaling of vectors.

MLlib's scalers use the sample standard deviation and map a constant feature to 0.5. These use the
population standard deviation and map a constant feature to 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from staycourse.functions.sql import double_array_literal, to_columns


@dataclass(frozen=True)
class Scaling:
    """Scales element `i` of a vector to `(x - center[i]) / spread[i]`. `spread[i]` is never 0."""

    center: tuple[float, ...]
    spread: tuple[float, ...]

    def of(self, vector_col: str) -> str:
        """Return a SQL expression for the scaled vector."""
        center = double_array_literal(self.center)
        spread = double_array_literal(self.spread)
        return f"transform({vector_col}, (x, i) -> (x - {center}[i]) / {spread}[i])"

    @classmethod
    def identity(cls, width: int) -> Scaling:
        """Return a scaling that leaves vectors unchanged."""
        return cls((0.0,) * width, (1.0,) * width)


def fit_scaling(frame: DataFrame, vector_col: str, method: str) -> Scaling | None:
    """Fit a 'standard', 'minmax' or 'none' scaling, or return None if `frame` is empty."""
    features_df = frame.selectExpr("0 AS model", f"{vector_col} AS features")
    return fit_scalings(features_df, {0: method}).get(0)


def fit_scalings(frame: DataFrame, methods: Mapping[int, str]) -> dict[int, Scaling]:
    """Fit one scaling of `features` for each `model` that has rows, in a single pass."""
    feature_stats = (
        frame.selectExpr("model", "posexplode(features) AS (position, x)")
        .groupBy("model", "position")
        .agg(
            *to_columns(
                "avg(x) AS mean",
                "stddev_pop(x) AS std",
                "min(x) AS low",
                "max(x) AS high",
            )
        )
        .collect()
    )
    params_by_model: dict[int, list[tuple[float, float]]] = {}
    for row in sorted(feature_stats):
        params_by_model.setdefault(row.model, []).append(
            _center_and_spread(row, methods[row.model])
        )
    return {
        model: Scaling(*zip(*params_by_model[model], strict=True))
        for model in params_by_model
    }


def _center_and_spread(stats: Row, method: str) -> tuple[float, float]:
    if method == "none":
        return 0.0, 1.0
    if stats.low == stats.high:
        return stats.low, 1.0
    if method == "minmax":
        return stats.low, stats.high - stats.low
    if method == "standard":
        return stats.mean, stats.std or 1.0
    raise ValueError(f"unknown scaling method {method!r}")
