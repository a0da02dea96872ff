"""L2-regularised logistic regression that trains multiple models in shared passes over the data.

Each pass is one Spark aggregation of the log loss, gradient and Hessian, followed by a Newton
step. With a few dozen features this converges in about six passes regardless of collinearity,
and a hyperparameter sweep or cross-validation needs no more passes than a single fit.
MLlib's L-BFGS takes dozens of passes per model, and is preferable only when there are so many
features that the Hessian is too large.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.numbers import sigmoid
from staycourse.functions.sql import prevent_pushdown, double, double_array_literal
from staycourse.operators.matrices import to_matrix
from staycourse.operators.scaling import Scaling
from staycourse.operators.sums import sum_over_batches

_log = logging.getLogger(__name__)

# A fit has converged once a step's expected relative decrease in the objective is below this.
_TOLERANCE = 1e-11
# Relative increases in the objective below this threshold are treated as rounding error.
_NOISE_THRESHOLD = 1e-9
# Keeps the Hessian positive definite when rounding error outweighs the L2 penalty.
_HESSIAN_DAMPING = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """Models the log-odds of label 1 as an intercept plus a weighted sum of scaled features."""

    scaling: Scaling
    weights: tuple[float, ...]
    intercept: float

    @property
    def slopes(self) -> list[float]:
        """The coefficients in the original, unscaled feature units."""
        pairs = zip(self.weights, self.scaling.spread, strict=True)
        return np.nan_to_num([weight / scale for weight, scale in pairs]).tolist()

    def terms(self) -> list[str]:
        """Return a SQL expression for each feature's contribution to the log-odds."""
        return _linear_term_exprs(
            map(double, self.slopes), map(double, self.scaling.center)
        )

    def probability(self) -> str:
        """Return a SQL expression over `features` for the probability of label 1."""
        return sigmoid(" + ".join([double(self.intercept), *self.terms()]))


@dataclass(frozen=True)
class LogisticObjective:
    """Half the squared L2 norm of the weights plus `c` times the log loss on scaled features."""

    scaling: Scaling
    c: float
    max_iterations: int = 1000
    solver: str = "newton"


def fit_logistic(
    df: DataFrame, objectives: Mapping[int, LogisticObjective]
) -> dict[int, LinearModel]:
    """Fit each model on the rows whose `models` array contains its ID.

    `df` must also have a 0/1 `label` and unscaled `features`, and every model needs examples of
    both classes. It is scanned once per pass, so it should be persisted or materialised.
    """
    df = df.select("models", "label", "features")
    states = {
        i: _NewtonFitState(obj)
        for i, obj in objectives.items()
        if obj.solver == "newton"
    }
    while active := {
        model_id: state for model_id, state in states.items() if not state.finished
    }:
        for model_id, sums in _sum_derivatives(df, active).items():
            active[model_id].advance(sums)
    return {
        model_id: (
            states[model_id].model()
            if model_id in states
            else _fit_by_lbfgs(df, model_id, objective)
        )
        for model_id, objective in objectives.items()
    }


def score_by_model(df: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Add a `probability` column using the model ID in `model`; null for unknown models."""
    if not models:
        return df.withColumn("probability", F.expr("double(NULL)"))
    map_entries = ", ".join(
        f"{model_id}, {double_array_literal([*model.slopes, *model.scaling.center, model.intercept])}"
        for model_id, model in models.items()
    )
    num_features = max(len(model.weights) for model in models.values())
    *params, intercept = (f"_parameters[{i}]" for i in range(2 * num_features + 1))
    log_odds = " + ".join(
        [intercept, *_linear_term_exprs(params[:num_features], params[num_features:])]
    )
    return (
        df.withColumn(
            "_parameters", F.expr(f"try_element_at(map({map_entries}), model)")
        )
        .withColumn("probability", F.expr(prevent_pushdown(sigmoid(log_odds))))
        .drop("_parameters")
    )


def _linear_term_exprs(slopes: Iterable[str], centers: Iterable[str]) -> list[str]:
    pairs = enumerate(zip(slopes, centers, strict=True))
    return [f"{slope} * (features[{i}] - {center})" for i, (slope, center) in pairs]


def _fit_by_lbfgs(
    df: DataFrame, model_id: int, objective: LogisticObjective
) -> LinearModel:
    scaled_features = array_to_vector(F.expr(objective.scaling.of("features"))).alias(
        "features"
    )
    train_df = df.filter(f"array_contains(models, {model_id})").select(
        "label", scaled_features
    )
    # MLlib averages the loss instead of summing it, and by default rescales the penalty.
    lr_model = LogisticRegression(
        regParam=1 / (objective.c * train_df.count()),
        standardization=False,
        maxIter=objective.max_iterations,
        tol=_TOLERANCE,
    ).fit(train_df)
    return LinearModel(
        objective.scaling, tuple(lr_model.coefficients.tolist()), lr_model.intercept
    )


class _NewtonFitState:
    """Newton solver state for one model. `point` holds the weights followed by the intercept.

    Derivatives are computed in a `basis` in which the previous Hessian is the identity. This
    preconditioning keeps their sums precise even for collinear features on very different scales.
    """

    def __init__(self, objective: LogisticObjective) -> None:
        self.objective = objective
        self.penalty = np.append(np.ones(len(objective.scaling.center)), 0.0)
        self.basis = np.eye(len(self.penalty))
        self.point = self.accepted = self.step = np.zeros(len(self.penalty))
        self.value = np.inf
        self.passes = 0
        self.finished = False

    def derivatives(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a batch's log loss, gradient and Hessian at the current point as a flat array."""
        scaling = self.objective.scaling
        x = np.column_stack(
            [(features - scaling.center) / scaling.spread, np.ones(len(labels))]
        )
        log_odds, x_basis = x @ self.point, x @ self.basis
        log_normaliser = np.logaddexp(0, log_odds)
        p = np.exp(log_odds - log_normaliser)
        loss = (log_normaliser - labels * log_odds).sum()
        hessian = (x_basis.T * (p * (1 - p))) @ x_basis
        return np.concatenate([[loss], (p - labels) @ x_basis, hessian.ravel()])

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or halve the previous step if it increased the objective."""
        num_params = len(self.point)
        sums = sums * self.objective.c
        objective_value = sums[0] + self.penalty @ self.point**2 / 2
        if objective_value > self.value * (1 + _NOISE_THRESHOLD):
            self.step = self.step / 2
        else:
            penalty_matrix = self.basis.T * self.penalty
            gradient = sums[1 : num_params + 1] + penalty_matrix @ self.point
            hessian = (
                sums[num_params + 1 :].reshape(num_params, num_params)
                + penalty_matrix @ self.basis
            )
            cholesky_factor = np.linalg.cholesky(
                hessian + _HESSIAN_DAMPING * np.diag(hessian.diagonal())
            )
            whitened_grad = np.linalg.solve(cholesky_factor, gradient)
            self.basis = np.linalg.solve(cholesky_factor, self.basis.T).T
            self.accepted, self.value, self.step = (
                self.point,
                objective_value,
                self.basis @ whitened_grad,
            )
            self.finished = (
                whitened_grad @ whitened_grad <= _TOLERANCE * objective_value
            )
        self.point = self.accepted - self.step
        self.passes += 1
        if self.passes >= self.objective.max_iterations and not self.finished:
            _log.warning(
                "logistic fit stopped after %d passes without converging", self.passes
            )
            self.finished = True

    def model(self) -> LinearModel:
        """Build a model from the current parameters."""
        *weights, intercept = self.point.tolist()
        return LinearModel(self.objective.scaling, tuple(weights), intercept)


def _sum_derivatives(
    df: DataFrame, states: Mapping[int, _NewtonFitState]
) -> dict[int, np.ndarray]:
    """Aggregate every model's loss and derivatives at its current point in a single pass."""

    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        model_ids = pc.list_flatten(batch["models"]).to_numpy()
        row_indices = pc.list_parent_indices(batch["models"]).to_numpy()
        subsets = (
            (state, row_indices[model_ids == model_id])
            for model_id, state in states.items()
        )
        return np.concatenate(
            [state.derivatives(features[idx], labels[idx]) for state, idx in subsets]
        )

    return dict(
        zip(
            states,
            sum_over_batches(df, compute_derivatives).reshape(len(states), -1),
            strict=True,
        )
    )
