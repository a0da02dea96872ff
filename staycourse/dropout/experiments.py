"""Experiments that compare several dropout models.

All models in an experiment are fitted in shared passes over a single copy of the model inputs,
which should be stored or materialised.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from staycourse.dropout.training import fit_models
from staycourse.functions.college import in_test_presentations, in_train_presentations
from staycourse.functions.draws import random_int_below
from staycourse.functions.sql import string_array_literal
from staycourse.operators.logistic import LinearModel, score_by_model
from staycourse.operators.metrics import train_test_metrics
from staycourse.settings import ModelSettings, Settings, SplitSettings


def fit_on_train_split(
    inputs: DataFrame, variants: Mapping[int, ModelSettings], split: SplitSettings
) -> dict[int, LinearModel]:
    """Fit every variant on the training presentations."""
    train_rows = inputs.filter(in_train_presentations(split))
    return fit_models(
        train_rows.selectExpr("*", f"{_model_ids_expr(variants)} AS models"), variants
    )


def compare_balancing(inputs: DataFrame, settings: Settings) -> DataFrame:
    """Score the held-out enrolments with models trained with and without class balancing."""
    variants = {
        int(enabled): replace(settings.model, balancing=enabled)
        for enabled in (False, True)
    }
    models = fit_on_train_split(inputs, variants, settings.split)
    unbalanced, balanced = (
        models[n].probability() if models else "double(NULL)" for n in variants
    )
    return inputs.filter(
        in_test_presentations(settings.split) if models else "false"
    ).selectExpr(
        "*", f"{unbalanced} AS plain_probability", f"{balanced} AS balanced_probability"
    )


def sweep_regularisation(
    inputs: DataFrame, exponents: Sequence[int], settings: Settings
) -> DataFrame:
    """Return metrics of an unbalanced model for each `log10_c`, tested on the held-out rows."""
    variants = {
        n: replace(settings.model, balancing=False, c=10.0**n) for n in exponents
    }
    models = fit_on_train_split(inputs, variants, settings.split)
    eval_rows = _mark_train_test_split(inputs, settings.split).selectExpr(
        "*", f"explode({_model_ids_expr(models)}) AS model"
    )
    return _evaluate_models(eval_rows, models).withColumnRenamed("model", "log10_c")


def sweep_cutoffs(
    inputs: DataFrame, cutoff_days: Sequence[int], settings: Settings
) -> DataFrame:
    """Return metrics of an unbalanced model for each cutoff; requires a `cutoff_day` column."""
    variants = dict.fromkeys(cutoff_days, replace(settings.model, balancing=False))
    eval_rows = _mark_train_test_split(inputs, settings.split).withColumnRenamed(
        "cutoff_day", "model"
    )
    train_rows = (
        eval_rows.filter("is_train")
        .selectExpr("*", "array(model) AS models")
        .drop("model")
    )
    return _evaluate_models(
        eval_rows, fit_models(train_rows, variants)
    ).withColumnRenamed("model", "cutoff_day")


def backtest_presentations(inputs: DataFrame, settings: Settings) -> DataFrame:
    """Return metrics for each presentation from an unbalanced model trained on all earlier ones."""
    # Safe to collect: there are only two presentations a year, regardless of data volume.
    presentations = sorted(
        row[0] for row in inputs.select("code_presentation").distinct().collect()
    )
    variants = dict.fromkeys(
        range(len(presentations)), replace(settings.model, balancing=False)
    )
    rows = inputs.selectExpr(
        "*",
        f"int(array_position({string_array_literal(presentations)}, code_presentation)) - 1 AS own",
    ).selectExpr("*", f"filter({_model_ids_expr(variants)}, n -> n > own) AS models")
    models = fit_models(rows, variants)
    eval_rows = rows.selectExpr("*", "explode(array_append(models, own)) AS model")
    metrics = _evaluate_models(
        eval_rows.selectExpr("*", "model > own AS is_train"), models
    )
    return metrics.selectExpr(
        f"{string_array_literal(presentations)}[model] AS code_presentation", "*"
    ).drop("model")


def cross_validate(inputs: DataFrame, num_folds: int, settings: Settings) -> DataFrame:
    """Assign each student to a `fold` and add the out-of-fold `probability`."""
    variants = dict.fromkeys(range(num_folds), settings.model)
    fold = random_int_below(num_folds, settings.split.seed, "fold", ["id_student"])
    rows = inputs.selectExpr("*", f"int({fold}) AS model")
    train_rows = rows.selectExpr(
        "*", f"array_remove({_model_ids_expr(variants)}, model) AS models"
    )
    models = fit_models(train_rows.drop("model"), variants)
    return score_by_model(rows, models).withColumnRenamed("model", "fold")


def _model_ids_expr(model_ids: Iterable[int]) -> str:
    return f"CAST(array({', '.join(map(str, model_ids))}) AS array<int>)"


def _mark_train_test_split(inputs: DataFrame, split: SplitSettings) -> DataFrame:
    flagged = inputs.selectExpr("*", f"{in_train_presentations(split)} AS is_train")
    return flagged.filter(f"is_train OR {in_test_presentations(split)}")


def _evaluate_models(
    eval_rows: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    scorable_rows = eval_rows.filter(
        f"array_contains({_model_ids_expr(models)}, model)"
    )
    return train_test_metrics(score_by_model(scorable_rows, models), ["model"])
