"""Jobs that train, evaluate and compare dropout models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staycourse.dropout import experiments
from staycourse.dropout.inputs import feature_names
from staycourse.dropout.model import DropoutModel, build_weights_table
from staycourse.features.enrolments import (
    ENROLMENT_SOURCES,
    build_enrolment_features_as_of,
)
from staycourse.functions.college import in_train_presentations
from staycourse.functions.sql import double
from staycourse.operators import metrics
from staycourse.plans.hold_out import evaluate_saved, train_and_save
from staycourse.plans.run import MODEL, JobContext
from staycourse.schemas import ENROLMENT_KEY
from staycourse.session import materialise
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.commits import CommitLog
from staycourse.sources.dataset import Dataset
from staycourse.sources.workspace import Workspace


def dropout(
    spark: SparkSession,
    data_dir: str,
    *,
    step: str = "test",
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train the dropout model (step=train) or evaluate a saved one (step=test).

    The test step loads the model from `model_path`, falling back to the model saved in the output
    directory and then to the `saved_model` table in the data directory.
    """
    jobs_by_step = {"train": train_dropout_model, "test": evaluate_saved_model}
    if step not in jobs_by_step:
        raise ValueError(f"step must be train or test, not {step!r}")
    if model_path is None and output_dir is not None:
        commit_log = CommitLog(spark, Workspace(spark, output_dir).path(MODEL))
        model_path = commit_log.path if commit_log.live() else None
    return jobs_by_step[step](
        spark, data_dir, settings=settings, output_dir=output_dir, model_path=model_path
    )


def train_dropout_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Train the dropout model on a random split, report its test metrics and save it.

    The model is saved to `model_path` if given, otherwise to the output directory. Returns all
    enrolments with their train/test assignment and predictions.
    """
    scored = train_and_save(
        JobContext(spark, data_dir, settings, output_dir, model_path)
    )
    return scored.select(*ENROLMENT_KEY, "split", "label", "probability", "prediction")


def train_with_activity_types(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run `train_dropout_model` with click counts per activity type as additional features."""
    activity_settings = settings.override(features={"activity_types": True})
    return train_dropout_model(
        spark,
        data_dir,
        settings=activity_settings,
        output_dir=output_dir,
        model_path=model_path,
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on the recreated test split and all enrolments, without retraining."""
    return evaluate_saved(JobContext(spark, data_dir, settings, output_dir, model_path))


def fit_logistic_weights(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scaled-feature weights fitted on the training presentations without balancing."""
    ctx = JobContext(spark, data_dir, settings)
    train_df = materialise(ctx.inputs().filter(in_train_presentations(settings.split)))
    model_configs = {0: replace(settings.model, balancing=False)}
    model = experiments.fit_on_train_split(train_df, model_configs, settings.split).get(
        0
    )
    return build_weights_table(spark, feature_names(settings.features), model).select(
        "feature", "weight"
    )


def oversampling_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the held-out presentation with and without class balancing, and report both models."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    comparison = experiments.compare_balancing(materialise(ctx.inputs()), settings)
    stack_expr = (
        "stack(2, 'plain', plain_probability, 'balanced', balanced_probability)"
    )
    unpivoted = comparison.selectExpr("label", f"{stack_expr} AS (model, probability)")
    ctx.workspace.report(
        "oversampling_comparison", _evaluate_by(unpivoted, "model", settings)
    )
    return comparison.drop("features")


def regularisation_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    exponents: Sequence[int] = (-4, -3, -2, -1, 0),
) -> DataFrame:
    """Evaluate powers of ten for the regularisation parameter `c` on the held-out presentation."""
    inputs = materialise(JobContext(spark, data_dir, settings).inputs())
    metrics_df = experiments.sweep_regularisation(inputs, exponents, settings)
    return metrics_df.select(
        "log10_c", "train_log_loss", "test_log_loss", "test_roc_auc"
    )


def cutoff_day_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    cutoff_days: Sequence[int] = (7, 14, 21, 28, 42, 56),
) -> DataFrame:
    """Refit the model at several cut-off days to measure how early dropout can be predicted."""
    if settings.features.activity_types:
        raise ValueError("the cut-off sweep does not cover activity types")
    model = DropoutModel(settings)
    tables = Dataset(spark, data_dir).open(*ENROLMENT_SOURCES)
    model.learn_categories(tables["student_info"])
    features = build_enrolment_features_as_of(
        tables, cutoff_days, settings.features.strict_cutoff
    )
    inputs = materialise(model.encode(features, keep=["cutoff_day"]))
    metrics_df = experiments.sweep_cutoffs(inputs, cutoff_days, settings)
    return metrics_df.select("cutoff_day", "num_test", "test_log_loss", "test_roc_auc")


def presentation_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a walk-forward backtest: test on each presentation after training on all earlier ones."""
    inputs = materialise(JobContext(spark, data_dir, settings).inputs())
    return experiments.backtest_presentations(inputs, settings).drop("train_log_loss")


def cross_validate_by_student(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    folds: int = 5,
) -> DataFrame:
    """Return an out-of-fold probability for each enrolment, with folds grouped by student."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    scored = experiments.cross_validate(materialise(ctx.inputs()), folds, settings)
    non_null_scores = scored.filter("probability IS NOT NULL")
    ctx.workspace.report(
        "cross_validation", _evaluate_by(non_null_scores, "fold", settings)
    )
    return scored.select(*ENROLMENT_KEY, "fold", "label", "probability")


def _evaluate_by(scored: DataFrame, group_col: str, settings: Settings) -> DataFrame:
    prediction_expr = (
        f"int(probability >= {double(settings.model.flag_from)}) AS prediction"
    )
    return metrics.evaluate(scored.selectExpr("*", prediction_expr), [group_col])
