"""Jobs that score enrolments with a saved dropout model and analyse the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.dropout import risk
from staycourse.dropout.model import CLASS_NAMES, DropoutModel
from staycourse.features.enrolments import filter_still_registered
from staycourse.functions.college import presentation_split
from staycourse.functions.numbers import SORT_KEY_SCALE, rounded_sort_key
from staycourse.functions.sql import double
from staycourse.operators import metrics
from staycourse.operators.frames import add_missing_rows
from staycourse.plans.run import JobContext
from staycourse.schemas import COURSE_KEY, ENROLMENT_KEY
from staycourse.session import materialise
from staycourse.settings import DEFAULTS, Settings

TUNED_MODEL = "tuned_model"
FAIRNESS_DIMENSIONS = (
    "code_presentation",
    "gender",
    "age_band",
    "imd_band",
    "disability",
)
_LABEL_COUNT_ALIASES = {"positives": "num_dropped", "negatives": "num_stayed"}


def score_enrolments(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score and save each enrolment's dropout risk, reusing the table if inputs are unchanged."""
    return JobContext(spark, data_dir, settings, output_dir, model_path).predictions


def student_risk_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Assign each student a low, medium or high risk band from their highest-risk enrolment."""
    scored = JobContext(spark, data_dir, settings, model_path=model_path).scored()
    return risk.student_risk(scored, settings.risk)


def at_risk_outreach_list(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Rank each course's flagged, still-registered students by descending risk for its tutors."""
    ctx = JobContext(spark, data_dir, settings, model_path=model_path)
    indicator_cols = ["total_clicks", "days_active", "num_late_submissions"]
    flagged = _filter_flagged_registered(ctx, ctx.scored(keep=indicator_cols)).select(
        *ENROLMENT_KEY, "probability", *indicator_cols
    )
    return risk.rank_within_course(flagged).select(
        *ENROLMENT_KEY, "rank", "probability", *indicator_cols
    )


def at_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
    count: int = 3,
) -> DataFrame:
    """Return the features that increase risk the most for each student on the outreach list."""
    ctx = JobContext(spark, data_dir, settings, model_path=model_path)
    flagged = _filter_flagged_registered(ctx, ctx.model.predict(ctx.inputs(ctx.model)))
    return risk.risk_reasons(flagged, ctx.model, count)


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Count enrolments for each combination of true and predicted label."""
    scored = JobContext(spark, data_dir, settings, model_path=model_path).scored()
    return metrics.confusion_matrix(metrics.binary_metrics(scored))


def class_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Return precision, recall, F1 and support for each class, along with their averages."""
    scored = JobContext(spark, data_dir, settings, model_path=model_path).scored()
    return metrics.classification_report(metrics.binary_metrics(scored), CLASS_NAMES)


def binary_metrics_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
    dimensions: Sequence[str] = FAIRNESS_DIMENSIONS,
) -> DataFrame:
    """Compare the model's accuracy, precision, recall and F1 across groups of enrolments."""
    attribute_cols = [name for name in dimensions if name not in ENROLMENT_KEY]
    scored = JobContext(spark, data_dir, settings, model_path=model_path).scored(
        keep=attribute_cols
    )
    return risk.metrics_by_group(scored, dimensions)


def tune_decision_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Save a copy of the model with the threshold that maximises F1 on the training presentations.

    The copy is reloaded and evaluated on the time-based train and test splits, at both the tuned
    and the configured threshold. Probabilities are rounded to nine decimal places.
    """
    ctx = JobContext(spark, data_dir, settings, output_dir, model_path)
    tuned_path = ctx.workspace.path(TUNED_MODEL)
    split_expr = f"{presentation_split(settings.split)} AS split"
    inputs = materialise(
        ctx.inputs(ctx.model).selectExpr("*", split_expr).filter("split != 'unused'")
    )

    def predict_rounded(model: DropoutModel) -> DataFrame:
        probability_expr = f"{rounded_sort_key('probability')} / {double(SORT_KEY_SCALE)} AS probability"
        return model.predict(inputs).selectExpr("split", "label", probability_expr)

    def evaluate_threshold(setting_name: str, threshold: float | None) -> DataFrame:
        model = DropoutModel.load(
            spark, tuned_path, settings.override(model={"threshold": threshold})
        )
        threshold_literal = double(model.settings.model.flag_from)
        predictions = predict_rounded(model).selectExpr(
            "*", f"int(probability >= {threshold_literal}) AS prediction"
        )
        metrics_df = metrics.binary_metrics(predictions, ["split"])
        metric_cols = metrics_df.drop("split").columns
        return add_missing_rows(
            metrics_df, "split", ["train", "test"], metric_cols
        ).selectExpr(
            f"'{setting_name}' AS setting",
            "split",
            f"{threshold_literal} AS threshold",
            *metric_cols,
        )

    configured_threshold = settings.model.flag_from
    best_threshold = metrics.find_best_threshold(
        predict_rounded(ctx.model).filter("split = 'train'")
    )
    ctx.model.with_threshold(
        configured_threshold if best_threshold is None else best_threshold
    ).save(spark, tuned_path)
    summary = evaluate_threshold("tuned", None).unionByName(
        evaluate_threshold("configured", configured_threshold)
    )
    return ctx.workspace.report("threshold_tuning", summary)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Return confusion counts at each whole-percent threshold, to help choose how many to flag."""
    return metrics.threshold_sweep(
        JobContext(spark, data_dir, settings, model_path=model_path).scored()
    )


def risk_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Compare predicted risk with the observed dropout rate for each presentation."""
    return risk.calibration(
        JobContext(spark, data_dir, settings, model_path=model_path).scored()
    )


def roc_auc_by_course(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC for each course."""
    scored = JobContext(spark, data_dir, settings, model_path=model_path).scored()
    return metrics.roc_auc(scored, COURSE_KEY).withColumnsRenamed(_LABEL_COUNT_ALIASES)


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate ROC AUC per presentation and overall, within `tolerance` and without a sort."""
    scored = JobContext(spark, data_dir, settings, model_path=model_path).scored()
    scoped = scored.selectExpr("*", "explode(array(code_presentation, 'all')) AS scope")
    auc_df = metrics.approx_roc_auc(scoped, ["scope"], tolerance).withColumnsRenamed(
        _LABEL_COUNT_ALIASES
    )
    return add_missing_rows(
        auc_df, "scope", ["all"], list(_LABEL_COUNT_ALIASES.values())
    )


def _filter_flagged_registered(ctx: JobContext, scored: DataFrame) -> DataFrame:
    """Return the flagged enrolments that were still registered on the cut-off day."""
    cutoff_day = ctx.model.settings.features.cutoff_day
    return filter_still_registered(
        scored.filter("prediction = 1"), ctx.data["student_registration"], cutoff_day
    )
