"""Enrolment features computed as streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staycourse.features.assessments import assessment_features
from staycourse.features.clicks import CLICK_AGG_EXPRS, click_feature_exprs
from staycourse.functions.sql import to_columns
from staycourse.schemas import ENROLMENT_KEY
from staycourse.settings import Settings
from staycourse.streaming.runner import pin_parameters, upsert_aggregate


def running_click_features(clicks: DataFrame, cutoff_day: int) -> DataFrame:
    """Compute click features as a streaming aggregation.

    The state per enrolment is a few totals and the set of active days, which is bounded by the
    number of days between the course site opening and the cut-off day.
    """
    return (
        clicks.filter(f"date <= {cutoff_day}")
        .groupBy(*ENROLMENT_KEY)
        .agg(*to_columns(*CLICK_AGG_EXPRS, "size(collect_set(date)) AS days_active"))
        .selectExpr(*ENROLMENT_KEY, *click_feature_exprs(cutoff_day))
    )


def maintain_click_features(
    clicks: DataFrame, folder: str, settings: Settings
) -> DataFrame:
    """Maintain a table of click features per enrolment."""
    pin_parameters(clicks.sparkSession, folder, cutoff_day=settings.features.cutoff_day)
    features = running_click_features(clicks, settings.features.cutoff_day)
    return upsert_aggregate(features, ENROLMENT_KEY, folder, settings.stream)


def maintain_assessment_features(
    submissions: DataFrame, assessments: DataFrame, folder: str, settings: Settings
) -> DataFrame:
    """Maintain a table of assessment features per enrolment; `assessments` is static."""
    cutoff_day = settings.features.cutoff_day
    strict = settings.features.strict_cutoff
    pin_parameters(
        submissions.sparkSession, folder, cutoff_day=cutoff_day, strict=strict
    )
    features = assessment_features(submissions, assessments, cutoff_day, strict)
    return upsert_aggregate(features, ENROLMENT_KEY, folder, settings.stream)
