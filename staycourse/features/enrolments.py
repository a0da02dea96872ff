"""Enrolment-level features as of a cut-off day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.features.assessments import (
    assessment_features,
    compute_assessment_features_as_of,
)
from staycourse.features.clicks import (
    click_features,
    compute_click_features_as_of,
    explode_cutoff_days,
)
from staycourse.operators.frames import fill_missing
from staycourse.schemas import ENROLMENT_KEY, Tables

ENROLMENT_SOURCES = (
    "student_info",
    "student_vle",
    "assessments",
    "student_assessment",
    "student_registration",
)


def build_enrolment_features(
    tables: Tables,
    cutoff_day: int = 28,
    strict: bool = False,
    click_features_df: DataFrame | None = None,
) -> DataFrame:
    """Enrich each `student_info` row with nine click, seven assessment and two registration columns.

    Missing numbers are filled with 0 and missing strings with '', so an enrolment without clicks has
    the same `days_since_last_access` as one that clicked on the cut-off day. `strict` enforces
    point-in-time correctness by excluding later submissions and students who had already
    unregistered. Pass `click_features_df` to reuse click features computed for the cut-off day.
    """
    submissions = tables["student_assessment"]
    assessments = tables["assessments"]
    return _join_features(
        tables["student_info"],
        (
            click_features(tables["student_vle"], cutoff_day)
            if click_features_df is None
            else click_features_df
        ),
        assessment_features(submissions, assessments, cutoff_day, strict),
        tables["student_registration"],
        key=ENROLMENT_KEY,
        registered_on=cutoff_day if strict else None,
    )


def build_enrolment_features_as_of(
    tables: Tables, cutoff_days: Sequence[int], strict: bool = False
) -> DataFrame:
    """Like `build_enrolment_features`, but for each `cutoff_day`, scanning every table once."""
    submissions = tables["student_assessment"]
    assessments = tables["assessments"]
    return _join_features(
        explode_cutoff_days(tables["student_info"], cutoff_days),
        compute_click_features_as_of(tables["student_vle"], cutoff_days),
        compute_assessment_features_as_of(
            submissions, assessments, cutoff_days, strict
        ),
        tables["student_registration"],
        key=[*ENROLMENT_KEY, "cutoff_day"],
        registered_on="cutoff_day" if strict else None,
    )


def filter_still_registered(
    enrolments: DataFrame, registrations: DataFrame, day: int
) -> DataFrame:
    """Exclude enrolments with an unregistration date on or before `day`."""
    unregistered = registrations.filter(f"date_unregistration <= {day}")
    return enrolments.join(unregistered, ENROLMENT_KEY, "left_anti")


def _join_features(
    enrolments: DataFrame,
    click_features_df: DataFrame,
    assessment_features_df: DataFrame,
    registrations: DataFrame,
    key: list[str],
    registered_on: int | str | None,
) -> DataFrame:
    """Join inputs that have one row per join key, so a hot course or account cannot cause skew."""
    registration_dates = registrations.selectExpr(
        *ENROLMENT_KEY,
        "bigint(date_registration) AS date_registration",
        "bigint(date_unregistration) AS date_unregistration",
    )
    joined = (
        enrolments.join(click_features_df, key, "left")
        .join(assessment_features_df, key, "left")
        .join(registration_dates, ENROLMENT_KEY, "left")
    )
    if registered_on is not None:
        joined = joined.filter(f"(date_unregistration <= {registered_on}) IS NOT TRUE")
    return fill_missing(joined, keep=key)
