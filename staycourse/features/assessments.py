"""Submission score and timeliness features, by enrolment and by assessment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.features.clicks import explode_cutoff_days
from staycourse.functions.numbers import finite_or_null
from staycourse.functions.sql import to_columns
from staycourse.operators.frames import fill_missing
from staycourse.operators.lookup import LookupTable
from staycourse.schemas import COURSE_KEY, ENROLMENT_KEY

_SCORE_EXPR = "nanvl(score, NULL)"
_FEATURE_EXPRS = {
    "avg_score": f"avg({_SCORE_EXPR})",
    "std_score": f"stddev_samp({_SCORE_EXPR})",
    "min_score": f"min({_SCORE_EXPR})",
    "max_score": f"max({_SCORE_EXPR})",
    "num_assessments_submitted": f"count({_SCORE_EXPR})",
    "last_submission_day": "bigint(max(date_submitted))",
    "num_late_submissions": "count_if(date_submitted > due_day)",
}
ASSESSMENT_FEATURES = tuple(_FEATURE_EXPRS)


def assessment_features(
    submissions: DataFrame,
    assessments: DataFrame,
    cutoff_day: int,
    strict: bool = False,
) -> DataFrame:
    """Compute seven features per enrolment key from submissions to assessments due by the cut-off.

    Submissions made after the cut-off are included unless `strict` is set. Unscored submissions can
    count as late but are not counted as submitted. `submissions` may be a streaming DataFrame.
    """
    due = _get_due_submissions(submissions, assessments, cutoff_day)
    return _features(
        due.filter(f"date_submitted <= {cutoff_day}") if strict else due, ENROLMENT_KEY
    )


def compute_assessment_features_as_of(
    submissions: DataFrame,
    assessments: DataFrame,
    cutoff_days: Sequence[int],
    strict: bool = False,
) -> DataFrame:
    """Compute assessment features as of each `cutoff_day` in a single scan of the submissions."""
    due = explode_cutoff_days(
        _get_due_submissions(submissions, assessments, max(cutoff_days)), cutoff_days
    )
    cutoff_filter = "due_day <= cutoff_day" + (
        " AND date_submitted <= cutoff_day" if strict else ""
    )
    return _features(due.filter(cutoff_filter), [*ENROLMENT_KEY, "cutoff_day"])


def compute_submission_timeliness(
    assessments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Compute submission and student counts, timeliness and mean finite score per assessment."""
    # Daily totals do not need the due day, so pre-aggregate to keep hot keys from skewing the join.
    score = finite_or_null("score")
    daily_totals = submissions.groupBy("id_assessment", "date_submitted").agg(
        *to_columns(
            "count(*) AS handed_in",
            f"sum({score}) AS points",
            f"count({score}) AS scored",
        )
    )
    student_counts = submissions.groupBy("id_assessment").agg(
        *to_columns("count(DISTINCT id_student) AS students")
    )
    days_early = "(double(due_day) - date_submitted)"
    agg_columns = to_columns(
        "coalesce(sum(handed_in), 0) AS num_submissions",
        "coalesce(max(students), 0) AS num_students",
        f"sum(if({days_early} < 0, handed_in, 0)) AS num_late",
        f"sum({days_early} * handed_in) / sum(nvl2({days_early}, handed_in, NULL)) AS avg_days_early",
        "try_divide(sum(points), sum(scored)) AS avg_score",
    )
    return (
        _with_due_day(assessments)
        .join(student_counts, "id_assessment", "left")
        .join(daily_totals, "id_assessment", "left")
        .groupBy("id_assessment", *COURSE_KEY, "due_day")
        .agg(*agg_columns)
    )


def _with_due_day(assessments: DataFrame) -> DataFrame:
    return assessments.selectExpr("id_assessment", *COURSE_KEY, "date AS due_day")


def _get_due_submissions(
    submissions: DataFrame, assessments: DataFrame, cutoff_day: int
) -> DataFrame:
    due_assessments = _with_due_day(assessments).filter(f"due_day <= {cutoff_day}")
    submission_rows = submissions.select(
        "id_assessment", "id_student", "date_submitted", "score"
    )
    if submission_rows.isStreaming:
        return LookupTable(due_assessments, "id_assessment").join(submission_rows)
    return submission_rows.join(due_assessments, "id_assessment")


def _features(submissions: DataFrame, key: Sequence[str]) -> DataFrame:
    agg_columns = to_columns(
        *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items())
    )
    return fill_missing(submissions.groupBy(*key).agg(*agg_columns), keep=key)
