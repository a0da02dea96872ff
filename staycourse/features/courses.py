"""Course-level statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse.functions.college import (
    LABEL_EXPR,
    IS_WITHDRAWN_EXPR,
    age_from_band,
    week_from_day,
)
from staycourse.functions.numbers import is_finite, safe_divide
from staycourse.functions.sql import to_columns
from staycourse.operators.frames import union_all
from staycourse.schemas import COURSE_KEY, ENROLMENT_KEY, Tables

COURSE_SOURCES = (
    "courses",
    "student_info",
    "student_vle",
    "assessments",
    "student_assessment",
    "student_registration",
)

# Theta sketches with 2^13 entries are exact up to that cardinality, with about 1.1% error above it.
_HLL_LG_CONFIG_K = 13


def _select_course_lengths(tables: Tables) -> DataFrame:
    return tables["courses"].selectExpr(
        *COURSE_KEY, "module_presentation_length AS length"
    )


def _select_enrolments(tables: Tables) -> DataFrame:
    return tables["student_info"].selectExpr(
        *COURSE_KEY,
        f"{LABEL_EXPR} AS withdrew",
        "int(gender <=> 'F') AS female",
        f"{age_from_band('age_band')} AS age",
    )


def _aggregate_clicks_by(clicks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum clicks by course and each column separately, using grouping sets for a single scan."""
    grouping_sets = [[*COURSE_KEY, column] for column in columns]
    return clicks.groupingSets(grouping_sets, *COURSE_KEY, *columns).agg(
        F.expr("sum(sum_click) AS clicks")
    )


def _select_assessments(tables: Tables) -> DataFrame:
    return tables["assessments"].select(*COURSE_KEY, "id_assessment")


def _aggregate_scores(tables: Tables) -> DataFrame:
    """Pre-aggregate scores so that the join receives only one row per assessment."""
    return (
        tables["student_assessment"]
        .filter(is_finite("score"))
        .groupBy("id_assessment")
        .agg(*to_columns("sum(score) AS points", "count(*) AS scored"))
        .join(_select_assessments(tables), "id_assessment")
        .drop("id_assessment")
    )


def _select_dropout_days(tables: Tables) -> DataFrame:
    unregistered = tables["student_registration"].filter(
        "date_unregistration IS NOT NULL"
    )
    withdrawn = unregistered.join(
        tables["student_info"].filter(IS_WITHDRAWN_EXPR), ENROLMENT_KEY, "left_semi"
    )
    return withdrawn.selectExpr(*COURSE_KEY, "date_unregistration AS dropout_day")


# Aggregate expression for each statistic, evaluated over the union of the sources below.
_STATISTIC_EXPRS = {
    "duration_days": "bigint(max(length))",
    "num_students": "count(withdrew)",
    "dropout_rate": "avg(withdrew)",
    "pct_female": "avg(female)",
    "avg_age": "avg(age)",
    "avg_clicks": safe_divide(
        "sum(nvl2(id_student, clicks, NULL))", "count(id_student)"
    ),
    "num_resources": "count(id_site)",
    "num_assessments": "count(id_assessment)",
    "avg_score": safe_divide("sum(points)", "sum(scored)"),
    "avg_dropout_day": "coalesce(avg(dropout_day), 0D)",
}
COURSE_STATISTICS = tuple(_STATISTIC_EXPRS)

# Sources that some statistics require in addition to courses and enrolments.
_EXTRA_STATISTIC_SOURCES = {
    "num_assessments": _select_assessments,
    "avg_score": _aggregate_scores,
    "avg_dropout_day": _select_dropout_days,
}
_CLICK_DISTINCT_COLUMNS = {"avg_clicks": "id_student", "num_resources": "id_site"}


def course_features(
    tables: Tables, statistics: Sequence[str] = COURSE_STATISTICS
) -> DataFrame:
    """Compute `statistics` for each course in `courses` that has enrolments; 0 if there is no data.

    The sources are unioned and aggregated once instead of joined by course, so partial aggregation
    shuffles one row per task even for the largest course. Only the required sources are read.
    """
    sources = [_select_course_lengths(tables), _select_enrolments(tables)]
    sources += [
        build_source(tables)
        for name, build_source in _EXTRA_STATISTIC_SOURCES.items()
        if name in statistics
    ]
    if distinct_columns := [
        column for name, column in _CLICK_DISTINCT_COLUMNS.items() if name in statistics
    ]:
        sources.append(_aggregate_clicks_by(tables["student_vle"], distinct_columns))
    required_statistics = dict.fromkeys(["duration_days", "num_students", *statistics])
    return (
        union_all(sources)
        .groupBy(*COURSE_KEY)
        .agg(
            *to_columns(
                *(f"{_STATISTIC_EXPRS[name]} AS {name}" for name in required_statistics)
            )
        )
        .filter("duration_days IS NOT NULL AND num_students > 0")
        .select(*COURSE_KEY, *statistics)
    )


def compute_withdrawal_timeline(tables: Tables) -> DataFrame:
    """Compute withdrawal counts and retention rate for each course and week with dated withdrawals."""
    # Enrolment rows fall into the null-week group, so one aggregation produces both counts.
    weekly_counts = (
        union_all(
            [_select_dropout_days(tables), tables["student_info"].select(*COURSE_KEY)]
        )
        .groupBy(*COURSE_KEY, F.expr(f"{week_from_day('dropout_day')} AS week_no"))
        .agg(
            *to_columns(
                "count(dropout_day) AS withdrawals",
                "count_if(dropout_day IS NULL) AS size",
            )
        )
    )
    course_window = Window.partitionBy(*COURSE_KEY)
    window_columns = {
        "cumulative_withdrawals": F.sum("withdrawals").over(
            course_window.orderBy("week_no")
        ),
        "size": F.sum("size").over(course_window),
    }
    return (
        weekly_counts.withColumns(window_columns)
        .filter("week_no IS NOT NULL")
        .withColumn("share_remaining", F.expr("1 - cumulative_withdrawals / size"))
        .drop("size")
    )


def estimate_distinct_counts(clicks: DataFrame) -> DataFrame:
    """Estimate distinct students and resources by course, by presentation and overall.

    Sketches are built once per course and unioned for the rollup levels. A theta sketch keeps the
    smallest hashes seen, so estimates do not depend on row order or duplicate rows.
    """
    id_columns = {"approx_students": "id_student", "approx_resources": "id_site"}
    sketch_exprs = [
        f"theta_sketch_agg({c}, {_HLL_LG_CONFIG_K}) AS {name}"
        for name, c in id_columns.items()
    ]
    estimate_exprs = [
        f"theta_sketch_estimate(theta_union_agg({name}, {_HLL_LG_CONFIG_K})) AS {name}"
        for name in id_columns
    ]
    rollup_expr = """stack(3, 'course', code_module, code_presentation,
                         'presentation', '', code_presentation,
                         'all', '', '') AS (level, code_module, code_presentation)"""
    course_sketches = clicks.groupBy(*COURSE_KEY).agg(
        *to_columns("count(*) AS num_rows", *sketch_exprs)
    )
    empty_total_row = clicks.sparkSession.sql("SELECT 'all', '', '', 0, NULL, NULL")
    return (
        course_sketches.selectExpr(rollup_expr, "num_rows", *id_columns)
        .union(empty_total_row)
        .groupBy("level", *COURSE_KEY)
        .agg(*to_columns("sum(num_rows) AS num_rows", *estimate_exprs))
    )
