"""Offline recommender evaluation: ranking metrics against later usage, and re-ranking lift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.college import COURSE_ID_EXPR, presentation_split
from staycourse.functions.sql import double_array_literal, to_columns
from staycourse.operators.frames import add_missing_rows, union_all
from staycourse.schemas import ENROLMENT_KEY
from staycourse.settings import Settings


def relevant_courses(clicks: DataFrame, settings: Settings) -> DataFrame:
    """Return the courses that each student used in the evaluation window, with their `split`."""
    eval_window = settings.evaluation
    return (
        clicks.filter(
            f"date >= {eval_window.first_day} AND date <= {eval_window.last_day}"
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(F.expr("sum(coalesce(sum_click, 0)) AS total_clicks"))
        .selectExpr(
            "id_student",
            f"{COURSE_ID_EXPR} AS course_id",
            f"{presentation_split(settings.split)} AS split",
            "total_clicks",
        )
    )


def ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute mean precision, recall and NDCG at `k`, per risk band and overall ('all').

    Only students with both recommendations and at least one relevant course are included.
    """
    join_keys = ["id_student", "course_id"]
    agg_exprs = to_columns(
        "max(risk_band) AS risk_band",
        "count(relevant) AS num_relevant",
        "count(relevant * rank) AS hits",
        "coalesce(sum(relevant / log2(rank + 1)), 0D) AS gain",
    )
    student_metrics = (
        recommendations.filter(f"rank <= {k}")
        .select(*join_keys, "rank", "risk_band")
        .join(relevant.selectExpr(*join_keys, "1 AS relevant"), join_keys, "full")
        .groupBy("id_student")
        .agg(*agg_exprs)
        .filter("risk_band IS NOT NULL AND num_relevant > 0")
    )
    ideal_dcg = double_array_literal(
        accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))
    )
    mean_exprs = [
        f"avg(hits / {k}) AS precision_at_{k}",
        f"avg(hits / num_relevant) AS recall_at_{k}",
        f"avg(gain / element_at({ideal_dcg}, int(least(num_relevant, {k})))) AS ndcg_at_{k}",
    ]
    return _summarise_by_risk_band(student_metrics, mean_exprs)


def lift(recommended: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare mean engagement and retention with the baseline, per risk band and overall.

    The result is descriptive, not causal: it does not show that following the recommendations
    would improve retention.
    """
    metric_cols = [
        "engagement",
        "retention",
        "baseline_engagement",
        "baseline_retention",
    ]
    combined = union_all(
        df.selectExpr(
            "id_student",
            "risk_band",
            f"engagement AS {prefix}engagement",
            f"1 - dropout_rate AS {prefix}retention",
        )
        for prefix, df in (("", recommended), ("baseline_", baseline))
    )
    mean_exprs = [f"avg({name}) AS {name}" for name in metric_cols]
    student_metrics = combined.groupBy("id_student", "risk_band").agg(
        *to_columns(*mean_exprs)
    )
    return _summarise_by_risk_band(student_metrics, mean_exprs).selectExpr(
        "risk_band",
        "num_students",
        "engagement",
        "baseline_engagement",
        "round(try_divide(engagement, baseline_engagement) - 1, 9) AS engagement_lift",
        "retention",
        "baseline_retention",
        "round(retention - baseline_retention, 9) AS retention_improvement",
    )


def _summarise_by_risk_band(
    student_metrics: DataFrame, mean_exprs: Sequence[str]
) -> DataFrame:
    summary = (
        student_metrics.withColumn(
            "risk_band", F.expr("explode(array(risk_band, 'all'))")
        )
        .groupBy("risk_band")
        .agg(*to_columns("count(*) AS num_students", *mean_exprs))
    )
    return add_missing_rows(summary, "risk_band", ["all"], ["num_students"])
