"""Build student interest profiles as a weighted mean of course embeddings, from early activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.college import COURSE_ID_EXPR
from staycourse.functions.sql import to_columns
from staycourse.operators.lookup import LookupTable
from staycourse.operators.ranking import top_k
from staycourse.operators.vectors import weighted_sums
from staycourse.schemas import ENROLMENT_KEY
from staycourse.session import materialise, spread
from staycourse.settings import ProfileSettings

_STUDENT_WINDOW = "OVER (PARTITION BY id_student)"
_LATEST_FIRST = ["code_presentation DESC", "last_day DESC", "code_module"]


def course_usage(
    clicks: DataFrame, catalogue: DataFrame, settings: ProfileSettings, rows: str = "1"
) -> DataFrame:
    """Aggregate interactions (log rows with clicks up to `last_day`) per student and catalogue course.

    For pre-aggregated clicks, `rows` is a SQL expression for the number of log rows per input row.
    """
    agg_exprs = to_columns(
        f"sum({rows}) interactions", "sum(sum_click) AS clicks", "max(date) AS last_day"
    )
    return (
        clicks.filter(f"date <= {settings.last_day} AND sum_click > 0")
        .groupBy(*ENROLMENT_KEY)
        .agg(*agg_exprs)
        .withColumn("course_id", F.expr(COURSE_ID_EXPR))
        .join(catalogue.select("course_id"), "course_id")
    )


def profiled_students(usage: DataFrame, settings: ProfileSettings) -> DataFrame:
    """Return the `id_student` of each student with enough interactions to build a profile."""
    totals = usage.groupBy("id_student").agg(
        F.expr("sum(interactions) AS interactions")
    )
    return totals.filter(f"interactions >= {settings.min_interactions}").select(
        "id_student"
    )


def course_weights(usage: DataFrame, settings: ProfileSettings) -> DataFrame:
    """Compute each course's `weight` in a student's profile, normalised to sum to 1 per student.

    Rows also include the per-student `num_interactions`, `num_courses` and `total_clicks`, plus the
    selected `course_ids` ('last_n') or the `total_weight` ('tfidf'). `usage` may be scanned several
    times, so it should be persisted or materialised.
    """
    if settings.method == "tfidf":
        usage = _with_idf(usage)
    # Profile aggregation and the similarity search both reuse this partitioning.
    usage = spread(usage, "id_student")
    eligible_usage = usage.selectExpr(
        "*",
        f"sum(interactions) {_STUDENT_WINDOW} AS num_interactions",
        f"count(*) {_STUDENT_WINDOW} AS num_courses",
        f"sum(clicks) {_STUDENT_WINDOW} AS total_clicks",
    ).filter(f"num_interactions >= {settings.min_interactions}")
    if settings.method == "last_n":
        course_ids_expr = f"sort_array(collect_list(struct(place, course_id)) {_STUDENT_WINDOW}).course_id"
        return top_k(
            eligible_usage, ["id_student"], _LATEST_FIRST, settings.last_n, "place"
        ).selectExpr(
            "*",
            f"{course_ids_expr} AS course_ids",
            f"clicks / sum(clicks) {_STUDENT_WINDOW} AS weight",
        )
    if settings.method == "tfidf":
        weight_expr = (
            "coalesce(try_divide(clicks * rarity, total_weight), clicks / total_clicks)"
        )
        eligible_usage = eligible_usage.selectExpr(
            "*", f"sum(clicks * rarity) {_STUDENT_WINDOW} AS total_weight"
        )
        return eligible_usage.selectExpr("*", f"{weight_expr} AS weight")
    return eligible_usage.selectExpr("*", "clicks / total_clicks AS weight")


def student_profiles(
    weights: DataFrame, embeddings: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each student's `profile`, retaining the per-student `passthrough_columns` of `weights`."""
    vectors = embeddings.selectExpr("course_id", "embedding AS vector")
    profiles = weighted_sums(
        weights, vectors, "course_id", ["id_student", *passthrough_columns]
    )
    return profiles.withColumnRenamed("vector", "profile")


def _with_idf(usage: DataFrame) -> DataFrame:
    """Add each course's IDF as `rarity`: ln(all active students / students active in the course)."""
    num_students = usage.selectExpr("count(DISTINCT id_student)").first()[0]
    course_idf = usage.groupBy("course_id").agg(
        F.expr(f"ln({num_students} / count(*)) AS rarity")
    )
    return LookupTable(materialise(course_idf), "course_id").join(usage)
