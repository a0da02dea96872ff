"""Jobs that compute course and assessment statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.catalogue.embeddings import fit_course_scaling
from staycourse.features import assessments, courses
from staycourse.functions.sql import string_array_literal
from staycourse.functions.vectors import assemble_vector
from staycourse.operators.profiling import describe
from staycourse.plans.run import JobContext
from staycourse.schemas import COURSE_KEY
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.dataset import Dataset
from staycourse.sources.workspace import Workspace


def course_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate size, dropout, demographics, clicks and scores per course, and write them as CSV."""
    features_df = courses.course_features(
        Dataset(spark, data_dir).open(*courses.COURSE_SOURCES)
    )
    return (
        Workspace(spark, output_dir)
        .table("course_features", "csv")
        .replace(features_df)
    )


def course_preview(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first `count` courses in key order, with their size and dropout statistics."""
    tables = Dataset(spark, data_dir).open(
        "courses", "student_info", "student_registration"
    )
    features_df = courses.course_features(
        tables, ["num_students", "dropout_rate", "avg_dropout_day"]
    )
    return (
        features_df.orderBy(*COURSE_KEY)
        .limit(count)
        .selectExpr(
            "posexplode(sort_array(collect_list(struct(*)))) AS (place, course)"
        )
        .selectExpr("place + 1 AS row_no", "course.*")
    )


def course_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each course statistic, to check the table before embedding it."""
    return describe(JobContext(spark, data_dir).courses, courses.COURSE_STATISTICS)


def course_standard_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each course statistic's raw value, z-score and index in the embedding's numeric block."""
    features_df = JobContext(spark, data_dir).courses
    statistic_cols = settings.embedding.statistics
    embedding_settings = settings.override(embedding={"scaling": "standard"}).embedding
    raw_expr = assemble_vector(statistic_cols)
    return (
        features_df.selectExpr(
            "*",
            f"{fit_course_scaling(features_df, embedding_settings).of(raw_expr)} AS scaled",
        )
        .selectExpr(
            *COURSE_KEY, "scaled", f"posexplode({raw_expr}) AS (slot, raw_value)"
        )
        .selectExpr(
            *COURSE_KEY,
            f"{string_array_literal(statistic_cols)}[slot] AS feature",
            "slot",
            "raw_value",
            "scaled[slot] AS standard_value",
        )
    )


def withdrawal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and cumulative withdrawals for each course."""
    tables = Dataset(spark, data_dir).open("student_info", "student_registration")
    return courses.compute_withdrawal_timeline(tables)


def assessment_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute submission counts, timeliness and the average score for each assessment."""
    tables = Dataset(spark, data_dir).open("assessments", "student_assessment")
    return assessments.compute_submission_timeliness(
        tables["assessments"], tables["student_assessment"]
    )


def approx_course_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active students and resources by course, by presentation and overall."""
    return courses.estimate_distinct_counts(Dataset(spark, data_dir)["student_vle"])
