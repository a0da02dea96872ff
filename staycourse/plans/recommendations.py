"""Jobs that build student profiles, score courses, and generate and evaluate recommendations.

Jobs that accept `store_path` read courses from the store saved at that path without modifying it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.dropout.risk import student_risk
from staycourse.features.courses import COURSE_SOURCES, course_features
from staycourse.functions.college import COURSE_ID_EXPR
from staycourse.functions.sql import is_in
from staycourse.operators.lookup import LookupTable
from staycourse.plans.hold_out import train_and_save
from staycourse.plans.run import MODEL, JobContext
from staycourse.recommender import (
    backtest,
    cold_start,
    evaluation,
    lists,
    profiles,
    quality,
)
from staycourse.recommender.early_clicks import EarlyClicks
from staycourse.schemas import COURSE_KEY
from staycourse.session import materialise, materialise_all, run_concurrently
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.dataset import Dataset


def student_profiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build student profiles as the mean of course embeddings, weighted by early clicks."""
    run = JobContext(
        spark, data_dir, settings.override(profile={"method": "weighted_average"})
    )
    return _build_profiles(run, "num_interactions", "num_courses", "total_clicks")


def student_profiles_last_n(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build student profiles from each student's N most recent courses."""
    run = JobContext(spark, data_dir, settings.override(profile={"method": "last_n"}))
    return _build_profiles(run, "course_ids")


def student_profiles_tfidf(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build student profiles with TF-IDF weighting, which down-weights popular courses."""
    run = JobContext(spark, data_dir, settings.override(profile={"method": "tfidf"}))
    return _build_profiles(run, "total_weight")


def course_candidates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retrieve the courses most similar to each student's profile as candidates for re-ranking."""
    weights_df, embeddings_df = _load_weights_and_embeddings(
        JobContext(spark, data_dir, settings)
    )
    return lists.retrieve_candidates(weights_df, embeddings_df, settings.recommender)


def approx_course_candidates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `course_candidates` with approximate search, comparing each profile to fewer courses."""
    approx_settings = settings.override(recommender={"approximate": True})
    return course_candidates(spark, data_dir, settings=approx_settings)


def unseen_course_suggestions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most similar courses that each student has neither enrolled in nor clicked."""
    run = JobContext(spark, data_dir, settings)
    data = run.data.open(*COURSE_SOURCES)
    (weights_df, embeddings_df), seen_df = run_concurrently(
        spark,
        partial(_load_weights_and_embeddings, run),
        partial(
            materialise, lists.seen_courses(data["student_info"], data["student_vle"])
        ),
    )
    return lists.unseen_suggestions(
        weights_df, embeddings_df, seen_df, settings.recommender
    )


def cold_start_popular(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend the most popular courses to students with too little activity for a profile."""
    run = JobContext(spark, data_dir, settings)
    list_size = settings.recommender.cold_start_size
    return cold_start.popular_lists(_cold_start_students(run), run.catalogue, list_size)


def cold_start_demographic(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend to cold-start students the most popular courses for their age band and gender."""
    run = JobContext(spark, data_dir, settings)
    list_size = settings.recommender.cold_start_size
    students_df = _cold_start_students(run)
    return cold_start.demographic_lists(
        students_df, run.catalogue, run.data["student_info"], list_size
    )


def cold_start_random(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a seeded random sample of courses to cold-start students, as a baseline."""
    run = JobContext(spark, data_dir, settings)
    recommender_settings = settings.recommender
    students_df = _cold_start_students(run)
    return cold_start.random_lists(
        students_df,
        run.catalogue,
        recommender_settings.cold_start_size,
        recommender_settings.seed,
    )


def course_difficulty(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each course's difficulty from its dropout rate and average assessment score."""
    data = Dataset(spark, data_dir)
    data.open("courses", "student_info", "assessments", "student_assessment")
    courses = course_features(data, ["dropout_rate", "avg_score"])
    return quality.with_difficulty(courses, settings.quality)


def course_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Compute each course's at-risk student retention score and composite engagement score."""
    run = JobContext(spark, data_dir, settings, model_path=model_path)
    courses = course_features(run.data.open(*COURSE_SOURCES), ["avg_clicks"])
    engagement_df = quality.with_composite(
        _with_retention(run, courses, run.scored()), settings.quality
    )
    return engagement_df.select(
        *COURSE_KEY, "num_at_risk", "retention_score", "composite_score"
    )


def high_risk_eligible_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    model_path: str | None = None,
) -> DataFrame:
    """Flag the courses that can be recommended to high-risk students, with exclusion reasons."""
    run = JobContext(spark, data_dir, settings, model_path=model_path)
    feature_columns = ["duration_days", "dropout_rate", "avg_score"]
    if settings.quality.engagement == "composite":
        feature_columns.append("avg_clicks")
    courses = course_features(run.data.open(*COURSE_SOURCES), feature_columns)
    eligibility_df = quality.with_eligibility(
        _with_retention(run, courses, run.scored()), settings.quality
    )
    flag_columns = ["too_hard", "too_long", "low_engagement", "eligible"]
    return eligibility_df.selectExpr(f"{COURSE_ID_EXPR} AS course_id", *flag_columns)


def recommend_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Recommend courses to every student, weighting retention more heavily as dropout risk rises.

    Recommendations are written as CSV. The course store and predictions are also persisted, and
    are reused by later runs with the same inputs.
    """
    run = JobContext(spark, data_dir, settings, output_dir, model_path, store_path)
    recommendations_df = _build_recommender(run).recommend().drop("probability")
    return run.workspace.table("recommendations", "csv").replace(recommendations_df)


def recommend_from_saved_store(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Recommend from a course store extended with newer courses, flagging those with `is_new`.

    Without `store_path`, use the same store as `extend_course_store` in the output directory.
    """
    run = JobContext(spark, data_dir, settings, output_dir, model_path, store_path)
    if store_path is None:
        run.store = run.extended_store()
    recommendations_df = _build_recommender(run).recommend()
    base_presentations = run.store.scaled_by
    is_new_expr = (
        "false"
        if base_presentations is None
        else f"NOT {is_in('code_presentation', base_presentations)}"
    )
    course_lookup = LookupTable(
        run.store.metadata.selectExpr("course_id", f"{is_new_expr} AS is_new"),
        "course_id",
    )
    flagged_df = course_lookup.join(recommendations_df).select(
        "id_student",
        "rank",
        "course_id",
        "is_new",
        "risk_band",
        "source",
        "final_score",
    )
    return run.workspace.table("recommendations", "csv").replace(flagged_df)


def retrain_and_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the dropout model, rebuild the course store and recommend using the new risk scores.

    A rerun in the same output directory resumes after the last committed output.
    """
    run = JobContext(spark, data_dir, settings, output_dir)
    run.model_path = run.workspace.path(MODEL)
    if not run.can_reuse(MODEL, run.model_fingerprint):
        run.early_clicks(settings.features.cutoff_day)
        predictions_df, _ = run_concurrently(
            spark, partial(train_and_save, run), lambda: run.store
        )
        run.predictions = run.store_predictions(
            partial(predictions_df.drop, "features", "split")
        )
    return run.workspace.table("recommendations", "csv").replace(
        _build_recommender(run).recommend()
    )


def relevant_courses(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the courses each student later used, as ground truth for recommender evaluation."""
    return evaluation.relevant_courses(
        Dataset(spark, data_dir)["student_vle"], settings
    )


def evaluate_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Compute precision, recall and NDCG against later activity in the held-out presentation."""
    run = JobContext(spark, data_dir, settings, output_dir, model_path, store_path)
    recommender = _build_recommender(run)
    relevant_df = run.early_clicks(run.model.settings.features.cutoff_day).relevant()
    active_students_df = recommender.students.join(
        relevant_df, "id_student", "left_semi"
    )
    recommendations_df = replace(recommender, students=active_students_df).recommend()
    metrics_df = evaluation.ranking_metrics(
        recommendations_df, relevant_df, settings.recommender.list_size
    )
    return run.workspace.report("ranking_metrics", metrics_df)


def recommendation_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Measure the lift from re-ranking in the engagement and retention of recommended courses."""
    run = JobContext(spark, data_dir, settings, output_dir, model_path, store_path)
    candidates_df = materialise(_build_recommender(run).candidates())
    baseline_df = candidates_df.filter(f"rank <= {settings.recommender.list_size}")
    lift_df = evaluation.lift(
        lists.rerank(candidates_df, settings.recommender), baseline_df
    )
    return run.workspace.report("recommendation_lift", lift_df)


def recommender_holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the recommender and two baselines on data as of the held-out cutoff day."""
    run = JobContext(spark, data_dir, settings, output_dir)
    data = run.data.open(*COURSE_SOURCES)
    recommender = backtest.build_point_in_time_recommender(data, run.encoder, settings)
    metrics_df = backtest.compare_strategies(recommender, data["student_vle"])
    return run.workspace.report("recommender_backtest", metrics_df)


def _load_weights_and_embeddings(run: JobContext) -> list[DataFrame]:
    run.data.open(*COURSE_SOURCES)
    return run_concurrently(
        run.spark,
        lambda: profiles.course_weights(run.usage, run.settings.profile),
        lambda: run.embeddings,
    )


def _build_profiles(run: JobContext, *keep: str) -> DataFrame:
    weights_df, embeddings_df = _load_weights_and_embeddings(run)
    return profiles.student_profiles(weights_df, embeddings_df, keep)


def _cold_start_students(run: JobContext) -> DataFrame:
    data = run.data.open("courses", "student_info", "student_vle")
    usage_df = profiles.course_usage(
        data["student_vle"], run.catalogue, run.settings.profile
    )
    profiled_students_df = profiles.profiled_students(usage_df, run.settings.profile)
    students_df = data["student_info"].select("id_student").distinct()
    return students_df.join(profiled_students_df, "id_student", "left_anti")


def _with_retention(
    run: JobContext, courses: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    outcomes_df = quality.course_outcomes(
        predictions_df, run.data["student_info"], run.settings
    )
    return quality.with_retention(courses, outcomes_df, run.settings.quality)


def _build_recommender(run: JobContext) -> lists.Recommender:
    enrolments_df = run.data.open(*COURSE_SOURCES)["student_info"]
    settings = run.settings

    def load_clicks_and_predictions() -> tuple[EarlyClicks, DataFrame]:
        return run.early_clicks(run.model.settings.features.cutoff_day), run.predictions

    store, (early_clicks, predictions_df) = run_concurrently(
        run.spark, lambda: run.store, load_clicks_and_predictions
    )
    eligibility_df = quality.with_eligibility(
        _with_retention(run, store.metadata, predictions_df), settings.quality
    )
    students_df, courses_df, embeddings_df, usage_df = materialise_all(
        student_risk(predictions_df, settings.risk),
        eligibility_df,
        store.embeddings(),
        early_clicks.usage(store.metadata),
    )
    return lists.Recommender(
        students_df, courses_df, embeddings_df, usage_df, enrolments_df, settings
    )
