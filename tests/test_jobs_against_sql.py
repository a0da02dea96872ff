"""Tests that compare each job expressible in SQL with its reference query."""

from __future__ import annotations

from functools import partial

import pytest

from staycourse.plans import (
    courses,
    courses_sql,
    embeddings,
    embeddings_sql,
    enrolments,
    enrolments_sql,
    ingestion,
    ingestion_sql,
    recommendations,
    recommendations_sql,
    scoring,
    scoring_sql,
    search,
    search_sql,
    streams,
    streams_sql,
)
from staycourse.session import run_concurrently
from tests.comparison import assert_same_rows, run_sql

EXPECTED_SQL = {
    ingestion.ingest_csv_dataset: ingestion_sql.LOAD_SUMMARY,
    ingestion.csv_rejected_lines: ingestion_sql.REJECTED_LINES,
    ingestion.csv_student_rows: ingestion_sql.DELIVERED_ENROLMENTS,
    ingestion.merge_registration_deliveries: ingestion_sql.MERGED_REGISTRATIONS,
    ingestion.refresh_click_features: ingestion_sql.REFRESHED_CLICK_FEATURES,
    ingestion.table_sizes: ingestion_sql.TABLE_SIZES,
    ingestion.missing_value_audit: ingestion_sql.MISSING_VALUES,
    ingestion.key_integrity_audit: ingestion_sql.KEY_INTEGRITY,
    enrolments.enrolment_features: enrolments_sql.ENROLMENT_FEATURES,
    enrolments.leak_free_enrolment_features: enrolments_sql.LEAK_FREE_FEATURES,
    enrolments.click_features: enrolments_sql.CLICK_FEATURES,
    enrolments.assessment_features: enrolments_sql.ASSESSMENT_FEATURES,
    enrolments.weekly_click_snapshots: enrolments_sql.WEEKLY_CLICK_SNAPSHOTS,
    enrolments.activity_type_features: enrolments_sql.ACTIVITY_TYPE_FEATURES,
    enrolments.category_codes: enrolments_sql.CATEGORY_CODES,
    enrolments.model_inputs: enrolments_sql.MODEL_INPUTS,
    enrolments.split_summary: enrolments_sql.RANDOM_SPLIT_SUMMARY,
    enrolments.temporal_split_summary: enrolments_sql.TEMPORAL_SPLIT_SUMMARY,
    enrolments.standard_scale_features: enrolments_sql.STANDARD_SCALED_INPUTS,
    enrolments.minmax_scale_features: enrolments_sql.MINMAX_SCALED_INPUTS,
    enrolments.minority_neighbours: enrolments_sql.MINORITY_NEIGHBOURS,
    scoring.score_enrolments: scoring_sql.SCORED_ENROLMENTS,
    scoring.student_risk_bands: scoring_sql.STUDENT_RISK_BANDS,
    scoring.at_risk_outreach_list: scoring_sql.OUTREACH_LIST,
    scoring.at_risk_reasons: scoring_sql.RISK_REASONS,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.class_report: scoring_sql.CLASS_REPORT,
    scoring.binary_metrics_by_group: scoring_sql.METRICS_BY_GROUP,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    scoring.risk_calibration: scoring_sql.RISK_CALIBRATION,
    scoring.roc_auc_by_course: scoring_sql.ROC_AUC_BY_COURSE,
    courses.course_features: courses_sql.COURSE_FEATURES,
    courses.course_preview: courses_sql.COURSE_PREVIEW,
    courses.course_feature_profile: courses_sql.COURSE_FEATURE_PROFILE,
    courses.course_standard_scores: courses_sql.COURSE_STANDARD_SCORES,
    courses.withdrawal_timeline: courses_sql.WITHDRAWAL_TIMELINE,
    courses.assessment_timeliness: courses_sql.ASSESSMENT_TIMELINESS,
    embeddings.course_text_vectors: embeddings_sql.TEXT_VECTORS,
    embeddings.pretrained_text_vectors: embeddings_sql.TEXT_VECTORS,
    embeddings.course_tfidf_vectors: embeddings_sql.TFIDF_VECTORS,
    embeddings.course_onehot_vectors: embeddings_sql.ONEHOT_VECTORS,
    embeddings.course_embeddings: embeddings_sql.COURSE_EMBEDDINGS,
    embeddings.embedding_stats: embeddings_sql.EMBEDDING_STATISTICS,
    search.similar_courses: search_sql.SIMILAR_COURSES,
    search.high_dropout_neighbours: search_sql.HIGH_DROPOUT_NEIGHBOURS,
    search.search_course_store: search_sql.COSINE_HITS,
    search.euclidean_search: search_sql.EUCLIDEAN_HITS,
    search.dot_product_search: search_sql.DOT_PRODUCT_HITS,
    search.course_lookup: search_sql.COURSE_LOOKUP,
    search.vector_neighbours: search_sql.VECTOR_NEIGHBOURS,
    recommendations.student_profiles: recommendations_sql.STUDENT_PROFILES,
    recommendations.student_profiles_last_n: recommendations_sql.LATEST_COURSES_PROFILES,
    recommendations.student_profiles_tfidf: recommendations_sql.TFIDF_PROFILES,
    recommendations.course_candidates: recommendations_sql.COURSE_CANDIDATES,
    recommendations.unseen_course_suggestions: recommendations_sql.UNSEEN_SUGGESTIONS,
    recommendations.cold_start_popular: recommendations_sql.POPULAR_LISTS,
    recommendations.cold_start_demographic: recommendations_sql.DEMOGRAPHIC_LISTS,
    recommendations.course_difficulty: recommendations_sql.COURSE_DIFFICULTY,
    recommendations.course_engagement: recommendations_sql.COURSE_ENGAGEMENT,
    recommendations.high_risk_eligible_courses: recommendations_sql.ELIGIBLE_COURSES,
    recommendations.recommend_courses: recommendations_sql.RECOMMENDATIONS,
    recommendations.relevant_courses: recommendations_sql.RELEVANT_COURSES,
    recommendations.evaluate_recommender: recommendations_sql.RANKING_METRICS,
    recommendations.recommendation_lift: recommendations_sql.RECOMMENDATION_LIFT,
    streams.stream_ingest_click_lines: ingestion_sql.DELIVERED_CLICKS,
    streams.stream_click_features: enrolments_sql.CLICK_FEATURES,
    streams.stream_assessment_features: enrolments_sql.ASSESSMENT_FEATURES,
    streams.stream_weekly_course_activity: streams_sql.WEEKLY_COURSE_ACTIVITY,
    streams.stream_activity_spells: streams_sql.ACTIVITY_SPELLS,
    streams.stream_risk_scores: streams_sql.CURRENT_RISK,
    streams.stream_search_requests: search_sql.HITS_BY_VECTOR_OR_ID,
}

JOBS_WITH_LARGE_TABLE_PATH = [
    ingestion.csv_rejected_lines,
    enrolments.minority_neighbours,
    embeddings.course_embeddings,
    embeddings.course_tfidf_vectors,
    search.euclidean_search,
    search.dot_product_search,
    search.course_lookup,
    search.vector_neighbours,
    recommendations.student_profiles_tfidf,
    recommendations.unseen_course_suggestions,
    recommendations.cold_start_demographic,
    recommendations.recommend_courses,
    streams.stream_ingest_click_lines,
    streams.stream_assessment_features,
    streams.stream_search_requests,
]


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(
    spark, subtests, sample_dir, awkward_dir, empty_dir, job
):
    data_dirs = [sample_dir, awkward_dir, empty_dir]

    def run_job(data_dir):
        return job(spark, data_dir).toArrow()

    results = run_concurrently(
        spark, *(partial(run_job, data_dir) for data_dir in data_dirs)
    )
    for data_dir, result in zip(data_dirs, results, strict=True):
        with subtests.test(folder=data_dir):
            assert_same_rows(result, run_sql(data_dir, EXPECTED_SQL[job]))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("job", JOBS_WITH_LARGE_TABLE_PATH)
def test_job_matches_reference_sql_without_broadcasts(spark, awkward_dir, job):
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, EXPECTED_SQL[job]))
