"""Tests that compare job output with hand-computed results for a small college dataset."""

from __future__ import annotations

from math import log, log2

import numpy as np
import pytest
from pytest import approx

from staycourse.operators.frames import create_local_df
from staycourse.plans import courses, ingestion, recommendations, scoring
from staycourse.recommender.evaluation import lift
from staycourse.settings import DEFAULTS
from tests import colleges

A, B = ("AAA", "2013J"), ("BBB", "2014J")

# Without token vectors, only the scaled statistics are non-zero. Course A has the maximum of each.
VECTOR_OF_A = np.array([0.0] * 384 + [1.0] * 10)


@pytest.fixture(scope="module")
def college(tmp_path_factory) -> str:
    """Write a dataset in which students 1 to 4 have withdrawal odds of 1, 3, 1/4 and 4."""
    tables = colleges.build_worked_example()
    clicks = [
        (*B, 1, 20, 3, 2),
        (*A, 2, 10, 40, 1),
        (*B, 1, 20, 30, 1),
        (*B, 4, 20, 56, 1),
    ]
    lines = [
        colleges.CLICK_HEADER,
        "AAA,2013J,1,10,3,1",
        "AAA,2013J,1",
        "AAA,2013J,x,10,3,1",
    ]
    tables |= {
        "student_vle": tables["student_vle"] + clicks,
        "saved_model": [
            ("num_of_prev_attempts", 0.0, 1.0, log(3)),
            ("studied_credits", 60.0, 30.0, log(4)),
        ],
        "csv_lines": colleges.make_delivery_rows(1, "student_vle", lines)
        + colleges.make_delivery_rows(2, "vle", ["id_site", "5"]),
    }
    return colleges.write(tmp_path_factory.mktemp("by_hand"), tables)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_student_profiles_weight_courses_by_clicks(spark, college):
    [base] = recommendations.student_profiles(spark, college).collect()
    assert base[:4] == (1, 3, 2, 8) and base.profile == approx(VECTOR_OF_A * 6 / 8)
    settings = DEFAULTS.override(profile={"last_n": 1})
    [last_n] = recommendations.student_profiles_last_n(
        spark, college, settings=settings
    ).collect()
    assert last_n.course_ids == ["BBB-2014J"] and not any(last_n.profile)
    [tfidf] = recommendations.student_profiles_tfidf(spark, college).collect()
    assert tfidf.total_weight == approx(6 * log(2 / 2) + 2 * log(2 / 1)) and not any(
        tfidf.profile
    )


def test_cold_start_ranks_courses_by_demographic_group_enrolments(spark, college):
    ranked_df = recommendations.cold_start_demographic(spark, college).filter(
        "id_student > 2"
    )
    assert rows(
        ranked_df.select("id_student", "rank", "course_id", "group_enrolments")
    ) == [
        (3, 1, "AAA-2013J", 1),
        (3, 2, "BBB-2014J", 0),
        (4, 1, "BBB-2014J", 1),
        (4, 2, "AAA-2013J", 0),
    ]


def test_course_difficulty_engagement_and_eligibility(spark, college):
    settings = DEFAULTS.override(
        quality={"min_at_risk": 2, "max_difficulty": 0.45, "max_duration_days": 240}
    )
    ratings_df = recommendations.course_difficulty(spark, college)
    difficulty_df = ratings_df.select("code_module", "difficulty")
    assert rows(difficulty_df) == [
        ("AAA", approx(0.6 * 2 / 3 + 0.4 * 0.2)),
        ("BBB", approx(0.4)),
    ]
    assert rows(
        recommendations.course_engagement(spark, college, settings=settings)
    ) == [
        (*A, 2, 0.5, approx(0.5 * 0.5 + 0.3 * 1 + 0.2 / 3)),
        (*B, 1, 0.5, 0.5),
    ]
    assert rows(
        recommendations.high_risk_eligible_courses(spark, college, settings=settings)
    ) == [
        ("AAA-2013J", True, True, False, False),
        ("BBB-2014J", False, False, False, True),
    ]


def test_ranking_metrics_with_relevant_course_at_rank_two(spark, college):
    expected_metrics = (approx(0.1), approx(1.0), approx(1 / log2(3)))
    assert rows(recommendations.evaluate_recommender(spark, college)) == [
        ("all", 2, *expected_metrics),
        ("high", 1, *expected_metrics),
        ("medium", 1, *expected_metrics),
    ]


def test_lift_averages_within_each_student_first(spark):
    schema = "id_student int, risk_band string, engagement double, dropout_rate double"
    recommended = [(1, "high", 0.9, 0.1), (1, "high", 0.7, 0.3), (2, "high", 0.4, 0.4)]
    baseline = [(1, "high", 0.6, 0.5), (2, "high", 0.4, 0.4)]
    summary = rows(
        lift(
            create_local_df(spark, recommended, schema),
            create_local_df(spark, baseline, schema),
        )
    )
    assert [row[1:] for row in summary] == [
        approx((2, 0.6, 0.5, 0.2, 0.7, 0.55, 0.15))
    ] * 2


def test_risk_calibration_and_at_risk_reasons(spark, college):
    assert rows(
        scoring.risk_calibration(spark, college).filter("code_presentation = '2013J'")
    ) == [
        ("2013J", 2, 1, approx(0.2), 1.0, approx(0.8**2)),
        ("2013J", 5, 1, approx(0.5), 0.0, approx(0.5**2)),
        ("2013J", 7, 1, approx(0.75), 1.0, approx(0.25**2)),
    ]
    pre_withdrawal_settings = DEFAULTS.override(features={"cutoff_day": 6})
    assert rows(
        scoring.at_risk_reasons(spark, college, settings=pre_withdrawal_settings)
    ) == [
        (*A, 2, approx(0.75), 1, "num_of_prev_attempts", 1.0, approx(log(3))),
        (*B, 4, approx(0.8), 1, "studied_credits", 90.0, approx(log(4))),
    ]


def test_withdrawal_timeline_and_assessment_timeliness(spark, college):
    assert rows(courses.withdrawal_timeline(spark, college)) == [
        (*A, 1, 1, 1, approx(2 / 3))
    ]
    assert rows(courses.assessment_timeliness(spark, college)) == [
        (100, *A, 19, 2, 2, 1, -0.5, 80.0),
        (101, *A, 28, 1, 1, 1, -2.0, 60.0),
        (102, *A, None, 1, 1, 0, None, 100.0),
    ]


def test_rejected_lines_and_audits(spark, college):
    rejected_df = ingestion.csv_rejected_lines(spark, college).select(
        "file_id", "line_no", "reason"
    )
    assert rows(rejected_df) == [(1, 3, "shape"), (1, 4, "value"), (2, 2, "header")]
    null_counts_df = ingestion.missing_value_audit(spark, college).filter(
        "num_null > 0"
    )
    assert dict(null_counts_df.select("column_name", "num_null").collect()) == {
        "imd_band": 1,
        "num_of_prev_attempts": 1,
        "date": 1,
        "score": 1,
        "date_registration": 1,
        "date_unregistration": 2,
    }
    checks = ingestion.key_integrity_audit(spark, college).collect()
    assert {name: (checked, failed) for name, checked, failed in checks if failed} == {
        "course_without_enrolment": (3, 1),
        "click_without_enrolment": (9, 2),
        "click_without_site": (9, 9),
    }
