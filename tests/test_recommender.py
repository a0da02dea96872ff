"""Tests for re-ranking, cold starts, reuse of stored outputs and the backtest."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staycourse.catalogue.store import CourseStore
from staycourse.catalogue.text import build_text_encoder
from staycourse.functions.college import COURSE_ID_EXPR
from staycourse.operators.frames import union_all
from staycourse.plans import recommendations, recommendations_sql, scoring, training
from staycourse.plans.embeddings import extend_course_store
from staycourse.plans.run import MODEL, PREDICTIONS, STORE
from staycourse.recommender.backtest import build_point_in_time_recommender
from staycourse.schemas import COURSE_KEY, ENROLMENT_KEY
from staycourse.settings import DEFAULTS
from staycourse.sources.dataset import Dataset
from tests import colleges
from tests.comparison import assert_same_rows, index_by_key, run_sql


def count_commits(output_dir: Path, *output_names: str) -> list[int]:
    return [len(list((output_dir / name).iterdir())) for name in output_names]


def group_recommendations(rows) -> dict[int, list]:
    courses_by_student = {}
    for (student, rank), row in index_by_key(rows, ["id_student", "rank"]).items():
        courses_by_student.setdefault(student, []).append(row["course_id"])
        assert rank == len(courses_by_student[student])
    return courses_by_student


def test_random_cold_start_returns_every_course_of_small_catalogue(
    spark, tiny_dir, empty_dir
):
    sampled = group_recommendations(recommendations.cold_start_random(spark, tiny_dir))
    popular = group_recommendations(
        run_sql(tiny_dir, recommendations_sql.POPULAR_LISTS)
    )
    assert {s: sorted(c) for s, c in sampled.items()} == {
        s: sorted(c) for s, c in popular.items()
    }
    assert recommendations.cold_start_random(spark, empty_dir).collect() == []


def test_approximate_candidates_have_high_recall(spark, large_dir):
    exact = run_sql(large_dir, recommendations_sql.COURSE_CANDIDATES).to_pandas()
    approximate = recommendations.approx_course_candidates(spark, large_dir).toPandas()
    min_similarity = approximate["id_student"].map(
        exact.groupby("id_student")["similarity"].min()
    )
    assert list(approximate) == list(exact) and len(approximate) == len(exact)
    assert (approximate["similarity"] >= min_similarity - 1e-6).mean() >= 0.9


@pytest.mark.parametrize(
    ("metric", "profile", "cold_start"),
    [("euclidean", "last_n", "demographic"), ("dot_product", "tfidf", "random")],
)
def test_non_default_methods_recommend_for_every_student(
    spark, awkward_dir, metric, profile, cold_start
):
    settings = DEFAULTS.override(
        recommender={
            "metric": metric,
            "cold_start": cold_start,
            "filter_high_risk": False,
        },
        profile={"method": profile},
        quality={"engagement": "composite"},
        embedding={"encoder": "tfidf", "scaling": "standard"},
    )
    recs = group_recommendations(
        recommendations.recommend_courses(spark, awkward_dir, settings=settings)
    )
    assert recs.keys() == {row[2] for row in colleges.awkward()["student_info"]}
    assert {len(set(courses)) for courses in recs.values()} == {10}


def test_predictions_are_reused_unless_forced_or_inputs_change(spark, tmp_path):
    data_dir = colleges.write(tmp_path / "data", colleges.build_worked_example())
    output_dir = tmp_path / "out"

    def score_and_count_commits(settings=DEFAULTS):
        scoring.score_enrolments(
            spark, data_dir, settings=settings, output_dir=str(output_dir)
        )
        return count_commits(output_dir, PREDICTIONS)

    assert score_and_count_commits() == score_and_count_commits() == [1]
    assert score_and_count_commits(DEFAULTS.override(reuse_outputs=False)) == [2]
    pq.write_table(
        colleges.make_arrow_table("student_vle", []), f"{data_dir}/student_vle.parquet"
    )
    assert score_and_count_commits() == [3]
    assert score_and_count_commits(DEFAULTS.override(model={"threshold": 0.7})) == [4]


def test_retraining_recommends_with_new_model_and_rerun_reuses_it(spark, tmp_path):
    settings = DEFAULTS.override(model={"c": 0.1})
    data_dir = colleges.write(tmp_path / "data", colleges.awkward())
    output_dir = tmp_path / "out"
    first_run, second_run = (
        recommendations.retrain_and_recommend(
            spark, data_dir, settings=settings, output_dir=output_dir
        )
        for _ in range(2)
    )
    assert count_commits(output_dir, MODEL, STORE, PREDICTIONS) == [1, 1, 1]
    assert_same_rows(first_run, second_run)
    predictions_df = training.train_dropout_model(spark, data_dir, settings=settings)
    risks_df = (
        predictions_df.groupBy("id_student")
        .max("probability")
        .toDF("id_student", "probability")
    )
    assert_same_rows(first_run.select("id_student", "probability").distinct(), risks_df)
    [weights_path] = output_dir.glob(f"{MODEL}/*/weights")
    pq.write_table(pq.read_table(weights_path), f"{data_dir}/saved_model.parquet")
    expected = run_sql(data_dir, recommendations_sql.RECOMMENDATIONS)
    assert_same_rows(first_run.drop("probability"), expected)


def test_saved_store_without_new_courses_matches_default_recommendations(
    spark, awkward_dir
):
    train_on_all = DEFAULTS.override(
        split={"train_presentations": ["2013B", "2013J", "2014B", "2014J", "2015B"]}
    )
    recs_df = recommendations.recommend_from_saved_store(
        spark, awkward_dir, settings=train_on_all
    )
    expected = run_sql(awkward_dir, recommendations_sql.RECOMMENDATIONS)
    assert_same_rows(recs_df.where("NOT is_new").drop("is_new"), expected)


def test_recommending_from_extended_store_uses_stored_vectors_and_is_read_only(
    spark, tiny_dir, tmp_path
):
    extended = index_by_key(
        extend_course_store(spark, tiny_dir, output_dir=str(tmp_path)), ["course_id"]
    )
    files_before = set(tmp_path.rglob("*"))
    path = str(tmp_path / STORE)
    recs = recommendations.recommend_from_saved_store(
        spark, tiny_dir, store_path=path
    ).collect()
    assert set(tmp_path.rglob("*")) == files_before
    assert all(row.is_new == extended[row.course_id]["is_new"] for row in recs)
    vectors = dict(CourseStore.load(spark, path).embeddings().collect())
    profiles = Counter()
    early_clicks_df = Dataset(spark, tiny_dir)["student_vle"].where(
        "date <= 21 AND sum_click > 0"
    )
    for student, course, clicks in early_clicks_df.selectExpr(
        "id_student", COURSE_ID_EXPR, "sum_click"
    ).collect():
        profiles[student] += clicks * np.array(vectors.get(course, [0.0] * 394))
    similarity_recs = [
        row for row in recs if (row.risk_band, row.source) == ("low", "profile")
    ]
    assert {row.is_new for row in similarity_recs} == {False, True}
    for row in similarity_recs:
        profile = profiles[row.id_student] / np.linalg.norm(profiles[row.id_student])
        assert row.final_score == pytest.approx(
            profile @ extended[row.course_id]["unit_vector"]
        )
    with pytest.raises(FileNotFoundError, match="no course store"):
        recommendations.recommend_from_saved_store(
            spark, tiny_dir, store_path=f"{path}-missing"
        )


def test_backtest_does_not_leak_future_data(spark, awkward_dir):
    tables = dict(Dataset(spark, awkward_dir))
    has_ended = "code_presentation < '2014J'"
    past_assessments = (
        tables["assessments"]
        .where(has_ended)
        .selectExpr("id_assessment", "true AS old")
    )
    tables_at_cutoff = tables | {
        "student_info": tables["student_info"]
        .where("code_presentation <= '2014J'")
        .selectExpr(
            "* EXCEPT (final_result)",
            f"if({has_ended}, final_result, NULL) AS final_result",
        ),
        "student_vle": tables["student_vle"].where(f"{has_ended} OR date <= 28"),
        "student_assessment": tables["student_assessment"]
        .join(past_assessments, "id_assessment", "left")
        .where("old OR date_submitted <= 28"),
        "student_registration": tables["student_registration"].selectExpr(
            "* EXCEPT (date_unregistration)",
            f"if({has_ended} OR date_unregistration <= 28, date_unregistration, NULL)"
            " AS date_unregistration",
        ),
    }
    enrolments_df = tables["student_info"].join(
        tables["courses"], COURSE_KEY, "left_semi"
    )
    late_enrolment = (
        enrolments_df.where("code_presentation = '2014J'")
        .orderBy(*ENROLMENT_KEY)
        .limit(1)
    )
    late_enrolment = late_enrolment.withColumn("id_student", F.lit(10**12))
    post_cutoff_rows = {
        "student_info": late_enrolment,
        "student_registration": late_enrolment.selectExpr(
            *ENROLMENT_KEY, "29 AS date_registration"
        ),
    }
    tables |= {
        name: union_all([tables[name], df]) for name, df in post_cutoff_rows.items()
    }
    encoder = build_text_encoder(tables, DEFAULTS.embedding)
    with_future, without_future = (
        build_point_in_time_recommender(snapshot, encoder, DEFAULTS)
        .recommend()
        .toArrow()
        for snapshot in (tables, tables_at_cutoff)
    )
    assert_same_rows(with_future, without_future)
    assert {course[-5:] for course in without_future["course_id"].to_pylist()} == {
        "2014J"
    }


def test_profile_strategies_outperform_popularity_on_holdout(spark, sample_dir):
    summary = recommendations.recommender_holdout_backtest(spark, sample_dir)
    overall = index_by_key(summary.where("risk_band = 'all'"), ["strategy"])
    assert len({row["num_students"] for row in overall.values()}) == 1
    for strategy in ("risk_aware", "similarity"):
        assert (
            overall[strategy]["ndcg_at_10"] > 1.5 * overall["popularity"]["ndcg_at_10"]
        )
