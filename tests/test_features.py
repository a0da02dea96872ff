"""Tests that compare enrolment and course features with hand-computed values."""

from __future__ import annotations

import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest

from staycourse.dropout.inputs import BEHAVIOUR_FEATURES
from staycourse.features.clicks import click_features
from staycourse.features.courses import estimate_distinct_counts
from staycourse.features.enrolments import (
    build_enrolment_features,
    build_enrolment_features_as_of,
)
from staycourse.operators.frames import create_local_df
from staycourse.plans import courses, enrolments, enrolments_sql
from staycourse.schemas import INPUT_TABLES
from staycourse.session import materialise
from staycourse.settings import DEFAULTS
from staycourse.sources.dataset import Dataset
from staycourse.sources.workspace import Workspace
from tests import colleges
from tests.comparison import assert_same_rows, index_by_key, run_sql


@pytest.fixture
def example_dir(tmp_path) -> str:
    return colleges.write(tmp_path / "data", colleges.build_worked_example())


def test_enrolment_features_match_worked_example(spark, example_dir):
    features = enrolments.enrolment_features(spark, example_dir)
    rows = {row.id_student: row[12:] for row in features.collect()}
    click_stats = (12, 4, 2, -2, 28, 2, 0, 30, 6)
    score_stats = (70, 200**0.5, 60, 80, 2, 30, 1)
    assert rows[1] == pytest.approx((*click_stats, *score_stats, -30, 0))
    assert rows[2] == (3, 3, 0, 5, 5, 1, 23, 0, 3, 0, 0, 0, 0, 0, 20, 1, 0, 12)
    assert rows[3] == (0,) * 16 + (-10, 0)
    assert rows[4] == (0,) * 16 + (-5, 7)


def test_assessment_columns_default_to_zero_before_first_due_date(spark, example_dir):
    settings = DEFAULTS.override(features={"cutoff_day": 10})
    features = enrolments.enrolment_features(spark, example_dir, settings=settings)
    row = features.where("id_student = 1").first()
    assert row[12:28] == pytest.approx((6, 3, 2**0.5, -2, -2, 1, 12, 0, 6) + (0,) * 7)


def test_course_features_match_worked_example(spark, example_dir):
    rows = {
        row[0]: row[2:] for row in courses.course_features(spark, example_dir).collect()
    }
    assert rows == {
        "AAA": pytest.approx((268, 3, 2 / 3, 2 / 3, 130 / 3, 57.5, 3, 3, 80, 12)),
        "BBB": (240, 1, 0, 0, 35, 0, 0, 0, 0, 0),
    }


def test_model_inputs_keep_feature_names_and_encode_missing_as_zero(
    spark, example_dir, tmp_path
):
    inputs = enrolments.model_inputs(spark, example_dir, output_dir=str(tmp_path))
    report = Workspace(spark, tmp_path).read_report("model_inputs")
    names = inputs.schema["features"].metadata["names"]
    assert report == {"feature_names": names, "cells_zeroed": 0}
    rows = index_by_key(inputs).values()
    assert [row["label"] for row in rows] == [0, 1, 1, 0]
    assert [row["features"][names.index("imd_band")] for row in rows] == [1, 0, 2, 1]


def test_extra_enrolment_columns_pass_through_to_features_and_model_inputs(
    spark, example_dir
):
    path = f"{example_dir}/student_info.parquet"
    extended_table = pq.read_table(path).append_column(
        "study mode", [["part", None, "full", "part"]]
    )
    pq.write_table(extended_table, path)
    features = index_by_key(enrolments.enrolment_features(spark, example_dir)).values()
    assert [row["study mode"] for row in features] == ["part", "", "full", "part"]
    settings = DEFAULTS.override(features={"extra_columns": ["study mode"]})
    inputs = index_by_key(
        enrolments.model_inputs(spark, example_dir, settings=settings)
    ).values()
    assert [row["features"][24:] for row in inputs] == [[2], [0], [1], [2]]


def test_missing_column_error_includes_column_name(spark, example_dir):
    path = f"{example_dir}/student_vle.parquet"
    pq.write_table(pq.read_table(path).drop_columns("sum_click"), path)
    with pytest.raises(ValueError, match="student_vle lacks the columns sum_click"):
        enrolments.enrolment_features(spark, example_dir)


def test_click_stddev_is_numerically_stable_for_large_counts(spark):
    counts = [colleges.MAX_INT - n % 3 for n in range(50)]
    rows = [("A", "2013B", 1, 1, 28 - 9 * n, count) for n, count in enumerate(counts)]
    row = click_features(
        create_local_df(spark, rows, INPUT_TABLES["student_vle"]), 28
    ).first()
    assert (row.total_clicks, row.days_active) == (sum(counts), 50)
    assert row.std_clicks == pytest.approx(statistics.stdev(counts), rel=1e-12)


def test_strict_features_ignore_events_after_cutoff(spark, awkward_dir):
    tables = dict(Dataset(spark, awkward_dir))
    filtered = tables | {
        "student_vle": tables["student_vle"].where("date <= 28"),
        "student_assessment": tables["student_assessment"].where(
            "date_submitted <= 28"
        ),
    }
    assert_same_rows(
        build_enrolment_features(tables, 28, True),
        build_enrolment_features(filtered, 28, True),
    )


@pytest.mark.parametrize("strict", [False, True])
def test_multi_cutoff_features_match_single_cutoff_features(spark, awkward_dir, strict):
    tables = Dataset(spark, awkward_dir)
    snapshots_df = materialise(
        build_enrolment_features_as_of(tables, [56, -3, 10], strict)
    )
    for day in (-3, 10, 56):
        expected_df = build_enrolment_features(tables, day, strict)
        assert_same_rows(
            snapshots_df.where(f"cutoff_day = {day}").drop("cutoff_day"), expected_df
        )


def test_distinct_count_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    clicks = spark.range(90_000).selectExpr(
        "if(id < 50, 'SMALL', 'BIG') AS code_module",
        "if(id % 2 = 0, '2013B', '2013J') AS code_presentation",
        "id div 3 AS id_student",
        "id % 40 AS id_site",
    )
    counts_df = estimate_distinct_counts(clicks)
    assert_same_rows(
        counts_df.drop("num_rows"),
        estimate_distinct_counts(clicks.union(clicks).repartition(5)).drop("num_rows"),
    )
    rows = {row[:3]: row[3:] for row in counts_df.collect()}
    assert len(rows) == 7
    assert rows["course", "SMALL", "2013B"] == (25, 17, 20)
    assert rows["presentation", "", "2013J"] == (
        45_000,
        pytest.approx(30_000, rel=0.05),
        20,
    )
    assert rows["all", "", ""] == (90_000, pytest.approx(30_000, rel=0.05), 40)


def test_course_reach_returns_grand_total_row_for_empty_input(spark, empty_dir):
    assert courses.approx_course_reach(spark, empty_dir).collect() == [
        ("all", "", "", 0, 0, 0)
    ]


def test_approx_quartiles_are_within_rank_error_tolerance(spark, large_dir):
    features = run_sql(large_dir, enrolments_sql.ENROLMENT_FEATURES).to_pandas()
    rows = enrolments.approx_feature_quartiles(spark, large_dir).collect()
    assert len(rows) == features["code_presentation"].nunique() * len(
        BEHAVIOUR_FEATURES
    )
    for row in rows:
        x = features.loc[
            features["code_presentation"] == row.code_presentation, row.feature
        ]
        exact_stats = (row.num_values, row.mean_value, row.min_value, row.max_value)
        assert exact_stats == pytest.approx((len(x), x.mean(), x.min(), x.max()))
        for quantile, estimate in zip(
            [0.25, 0.5, 0.75], [row.p25, row.p50, row.p75], strict=True
        ):
            assert np.sum(x < estimate) <= (quantile + 0.01) * len(x) + 1
            assert np.sum(x <= estimate) >= (quantile - 0.01) * len(x) - 1
