"""Tests for aggregating and querying profile vectors in a single Python worker per task."""

from __future__ import annotations

import json

import numpy as np
import pytest

from staycourse.operators.neighbours import tree, vector_search
from staycourse.operators.sizing import BLOCK_SETTING, VECTOR_BROADCAST_BYTES_CONF
from staycourse.operators.vectors import weighted_sums
from staycourse.session import conf_defaults
from tests.comparison import assert_same_rows
from tests.event_log import CapturedEvents
from tests.test_neighbours import table

NUM_STUDENTS = 40
VECTORS = np.random.default_rng(1).normal(size=(200, 12))


@pytest.fixture(scope="module")
def courses(spark):
    return spark.createDataFrame(table("course_id", VECTORS))


@pytest.fixture(scope="module")
def weights(spark):
    return spark.range(2 * NUM_STUDENTS).selectExpr(
        "id DIV 2 AS id_student",
        "id AS course_id",
        "if(id % 2 = 0, 0.25D, 0.75D) AS weight",
    )


def count_max_python_operators_per_stage(captured: CapturedEvents) -> int:
    stages = (
        event["Stage Info"]["RDD Info"]
        for event in captured.events
        if "Stage Info" in event
    )
    scopes = ({rdd["Scope"] for rdd in stage if "Scope" in rdd} for stage in stages)
    return max(
        sum("Arrow" in json.loads(scope)["name"] for scope in stage) for stage in scopes
    )


@pytest.mark.parametrize("approximate", [False, True])
def test_fused_sum_and_search_matches_separate_steps(
    spark, courses, weights, monkeypatch, approximate
):
    monkeypatch.setattr(tree, "APPROXIMATE_BLOCK_ROWS", 100)
    terms_df = weights.selectExpr(
        "nullif(id_student, 3) AS student",
        "array(NULL, -1, 0, 2, 500)[int(id_student % 5)] AS depth",
        "course_id",
        "weight",
    )
    sum_args = (terms_df, courses, "course_id", ["student", "depth"])
    with conf_defaults(
        spark, {VECTOR_BROADCAST_BYTES_CONF: "0", BLOCK_SETTING: "16000"}
    ):
        search = vector_search(courses, ["course_id"], approximate=approximate)
        expected = search.nearest(weighted_sums(*sum_args), "depth").toArrow()
        assert_same_rows(search.nearest_to_sums(*sum_args, "depth"), expected)
    assert len(expected) == NUM_STUDENTS // 5 * (2 + len(VECTORS))
