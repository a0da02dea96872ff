"""Tests for vector tables that are too large to broadcast under the default size limits."""

from __future__ import annotations

import numpy as np
import pytest

from staycourse.catalogue.search import (
    course_search,
    lookup_courses,
    find_similar_courses,
)
from staycourse.operators.matrices import to_matrix
from staycourse.operators.sizing import BLOCK_SETTING, BROADCAST_BYTES_CONF
from staycourse.operators.vectors import weighted_sums
from staycourse.session import conf_defaults, materialise
from tests.event_log import CapturedEvents, recording

COURSES, WIDTH = 2500, 1000
TABLE_BYTES = 8 * COURSES * WIDTH


@pytest.fixture(scope="module")
def courses(spark):
    vector_expr = (
        f"transform(sequence(1, {WIDTH}), i -> xxhash64(id, i) / 1e19) AS vector"
    )
    return materialise(
        spark.range(COURSES).selectExpr("string(id) AS course_id", vector_expr)
    )


def sum_result_bytes(event_log: CapturedEvents) -> int:
    return sum(
        e["Task Metrics"]["Result Size"]
        for e in event_log.events
        if "Task Metrics" in e
    )


def test_search_does_not_collect_vectors_to_driver(spark, courses, tmp_path):
    with recording(spark, tmp_path) as event_log:
        search = course_search(courses, "vector")
        [hit] = find_similar_courses(
            search, courses.filter("course_id = '7'"), "vector", 1
        ).collect()
    assert (hit.course_id, hit.score) == ("7", pytest.approx(1))
    assert sum_result_bytes(event_log) < TABLE_BYTES / 10


def test_weighted_sums_do_not_collect_vectors_to_driver(spark, courses, tmp_path):
    weights = spark.range(3).selectExpr(
        "1 AS student", "string(id) AS course_id", "2D AS weight"
    )
    with recording(spark, tmp_path) as event_log:
        [total] = weighted_sums(weights, courses, "course_id", ["student"]).collect()
    vectors = [
        row.vector for row in courses.filter("course_id IN ('0', '1', '2')").collect()
    ]
    np.testing.assert_allclose(total.vector, 2 * np.sum(vectors, axis=0))
    assert sum_result_bytes(event_log) < TABLE_BYTES / 10


def test_sharded_sums_match_broadcast_sums_exactly(spark, courses):
    subset_df = courses.filter("int(course_id) < 50")
    weights = spark.range(200).selectExpr(
        "nullif(id DIV 4, 0) AS student",
        "string(id % 50) AS course_id",
        "1 / (id + 1) AS weight",
    )
    expected = dict(
        weighted_sums(weights, subset_df, "course_id", ["student"]).collect()
    )
    with conf_defaults(spark, {BROADCAST_BYTES_CONF: "0", BLOCK_SETTING: "100000"}):
        assert (
            dict(weighted_sums(weights, subset_df, "course_id", ["student"]).collect())
            == expected
        )


def test_weighted_sums_load_vectors_in_batches_for_skewed_student(
    spark, courses, monkeypatch
):
    def bounded_to_matrix(vectors):
        if len(vectors) > 100:
            raise MemoryError(f"a task holds {len(vectors)} vectors")
        return to_matrix(vectors)

    monkeypatch.setattr("staycourse.operators.vectors.to_matrix", bounded_to_matrix)
    weights = spark.range(COURSES).selectExpr(
        "explode(array(NULL, id % 40)) AS student",
        "string(id) course_id",
        "1 / (id + 1) weight",
    )
    with conf_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        sums = weighted_sums(weights, courses, "course_id", ["student"]).collect()
    catalogue = courses.toArrow().sort_by("course_id")
    expected = {}
    for course, vector in zip(
        map(int, catalogue["course_id"].to_pylist()), to_matrix(catalogue[1])
    ):
        for student in (None, course % 40):
            expected[student] = expected.get(student, 0) + 1 / (course + 1) * vector
    assert len(sums) == len(expected)
    assert dict(sums) == {
        student: total.tolist() for student, total in expected.items()
    }


def test_lookup_does_not_collect_vectors_to_driver(spark, courses, tmp_path):
    requests = spark.range(2).selectExpr("id AS request_id", "string(-id) AS course_id")
    with recording(spark, tmp_path) as event_log:
        results = lookup_courses(requests, courses).collect()
    assert {row.course_id: row.found for row in results} == {"0": True, "-1": False}
    assert sum_result_bytes(event_log) < TABLE_BYTES / 10
