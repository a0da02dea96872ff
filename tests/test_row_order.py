"""Tests that randomised jobs are deterministic regardless of input row order and partitioning."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from staycourse.plans import embeddings, enrolments, recommendations, search, training
from staycourse.session import run_concurrently
from tests import colleges
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory) -> str:
    """A copy of `large_dir` with each table's rows shuffled and split across three files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for name, rows in colleges.awkward(colleges.LARGE).items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        shuffled = random.Random(2).sample(rows, len(rows))
        for part in range(3):
            pq.write_table(
                colleges.make_arrow_table(name, shuffled[part::3]),
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        enrolments.oversample_minority,
        enrolments.approx_minority_neighbours,
        training.train_dropout_model,
        embeddings.build_course_store,
        search.approx_similar_courses,
        recommendations.approx_course_candidates,
        recommendations.cold_start_random,
    ],
)
def test_output_is_independent_of_row_order(spark, large_dir, shuffled_dir, job):
    original, shuffled = run_concurrently(
        spark,
        lambda: job(spark, large_dir).toArrow(),
        lambda: job(spark, shuffled_dir).toArrow(),
    )
    assert len(original) > 0
    assert_same_rows(original, shuffled)
