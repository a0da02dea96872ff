"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from staycourse.features.assessments import assessment_features
from staycourse.features.clicks import with_activity_clicks
from staycourse.features.courses import course_features
from staycourse.operators.encoding import CategoryEncoder
from staycourse.plans import (
    courses,
    enrolments,
    ingestion,
    recommendations,
    scoring,
    search,
)
from staycourse.schemas import ENROLMENT_KEY
from staycourse.session import conf_defaults
from staycourse.settings import DEFAULTS
from staycourse.sources.dataset import Dataset
from tests.event_log import recording

# The JVM does not JIT-compile methods above this size; it interprets them, which is much slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with conf_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


def find_click_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "student_vle.parquet" in node]


def test_click_scan_pushes_down_cutoff_and_prunes_columns(spark, tiny_dir, plan_of):
    [scan] = find_click_scans(plan_of(enrolments.enrolment_features(spark, tiny_dir)))
    assert "LessThanOrEqual(date,28)" in scan and "id_site" not in scan


def test_snapshots_and_course_features_scan_click_log_once(spark, tiny_dir, plan_of):
    assert (
        len(
            find_click_scans(
                plan_of(enrolments.weekly_click_snapshots(spark, tiny_dir))
            )
        )
        == 1
    )
    assert (
        len(find_click_scans(plan_of(course_features(Dataset(spark, tiny_dir))))) == 1
    )
    assert find_click_scans(plan_of(courses.course_preview(spark, tiny_dir))) == []


def test_features_and_scoring_run_as_compiled_jvm_code(spark, tiny_dir, plan_of):
    settings = DEFAULTS.override(features={"activity_types": True})
    bands_df = scoring.student_risk_bands(spark, tiny_dir, settings=settings)
    assert not re.search(
        "Python|Arrow|SortAggregate|ObjectHashAggregate", plan_of(bands_df)
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(bands_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job",
    [
        enrolments.activity_type_features,
        scoring.at_risk_outreach_list,
        scoring.roc_auc_by_course,
        search.similar_courses,
        search.course_lookup,
        recommendations.course_candidates,
        recommendations.cold_start_demographic,
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_single_partition_shuffles(
    spark, tiny_dir, plan_of, tmp_path, job
):
    with recording(spark, tmp_path) as event_log:
        result = job(spark, tiny_dir)
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(result))
    assert (
        event_log.count("BroadcastExchange") == event_log.count("CartesianProduct") == 0
    )
    for node in event_log.nodes():
        if node["simpleString"].startswith("Exchange SinglePartition"):
            [child] = node["children"]
            [child] = child["children"] if "Codegen" in child["nodeName"] else [child]
            assert re.search("partial_|LocalLimit", child["simpleString"])


@pytest.mark.parametrize(
    "job",
    [
        recommendations.recommend_courses,
        recommendations.evaluate_recommender,
        recommendations.retrain_and_recommend,
    ],
)
def test_recommendation_jobs_scan_click_log_twice(spark, tiny_dir, tmp_path, job):
    with recording(spark, tmp_path) as event_log:
        job(spark, tiny_dir).collect()
    assert event_log.count("FileScan", "student_vle.parquet") == 2


def test_saved_store_joins_ratings_once_and_no_join_exceeds_output_size(
    spark, tiny_dir, tmp_path
):
    with (
        conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        recording(spark, tmp_path) as event_log,
    ):
        recs = recommendations.recommend_from_saved_store(spark, tiny_dir).collect()
    # One join filters usage to the stored courses; the other adds ratings to the vectors.
    assert event_log.count("SortMergeJoin", "[course_id#", "Inner") == 2
    assert max(
        row_counts.total() for row_counts in event_log.output_rows("Join")
    ) == len(recs)


def test_retraining_reuses_training_inputs_for_scoring(spark, tiny_dir, tmp_path):
    with recording(spark, tmp_path) as event_log:
        recommendations.retrain_and_recommend(spark, tiny_dir).collect()
    # One scan for the model inputs and one for the course statistics.
    assert event_log.count("FileScan", "student_assessment.parquet") == 2


def test_ingestion_parses_each_data_line_once(spark, tiny_dir, tmp_path):
    with recording(spark, tmp_path) as event_log:
        ingestion.ingest_csv_dataset(spark, tiny_dir).collect()
    assert (
        event_log.count("FileScan", "csv_lines.parquet", "Not(EqualTo(line_no,1))") == 1
    )


def test_hot_assessment_site_and_category_keys_use_skew_joins(
    spark, tmp_path, subtests
):
    key_exprs = [
        "'AAA' AS code_module",
        "'2013J' AS code_presentation",
        "xxhash64(id) AS id_student",
    ]
    skewed_key = "if(id % 3 = 0, 0, id % 900)"
    fact_df = spark.range(60_000).selectExpr(
        *key_exprs,
        *(
            f"{skewed_key} AS id_assessment",
            f"{skewed_key} AS id_site",
            f"string({skewed_key}) AS region",
        ),
        *("1 AS date_submitted", "50D AS score", "1 AS sum_click"),
    )
    dim_df = spark.range(900).selectExpr(
        *key_exprs[:2],
        "id AS id_assessment",
        "id AS id_site",
        "9 AS date",
        "'quiz' AS activity_type",
    )
    skew_conf = {
        "spark.staycourse.broadcastBytes": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with conf_defaults(spark, skew_conf):
        clicks_df = fact_df.selectExpr("*", "1 AS date")
        results = {
            "id_assessment": assessment_features(
                fact_df.drop(*ENROLMENT_KEY[:2]), dim_df, 28, False
            ),
            "id_site": with_activity_clicks(
                fact_df.select(*ENROLMENT_KEY), clicks_df, dim_df, 28
            ),
            "region": CategoryEncoder.fit(fact_df, ["region"]).transform(
                fact_df, {"region": "code"}
            ),
        }
        for column, result in results.items():
            with recording(spark, tmp_path) as event_log:
                result.write.format("noop").mode("append").save()
            with subtests.test(column=column):
                assert event_log.count("Join(skew=true)", column) == 1
