"""Tests for identifying delivered files and applying them to source tables and risk scores."""

from __future__ import annotations

import shutil
from math import log

import pyarrow.parquet as pq
import pytest
from pytest import approx

from staycourse.plans import ingestion
from staycourse.schemas import SOURCE_TABLES
from staycourse.sources.commits import CommitLog
from staycourse.sources.dataset import Dataset
from staycourse.sources.deliveries import read_csv_folder
from staycourse.sources.workspace import Workspace
from tests import colleges

A, B = ("AAA", "2013J"), ("BBB", "2014J")


def test_files_are_deduplicated_by_name_and_content(spark, tmp_path):
    data_dir = colleges.write(tmp_path / "data", {})
    landing_dir = tmp_path / "first drop"

    def write_click_file(name: str, clicks: int) -> None:
        (landing_dir / name).write_text(
            f"{colleges.CLICK_HEADER}\nAAA,2013J,1,10,3,{clicks}\n"
        )

    def refresh_total_clicks(csv_dir) -> int:
        options = {"csv_dir": str(csv_dir), "output_dir": str(tmp_path / "out")}
        return (
            ingestion.refresh_click_features(spark, data_dir, **options)
            .first()
            .total_clicks
        )

    landing_dir.mkdir()
    write_click_file("studentVle.csv", 100)
    write_click_file("student_vle_late.csv", 100)
    assert refresh_total_clicks(landing_dir) == 200
    assert (
        refresh_total_clicks(shutil.copytree(landing_dir, tmp_path / "deeper" / "copy"))
        == 200
    )
    write_click_file("studentVle.csv", 5000)
    assert refresh_total_clicks(landing_dir) == 5200


def test_file_maps_to_table_by_longest_prefix_match(spark, tmp_path):
    expected_tables = {
        "student_vle_late.csv": "student_vle",
        "studentAssessmentRedo.csv": "student_assessment",
        "vle2016.csv": "vle",
        "vlerk_list.csv": "vlerk_list",
    }
    for file_name in expected_tables:
        (tmp_path / file_name).write_text(file_name)
    lines_df = read_csv_folder(spark, tmp_path)
    assert dict(lines_df.select("line_text", "table_name").collect()) == expected_tables


def test_rescoring_handles_out_of_order_deliveries_and_interrupted_runs(
    spark, tmp_path, monkeypatch
):
    header = ",".join(SOURCE_TABLES["student_info"].names)
    files = [
        colleges.make_delivery_rows(
            1, "student_info", [header, "AAA,2013J,3,,,,,,,60,,"], on=2
        ),
        colleges.make_delivery_rows(
            2, "student_vle", [colleges.CLICK_HEADER, *["AAA,2013J,3,10,1,1"] * 2, "x"]
        ),
        colleges.make_delivery_rows(
            3,
            "student_info",
            [header, "AAA,2013J,3,,,,,,,0,,", "BBB,2014J,5,,,,,,,90,,"],
        ),
        colleges.make_delivery_rows(
            4, "student_registration", [colleges.REGISTRATION_HEADER, "BBB,2014J,4,1,?"]
        ),
    ]
    model_rows = [
        ("studied_credits", 60.0, 30.0, log(4)),
        ("days_active", 0.0, 1.0, log(3)),
    ]
    data_dir = colleges.write(
        tmp_path / "data", colleges.build_worked_example() | {"saved_model": model_rows}
    )
    output_dir = str(tmp_path / "out")
    original_commit = CommitLog.commit

    def apply_deliveries(delivered_files):
        lines = colleges.make_arrow_table(
            "csv_lines", [line for file in delivered_files for line in file]
        )
        pq.write_table(lines, f"{data_dir}/csv_lines.parquet")
        return ingestion.apply_deliveries_and_rescore(
            spark, data_dir, output_dir=output_dir
        )

    def fail_before_clicks_commit(commit_log, write, **kwargs):
        if commit_log.path.endswith("/student_vle") and kwargs["number"] > 0:
            raise InterruptedError
        return original_commit(commit_log, write, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_before_clicks_commit)
        apply_deliveries(files[:2])
    assert sorted(map(tuple, apply_deliveries(files).collect())) == [
        (*A, 1, approx(0.9), approx(0.9), "high", "high", False),
        (*A, 2, approx(0.75), approx(0.75), "high", "high", False),
        (*A, 3, approx(0.2), approx(0.75), "low", "high", True),
        (*B, 4, approx(0.8), approx(0.8), "high", "high", True),
        (*B, 5, None, approx(0.8), None, "high", True),
    ]
    updated_dataset = Dataset(spark, f"{output_dir}/updates/tables")
    workspace = Workspace(spark, output_dir)
    assert [updated_dataset[name].count() for name in SOURCE_TABLES] == [
        3,
        5,
        4,
        7,
        0,
        3,
        4,
    ]
    quarantine_df = workspace.table("quarantine/updates").read()
    assert [row.line_text for row in quarantine_df.collect()] == ["x"]
    assert workspace.table("predictions").read().count() == 5
