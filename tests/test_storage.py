"""Tests for stored tables, data directories and file deliveries across reruns and failures."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staycourse.operators.frames import create_local_df
from staycourse.plans import courses, enrolments, ingestion, ingestion_sql
from staycourse.schemas import SOURCE_TABLES
from staycourse.session import conf_defaults, get_shared_dir
from staycourse.sources.dataset import Dataset, csv_stems
from staycourse.sources.deliveries import read_csv_folder
from staycourse.sources.tables import KeyedTable, StoredTable
from staycourse.sources.workspace import Workspace
from tests import colleges
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    """Write the worked example as seven CSV files with every field quoted and '?' for null."""
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, schema in SOURCE_TABLES.items():
        rows = colleges.build_worked_example().get(name, [])
        with open(folder / f"{csv_stems(name)[1]}.csv", "w", newline="") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL)
            writer.writerows(
                [schema.names, *(["?" if v is None else v for v in r] for r in rows)]
            )
    return folder


def test_interrupted_write_preserves_previous_table(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))

    def fail_before_commit_marker(path):
        spark.range(50).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.folder.commit(fail_before_commit_marker, full=True)
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    table.replace(spark.range(5))
    assert paths_before < set(tmp_path.rglob("*"))


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id long")
    assert table.read().count() == 0
    for commit_number in (0, 1, 1):
        table.append(spark.range(2), commit_number)
    assert (table.read().count(), table.read(before=1).count()) == (4, 2)


def test_append_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("staycourse.sources.tables._MERGED_PARTS", 3)
    table = StoredTable(spark, tmp_path, "id long")
    for commit_number in (0, 1, 2, 3, 3, 4, 6, 7, 8, 9, 9, 10):
        table.append(spark.range(commit_number, commit_number + 1, 1, 1), commit_number)
    assert [commit.number for commit in table.folder.live()] == [0, 9, 10]
    assert [commit.number for commit in table.folder.live(before=9)] == [0, 3, 6, 7, 8]
    assert sorted(row.id for row in table.read().collect()) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
    ]


def test_upsert_replaces_all_rows_for_key_across_replays_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], "key int, value int", max_parts=2)
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        expected[batch_id % 3] = [
            (batch_id % 3, batch_id + i) for i in range(5 - batch_id)
        ]
        table.upsert(
            create_local_df(spark, expected[batch_id % 3], table.schema), batch_id
        )
        assert sorted(table.read().collect()) == sorted(sum(expected.values(), []))
        assert len(table.folder.live()) <= 2


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "#x",
        "null",
        "😀",
    ]
    rows = [
        (n, text, None if n == 0 else 1 / (3 * n) * 10.0**-n)
        for n, text in enumerate(texts)
    ]
    df = create_local_df(spark, rows, "n int, text string, x double").select(
        "text", "n", "x"
    )
    StoredTable(spark, tmp_path, file_format=file_format).replace(df)
    assert_same_rows(
        StoredTable(spark, tmp_path, file_format=file_format).read(), df, 0
    )


def test_workspace_defaults_to_unique_path_in_shared_dir(spark):
    assert Workspace(spark).root.startswith(get_shared_dir(spark))
    assert Workspace(spark).root != Workspace(spark).root


def test_job_results_match_across_parquet_csv_and_ingested_tables(
    spark, csv_dir, tmp_path
):
    parquet_dir = colleges.write(tmp_path / "parquet", colleges.build_worked_example())
    for _ in range(2):
        summary_df = ingestion.ingest_csv_dataset(
            spark, csv_dir, output_dir=str(tmp_path / "out")
        )
    assert {row[0]: row[1:] for row in summary_df.collect()}["student_info"] == (
        1,
        4,
        0,
        2,
    )
    for job in (enrolments.enrolment_features, courses.course_features):
        expected = job(spark, parquet_dir).toArrow()
        assert_same_rows(job(spark, csv_dir), expected)
        assert_same_rows(job(spark, tmp_path / "out" / "tables"), expected)


def test_create_views_makes_tables_queryable_by_name(spark, csv_dir):
    Dataset(spark, csv_dir).create_views()
    assert spark.sql("SELECT sum(sum_click) FROM student_vle").first()[0] == 115


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["" if n % 11 == 0 else f"line {n}" for n in range(1, 3001)]
    (tmp_path / "studentVle-late.csv").write_text("﻿" + "\r\n".join(lines) + "\r\n")
    (tmp_path / "vle").mkdir()
    (tmp_path / "vle" / "part-0.csv.gz").write_bytes(gzip.compress(b"head\nbody\n"))
    (tmp_path / "readme.txt").write_text("not a delivery")
    with conf_defaults(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_csv_folder(spark, tmp_path).select(
            "table_name", "line_no", "line_text"
        )
        rows = sorted(lines_df.collect())
    expected = [("student_vle", n, text) for n, text in enumerate(lines, start=1)]
    assert rows == [*expected, ("vle", 1, "head"), ("vle", 2, "body")]


@pytest.mark.parametrize(
    ("job", "query", "source"),
    [
        (
            ingestion.refresh_click_features,
            ingestion_sql.REFRESHED_CLICK_FEATURES,
            "student_vle",
        ),
        (
            ingestion.merge_registration_deliveries,
            ingestion_sql.MERGED_REGISTRATIONS,
            "student_registration",
        ),
    ],
    ids=["clicks", "registrations"],
)
def test_out_of_order_deliveries_apply_exactly_once_without_rereading_source_table(
    spark, awkward_dir, tmp_path, job, query, source
):
    tables = colleges.awkward()
    output_dir = str(tmp_path / "out")
    data_dir = colleges.write(tmp_path / "data", tables)
    for file_ids in ({1, 9}, {0, 1, 8}, range(100), range(100)):
        lines = [line for line in tables["csv_lines"] if line[0] in file_ids]
        pq.write_table(
            colleges.make_arrow_table("csv_lines", lines),
            f"{data_dir}/csv_lines.parquet",
        )
        result_df = job(spark, data_dir, output_dir=output_dir)
        pq.write_table(
            colleges.make_arrow_table(source, []), f"{data_dir}/{source}.parquet"
        )
    assert_same_rows(result_df, run_sql(awkward_dir, query))
    rejected_sql = (
        f"FROM ({ingestion_sql.REJECTED_LINES}) WHERE table_name = '{source}'"
    )
    quarantine_df = Workspace(spark, output_dir).table(f"quarantine/{source}").read()
    assert_same_rows(quarantine_df, run_sql(awkward_dir, rejected_sql))


def test_temporal_split_output_is_partitioned_by_split(spark, awkward_dir, tmp_path):
    enrolments.temporal_split_summary(spark, awkward_dir, output_dir=str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.glob("temporal_split/*/split=*")}
    assert partition_dirs == {"split=train", "split=test", "split=unused"}
