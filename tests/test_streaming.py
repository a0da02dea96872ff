"""Tests for streaming jobs with out-of-order rows, multiple micro-batches and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staycourse.plans import (
    enrolments_sql,
    ingestion_sql,
    search_sql,
    streams,
    streams_sql,
)
from staycourse.schemas import INPUT_TABLES
from staycourse.settings import DEFAULTS
from staycourse.sources.commits import CommitLog
from staycourse.sources.tables import StoredTable
from staycourse.streaming.ingest import LineIngestion
from staycourse.streaming.search import SearchService
from tests import colleges
from tests.comparison import assert_same_rows, run_sql
from tests.event_log import recording

ONE_FILE_PER_BATCH = DEFAULTS.override(stream={"max_files_per_batch": 1})


class FileStreamFixture:
    """The edge-case dataset, with one table delivered as several files of randomly ordered rows."""

    def __init__(self, root: Path, table: str) -> None:
        tables = colleges.awkward()
        self.table = table
        self.data = root / "data"
        self.output = str(root / "out")
        self.rows = random.Random(1).sample(tables[table], len(tables[table]))
        (self.data / f"{table}.parquet").mkdir(parents=True)
        for name in INPUT_TABLES.keys() - {table}:
            pq.write_table(
                colleges.make_arrow_table(name, tables[name]),
                self.data / f"{name}.parquet",
            )

    def deliver(self, name: str, rows: list[tuple], days_old: int = 0) -> None:
        staging_path = self.data / name
        mtime = time.time() - days_old * 86_400
        pq.write_table(colleges.make_arrow_table(self.table, rows), staging_path)
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.data / f"{self.table}.parquet" / f"{name}.parquet")

    def run_with_a_stop(self, spark, monkeypatch, job):
        """Fail the second batch between its table commit and its checkpoint, then restart the job."""
        original_commit = CommitLog.commit

        def commit_then_fail(commit_log, *args, **kwargs):
            result = original_commit(commit_log, *args, **kwargs)
            if commit_log.path.endswith("/table"):
                raise InterruptedError
            return result

        self.deliver("first", self.rows[0::3])
        job(spark, self.data, settings=ONE_FILE_PER_BATCH, output_dir=self.output)
        self.deliver("second", self.rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "commit", commit_then_fail)
            job(spark, self.data, settings=ONE_FILE_PER_BATCH, output_dir=self.output)
        self.deliver("late", self.rows[2::3], days_old=400)
        self.deliver("empty", [])
        return job(
            spark, self.data, settings=ONE_FILE_PER_BATCH, output_dir=self.output
        )


STREAM_CASES = {
    streams.stream_click_features: ("student_vle", enrolments_sql.CLICK_FEATURES),
    streams.stream_assessment_features: (
        "student_assessment",
        enrolments_sql.ASSESSMENT_FEATURES,
    ),
    streams.stream_weekly_course_activity: (
        "student_vle",
        streams_sql.WEEKLY_COURSE_ACTIVITY,
    ),
    streams.stream_activity_spells: ("student_vle", streams_sql.ACTIVITY_SPELLS),
    streams.stream_risk_scores: ("student_vle", streams_sql.CURRENT_RISK),
}


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_output_matches_batch_result(
    spark, monkeypatch, awkward_dir, tmp_path, job
):
    table, query = STREAM_CASES[job]
    result_df = FileStreamFixture(tmp_path, table).run_with_a_stop(
        spark, monkeypatch, job
    )
    assert_same_rows(result_df, run_sql(awkward_dir, query))


def test_lines_arriving_before_header_load_exactly_once(
    spark, monkeypatch, awkward_dir, tmp_path
):
    source = FileStreamFixture(tmp_path, "csv_lines")
    loaded_df = source.run_with_a_stop(
        spark, monkeypatch, streams.stream_ingest_click_lines
    )
    assert_same_rows(loaded_df, run_sql(awkward_dir, ingestion_sql.DELIVERED_CLICKS))
    ingestion = LineIngestion(
        spark, f"{source.output}/streams/click_lines", "student_vle"
    )
    rejected_sql = (
        f"FROM ({ingestion_sql.REJECTED_LINES}) WHERE table_name = 'student_vle'"
    )
    assert_same_rows(ingestion.quarantine(), run_sql(awkward_dir, rejected_sql))
    quarantine_df = StoredTable(spark, f"{ingestion.folder}/quarantine").read()
    assert_same_rows(quarantine_df, run_sql(awkward_dir, rejected_sql))


def test_line_is_quarantined_until_header_arrives(spark, tmp_path):
    source = FileStreamFixture(tmp_path, "csv_lines")
    header, line = colleges.make_delivery_rows(
        1, "student_vle", [colleges.CLICK_HEADER, "A,2013J,1,2,3,4"]
    )
    quarantine = StoredTable(spark, f"{source.output}/streams/click_lines/quarantine")
    for name, row, num_loaded, reasons in (
        ("line", line, 0, ["header"]),
        ("header", header, 1, []),
    ):
        source.deliver(name, [row])
        loaded_df = streams.stream_ingest_click_lines(
            spark, source.data, output_dir=source.output
        )
        assert (loaded_df.count(), [r.reason for r in quarantine.read().collect()]) == (
            num_loaded,
            reasons,
        )


@pytest.mark.parametrize(
    "job", [streams.stream_activity_spells, streams.stream_weekly_course_activity]
)
def test_single_row_batch_shuffle_does_not_grow_with_state_size(spark, tmp_path, job):
    def count_shuffled_rows(num_students: int) -> int:
        source = FileStreamFixture(tmp_path / str(num_students), "student_vle")
        source.deliver(
            "old", [("AAA", "2013J", 100 * n, n, 1, 1) for n in range(num_students)]
        )
        job(spark, source.data, output_dir=source.output)
        source.deliver("new", [("AAA", "2013J", 0, 0, 2, 1)])
        with recording(spark, tmp_path) as captured:
            job(spark, source.data, output_dir=source.output)
        return captured.shuffled_rows()

    assert 0 < count_shuffled_rows(5000) <= count_shuffled_rows(500) < 50


def test_each_request_is_answered_or_marked_unserved_once(
    spark, monkeypatch, awkward_dir, tmp_path
):
    source = FileStreamFixture(tmp_path, "search_requests")
    hits = source.run_with_a_stop(
        spark, monkeypatch, streams.stream_search_requests
    ).toArrow()
    assert_same_rows(hits, run_sql(awkward_dir, search_sql.HITS_BY_VECTOR_OR_ID))
    unserved_df = SearchService(
        spark, f"{source.output}/streams/search_hits"
    ).unserved.read()
    unserved_ids = [row.request_id for row in unserved_df.collect()]
    answered_ids = set(hits["request_id"].to_pylist())
    ids_requesting_hits = {
        request[0] for request in source.rows if request[-1] not in (0, -1)
    }
    assert len(unserved_ids) == len(set(unserved_ids))
    assert ids_requesting_hits - set(unserved_ids) == answered_ids


def test_stream_rejects_restart_with_different_cutoff(spark, tiny_dir, tmp_path):
    streams.stream_click_features(spark, tiny_dir, output_dir=str(tmp_path))
    new_settings = DEFAULTS.override(features={"cutoff_day": 14})
    with pytest.raises(ValueError, match="use a new folder"):
        streams.stream_click_features(
            spark, tiny_dir, settings=new_settings, output_dir=str(tmp_path)
        )


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, awkward_dir, tmp_path
):
    source = FileStreamFixture(tmp_path, "student_vle")
    options = {"settings": DEFAULTS.override(stream={"interval": "200 milliseconds"})}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_click_features, spark, source.data, **options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for part in range(2):
                source.deliver(f"part-{part}", source.rows[part::2])
                query.processAllAvailable()
            # The previous call can return based on a file listing that started just before
            # the last file arrived, so wait once more.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(awkward_dir, enrolments_sql.CLICK_FEATURES)
    )
