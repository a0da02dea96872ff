"""Streaming jobs that incrementally process new files of a table in the data directory.

Each job processes the available files and returns its output table. Rerunning with the same
`output_dir` resumes from the checkpoint. If `stream.interval` is set, the job runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.plans.run import JobContext
from staycourse.settings import DEFAULTS, Settings
from staycourse.streaming import features
from staycourse.streaming.ingest import LineIngestion
from staycourse.streaming.risk import maintain_risk_scores
from staycourse.streaming.search import SearchService
from staycourse.streaming.spells import maintain_activity_spells
from staycourse.streaming.weekly import maintain_weekly_activity


def stream_ingest_click_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append raw click lines to a typed table exactly once, quarantining invalid lines."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    ingestion = LineIngestion(spark, _stream_path(ctx, "click_lines"), "student_vle")
    ingestion.run(_read_stream(ctx, "csv_lines"), settings.stream)
    return ingestion.rows()


def stream_click_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each enrolment's click features as click rows arrive."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    clicks = _read_stream(ctx, "student_vle")
    return features.maintain_click_features(
        clicks, _stream_path(ctx, "click_features"), settings
    )


def stream_assessment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each enrolment's score and late-submission features."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    submissions = _read_stream(ctx, "student_assessment")
    stream_dir = _stream_path(ctx, "assessment_features")
    return features.maintain_assessment_features(
        submissions, ctx.data["assessments"], stream_dir, settings
    )


def stream_weekly_course_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain weekly counts of clicks, active students and accessed resources per course."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    clicks = _read_stream(ctx, "student_vle")
    return maintain_weekly_activity(
        clicks, _stream_path(ctx, "weekly_activity"), settings.stream
    )


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    max_gap: int = 7,
) -> DataFrame:
    """Sessionise each enrolment's clicks into activity spells to track inactivity and returns."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    clicks = _read_stream(ctx, "student_vle")
    stream_dir = _stream_path(ctx, "activity_spells")
    return maintain_activity_spells(clicks, stream_dir, settings.stream, max_gap)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Rescore enrolments with the saved model as their clicks arrive."""
    ctx = JobContext(spark, data_dir, settings, output_dir, model_path)
    clicks = _read_stream(ctx, "student_vle")
    return maintain_risk_scores(
        clicks, ctx.data, ctx.model, _stream_path(ctx, "risk_scores")
    )


def stream_search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Serve similar-course requests by vector or course ID, deduplicating retries."""
    ctx = JobContext(spark, data_dir, settings, output_dir, store_path=store_path)
    service = SearchService(spark, _stream_path(ctx, "search_hits"))
    service.run(_read_stream(ctx, "search_requests"), ctx.store, settings.stream)
    return service.hits.read()


def _read_stream(ctx: JobContext, table_name: str) -> DataFrame:
    return ctx.data.stream(table_name, ctx.settings.stream.max_files_per_batch)


def _stream_path(ctx: JobContext, name: str) -> str:
    return ctx.workspace.path(f"streams/{name}")
