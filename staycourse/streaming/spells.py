"""Sessionization of clicks into activity spells, which late data can extend or merge.

Spark's session windows require a watermark and would drop late rows. Instead, each micro-batch
is merged with the stored spells of the affected enrolments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import to_columns
from staycourse.operators.frames import create_local_df
from staycourse.schemas import ENROLMENT_KEY
from staycourse.session import materialise
from staycourse.settings import StreamSettings
from staycourse.sources.tables import KeyedTable
from staycourse.streaming.runner import pin_parameters, run_stream

_SORT_COLUMNS = ["code_presentation", "code_module", "id_student"]
_ENROLMENT_WINDOW = f"OVER (PARTITION BY {', '.join(ENROLMENT_KEY)} ORDER BY stretch)"
_SPAN_AGGREGATES = [
    "min(first_day) AS first_day",
    "max(last_day) AS last_day",
    "sum(total_clicks) AS total_clicks",
]
_SPELL_COLUMNS = [
    *ENROLMENT_KEY,
    "first_day",
    "last_day",
    "days_active",
    "total_clicks",
]


def maintain_activity_spells(
    clicks: DataFrame, folder: str, settings: StreamSettings, max_gap: int = 7
) -> DataFrame:
    """Maintain a table of spells: sequences of active days at most `max_gap` days apart."""
    pin_parameters(clicks.sparkSession, folder, max_gap=max_gap)
    empty_df = create_local_df(clicks.sparkSession, [], clicks.schema)
    schema = _sessionize(_build_day_buckets(empty_df, max_gap), max_gap).schema
    table = KeyedTable(clicks.sparkSession, f"{folder}/table", _SORT_COLUMNS, schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = _build_day_buckets(batch_df, max_gap)
        if batch_id > 0:
            buckets = materialise(buckets)
            stored_spells = table.matching(
                buckets.select(*_SORT_COLUMNS), before=batch_id
            )
            stored_buckets = stored_spells.selectExpr(
                *ENROLMENT_KEY, "inline(stretches)"
            )
            buckets = _merge_day_buckets(buckets.unionByName(stored_buckets))
        table.upsert(_sessionize(buckets, max_gap), batch_id)

    run_stream(clicks, merge_batch, folder, settings)
    return table.read().select(*_SPELL_COLUMNS)


def _build_day_buckets(clicks: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate clicks into day buckets (`stretch`), each with a bitmap of its active days.

    Buckets are too narrow to contain a gap longer than `max_gap`.
    """
    days = clicks.filter("date IS NOT NULL").selectExpr(
        *ENROLMENT_KEY,
        f"floor(date / {min(max_gap + 1, 64)}) AS stretch",
        "shiftleft(1L, date & 63) AS day_bits",
        "date AS first_day",
        "date AS last_day",
        "coalesce(sum_click, 0) AS total_clicks",
    )
    return _merge_day_buckets(days)


def _merge_day_buckets(buckets: DataFrame) -> DataFrame:
    aggregates = to_columns("bit_or(day_bits) AS day_bits", *_SPAN_AGGREGATES)
    return buckets.groupBy(*ENROLMENT_KEY, "stretch").agg(*aggregates)


def _sessionize(buckets: DataFrame, max_gap: int) -> DataFrame:
    """Group adjacent day buckets into spells, retaining the buckets for later merges."""
    gap_expr = f"bigint(first_day) - lag(last_day) {_ENROLMENT_WINDOW} > {max_gap}"
    buckets_expr = (
        "collect_list(struct(stretch, day_bits, first_day, last_day, total_clicks))"
    )
    return (
        buckets.withColumn("follows_gap", F.expr(gap_expr))
        .withColumn("spell", F.expr(f"count_if(follows_gap) {_ENROLMENT_WINDOW}"))
        .groupBy(*ENROLMENT_KEY, "spell")
        .agg(
            *to_columns(
                *_SPAN_AGGREGATES,
                "sum(bit_count(day_bits)) AS days_active",
                f"{buckets_expr} AS stretches",
            )
        )
        .drop("spell")
    )
