"""Weekly counts of clicks, distinct students and distinct resources per course.

Streaming aggregations do not support exact distinct counts, and one set per course would be a hot
key in the state store. Each week's IDs are instead stored as bitmaps of 64 IDs each. The bitmaps
are built before the shuffle, merge exactly, and split a large course across many small rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.college import week_from_day
from staycourse.functions.sql import to_columns
from staycourse.operators.frames import create_local_df
from staycourse.schemas import COURSE_KEY
from staycourse.session import materialise, run_concurrently
from staycourse.settings import StreamSettings
from staycourse.sources.tables import KeyedTable
from staycourse.streaming.runner import run_stream

_WEEK_KEY = ["code_presentation", "week_no", "code_module"]
_BITMAP_KEY = [*_WEEK_KEY, "of_students", "id_block"]
_COUNT_COLUMNS = ("total_clicks", "active_students", "num_resources")


def maintain_weekly_activity(
    clicks: DataFrame, folder: str, settings: StreamSettings
) -> DataFrame:
    """Maintain weekly totals; each micro-batch adds its clicks and any IDs new to that week."""
    spark = clicks.sparkSession
    empty_df = _build_bitmaps(create_local_df(spark, [], clicks.schema))
    bitmap_table = KeyedTable(
        spark, f"{folder}/seen", _BITMAP_KEY, empty_df.drop("clicks").schema
    )
    weekly_table = KeyedTable(
        spark, f"{folder}/table", _WEEK_KEY, _count_weekly_totals(empty_df).schema
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_bitmaps = materialise(_build_bitmaps(batch_df))
        stored_bitmaps = bitmap_table.matching(
            new_bitmaps.select(*_BITMAP_KEY), before=batch_id
        )
        joined = new_bitmaps.join(
            stored_bitmaps.selectExpr(*_BITMAP_KEY, "bits AS known"),
            _BITMAP_KEY,
            "left",
        )
        joined = materialise(joined.fillna(0, ["known"]))
        increments = _count_weekly_totals(
            joined.withColumn("bits", F.expr("bits & ~known"))
        )
        stored_totals = weekly_table.matching(
            new_bitmaps.select(*_WEEK_KEY), before=batch_id
        )
        run_concurrently(
            spark,
            partial(
                bitmap_table.upsert,
                joined.selectExpr(*_BITMAP_KEY, "bits | known AS bits"),
                batch_id,
            ),
            partial(
                weekly_table.upsert,
                _aggregate_by_week(increments.unionByName(stored_totals)),
                batch_id,
            ),
        )

    run_stream(clicks, merge_batch, folder, settings)
    return weekly_table.read()


def _build_bitmaps(clicks: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, true, id_student, sum_click, false, id_site, 0) AS (of_students, id, clicks)"
    return _merge_bitmaps(
        clicks.filter("date IS NOT NULL")
        .selectExpr(*COURSE_KEY, f"{week_from_day('date')} AS week_no", unpivot_expr)
        .selectExpr(
            "*", "shiftright(id, 6) AS id_block", "shiftleft(1L, int(id & 63)) AS bits"
        )
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_BITMAP_KEY).agg(
        *to_columns("bit_or(bits) AS bits", "sum(clicks) AS clicks")
    )


def _count_weekly_totals(bitmaps: DataFrame) -> DataFrame:
    counts = bitmaps.selectExpr(
        *_WEEK_KEY,
        "coalesce(clicks, 0) AS total_clicks",
        "if(of_students, bit_count(bits), 0) AS active_students",
        "if(of_students, 0, bit_count(bits)) AS num_resources",
    )
    return _aggregate_by_week(counts)


def _aggregate_by_week(counts: DataFrame) -> DataFrame:
    sum_exprs = (f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
    weekly = counts.groupBy(*COURSE_KEY, "week_no").agg(*to_columns(*sum_exprs))
    return weekly.selectExpr(
        "*", "try_divide(total_clicks, active_students) AS avg_clicks"
    )
