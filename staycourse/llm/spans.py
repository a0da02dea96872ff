"""Helpers for half-open position ranges in a document, such as the lines or words to remove."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staycourse.functions.sql import to_columns

EMPTY_SPANS_EXPR = "CAST(array() AS array<struct<start: int, stop: int>>)"


def merge_ranges_expr(starts: str, stops: str) -> str:
    """Return SQL that merges overlapping or adjacent ranges, given sorted `starts` and `stops`."""
    merged_starts = (
        f"filter({starts}, (edge, i) -> i = 0 OR edge > get({stops}, i - 1))"
    )
    merged_stops = (
        f"filter({stops}, (edge, i) -> coalesce(edge < get({starts}, i + 1), true))"
    )
    return f"zip_with({merged_starts}, {merged_stops}, (a, b) -> named_struct('start', a, 'stop', b))"


def merge_spans(ranges_df: DataFrame, *aggregates: str) -> DataFrame:
    """Merge rows of `doc_id`, `start` and `stop` into sorted, disjoint `spans` per document."""
    bound_exprs = (
        f"sort_array(collect_list({bound})) AS {bound}s" for bound in ("start", "stop")
    )
    grouped_df = ranges_df.groupBy("doc_id").agg(*to_columns(*bound_exprs, *aggregates))
    return grouped_df.selectExpr(
        "* EXCEPT (starts, stops)", f"{merge_ranges_expr('starts', 'stops')} AS spans"
    )


def total_span_length(spans: str) -> str:
    """Return SQL for the total number of positions covered by disjoint spans."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"


def exclude_spans(items: str, spans: str) -> str:
    """Return SQL for the elements of array `items` outside the sorted, disjoint `spans`."""
    gap_start = f"coalesce(get({spans}, gap - 1).stop, 0)"
    gap_stop = f"coalesce(get({spans}, gap).start, size({items}))"
    gap_slice = f"slice({items}, {gap_start} + 1, {gap_stop} - {gap_start})"
    return f"flatten(transform(sequence(0, size({spans})), gap -> {gap_slice}))"


def positions(count: str) -> str:
    """Return SQL for the integers from 0 to `count - 1`, or an empty array if `count` is below 1."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"
