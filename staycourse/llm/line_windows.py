"""Corpus-wide deduplication of consecutive lines using sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staycourse.functions.sql import to_columns, text
from staycourse.llm.corpus import select_document_texts
from staycourse.llm.spans import (
    EMPTY_SPANS_EXPR,
    total_span_length,
    merge_spans,
    exclude_spans,
    positions,
)
from staycourse.session import materialise

_LINES_EXPR = r"split(text, '\n')"
_TRIM_CHARS = text(" \t\r\f\v")


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove every window of consecutive lines that duplicates an earlier one in the corpus.

    Windows are ordered by `doc_id`, then by starting line. Lines are compared with surrounding
    whitespace trimmed. Blank lines are skipped when forming windows, and are only removed if they
    fall inside a removed window. Duplicates are detected on the input, before any removal.

    Returns `doc_id`, the remaining `text`, `n_lines`, `n_removed` and the removed `spans` of line
    numbers. Documents with fewer lines than the window are unchanged, null text becomes empty, and
    a fully duplicated document keeps its row with empty text. See `corpus` for null and duplicate
    id handling.
    """
    texts = select_document_texts(documents)
    return remove_line_spans(texts, find_repeated_line_spans(texts, window))


def find_repeated_line_spans(texts: DataFrame, window: int = 3) -> DataFrame:
    """Return the merged `spans` of duplicate lines for each document that has any.

    Only hashes are shuffled. Skew, such as a window that appears in a third of the documents, is
    handled by partial aggregation before the shuffle and by adaptive query execution in the join.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    windows = _hash_line_windows(texts, window)
    duplicates = (
        windows.groupBy("high", "low")
        .agg(
            *to_columns(
                "min(struct(doc_id, start)) AS earliest", "count(*) AS occurrences"
            )
        )
        .filter("occurrences > 1")
    )
    occurrences = windows.join(
        materialise(duplicates.drop("occurrences")), ["high", "low"]
    )
    return merge_spans(occurrences.filter("struct(doc_id, start) > earliest"))


def remove_line_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given line spans from `text`, and add `n_lines`, `n_removed` and `spans`."""
    with_spans = texts.join(spans, "doc_id", "left").selectExpr(
        "* EXCEPT (spans)",
        f"{_LINES_EXPR} AS lines",
        f"coalesce(spans, {EMPTY_SPANS_EXPR}) AS spans",
    )
    return with_spans.selectExpr(
        "* EXCEPT (text, lines, spans)",
        rf"IF(size(spans) = 0, text, array_join({exclude_spans('lines', 'spans')}, '\n')) AS text",
        "bigint(IF(text <> '', size(lines), 0)) AS n_lines",
        f"{total_span_length('spans')} AS n_removed",
        "spans",
    )


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each window's line range and a 128-bit hash, wide enough for trillions of windows."""
    line = f"named_struct('number', i, 'content', btrim(line, {_TRIM_CHARS}))"
    non_blank = f"filter(transform({_LINES_EXPR}, (line, i) -> {line}), line -> line.content <> '')"
    content = ", ".join(f"lines[i + {offset}].content" for offset in range(window))
    window_struct = f"""named_struct(
        'high', xxhash64(1, {content}), 'low', xxhash64(2, {content}),
        'start', lines[i].number, 'stop', lines[i + {window - 1}].number + 1)"""
    window_starts = positions(f"(size(lines) - {window - 1})")
    lines = texts.selectExpr("doc_id", f"{non_blank} AS lines")
    return lines.selectExpr(
        "doc_id", f"inline(transform({window_starts}, i -> {window_struct}))"
    )
