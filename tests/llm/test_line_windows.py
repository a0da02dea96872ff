"""Tests for sliding-window line deduplication."""

from __future__ import annotations

import random

import pytest

from staycourse.llm import queries, queries_sql
from staycourse.llm.line_windows import remove_repeated_lines
from tests.comparison import assert_same_rows, index_by_key
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    make_edge_case_rows,
    query_documents,
)


def brute_force_line_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[str, int]]:
    seen, result = set(), {}
    for doc_id, text in texts.items():
        lines, removed = text.split("\n"), set()
        non_blank = [
            (n, content)
            for n, line in enumerate(lines)
            if (content := line.strip(" \t\r"))
        ]
        for start in range(len(non_blank) - window + 1):
            line_numbers, contents = zip(
                *non_blank[start : start + window], strict=True
            )
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)
    return result


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\n\nb\r\nc\nd\n\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\nb\nc\nd"),
    ]
    result = index_by_key(remove_repeated_lines(frame(spark, rows)), ["doc_id"])
    assert [row["text"] for row in result.values()] == [
        "a\nb\nc\nd",
        "x\n\ny",
        "a\nb\nz\nc\nd",
        "",
    ]
    assert result[2]["spans"] == [{"start": 1, "stop": 6}]
    assert (result[2]["n_lines"], result[2]["n_removed"]) == (8, 5)


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_on_repetitive_and_edge_case_rows(
    spark, nothing_is_small, window
):
    rng = random.Random(1)
    lines = ["ab", "a", "b", " a\t", "", "c", "é"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(80)]
    rows += make_edge_case_rows()
    result = index_by_key(remove_repeated_lines(frame(spark, rows), window), ["doc_id"])
    actual = {doc_id: (row["text"], row["n_removed"]) for doc_id, row in result.items()}
    assert actual == brute_force_line_dedup(get_canonical_texts(rows), window)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(frame(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, queries_sql.DEDUPLICATED_LINES)
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)
