"""Tests for suffix automata and word-level substring deduplication."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm import queries, queries_sql
from staycourse.llm.automaton import SuffixAutomaton
from staycourse.llm.substrings import remove_repeated_passages
from tests.comparison import assert_same_rows, index_by_key
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    make_edge_case_rows,
    generate_words,
    query_documents,
)

PASSAGES = st.lists(st.text("abc", max_size=14), max_size=5)


def brute_force_substring_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[list[bytes], int, int]]:
    seen, result = set(), {}
    for doc_id, text in texts.items():
        words, removed = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = (
            [w for n, w in enumerate(words) if n not in removed],
            len(words),
            len(removed),
        )
    return result


def assert_matches_brute_force(spark, rows, window, **options):
    result = index_by_key(
        remove_repeated_passages(frame(spark, rows), window, **options), ["doc_id"]
    )
    actual = {
        n: (r["text"].encode().split(), r["n_words"], r["n_removed"])
        for n, r in result.items()
    }
    assert actual == brute_force_substring_dedup(get_canonical_texts(rows), window)


@settings(deadline=None)
@given(PASSAGES)
def test_add_returns_longest_previously_seen_suffix_lengths(passages):
    automaton, seen_text = SuffixAutomaton(), ""
    for doc_id, passage in enumerate(passages):
        expected = [
            max(
                n
                for n in range(end + 1)
                if passage[end - n : end] in seen_text + passage[: end - 1]
            )
            for end in range(1, len(passage) + 1)
        ]
        assert automaton.add(passage, doc_id, 0) == expected
        seen_text += passage + "|"


@settings(deadline=None)
@given(PASSAGES, st.integers(1, 4))
def test_repeats_excludes_self_matches(passages, window):
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages):
        automaton.add(passage, doc_id, 0)
    for doc_id, passage in enumerate(passages):
        expected = [
            passage[n : n + window]
            in "|".join([*passages[:doc_id], passage[: n + window - 1]])
            for n in range(len(passage) - window + 1)
        ]
        assert automaton.repeats(passage, doc_id, 0, window) == expected


def test_keeps_matches_shorter_than_window_and_preserves_whitespace(spark):
    rows = [(1, " a b c d"), (2, "x\na b\tc\ny  z"), (3, "b c x c d")]
    result = index_by_key(
        remove_repeated_passages(frame(spark, rows), window=3), ["doc_id"]
    )
    assert [row["text"] for row in result.values()] == [
        " a b c d",
        "x\ny  z",
        "b c x c d",
    ]
    assert result[2]["spans"] == [{"start": 1, "stop": 4}]


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(1, 0), (6, 500), (7, 1 << 20)]
)
def test_matches_brute_force_on_repetitive_and_edge_case_rows(
    spark, window, broadcast_bytes
):
    rows = [(n, " ".join(generate_words(n, n % 60, vocabulary=3))) for n in range(100)]
    rows += [(200, "la " * 3000), *make_edge_case_rows()]
    assert_matches_brute_force(spark, rows, window, broadcast_bytes=broadcast_bytes)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_deduplicates_skewed_passages_and_variants_across_salts(
    spark, nothing_is_small, broadcast_bytes
):
    def make_variant(n: int) -> str:
        passage = generate_words(0, 50)
        passage[n % 50] = f"edit{n % 450}"
        return " ".join([*generate_words(n % 400 + 1, 5), *passage])

    assert_matches_brute_force(
        spark,
        [(n, make_variant(n)) for n in range(900)],
        20,
        broadcast_bytes=broadcast_bytes,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(frame(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = query_documents(tiny_dir, queries_sql.DEDUPLICATED_PASSAGES)
    assert_same_rows(queries.deduplicated_passages(spark, tiny_dir), expected)
