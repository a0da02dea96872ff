"""Tests for benchmark contamination detection using spaced seeds."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex

from staycourse.llm import queries
from staycourse.llm.corpus import read_table
from staycourse.llm.decontamination import OverlapRule, flag_contamination
from staycourse.operators.frames import create_local_df
from tests.comparison import index_by_key
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    make_edge_case_rows,
    generate_words,
    read_stored_texts,
)

ALLOWED_MISMATCHES = {8: 0, 9: 0, 10: 1, 11: 1, 12: 1, 13: 2}


def run_flag_contamination(spark, rows, items) -> dict[int, dict]:
    benchmark_df = create_local_df(spark, items, "item_id bigint, text string")
    return index_by_key(
        flag_contamination(frame(spark, rows), benchmark_df), ["doc_id"]
    )


def brute_force_contamination(text: str, items) -> tuple[list[int], int]:
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    matched_ids = set()
    overlap_positions = set()
    for item_id, item in items:
        tokens = (item or "").split()
        width = min(13, len(tokens))
        for item_start in range(
            len(tokens) - width + 1 if width in ALLOWED_MISMATCHES else 0
        ):
            for doc_start in range(len(words) - width + 1):
                pairs = zip(
                    tokens[item_start : item_start + width],
                    words[doc_start : doc_start + width],
                    strict=True,
                )
                if sum(a != b for a, b in pairs) <= ALLOWED_MISMATCHES[width]:
                    matched_ids.add(item_id)
                    overlap_positions.update(range(doc_start, doc_start + width))
    return sorted(matched_ids), len(overlap_positions)


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            n,
            ", ".join(
                "other" if i in positions else word.upper()
                for i, word in enumerate(item)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    result = run_flag_contamination(spark, rows, [(7, " ".join(item))])
    assert [row["contaminated"] for row in result.values()] == [
        len(s) == 2 for s in substitutions
    ]


def test_matches_brute_force_on_edited_excerpts(spark, nothing_is_small):
    rng = random.Random(2)
    items = [
        (n, " ".join(generate_words(n, n, vocabulary=30)))
        for n in (3, 7, 8, 9, 10, 12, 13, 25, 40)
    ]
    items += [(50, items[-1][1]), items[-2], (51, None), (52, ""), (53, "la " * 15)]

    def make_excerpt() -> list[str]:
        words = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 4]) :]
        return [word if rng.random() > 0.12 else "other" for word in words]

    rows = [
        (
            n,
            " ".join(
                make_excerpt() + generate_words(n + 99, n % 3 * 4) + make_excerpt()
            ),
        )
        for n in range(80)
    ]
    actual = {
        n: (r["item_ids"], r["n_overlap_tokens"])
        for n, r in run_flag_contamination(spark, rows, items).items()
    }
    assert actual == {
        doc_id: brute_force_contamination(text, items) for doc_id, text in rows
    }
    assert 20 < sum(bool(item_ids) for item_ids, _ in actual.values()) < 80


def test_handles_edge_cases_and_overlap_at_end_of_long_text(spark):
    result = run_flag_contamination(
        spark, make_edge_case_rows(), [(None, " ".join(generate_words(1999, 30)))]
    )
    assert list(result) == list(get_canonical_texts(make_edge_case_rows()))
    assert [
        (r["item_ids"], r["spans"]) for r in result.values() if r["contaminated"]
    ] == [([], [{"start": 29_970, "stop": 30_000}])]


def test_text_without_spaces_is_compared_by_character(spark):
    item = "图书馆每天晚上九点关门周末提前两个小时"
    rows = [
        (1, f"see请注意{item.replace('九', '十')}谢谢"),
        (2, "图书馆旁边的食堂每天早上七点开门"),
    ]
    result = run_flag_contamination(spark, rows, [(7, item)])
    assert [row["spans"] for row in result.values()] == [
        [{"start": 4, "stop": 4 + len(item)}],
        [],
    ]


def test_handles_empty_tables(spark):
    assert run_flag_contamination(spark, [], [(1, "a b c d e f g h")]) == {}
    assert not run_flag_contamination(spark, [(1, "a b c d e f g h")], [])[1][
        "contaminated"
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        OverlapRule(masks=("########",))


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    expected = {
        n
        for n, text in read_stored_texts(sample_dir).items()
        if any(i in text for i in items)
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert {row.doc_id for row in flagged_df.collect()} == expected != set()
