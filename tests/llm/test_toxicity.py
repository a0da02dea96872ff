"""Tests for toxicity scoring on held-out documents. The insults are made-up words."""

from __future__ import annotations

import zlib

import pytest

from staycourse.llm import queries
from staycourse.llm.corpus import read_table
from staycourse.llm.toxicity import score_toxicity
from staycourse.operators.frames import create_local_df
from tests.comparison import assert_same_rows, index_by_key
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    make_edge_case_rows,
    generate_words,
)

INSULTS = ["Wuzzock!", "fumpwick", "klyxhump,", "klyxhumpy"]


def run_score_toxicity(spark, rows, labels, **options) -> dict[int, dict]:
    labels_df = create_local_df(spark, labels, "doc_id bigint, toxic int")
    return index_by_key(
        score_toxicity(frame(spark, rows), labels_df, **options), ["doc_id"]
    )


def document(number: int, toxic: bool) -> str:
    words = generate_words(number, 40 + number % 90, vocabulary=500)
    for position in range(number % 7, len(words) * toxic, 20):
        words[position] = INSULTS[(number + position // 20) % len(INSULTS)]
    return " ".join(words)


def test_classifies_unlabelled_and_edge_case_documents(spark, nothing_is_small):
    rows = [(n, document(n, n % 5 == 0)) for n in range(400)] + make_edge_case_rows(
        1001
    )
    rows.append((500, " ".join(document(n, n > 6) for n in range(10))))
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (5, 1),
        (301, None),
        (None, 1),
        (777, 1),
    ]
    result = run_score_toxicity(spark, rows, labels, sample_rows=50)
    assert list(result) == list(get_canonical_texts(rows))
    assert [n for n, row in result.items() if row["predicted"]] == [
        *range(0, 400, 5),
        500,
    ]
    assert all(0 <= row["score"] <= 1 for row in result.values())


def test_detects_insults_of_three_letters_or_fewer(spark):
    def make_short_insult_document(number: int) -> str:
        insult = ["zqx", "qj", "x"][number % 3]
        words = document(number, number % 5 == 0).split()
        return " ".join(insult if word in INSULTS else word for word in words)

    rows = [(n, make_short_insult_document(n)) for n in range(400)]
    result = run_score_toxicity(spark, rows, [(n, int(n % 5 == 0)) for n in range(300)])
    assert [n for n, row in result.items() if row["predicted"]] == [*range(0, 400, 5)]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_flags_nothing_when_labels_lack_a_class(spark, labels):
    result = run_score_toxicity(spark, [(1, "a few words"), (2, None)], labels)
    assert result[1]["score"] == result[2]["score"] and not result[1]["predicted"]


def test_empty_input_returns_no_rows(spark):
    assert run_score_toxicity(spark, [], [(1, 1)]) == {}


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    scored = queries.toxicity_scores(spark, sample_dir)
    rows = scored.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)
    flipped_label_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored)
