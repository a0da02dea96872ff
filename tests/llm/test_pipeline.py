"""Tests for the corpus pipeline, per stage and end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from staycourse.llm.corpus import read_table
from staycourse.operators.frames import create_local_df
from tests.comparison import index_by_key
from tests.llm.corpora import (
    get_canonical_texts,
    frame,
    decode_token_ids,
    make_edge_case_rows,
    generate_words,
    tokenize_texts,
)
from tests.llm.test_toxicity import document

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    lines = "one line\nsecond line\nthird line"
    item = generate_words(900, 20)
    long_words = generate_words(901, 3000)
    texts = {n: document(n, n % 5 == 0) for n in range(150)} | {
        200: f"{document(200, False)}\n{lines}",
        201: f"{lines}\n{document(201, False)}",
        210: " ".join(long_words),
        211: " ".join([*long_words, "more"]),
        220: " ".join([*generate_words(220, 30), *item[:9], "other", *item[10:]]),
    }
    tables = {
        "documents": (
            [(n, text, "en", "made up", len(text)) for n, text in texts.items()],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": (
            [(n, int(n % 5 == 0)) for n in range(120)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, " ".join(item))], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    non_toxic = {n: text for n, text in texts.items() if n >= 200 or n % 5}
    line_deduped = non_toxic | {201: document(201, False)}
    near_deduped = {n: text for n, text in line_deduped.items() if n != 211}
    decontaminated = {n: text for n, text in near_deduped.items() if n != 220}
    for name, expected in zip(
        STAGES, [non_toxic, line_deduped, near_deduped, decontaminated], strict=False
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == read_table(spark, str(tmp_path), "documents").dtypes
        assert sorted(stage_df.collect()) == [
            (n, t, "en", "made up", len(t)) for n, t in expected.items()
        ]
    token_ids = {n: [] for n in decontaminated}
    for piece in sorted(packed_df.collect()):
        token_ids[piece.doc_id] += decode_token_ids(piece.ids)
    assert token_ids == tokenize_texts("word_bpe_49k.json", decontaminated, 1)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tiny_dir, name):
    documents_df = frame(spark, make_edge_case_rows())
    blank_duplicate_ids = {1001, 1002} if "simhash" in name else set()
    result = STAGES[name](spark, documents_df, tiny_dir)
    if name == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == documents_df.dtypes
    assert (
        index_by_key(result, ["doc_id"]).keys()
        == get_canonical_texts(make_edge_case_rows()).keys() - blank_duplicate_ids
    )
    assert STAGES[name](spark, frame(spark, []), tiny_dir).isEmpty()
