"""Tests for token encoding, Re-Pair grammar compression and token files."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from staycourse.llm import queries
from staycourse.llm.corpus import read_table
from staycourse.llm.grammar import compress_re_pair
from staycourse.llm.id_order import with_sorted_runs
from staycourse.llm.token_files import TokenFiles
from staycourse.llm.tokens import TokenEncoder, get_tokenizer_path
from staycourse.session import conf_defaults
from tests.llm.corpora import (
    get_canonical_texts,
    checksum,
    frame,
    decode_token_ids,
    make_edge_case_rows,
    generate_words,
    read_stored_texts,
    tokenize_texts,
)

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZs1.,!&-<|' \n\t\x1féΣİ数🙂\xa0\x85 　́",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXT_FRAGMENTS = [*EDGE_CASE_FRAGMENTS, " the", " Übermaß", " xqzjé"]


@cache
def both_encoders(name: str, prefix_space: bool) -> tuple[TokenEncoder, Tokenizer]:
    definition = json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    return TokenEncoder(json.dumps(definition)), Tokenizer.from_str(
        json.dumps(definition)
    )


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        (BYTE_BPE_TOKENIZER, False),
        (BYTE_BPE_TOKENIZER, True),
        ("word_bpe_49k.json", False),
    ],
)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, prefix_space, texts):
    encoder, tokenizer = both_encoders(name, prefix_space)
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in pairwise([0, *end_offsets])
    ] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 9), st.data()
)
def test_grammar_round_trips_and_extracts_any_range(pattern, repeats, data):
    ids = pattern * repeats
    grammar = compress_re_pair(np.array(ids))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_re_pair_compresses_repeats_and_replaces_most_frequent_pair():
    ids = np.tile(np.random.default_rng(0).permutation(200), 64)
    grammar = compress_re_pair(ids)
    assert len(grammar.sequence) + 2 * len(grammar.left) < len(ids) / 20
    assert grammar.lengths.max() >= 200
    mixed_ids = [1, 2, 3, 4, 2, 3, 1, 2, 3, 5, 2, 3, 1, 2]
    small_grammar = compress_re_pair(np.array(mixed_ids))
    [(top_pair, _)] = Counter(pairwise(mixed_ids)).most_common(1)
    assert list(zip(small_grammar.left, small_grammar.right, strict=True)) == [top_pair]


def test_ids_too_large_to_pack_with_position_round_trip():
    ids = np.random.default_rng(1).integers(2**24 - 5, 2**24, 70_000)
    np.testing.assert_array_equal(compress_re_pair(ids).expand(), ids)


def test_token_files_round_trip_documents_and_ranges(spark, tmp_path, nothing_is_small):
    rows = [
        (n, " ".join(generate_words(n % 7, n))) for n in range(60)
    ] + make_edge_case_rows()
    files = TokenFiles(spark, str(tmp_path))
    documents = frame(spark, rows)
    files.write(
        documents, get_tokenizer_path(BYTE_BPE_TOKENIZER), end_id=0, shard_tokens=500
    )
    expected = tokenize_texts(BYTE_BPE_TOKENIZER, get_canonical_texts(rows), 0)
    offsets = accumulate(map(len, expected.values()), initial=0)
    all_tokens = [token for ids in expected.values() for token in ids]
    actual = sorted(
        (n, start, decode_token_ids(ids))
        for n, start, ids in files.documents().collect()
    )
    assert actual == [
        (n, start, ids)
        for (n, ids), start in zip(expected.items(), offsets, strict=False)
    ]
    assert [decode_token_ids(row.ids) for row in files.document(41).collect()] == [
        expected[41]
    ]
    assert files.document(61).isEmpty()
    chunks = sorted(files.between(333, 2222).collect())
    assert (
        decode_token_ids(b"".join(chunk.ids for chunk in chunks))
        == all_tokens[333:2222]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(documents, get_tokenizer_path(BYTE_BPE_TOKENIZER), end_id=0)


@pytest.mark.parametrize(
    ("stored", "split_bytes", "shuffled"),
    [
        ([range(30), range(30, 33), range(40, 70)], "1g", False),
        ([range(30), range(30, 33), range(40, 70)], "2k", False),
        ([range(0, 40, 2), range(1, 40, 2)], "1g", True),
        ([[*range(20, 40), *range(20)]], "2k", True),
    ],
)
def test_only_unsorted_input_is_shuffled(
    spark, tmp_path, stored, split_bytes, shuffled
):
    texts = {
        n: " ".join(generate_words(n, 30))
        for n in sorted(n for ids in stored for n in ids)
    }
    for file_index, ids in enumerate(stored):
        table = pa.table({"doc_id": list(ids), "text": [texts[n] for n in ids]})
        pq.write_table(table, tmp_path / f"{file_index}.parquet", row_group_size=10)
    documents = spark.read.parquet(str(tmp_path))
    split_conf = {"maxPartitionBytes": split_bytes, "maxPartitionNum": "1"}
    with conf_defaults(
        spark, {f"spark.sql.files.{key}": value for key, value in split_conf.items()}
    ):
        assert (with_sorted_runs(documents).first().run == 0) == shuffled
        files = TokenFiles(spark, tmp_path / "out").write(
            documents, get_tokenizer_path(BYTE_BPE_TOKENIZER), 0
        )
    expected = tokenize_texts(BYTE_BPE_TOKENIZER, texts, 0)
    offsets = accumulate(map(len, expected.values()), initial=0)
    actual = sorted(
        (n, start, decode_token_ids(ids))
        for n, start, ids in files.documents().collect()
    )
    assert actual == list(zip(expected, offsets, expected.values(), strict=False))


def test_documents_joined_from_two_tables_are_sorted(spark, tiny_dir):
    documents, labels = (
        read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    assert (
        with_sorted_runs(documents.join(labels, "doc_id", "left_semi")).first().run == 0
    )


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path)).write(
        frame(spark, []), get_tokenizer_path(BYTE_BPE_TOKENIZER), 0
    )
    assert files.documents().isEmpty()


def test_token_file_digests_match_reference_tokenizer(spark, tiny_dir):
    expected = tokenize_texts(BYTE_BPE_TOKENIZER, read_stored_texts(tiny_dir), 0)
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert sorted(queries.token_file_digests(spark, tiny_dir).collect()) == [
        (n, start, len(ids), checksum(ids))
        for (n, ids), start in zip(expected.items(), offsets, strict=False)
    ]
