"""Tests for sequence packing plans and for packed token IDs against the tokenizer's output."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm import queries
from staycourse.llm.linear_grouping import plan_packing
from staycourse.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from staycourse.llm.tokens import get_tokenizer_path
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

WORD_BPE_TOKENIZER = "word_bpe_49k.json"


def count_sequences(placements: Iterable[tuple[int, int, int]], capacity: int) -> int:
    """Count the sequences used by (sequence ID, offset, length) placements.

    Asserts that the placements are contiguous and fit within `capacity`.
    """
    sequence_lengths: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram: dict[int, int], capacity: int, **options) -> int:
    plan = plan_packing(histogram, capacity, **options)
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, first_rank, stop_rank, first_sequence, per_sequence, offset in plan
        for n in range(stop_rank - first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    return count_sequences(placements, capacity)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.sampled_from([1, 3, 512]),
    st.sampled_from([0.1, 1 / 3]),
)
def test_plan_places_every_piece_exactly_once(histogram, groups, small_share):
    count_planned_sequences(histogram, 40, groups=groups, small_share=small_share)


def test_bin_configurations_find_optimum_missed_by_best_fit():
    histogram = {51: 60, 27: 60, 26: 60, 23: 120}
    assert count_planned_sequences(histogram, 100, small_share=1) == 110
    assert count_planned_sequences(histogram, 100, small_share=0.2) == 90


def test_plan_is_near_optimal_and_bounded_in_size():
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 0.9, 100_000).astype(int) % 4096 + 1
    )
    histogram = Counter(lengths.tolist())
    assert count_planned_sequences(histogram, 4096) <= 1.001 * lengths.sum() / 4096
    assert (
        len(plan_packing({n: count * 10**7 for n, count in histogram.items()}, 4096))
        < 8 * 4096
    )


def test_packed_sequences_preserve_document_token_ids(spark, nothing_is_small):
    rows = [
        (n, " ".join(generate_words(n, n % 40))) for n in range(90)
    ] + make_edge_case_rows()
    rows += [(100 + n, "a " * 63) for n in range(50)]
    pieces_df = chunk_documents(
        frame(spark, rows),
        get_tokenizer_path(WORD_BPE_TOKENIZER),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'kept' AS bucket", "-1 AS offset"), 64
    )
    packed_rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in packed_rows:
        assert (
            row.start == len(reconstructed[row.doc_id]) == 64 * row.piece
            and row.bucket == "kept"
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == tokenize_texts(
        WORD_BPE_TOKENIZER, get_canonical_texts(rows), 1
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert count_sequences(placements, 64) == len(sequences)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(queries.training_pieces(frame(spark, [])), 4096).isEmpty()


def test_query_checksums_pieces_and_uses_minimum_sequence_count(spark, tiny_dir):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(piece := ids[start : start + 4096]),
            checksum(piece),
        )
        for doc_id, ids in tokenize_texts(
            WORD_BPE_TOKENIZER, read_stored_texts(tiny_dir), 1
        ).items()
        for start in range(0, len(ids), 4096)
    ]
    packed_rows = sorted(queries.packed_pieces(spark, tiny_dir).collect())
    assert [row[:5] for row in packed_rows] == expected
    n_sequences = count_sequences(
        ((row.sequence_id, row.offset, row.length) for row in packed_rows), 4096
    )
    assert n_sequences == math.ceil(sum(row.length for row in packed_rows) / 4096)
