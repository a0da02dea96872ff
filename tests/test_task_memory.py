"""Tests for per-task memory and compute overhead beyond the input vectors."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pytest

from staycourse.operators.matrices import weighted_segment_sum
from staycourse.operators.neighbours import vector_search
from staycourse.operators.neighbours.block import (
    METRICS,
    ItemBlock,
    SearchSpec,
    _TopKScanner,
)
from tests import brute_force
from tests.test_neighbours import assert_hits, generate_clustered_vectors, table

COSINE_RULE = SearchSpec("cosine", ("item",))


def measure_peak_memory(func: Callable[[], Any]) -> tuple[Any, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def search_top_k(block: ItemBlock, queries: np.ndarray, k: int) -> pa.Table:
    k_values = np.full(len(queries), k)
    bounds = np.full(len(queries), np.inf)
    return pa.concat_tables(
        block.answer(table("query", queries, _k=k_values, _bound=bounds))
    )


def assert_matches_brute_force(
    block: ItemBlock, items: np.ndarray, queries: np.ndarray, k: int
) -> None:
    scores = brute_force.compute_pairwise_scores(queries, items, block.rule.metric)
    expected = list(brute_force.rank_items(scores, block.rule.metric)[:, :k])
    assert_hits(search_top_k(block, queries, k), expected, scores)


def test_indexing_does_not_retain_intermediate_vector_copies():
    items = np.random.default_rng(1).normal(size=(40_000, 200))
    unsorted_items = table("item", items).take(
        np.random.default_rng(2).permutation(len(items))
    )
    block, peak_bytes = measure_peak_memory(
        lambda: ItemBlock(unsorted_items, COSINE_RULE)
    )
    assert_matches_brute_force(block, items, items[:2], 5)
    assert peak_bytes < 2 * items.nbytes


@pytest.mark.parametrize("metric", METRICS)
def test_unclustered_high_dimensional_vectors_skip_most_full_comparisons(
    monkeypatch, metric
):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(6010, 40)) @ rng.normal(size=(40, 300))
    queries, items = np.split(points + rng.normal(0, 0.3, points.shape), [10])
    original_shortlist = _TopKScanner._shortlist
    pair_counts = []

    def spy_shortlist(scanner, rows, start, costs):
        pair_counts.append(costs.size)
        original_shortlist(scanner, rows, start, costs)

    monkeypatch.setattr(_TopKScanner, "_shortlist", spy_shortlist)
    assert_matches_brute_force(
        ItemBlock(table("item", items), SearchSpec(metric, ("item",))),
        items,
        queries,
        2,
    )
    assert sum(pair_counts) < 0.25 * len(queries) * len(items)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("directions", [1, 20, 80, 260])
def test_sketch_pruning_is_exact_with_ties_duplicates_and_zero_vectors(
    metric, directions
):
    items, queries = (
        np.pad(
            generate_clustered_vectors(count, directions, count).round(),
            [(0, 0), (0, 260 - directions)],
        )
        for count in (900, 60)
    )
    queries[0] = 0
    assert_matches_brute_force(
        ItemBlock(table("item", items), SearchSpec(metric, ("item",))),
        items,
        queries,
        7,
    )


def test_reading_stored_leaf_keeps_single_copy_in_memory(spark):
    items = np.random.default_rng(4).normal(size=(12_000, 200))
    notes = pa.array([None, ""] * 6000)
    search = vector_search(
        spark.createDataFrame(table("item", items, note=notes)), ["item"]
    )
    block, peak_bytes = measure_peak_memory(lambda: search.leaves.value.block(200, 0))
    assert_matches_brute_force(block, items, items[:2], 5)
    assert block.columns.sort_by("item")["note"].to_pylist() == notes.to_pylist()
    assert peak_bytes < 1.5 * items.nbytes


def test_peak_memory_does_not_grow_with_high_dimensional_query_batch_size():
    items, queries = np.split(np.random.default_rng(5).normal(size=(8100, 1000)), [100])
    block = ItemBlock(table("item", items), COSINE_RULE)
    _, small_batch_peak = measure_peak_memory(
        lambda: search_top_k(block, queries[:2000], 1)
    )
    hits, large_batch_peak = measure_peak_memory(
        lambda: search_top_k(block, queries, 1)
    )
    nearest = (queries @ items.T / np.linalg.norm(items, axis=1)).argmax(axis=1)
    assert hits.sort_by("query")["item"].to_pylist() == nearest.tolist()
    assert large_batch_peak < 1.2 * small_batch_peak


def test_weighted_segment_sum_peak_memory_is_close_to_output_size():
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(50, 400))
    lengths = rng.integers(0, 4, 5000)
    indices = rng.integers(50, size=lengths.sum())
    weights = rng.random(lengths.sum())
    sums, peak_bytes = measure_peak_memory(
        lambda: weighted_segment_sum(matrix, indices, weights, lengths)
    )
    expected = np.zeros((5000, 400))
    np.add.at(
        expected, np.arange(5000).repeat(lengths), weights[:, None] * matrix[indices]
    )
    np.testing.assert_array_equal(sums, expected)
    assert peak_bytes < 1.25 * sums.nbytes
