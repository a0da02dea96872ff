"""Tests for shuffle volume, leaf pruning and fallback plans in large-scale vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from staycourse.operators.neighbours import join, nearest_others, tree, vector_search
from staycourse.operators.neighbours.leaves import can_open
from staycourse.operators.neighbours.stored import _TopKHits, search_leaves
from staycourse.operators.sizing import BLOCK_SETTING, BROADCAST_BYTES_CONF
from staycourse.session import conf_defaults, materialise
from tests import brute_force, test_neighbours
from tests.comparison import assert_same_rows
from tests.event_log import recording
from tests.test_neighbours import assert_hits, table


def test_query_is_shuffled_once_regardless_of_leaves_visited(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree, "APPROXIMATE_BLOCK_ROWS", 100)
    items, queries = np.random.default_rng(1).normal(size=(2, 300, 40))
    items_df = spark.createDataFrame(table("item", items))
    search = vector_search(items_df, ["item"], approximate=True)
    queries_df = materialise(spark.createDataFrame(table("query", queries)))
    with recording(spark, tmp_path) as captured:
        hits = search.nearest(queries_df, 5).toArrow()
    assert len(hits) == 5 * len(queries)
    assert captured.shuffled_rows() == len(queries)


def test_search_leaves_prunes_distant_leaves(spark, monkeypatch):
    directions = np.repeat(np.eye(16), 40, axis=0)
    items = directions + np.random.default_rng(2).normal(0, 0.02, directions.shape)
    queries = np.vstack([items[::40], np.zeros((16, 16))])
    with conf_defaults(spark, {BROADCAST_BYTES_CONF: "0", BLOCK_SETTING: "9000"}):
        search = vector_search(spark.createDataFrame(table("item", items)), ["item"])
    original_visit = _TopKHits.visit
    visit_counts = []
    leaves = search.leaves.value

    def spy_visit(top_k, cell, rows):
        visit_counts.append(len(rows))
        original_visit(top_k, cell, rows)

    monkeypatch.setattr(_TopKHits, "visit", spy_visit)
    query_table = table("query", queries, _k=np.full(len(queries), 3))
    hits = pa.concat_tables(search_leaves(leaves, search.rule, query_table))
    scores = brute_force.compute_pairwise_scores(queries, items, "cosine")
    assert_hits(hits, list(brute_force.rank_items(scores, "cosine")[:, :3]), scores)
    assert sum(visit_counts) < 0.2 * len(queries) * (
        len(leaves.parts) - len(leaves.children)
    )


@pytest.mark.parametrize("approximate", [False, True])
def test_shuffle_fallback_returns_same_hits_when_arrow_cannot_open_path(
    spark, monkeypatch, approximate
):
    assert can_open("file:/a folder/100%") and not can_open("unheard-of://store/folder")
    monkeypatch.setattr(tree, "APPROXIMATE_BLOCK_ROWS", 100)
    df = spark.createDataFrame(
        table("query", np.random.default_rng(3).normal(size=(600, 20)))
    )
    with conf_defaults(spark, {BROADCAST_BYTES_CONF: "0", BLOCK_SETTING: "30000"}):
        stored_hits = nearest_others(
            df, {"query": "item"}, 5, approximate=approximate
        ).toArrow()
        monkeypatch.setattr(join, "can_open", lambda folder: False)
        shuffled_hits = nearest_others(
            df, {"query": "item"}, 5, approximate=approximate
        )
        assert_same_rows(shuffled_hits, stored_hits)


def test_most_cells_are_pruned_without_stored_leaves(spark, monkeypatch):
    monkeypatch.setattr(join, "can_open", lambda folder: False)
    check_pruning = (
        test_neighbours.test_a_partitioned_search_rules_out_most_cells_even_for_zero_queries
    )
    check_pruning(spark, monkeypatch)
