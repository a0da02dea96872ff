"""Tests that compare the nearest-neighbour join with a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.operators.matrices import matrix_to_list_array
from staycourse.operators.neighbours import block, nearest_others, tree, vector_search
from staycourse.operators.neighbours.block import METRICS, ItemBlock, SearchSpec
from staycourse.operators.neighbours.tree import BLOCK_BYTES_CONF, CellTree
from staycourse.operators.sizing import BROADCAST_BYTES_CONF
from staycourse.session import conf_defaults
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture(params=["broadcast", "partitioned"])
def either_plan(spark, request):
    partitioned_conf = {BROADCAST_BYTES_CONF: "0", BLOCK_BYTES_CONF: "9000"}
    with conf_defaults(
        spark, partitioned_conf if request.param == "partitioned" else {}
    ):
        yield


def generate_clustered_vectors(count: int, width: int, seed: int) -> np.ndarray:
    """Generate clustered vectors; about a third duplicate one centroid and about 2% are zero."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(width).normal(0, 3, (12, width))
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(0, 1, (count, width))
    vectors[rng.random(count) < 1 / 3] = centroids[0]
    vectors[rng.random(count) < 0.02] = 0
    return vectors


def table(id_column: str, vectors: np.ndarray, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {
            id_column: np.arange(len(vectors)),
            "vector": matrix_to_list_array(vectors),
            **columns,
        }
    )


def assert_hits(hits: pa.Table, expected: list[np.ndarray], scores: np.ndarray) -> None:
    actual = hits.sort_by([("query", "ascending"), ("rank", "ascending")]).to_pydict()
    expected_rows = [
        (q, r + 1, item)
        for q, items in enumerate(expected)
        for r, item in enumerate(items)
    ]
    assert (
        list(zip(actual["query"], actual["rank"], actual["item"], strict=True))
        == expected_rows
    )
    np.testing.assert_allclose(
        actual["score"], scores[actual["query"], actual["item"]], 1e-11, 1e-11
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    metric=st.sampled_from(METRICS),
    count=st.integers(1, 1500),
    width=st.integers(1, 12),
    k=st.sampled_from([1, 2, 7, 150, 5000]),
    on_grid=st.booleans(),
)
def test_cell_pruning_preserves_exact_top_k(metric, count, width, k, on_grid):
    items = generate_clustered_vectors(count, width, count)
    queries = generate_clustered_vectors(30, width, k)
    if on_grid:
        items, queries = items.round(), queries.round()
    item_block = ItemBlock(table("item", items), SearchSpec(metric, ("item",)))
    query_table = table("query", queries, _k=np.full(30, k), _bound=np.full(30, np.inf))
    scores = brute_force.compute_pairwise_scores(queries, items, metric)
    expected = list(brute_force.rank_items(scores, metric)[:, :k])
    assert_hits(pa.concat_tables(item_block.answer(query_table)), expected, scores)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("metric", ["cosine", "dot_product", "euclidean"])
def test_search_is_exact_with_per_query_k(spark, metric):
    items = generate_clustered_vectors(700, 6, 1)
    queries = generate_clustered_vectors(120, 6, 2)
    k_values = np.resize([3, 0, 1, -1, 10, 10, 90, 3, 3, 2**31 - 1], len(queries))
    search = vector_search(
        spark.createDataFrame(table("item", items)), ["item"], metric
    )
    hits = search.nearest(
        spark.createDataFrame(table("query", queries, k=k_values)), "k"
    )
    scores = brute_force.compute_pairwise_scores(queries, items, metric)
    rankings = brute_force.rank_items(scores, metric)
    assert_hits(
        hits.toArrow(), [ids[: max(k, 0)] for ids, k in zip(rankings, k_values)], scores
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("count", [1, 2, 5, 600])
def test_nearest_others_excludes_self_matches_but_keeps_duplicates(spark, count):
    vectors = generate_clustered_vectors(count, 5, 3)
    metric = "squared_euclidean"
    df = spark.createDataFrame(table("query", vectors))
    scores = brute_force.compute_pairwise_scores(vectors, vectors, metric)
    expected = [
        ids[ids != row][:5]
        for row, ids in enumerate(brute_force.rank_items(scores, metric))
    ]
    assert_hits(
        nearest_others(df, {"query": "item"}, 5, metric).toArrow(), expected, scores
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("width", [2, 20])
def test_approximate_search_returns_k_neighbours_with_high_recall(spark, width):
    vectors = np.random.default_rng(4).normal(size=(1500, width))
    df = spark.createDataFrame(table("query", vectors))
    hits = nearest_others(
        df, {"query": "item"}, 5, "euclidean", approximate=True
    ).toPandas()
    scores = brute_force.compute_pairwise_scores(vectors, vectors, "euclidean")
    assert (
        (hits.groupby("query")["item"].nunique() == 5).sum()
        == len(vectors)
        == len(hits) / 5
    )
    assert (hits["query"] != hits["item"]).all()
    np.testing.assert_allclose(hits["score"], scores[hits["query"], hits["item"]])
    assert (hits["score"] <= np.sort(scores)[hits["query"], 5] + 1e-9).mean() >= 0.9


def test_rejects_mismatched_vector_dimensions(spark):
    items_df = spark.createDataFrame(
        pa.table({"item": [1, 2], "vector": [[1.0], [1.0, 2.0]]})
    )
    with pytest.raises(ValueError, match="same number of values"):
        vector_search(items_df, ["item"])


def test_a_partitioned_search_rules_out_most_cells_even_for_zero_queries(
    spark, monkeypatch
):
    directions = np.repeat(np.eye(16), 100, axis=0)
    items = directions + np.random.default_rng(5).normal(0, 0.02, directions.shape)
    queries = np.vstack([items[::40], np.zeros((40, 16))])
    original_route, route_counts = CellTree.route, []

    def spy_route(*args):
        routes_df = original_route(*args)
        route_counts.append(routes_df.count())
        return routes_df

    monkeypatch.setattr(CellTree, "route", spy_route)
    with conf_defaults(spark, {BROADCAST_BYTES_CONF: "0", BLOCK_BYTES_CONF: "6000"}):
        search = vector_search(spark.createDataFrame(table("item", items)), ["item"])
    hits = search.nearest(spark.createDataFrame(table("query", queries)), 3).toArrow()
    scores = brute_force.compute_pairwise_scores(queries, items, "cosine")
    assert_hits(hits, list(brute_force.rank_items(scores, "cosine")[:, :3]), scores)
    cell_sizes = [
        row["count"] for row in search.tree.placed.groupBy("_cell").count().collect()
    ]
    assert sum(route_counts) < 0.2 * len(queries) * len(cell_sizes)
    assert len(search.tree.levels) > 1 and max(cell_sizes) * items[0].nbytes <= 6000


@pytest.mark.parametrize("block_rows", [150, tree.APPROXIMATE_BLOCK_ROWS])
def test_approximate_results_are_independent_of_size_limits(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(tree, "APPROXIMATE_BLOCK_ROWS", block_rows)
    df = spark.createDataFrame(
        table("query", np.random.default_rng(6).normal(size=(3000, 20)))
    )
    baseline_hits = nearest_others(df, {"query": "item"}, 5, approximate=True).toArrow()
    with conf_defaults(spark, {BROADCAST_BYTES_CONF: "0", BLOCK_BYTES_CONF: "200000"}):
        partitioned_hits = nearest_others(
            df.repartition(5), {"query": "item"}, 5, approximate=True
        )
        assert_same_rows(partitioned_hits, baseline_hits)


def test_approximate_search_cost_scales_linearly_with_row_count(monkeypatch):
    original_shortlist = block._TopKScanner._shortlist
    pair_counts = []

    def spy_shortlist(scanner, rows, start, costs):
        pair_counts[-1] += costs.size
        original_shortlist(scanner, rows, start, costs)

    def run_search(count: int, approximate: bool) -> set[tuple[int, int]]:
        rng = np.random.default_rng(7)
        centroids = rng.normal(size=(count // 50, 64))
        vectors = centroids.repeat(50, axis=0) + rng.normal(0, 0.7, (count, 64))
        item_block = ItemBlock(
            table("item", vectors), SearchSpec("cosine", ("item",), approximate)
        )
        query_table = table(
            "query", vectors, _k=np.full(count, 10), _bound=np.full(count, np.inf)
        )
        pair_counts.append(0)
        hits = pa.concat_tables(item_block.answer(query_table)).to_pydict()
        return set(zip(hits["query"], hits["item"], strict=True))

    monkeypatch.setattr(block._TopKScanner, "_shortlist", spy_shortlist)
    _ = run_search(2500, True)
    approximate = run_search(10_000, True)
    exact = run_search(10_000, False)
    assert pair_counts[1] <= 5 * pair_counts[0] and pair_counts[1] <= pair_counts[2] / 5
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.9 * len(
        exact
    )
