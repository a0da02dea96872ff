"""Tests comparing the permutation index with brute-force nearest neighbour search."""

from __future__ import annotations

import numpy as np
import pytest

from staycourse.llm import queries
from staycourse.llm.corpus import read_table
from staycourse.llm.permutation_index import PermutationIndex
from staycourse.operators.frames import create_local_df
from staycourse.operators.matrices import to_matrix


def table(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return vectors_df.selectExpr(
        "*", "'clash' AS shard", "'clash' AS score"
    ).repartition(3)


def recall(hits_df, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that each query has k hits, ranked and scored correctly."""
    rows = sorted(hits_df.collect())
    true_positives = 0
    assert [row[:2] for row in rows] == [
        (query_id, n + 1) for query_id in query_ids for n in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        hits, scores = rows[i * k : (i + 1) * k], (vectors * vectors[query_id]).sum(
            axis=1
        )
        assert hits == sorted(hits, key=lambda row: (-row.score, row.vec_id))
        np.testing.assert_allclose(
            [r.score for r in hits], scores[[r.vec_id for r in hits]], 1e-12
        )
        exact_top_k = [
            n for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        true_positives += len({row.vec_id for row in hits} & set(exact_top_k))
    return true_positives / len(rows)


@pytest.mark.parametrize("spread", [0, 0.5])
def test_reaches_high_recall_by_rescoring_few_candidates(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, spread, (6000, 1))
    vectors[1::3] = vectors[1]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(vectors_df, shard_rows=2000)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    n_candidates = index.candidates_for(queries_df, 10, recall=0.95)
    assert n_candidates < 600
    assert (
        recall(
            index.search(queries_df, 10, n_candidates), vectors, range(0, 6000, 10), 10
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (4, [2.0, 5.0]),
        (3, [2.0]),
        (2, [-1.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    hits_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 20, 1
    )
    assert sorted(hits_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_index_returns_no_hits(spark, rows):
    index = PermutationIndex.build(table(spark, rows))
    queries_df = table(spark, rows)
    assert index.search(
        queries_df, 5, index.candidates_for(queries_df, 5, 0.9)
    ).isEmpty()


def test_query_reaches_high_recall(spark, sample_dir):
    embeddings = read_table(spark, sample_dir, "embeddings").toArrow().sort_by("vec_id")
    vectors = to_matrix(embeddings["embedding"])
    hits_df = queries.nearest_embeddings(spark, sample_dir)
    assert recall(hits_df, vectors, range(0, len(vectors), 20), 20) >= 0.95
