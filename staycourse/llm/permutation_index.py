"""Approximate inner-product search with a permutation index (Amato and Savino, InfoScale 2008).

Each vector is represented by its nearest pivots, ordered by cosine similarity. Vectors are split
into shards of bounded size, each with an inverted index from pivots to the vectors that list them.
Each block of queries is run against every shard: vectors are ranked by footrule distance and the
top candidates are reranked by exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.llm.corpus import deduplicate_by_id
from staycourse.operators.frames import create_local_df
from staycourse.operators.matrices import (
    matrix_to_list_array,
    to_list_array,
    to_matrix,
    normalise_rows,
)
from staycourse.operators.ranking import with_row_number, top_k
from staycourse.session import materialise, shuffle_partitions, spread

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SHARD_SCHEMA = """shard bigint, ids array<bigint>, vectors array<array<double>>,
    members array<array<int>>, ranks array<array<smallint>>"""
_QUERY_BATCH_SIZE = 512
_BLOCK_BYTES = 8 << 20


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for the valid rows, deduplicated by id.

    Drops rows with a null id and vectors that are null, empty, all zeros, or contain a null or
    non-finite value. For duplicate ids, the greatest vector is kept.
    """
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite_expr = (
        "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    )
    valid_df = vectors.filter(f"{is_finite_expr} AND exists(embedding, x -> x <> 0)")
    return deduplicate_by_id(valid_df, "vec_id", "embedding")


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index: unit-length `pivots`, the permutation `prefix` length and a row per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        pivots: int = 512,
        prefix: int = 48,
        shard_rows: int | None = None,
    ) -> PermutationIndex:
        """Index all valid rows, sampling at most `pivots` distinct vectors as pivots.

        Vectors are sharded by norm, so within a shard the inner product depends mainly on
        direction. Vectors with fewer dimensions than the others are zero-padded.
        """
        vectors = filter_valid_vectors(df)
        row_count, width = vectors.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        vectors = _resize_vectors(vectors, width)
        sampled = (
            vectors.orderBy(F.xxhash64("vec_id")).limit(pivots).toArrow()["embedding"]
        )
        pivot_matrix = (
            np.unique(normalise_rows(to_matrix(sampled)), axis=0)
            if row_count
            else np.empty((0, width))
        )
        prefix = min(prefix, len(pivot_matrix))
        shard_count = -(-row_count // (shard_rows or _rows_per_block(width)))
        squared_norm_expr = (
            "aggregate(embedding, 0D, (total, x) -> total + x * x) AS length"
        )
        ranked_df = with_row_number(
            vectors.selectExpr("*", squared_norm_expr), [], ["length", "vec_id"]
        )
        sharded_df = ranked_df.selectExpr(
            "*", f"(rank - 1) * {shard_count} DIV {max(row_count, 1)} AS shard"
        )
        shards = sharded_df.groupBy("shard").applyInArrow(
            lambda t: _build_inverted_index(t, pivot_matrix, prefix), _SHARD_SCHEMA
        )
        return cls(pivot_matrix, prefix, materialise(shards), shard_count)

    def search(self, queries: DataFrame, k: int, candidates: int) -> DataFrame:
        """Return the approximate top `k` neighbours of each valid query, excluding its own id.

        Reranks `candidates` vectors per shard. Returns `query_id`, `rank` (1-based, ties broken by
        the smaller id), `vec_id` and `score`, the inner product in double precision.
        """
        rerank_fn = partial(_rerank_candidates, k, max(k, candidates))
        hits_df = self._visit(filter_valid_vectors(queries), rerank_fn, _HITS_SCHEMA)
        top_hits_df = top_k(hits_df, ["query_id"], ["score DESC", "vec_id"], k)
        return top_hits_df.select("query_id", "rank", "vec_id", "score")

    def true_neighbours(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top `k` by brute force, with the `candidates` needed to find each hit."""
        schema = f"{_HITS_SCHEMA}, candidates bigint"
        hits_df = self._visit(
            filter_valid_vectors(queries), partial(_search_exhaustive, k), schema
        )
        return top_k(hits_df, ["query_id"], ["score DESC", "vec_id"], k)

    def candidates_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the minimum candidate count that reaches `recall` on up to `sample_size` queries."""
        sample_df = (
            filter_valid_vectors(queries)
            .orderBy(F.xxhash64(F.lit(1), "vec_id"))
            .limit(sample_size)
        )
        percentile_expr = (
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY candidates)"
        )
        return int(
            self.true_neighbours(materialise(sample_df), k)
            .selectExpr(percentile_expr)
            .first()[0]
            or k
        )

    def _visit(self, queries: DataFrame, answer: Callable, schema: str) -> DataFrame:
        """Apply the `answer` callback to every combination of query and shard.

        Each task processes one shard and one block of queries. The index is replicated once per
        block, so blocks are as large as shards unless that would leave cores idle.
        """
        spark = queries.sparkSession
        query_count = queries.count()
        if not query_count or not self.shard_count:
            return create_local_df(spark, [], schema)
        blocks_for_parallelism = min(
            shuffle_partitions(spark) / self.shard_count,
            query_count / _QUERY_BATCH_SIZE,
        )
        block_count = math.ceil(
            max(
                query_count / _rows_per_block(self.pivots.shape[1]),
                blocks_for_parallelism,
            )
        )
        blocks_df = (
            _resize_vectors(queries, self.pivots.shape[1])
            .groupBy(F.expr(f"pmod(xxhash64(vec_id), {block_count}) AS block"))
            .agg(F.expr("collect_list(struct(vec_id, embedding)) AS queries"))
            .selectExpr("*", f"explode(sequence(0L, {self.shard_count - 1})) AS shard")
        )
        shards_df = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {block_count - 1})) AS block"
        )
        group_keys = ("shard", "block")
        search_fn = partial(_search_shard, self.pivots, self.prefix, answer)
        left, right = (
            spread(df, *group_keys).groupBy(*group_keys)
            for df in (blocks_df, shards_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda block, shard: search_fn(block, shard), schema
        )


def _rows_per_block(width: int) -> int:
    return max(_QUERY_BATCH_SIZE, _BLOCK_BYTES // (8 * width))


def _resize_vectors(vectors: DataFrame, width: int) -> DataFrame:
    padded_expr = f"concat(embedding, array_repeat(0D, {width} - size(embedding)))"
    return vectors.selectExpr(
        "vec_id", f"slice({padded_expr}, 1, {width}) AS embedding"
    )


def _build_posting_lists(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return, for each pivot, the rows whose prefix contains it and its rank in each of them."""
    nearest_pivots = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[
        :, :prefix
    ].ravel()
    row_indices, ranks = np.divmod(np.argsort(nearest_pivots, kind="stable"), prefix)
    list_sizes = np.bincount(nearest_pivots, minlength=len(pivots))
    return to_list_array(row_indices.astype(np.int32), list_sizes), to_list_array(
        ranks.astype(np.int16), list_sizes
    )


def _build_inverted_index(table: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    table = table.sort_by("vec_id")
    vectors = to_matrix(table["embedding"])
    arrays = [
        table["vec_id"].to_numpy(),
        matrix_to_list_array(vectors),
        *_build_posting_lists(vectors, pivots, prefix),
    ]
    columns = [
        table["shard"][:1],
        *(to_list_array(array, [len(array)]) for array in arrays),
    ]
    return pa.table(columns, ["shard", "ids", "vectors", "members", "ranks"])


def _footrule_distance(
    query_postings: Iterable,
    shard_postings: Iterable,
    shape: tuple[int, int],
    prefix: int,
) -> np.ndarray:
    """Compute Spearman's footrule distance between prefixes, giving missing pivots rank `prefix`.

    Disjoint prefixes have the maximum distance. A shared pivot at ranks a and b reduces it by
    (prefix - a) + (prefix - b) - |a - b|, so only the posting lists of a query's pivots are read.
    """
    distances = np.full(shape, prefix * (prefix + 1), np.int32)
    for pivot_postings in zip(*query_postings, *shard_postings, strict=True):
        query_rows, query_ranks, shard_members, member_ranks = (
            posting.values.to_numpy() for posting in pivot_postings
        )
        distances[np.ix_(query_rows, shard_members)] -= 2 * (
            prefix - np.maximum.outer(query_ranks, member_ranks)
        )
    return distances


def _search_shard(
    pivots: np.ndarray, prefix: int, answer: Callable, block: pa.Table, shard: pa.Table
) -> pa.Table:
    query_ids, queries = block["queries"][0].values.flatten()
    query_ids, queries = query_ids.to_numpy(), to_matrix(queries)
    vec_ids = shard["ids"][0].values.to_numpy()
    vectors = to_matrix(shard["vectors"][0].values)
    shard_postings = shard["members"][0].values, shard["ranks"][0].values

    def iter_distances() -> Iterator[np.ndarray]:
        for query_batch in np.array_split(
            queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE)
        ):
            query_postings = _build_posting_lists(query_batch, pivots, prefix)
            yield from _footrule_distance(
                query_postings, shard_postings, (len(query_batch), len(vec_ids)), prefix
            )

    def iter_hits() -> Iterator[pa.RecordBatch]:
        for query_id, query, distances in zip(
            query_ids, queries, iter_distances(), strict=True
        ):
            order = np.argsort(
                distances.astype(np.min_scalar_type(distances.max())), kind="stable"
            )
            hit_rows, hit_columns = answer(
                query, vectors, order[vec_ids[order] != query_id]
            )
            query_id_column = np.full(len(hit_rows), query_id)
            yield pa.record_batch(
                {
                    "query_id": query_id_column,
                    "vec_id": vec_ids[hit_rows],
                    **hit_columns,
                }
            )

    return pa.Table.from_batches(iter_hits()).combine_chunks()


def _select_top_k(
    k: int, query: np.ndarray, vectors: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the top `k` positions in `row_indices` and their scores; identical vectors tie."""
    scores = np.einsum("ij,j->i", vectors[row_indices], query)
    positions = np.lexsort([row_indices, -scores])[:k]
    return positions, scores[positions]


def _rerank_candidates(
    k: int, candidates: int, query: np.ndarray, vectors: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, dict]:
    positions, scores = _select_top_k(k, query, vectors, order[:candidates])
    return order[positions], {"score": scores}


def _search_exhaustive(
    k: int, query: np.ndarray, vectors: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, dict]:
    positions, scores = _select_top_k(k, query, vectors, order)
    return order[positions], {"score": scores, "candidates": positions + 1}
