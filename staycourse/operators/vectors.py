"""Aggregation and projection of vector columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.sql.pandas.types import to_arrow_schema

from staycourse.functions.sql import double_array_literal
from staycourse.functions.vectors import dot_product
from staycourse.operators.batches import BatchRows
from staycourse.operators.matrices import (
    matrix_to_list_array,
    weighted_segment_sum,
    to_matrix,
)
from staycourse.operators.scaling import fit_scaling
from staycourse.operators.sizing import block_bytes, estimate_size, vector_limit
from staycourse.operators.sums import sum_over_batches
from staycourse.session import broadcast_object, materialise, task_count

# Components with an explained variance ratio below this threshold are floating-point noise.
_NEGLIGIBLE_VARIANCE = 1e-14

KeyedMatrix = tuple[pa.Array, np.ndarray]


def weighted_sums(
    weights_df: DataFrame,
    vectors_df: DataFrame,
    join_key: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Look up vectors by `join_key` and return each group's sum of `weight` times `vector`.

    Every row of `weights_df` must reference a vector, and keys must be unique within a group. A
    group's weights must be non-negative and not all 0.

    Only the narrow weight rows are shuffled by group. A small vector table is broadcast; otherwise
    each shard of groups receives one copy of each vector it references.
    """
    return weighted_sum_rows(weights_df, vectors_df, join_key, group_cols).frame


def weighted_sum_rows(
    weights_df: DataFrame,
    vectors_df: DataFrame,
    join_key: str,
    group_cols: Sequence[str],
) -> BatchRows:
    """Return `weighted_sums` as `BatchRows`, so a later step can run in the worker summing a shard."""
    spark = weights_df.sparkSession
    vectors_df = vectors_df.select(join_key, "vector")
    terms_agg = F.expr(
        f"sort_array(collect_list(struct({join_key}, double(weight)))) AS terms"
    )
    size = estimate_size(vectors_df)
    if not size.rows or size.bytes > vector_limit(spark):
        groups_df = materialise(
            weights_df.join(vectors_df, join_key, "left_semi")
            .groupBy(*group_cols)
            .agg(terms_agg)
        )
        return _sum_by_shard(
            groups_df, vectors_df, join_key, size.bytes // max(1, size.rows)
        )
    broadcast_vectors = broadcast_object(
        spark, _to_keyed_matrix(vectors_df.toArrow(), join_key)
    )

    @F.arrow_udf("array<double>")
    def sum_terms(terms: pa.Array) -> pa.Array:
        return _sum_weighted_terms(terms, [broadcast_vectors.value])

    groups_df = weights_df.groupBy(*group_cols).agg(terms_agg)
    return BatchRows.of(
        groups_df.select(*group_cols, sum_terms("terms").alias("vector"))
    )


def _sum_by_shard(
    groups_df: DataFrame, vectors_df: DataFrame, join_key: str, bytes_per_vector: int
) -> BatchRows:
    """Replace each group's `terms` with their weighted sum, with at most one block of sums per task.

    A single group may reference every vector, so each task streams its shard's vectors in batches.
    """
    spark = groups_df.sparkSession
    keys_df = groups_df.drop("terms")
    group_cols = keys_df.columns
    num_vectors = groups_df.selectExpr("nvl(sum(size(terms) + 1), 0)").first()[0]
    num_shards = max(
        task_count(spark),
        math.ceil(num_vectors * bytes_per_vector / block_bytes(spark)),
    )
    # Co-locate groups whose first term references the same vector, so they share one copy of it.
    partitioned_df = groups_df.repartitionByRange(
        num_shards, F.expr(f"terms[0].{join_key}"), F.xxhash64(*group_cols)
    )
    sharded_df = materialise(
        partitioned_df.withColumn("_shard", F.spark_partition_id())
    )
    shard_keys_df = sharded_df.selectExpr(
        "_shard", f"explode(terms.{join_key}) AS _name"
    ).distinct()
    # Force a sort-merge join: Spark badly underestimates the vectors' size and could broadcast them.
    shard_vectors_df = shard_keys_df.join(
        vectors_df.toDF("_name", "vector").hint("merge"), "_name"
    )
    schema = keys_df.schema.toNullable().add("vector", ArrayType(DoubleType()))

    def sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phases = _group_sorted_batches(batches, "_turn")
        for group_batches in phases:
            shard = pa.Table.from_batches(
                batch.select([*group_cols, "terms"]) for batch in group_batches
            )
            vector_chunks = (
                _to_keyed_matrix(pa.table(batch), "_name") for batch in next(phases)
            )
            sums = _sum_weighted_terms(shard["terms"].combine_chunks(), vector_chunks)
            result = shard.select(group_cols).append_column("vector", sums)
            yield from result.cast(to_arrow_schema(schema)).to_batches()

    # `_turn` sorts each shard into two phases: its groups, then its vectors in the same key order
    # as the groups' terms.
    combined_df = sharded_df.selectExpr("*", "2 * _shard AS _turn").unionByName(
        shard_vectors_df.selectExpr("*", "2 * _shard + 1 AS _turn"),
        allowMissingColumns=True,
    )
    sorted_df = combined_df.repartitionById(num_shards, "_shard").sortWithinPartitions(
        "_turn", "_name"
    )
    return BatchRows(
        sorted_df.mapInArrow(sum_shards, schema), sorted_df, sum_shards, num_shards
    )


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group batches sorted by `column` into one iterator of batches per distinct value."""
    slices = (
        batch.slice(start, size)
        for batch in batches
        for _, start, size in zip(
            *np.unique(batch[column], return_index=True, return_counts=True),
            strict=True,
        )
    )
    return (
        group
        for _, group in groupby(
            slices, lambda batch_slice: batch_slice[column][0].as_py()
        )
    )


def _to_keyed_matrix(table: pa.Table, key_col: str) -> KeyedMatrix:
    return table[key_col].combine_chunks(), to_matrix(table["vector"])


def _sum_weighted_terms(
    terms: pa.Array, vector_chunks: Iterable[KeyedMatrix]
) -> pa.Array:
    """Compute the weighted sum for each list of terms, accumulating over one or more vector chunks."""
    term_keys, weights = terms.flatten().flatten()
    group_ids = np.arange(len(terms)).repeat(terms.value_lengths().to_numpy())
    sums = None
    for chunk_keys, matrix in vector_chunks:
        row_indices = pc.index_in(term_keys, chunk_keys).fill_null(-1).to_numpy()
        in_chunk = row_indices >= 0
        lengths = np.bincount(group_ids[in_chunk], minlength=len(terms))
        sums = weighted_segment_sum(
            matrix, row_indices[in_chunk], weights.to_numpy()[in_chunk], lengths, sums
        )
    return matrix_to_list_array(sums)


def with_pca_projection(
    df: DataFrame, vector_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Project the centred vectors onto their top principal components, one per output column.

    Each component's sign is chosen so that its largest-magnitude entry is positive. Zero-variance
    components yield 0. The input is scanned several times, so it should be stored or materialised.
    """
    projection_exprs = dict.fromkeys(output_cols, "0D")
    if scaling := fit_scaling(df, vector_col, "standard"):
        centred_expr = f"zip_with({vector_col}, {double_array_literal(scaling.center)}, (x, mean) -> x - mean)"
        components = _compute_principal_components(
            df.select(vector_col), np.array(scaling.center)
        )
        for name, component in zip(output_cols, components, strict=False):
            sign = np.sign(component[np.abs(component).round(12).argmax()])
            projection_exprs[name] = dot_product(
                centred_expr, double_array_literal(sign * component)
            )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in projection_exprs.items()}
    )


def _compute_principal_components(
    vectors_df: DataFrame, mean: np.ndarray
) -> np.ndarray:
    """Return the principal components with non-negligible variance, highest variance first.

    MLlib's PCA runs a general SVD, which can fail to converge when most components have zero
    variance. Running a symmetric eigensolver on the summed scatter matrix avoids this.
    """

    def compute_batch_scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch[0]) - mean
        return (centred.T @ centred)[np.tril_indices(len(mean))]

    scatter = np.zeros((len(mean), len(mean)))
    scatter[np.tril_indices(len(mean))] = sum_over_batches(
        vectors_df, compute_batch_scatter
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter, UPLO="L")
    return eigenvectors.T[eigenvalues > _NEGLIGIBLE_VARIANCE * eigenvalues.sum()][::-1]
