"""Packing of tokenised documents into training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staycourse.functions.sql import bigint_array_literal
from staycourse.llm.corpus import select_document_texts, split_batches_by_size
from staycourse.llm.linear_grouping import Placement, plan_packing
from staycourse.llm.tokens import pack_token_ids, broadcast_encoder
from staycourse.operators.frames import create_local_df
from staycourse.operators.ranking import bucketed_running_total
from staycourse.session import materialise

_BATCH_BYTES = 1 << 20
_RANK_BUCKETS = 16384
_PIECES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def chunk_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, `start` within the document, `length`, and `ids`
    as little-endian 32-bit integers. Only a document's last piece can be shorter than `capacity`.
    Null or empty text yields one piece containing just `end_id`. See `corpus` for null and
    duplicate id handling.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)
    chunk_fn = partial(_cut, encoder, end_id, capacity)
    return select_document_texts(documents).mapInArrow(
        chunk_fn, from_arrow_schema(_PIECES_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, leaving no gaps.

    `plan_packing` packs the whole corpus as a single problem. Only the length histogram is
    collected and only the plan is broadcast; the capacity bounds the size of both. Each piece is
    matched to a placement by its rank among pieces of the same length. Ranks are computed in
    buckets because lengths can be heavily skewed. Columns other than `doc_id`, `piece` and `length`
    pass through.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("row")
    )
    materialised = materialise(row_structs)
    length_expr = f"IF(length BETWEEN 1 AND {capacity}, length, raise_error('a piece does not fit'))"
    histogram = dict(materialised.groupBy(F.expr(length_expr)).count().collect())
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )
    bucketed = materialised.withColumn("bucket", F.expr(_bucket(histogram, capacity)))
    ranked = bucketed_running_total(
        bucketed, ["length"], "bucket", ["row.doc_id", "row.piece"], "1", "number"
    )
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("number > first_rank AND number <= stop_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (number - 1 - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (number - 1 - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        )
    )


def _bucket(histogram: dict[int, int], capacity: int) -> str:
    """Build SQL for a piece's hash bucket; each length gets buckets in proportion to its count."""
    total = max(1, sum(histogram.values()))
    n_buckets = (
        1 + histogram.get(n, 0) * _RANK_BUCKETS // total for n in range(capacity + 1)
    )
    return f"pmod(xxhash64(row.doc_id, row.piece), {bigint_array_literal(n_buckets)}[int(length)])"


def _cut(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        token_ids, doc_stops = encoder.value.encode(batch["text"], end_id)
        doc_lengths = np.diff(doc_stops, prepend=0)
        piece_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = (
            np.arange(len(row_idx)) - (np.cumsum(piece_counts) - piece_counts)[row_idx]
        )
        bounds = np.append(
            (doc_stops - doc_lengths)[row_idx] + piece_idx * capacity, len(token_ids)
        )
        columns = [
            piece_idx,
            piece_idx * capacity,
            np.diff(bounds),
            pack_token_ids(token_ids, bounds),
        ]
        yield pa.record_batch(
            [batch["doc_id"].take(row_idx), *columns], schema=_PIECES_SCHEMA
        )
