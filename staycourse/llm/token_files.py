"""Grammar-compressed shards of token ids, with random access to any token range.

A folder contains two Parquet tables. `shards` has one row per run of consecutive documents, in
ascending order, with their `doc_ids`, their end offsets within the shard (`stops`) and the
`Grammar` of their token ids. The grammar's four arrays are little-endian 32-bit integers, split
into byte planes so that Parquet can compress away the unused high bytes. `index` stores the global
token offset (`start`) of each shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staycourse.llm.corpus import select_document_texts, split_batches_by_size
from staycourse.llm.grammar import Grammar, compress_re_pair
from staycourse.llm.id_order import split_batches_by_run, with_sorted_runs
from staycourse.llm.tokens import (
    BATCH_BYTES,
    TOKEN_ID_DTYPE,
    pack_token_ids,
    broadcast_encoder,
)
from staycourse.operators.ranking import running_total

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARDS_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("first_doc_id", "last_doc_id", "n_tokens", "terminals")
        ),
        *((name, pa.list_(pa.int64())) for name in ("doc_ids", "stops")),
        *((name, pa.binary()) for name in _GRAMMAR_ARRAYS),
    ]
)
_DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
)


class TokenFiles:
    """Reader and writer for the token files in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 20,
    ) -> TokenFiles:
        """Tokenize all documents, append `end_id` to each, and write the shards and index.

        The folder must not already contain token files. Each shard holds about `shard_tokens`
        tokens and never splits a document. Null or empty text encodes to just `end_id`. The index
        is written last, so an incomplete write cannot be read. See `corpus` for how irregular rows
        are handled. Requires a shuffle unless the documents are already stored in id order.
        """
        encode = partial(
            _encode_shards,
            broadcast_encoder(self.spark, tokenizer_path),
            end_id,
            shard_tokens,
        )
        sorted_df = with_sorted_runs(select_document_texts(documents))
        shards_df = sorted_df.mapInArrow(encode, from_arrow_schema(_SHARDS_SCHEMA))
        shards_df.write.parquet(f"{self.folder}/shards", compression="zstd")
        sizes_df = self._table("shards").select("first_doc_id", "n_tokens")
        totals_df = running_total(sizes_df, [], ["first_doc_id"], "n_tokens", "stop")
        index_df = totals_df.selectExpr(
            "first_doc_id", "stop - n_tokens AS start", "stop"
        )
        index_df.write.parquet(f"{self.folder}/index")
        return self

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `ids` (little-endian 32-bit integers) and `start` offset."""
        return self._decoded(self._placed(), "0", "n_tokens")

    def document(self, doc_id: int) -> DataFrame:
        """Return the row for one document, if it exists, without decoding any others."""
        position = f"int(array_position(doc_ids, {int(doc_id)}L))"
        contains_doc = f"first_doc_id <= {int(doc_id)}L AND last_doc_id >= {int(doc_id)}L AND {position} > 0"
        start_expr = f"coalesce(get(stops, {position} - 2), 0)"
        stop_expr = f"get(stops, {position} - 1)"
        return self._decoded(self._placed().where(contains_doc), start_expr, stop_expr)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the document slices that cover the global token range [`start`, `stop`)."""
        shards_df = self._placed().where(
            (F.col("start") < stop) & (F.col("stop") > start)
        )
        start_expr = f"greatest({int(start)}L - start, 0)"
        stop_expr = f"least({int(stop)}L, stop) - start"
        return self._decoded(
            shards_df.where(F.lit(start < stop)), start_expr, stop_expr
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _placed(self) -> DataFrame:
        return self._table("shards").join(self._table("index"), "first_doc_id")

    def _decoded(
        self, shards_df: DataFrame, start_expr: str, stop_expr: str
    ) -> DataFrame:
        ranges_df = shards_df.selectExpr(
            "*", f"{start_expr} AS wanted_start", f"{stop_expr} AS wanted_stop"
        )
        return ranges_df.mapInArrow(
            _decode_shards, from_arrow_schema(_DOCUMENTS_SCHEMA)
        )


def _encode_shards(
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(split_batches_by_run(batches), BATCH_BYTES):
        ids, stops = encoder.value.encode(batch["text"], end_id)
        offsets = np.append(0, stops)
        doc_ids = batch["doc_id"].to_numpy()
        num_shards = -(-len(ids) // shard_tokens)
        _, start_rows = np.unique(
            offsets[:-1] * num_shards // len(ids), return_index=True
        )
        for start_row, stop_row in pairwise([*start_rows, len(batch)]):
            grammar = compress_re_pair(ids[offsets[start_row] : offsets[stop_row]])
            shard = {
                "first_doc_id": doc_ids[start_row],
                "last_doc_id": doc_ids[stop_row - 1],
                "n_tokens": offsets[stop_row] - offsets[start_row],
                "terminals": grammar.terminals,
                "doc_ids": doc_ids[start_row:stop_row],
                "stops": stops[start_row:stop_row] - offsets[start_row],
                **{
                    name: _to_byte_planes(getattr(grammar, name))
                    for name in _GRAMMAR_ARRAYS
                },
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARDS_SCHEMA)


def _decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (
        b.slice(row, 1).to_pylist()[0] for b in batches for row in range(len(b))
    ):
        grammar = Grammar(
            shard["terminals"],
            *(_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS),
        )
        start = shard["wanted_start"]
        stop = shard["wanted_stop"]
        offsets = np.clip([0, *shard["stops"]], start, stop)
        ids = pack_token_ids(grammar.extract(start, stop), offsets - start)
        rows = pa.record_batch(
            [shard["doc_ids"], shard["start"] + offsets[:-1], ids], _DOCUMENTS_SCHEMA
        )
        yield rows.filter(np.diff(offsets) > 0)


def _to_byte_planes(values: np.ndarray) -> bytes:
    return (
        values.astype(TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, TOKEN_ID_DTYPE.itemsize)
        .T.copy()
        .tobytes()
    )


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1)
    return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()
