"""Exact substring deduplication of long word sequences using suffix automata.

Streaming every document through every shard's automaton would be quadratic, so passages are routed
only to shards where they can match. A window's anchor (its minimiser) is the smallest hash among
its n-grams of half the window length. Equal windows have equal anchors, so a window whose anchor
occurs only once cannot be a repeat.

1. The documents that share anchors with the most other documents form a reference shard of bounded
   size. Its automaton is broadcast to resolve the most common repeats map-side.
2. The remaining passages are shuffled to shards keyed by the first occurrence of their anchor. Each
   shard's automaton is built incrementally by its task, as the passages arrive in corpus order.
3. An anchor that is too frequent for one shard is salted across several. Windows that are new in
   their salted shard are then shuffled again, keyed by the hash of the whole window.

Hashes are used only for routing. The automata compare the actual words, so hash collisions do not
affect the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from staycourse.functions.sql import to_columns, text
from staycourse.llm.automaton import SuffixAutomaton
from staycourse.llm.corpus import select_document_texts, split_batches_by_size
from staycourse.llm.spans import (
    EMPTY_SPANS_EXPR,
    total_span_length,
    merge_spans,
    exclude_spans,
)
from staycourse.session import broadcast_object, materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = text(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")

_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 2048
_ANCHORS_PER_SHARD = 256
_OCCURRENCES_PER_SHARD = 256
_MAX_BROADCAST_DOCUMENTS = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RANGE_FIELDS = [("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]
_ANCHORS_SCHEMA = pa.schema([("anchor", pa.int64()), *_RANGE_FIELDS])
_PASSAGES_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("salted", pa.bool_()),
        *_RANGE_FIELDS,
        ("words", pa.binary()),
    ]
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, broadcast_bytes: int = 256 << 10
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier start position in the same document. Words are
    split on ASCII whitespace, and windows are matched against the original input. `broadcast_bytes`
    limits the text size of the broadcast shard, whose automaton needs about 100 times as much
    memory; it does not affect the result.

    Returns `doc_id`, the remaining `text` (each kept word with its trailing whitespace), `n_words`,
    `n_removed` and the removed `spans` of word positions. Text without repeats is unchanged, and
    null text becomes an empty string. See `corpus` for how invalid rows are handled.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = select_document_texts(documents)
    spans_df = merge_spans(_find_repeated_ranges(texts_df, window, broadcast_bytes))
    annotated_df = texts_df.join(spans_df, "doc_id", "left").selectExpr(
        "doc_id",
        "text",
        f"regexp_extract_all(text, {_WORD_AND_SPACE_PATTERN}, 0) AS words",
        f"coalesce(spans, {EMPTY_SPANS_EXPR}) AS spans",
    )
    return annotated_df.selectExpr(
        "doc_id",
        f"IF(size(spans) = 0, text, array_join({exclude_spans('words', 'spans')}, '')) AS text",
        "bigint(size(words)) AS n_words",
        f"{total_span_length('spans')} AS n_removed",
        "spans",
    )


def _find_repeated_ranges(
    texts_df: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return the word ranges (`start`, `stop`) that repeat earlier text."""
    routes_df = materialise(_route_to_shards(texts_df, window))
    reference = broadcast_object(
        texts_df.sparkSession,
        _build_reference_automaton(texts_df, routes_df, broadcast_bytes),
    )
    passages_df = (
        texts_df.join(routes_df, "doc_id")
        .selectExpr("doc_id", "binary(text) AS text", "routes")
        .mapInArrow(
            partial(_dispatch_passages, reference, window),
            from_arrow_schema(_PASSAGES_SCHEMA),
        )
    )
    return _match_passages(_match_passages(passages_df, window), window)


def _match_passages(passages_df: DataFrame, window: int) -> DataFrame:
    partitioned_df = passages_df.repartition("shard").sortWithinPartitions(
        "shard", "doc_id", "start"
    )
    return partitioned_df.mapInArrow(partial(_match_shards, window), passages_df.schema)


def _route_to_shards(texts_df: DataFrame, window: int) -> DataFrame:
    """Assign a `shard` to each document's ranges of window starts that have a repeated anchor.

    `owners` lists the documents in which those anchors first occur. The salt count is a power of
    two, so adjacent anchors of similar frequency do not split a passage across shards.
    """
    anchors_df = texts_df.selectExpr("doc_id", "binary(text) AS text").mapInArrow(
        partial(_compute_anchors, window), from_arrow_schema(_ANCHORS_SCHEMA)
    )
    anchor_counts_df = anchors_df.groupBy("anchor").agg(
        *to_columns(
            "count(*) AS occurrences",
            "min(doc_id) AS owner",
            f"min_by(start DIV {_ANCHORS_PER_SHARD}, doc_id) AS part",
        )
    )
    salt_count_expr = f"greatest(1, bigint(pow(2, ceil(log2(occurrences / {_OCCURRENCES_PER_SHARD}))))) AS salts"
    repeated_anchors_df = anchor_counts_df.where("occurrences > 1").selectExpr(
        "anchor", "owner", "part", salt_count_expr
    )
    shard_expr = "xxhash64(owner, part, salts, pmod(xxhash64(doc_id), salts)) AS shard"
    routes_expr = f"sort_array(collect_list(struct(start, stop, {shard_expr}, salts > 1 AS salted))) routes"
    candidates_df = anchors_df.join(materialise(repeated_anchors_df), "anchor")
    return candidates_df.groupBy("doc_id").agg(
        *to_columns(routes_expr, "collect_set(owner) AS owners")
    )


def _compute_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the range of start positions for each run of consecutive windows sharing an `anchor`."""
    ngram_size = (window + 1) // 2
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        hashes_by_doc = [
            np.fromiter(map(xxh3_64_intdigest, content.split()), np.uint64)
            for content in batch["text"].to_pylist()
        ]
        doc_lengths = np.array([len(hashes) for hashes in hashes_by_doc])
        word_hashes = np.concatenate(hashes_by_doc)
        window_count = len(word_hashes) - window + 1
        if window_count < 1:
            continue
        ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        anchors = ngram_hashes[:window_count].copy()
        for offset in range(1, window - ngram_size + 1):
            np.minimum(
                anchors, ngram_hashes[offset : offset + window_count], out=anchors
            )
        doc_offsets = np.cumsum(doc_lengths) - doc_lengths
        # Also start a new run where the anchor recurs, so that no run contains two equal windows.
        is_run_start = np.append(True, anchors[1:] != anchors[:-1]) | (
            ngram_hashes[window - ngram_size :] == anchors
        )
        is_run_start[doc_offsets[doc_offsets < window_count]] = True
        run_starts = np.flatnonzero(is_run_start)
        doc_indices = np.searchsorted(doc_offsets, run_starts, side="right") - 1
        starts = run_starts - doc_offsets[doc_indices]
        stops = np.minimum(
            starts + np.diff(run_starts, append=window_count),
            doc_lengths[doc_indices] - window + 1,
        )
        columns = [
            anchors[run_starts].view(np.int64),
            batch["doc_id"].take(doc_indices),
            starts,
            stops,
        ]
        yield pa.record_batch(columns, schema=_ANCHORS_SCHEMA).filter(starts < stops)


def _build_reference_automaton(
    texts_df: DataFrame, routes_df: DataFrame, budget_bytes: int
) -> SuffixAutomaton:
    """Build an automaton from the most frequently referenced documents that fit `budget_bytes`."""
    owner_counts_df = (
        routes_df.selectExpr("explode(owners) AS owner").groupBy("owner").count()
    )
    top_owners_df = owner_counts_df.orderBy(F.desc("count"), "owner").limit(
        _MAX_BROADCAST_DOCUMENTS
    )
    candidate_ids = [row.owner for row in top_owners_df.collect()]
    sizes_df = texts_df.where(F.col("doc_id").isin(candidate_ids)).select(
        "doc_id", F.octet_length("text")
    )
    doc_sizes = dict(sizes_df.collect())
    selected_ids = []
    for doc_id in candidate_ids:
        if doc_sizes[doc_id] <= budget_bytes:
            budget_bytes -= doc_sizes[doc_id]
            selected_ids.append(doc_id)
    reference_df = texts_df.where(F.col("doc_id").isin(selected_ids)).selectExpr(
        "doc_id", "binary(text)"
    )
    automaton = SuffixAutomaton()
    for doc_id, content in sorted(reference_df.collect()):
        automaton.add(bytes(content).split(), doc_id, 0)
    return automaton


def _dispatch_passages(
    reference: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit passages to match in their shards, and already known repeats with null `words`."""

    def iter_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, content, routes in _iter_routed_documents(batch):
            words = content.split()
            for start, stop, destination in routes:
                passage = words[start : stop + window - 1]
                repeat_flags = reference.value.repeats(passage, doc_id, start, window)
                for is_repeat, run_start, run_stop in _iter_flag_runs(
                    repeat_flags, start, window
                ):
                    if is_repeat:
                        yield _make_repeat_row(doc_id, run_start, run_stop)
                    else:
                        yield *destination, doc_id, run_start, run_stop, b" ".join(
                            words[run_start:run_stop]
                        )

    return _to_record_batches(row for batch in batches for row in iter_passages(batch))


def _iter_routed_documents(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, list[list]]]:
    """Yield each document with its routes, merging adjacent routes to the same shard."""
    for doc_id, content, raw_routes in zip(*batch.columns, strict=True):
        routes: list[list] = []
        for start, stop, *destination in _rows(raw_routes.values.flatten()):
            if routes and routes[-1][1] == start and routes[-1][2] == destination:
                routes[-1][1] = stop
            else:
                routes.append([start, stop, destination])
        yield doc_id.as_py(), content.as_py(), routes


def _match_shards(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = groupby(
        (row for batch in batches for row in _rows(batch.columns)), itemgetter(0)
    )
    return _to_record_batches(
        row for _, passages in shards for row in _match_shard(passages, window)
    )


def _match_shard(passages: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Yield the repeats within one shard and, if it is salted, each window's first occurrence."""
    automaton = SuffixAutomaton()
    for _, is_salted, doc_id, start, stop, content in passages:
        if content is None:
            yield _make_repeat_row(doc_id, start, stop)
            continue
        words = content.split()
        match_lengths = automaton.add(words, doc_id, start)[window - 1 :]
        for is_repeat, run_start, run_stop in _iter_flag_runs(
            [n >= window for n in match_lengths], start, window
        ):
            if is_repeat:
                yield _make_repeat_row(doc_id, run_start, run_stop)
            elif is_salted:
                for position in range(run_start, run_stop - window + 1):
                    window_text = b" ".join(
                        words[position - start : position - start + window]
                    )
                    yield xxh3_64_intdigest(
                        window_text
                    ) >> 1, False, doc_id, position, position + window, window_text


def _make_repeat_row(doc_id: int, start: int, stop: int) -> tuple:
    return doc_id, False, doc_id, start, stop, None


def _iter_flag_runs(
    flags: Iterable[bool], start: int, window: int
) -> Iterator[tuple[bool, int, int]]:
    """Yield the flag and covered word range of each maximal run of windows with the same flag."""
    for flag, run in groupby(flags):
        run_length = len(list(run))
        yield flag, start, start + run_length + window - 1
        start += run_length


def _rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _to_record_batches(passages: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for rows in batched(passages, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PASSAGES_SCHEMA)
