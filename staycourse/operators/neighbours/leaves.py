"""Store the leaves of a `CellTree` as a Parquet table on shared storage, one partition per block.

Many tasks need the same leaf. Reading it directly from storage uses no extra disk space, whereas a
shuffle would write a copy of either the leaf or the queries for every probe.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

from staycourse.operators.neighbours.block import ItemBlock, rank_within_groups
from staycourse.operators.neighbours.cells import chunk_slices
from staycourse.operators.neighbours.tree import (
    CellTree,
    CellSelector,
    select_child_cells,
)
from staycourse.session import get_checkpoint_dir, spread

_CHUNK_BYTES = 1 << 16
_CHUNKS_PER_READ = 64
_CHUNK_SCHEMA = (
    "cell bigint, part bigint, number bigint, size bigint, start bigint, piece binary"
)

CellQueries = tuple[int, np.ndarray]


def can_open(directory: str) -> bool:
    """Return whether Arrow has a client for the directory's filesystem."""
    try:
        _resolve_filesystem(directory)
    except (OSError, pa.ArrowException):
        return False
    return True


class LeafStore:
    """Indexes and writes each leaf once. The instance holds only cell metadata, not items."""

    def __init__(self, tree: CellTree) -> None:
        self.folder = (
            f"{get_checkpoint_dir(tree.placed.sparkSession)}/search-{uuid.uuid4().hex}"
        )
        _write_leaves(tree, self.folder)
        self.parts = dict(tree.roots.table.select("_cell", "_parts").collect())
        self.children: dict[int, pa.Table] = {}
        for level in (level.toArrow().sort_by("_child") for level in tree.levels):
            self.parts.update(
                zip(level["_child"].to_pylist(), level["_parts"].to_pylist())
            )
            for cell_id, child_indices in _group_by_cell(
                np.arange(len(level)), level["_cell"].to_numpy()
            ):
                self.children[cell_id] = level.take(child_indices)

    def route(
        self, queries: pa.Table, selector: CellSelector, beam: int | None = None
    ) -> Iterator[CellQueries]:
        """Yield each leaf ID with the indices of the queries that `CellTree.route` would send to it."""
        query_indices = np.arange(len(queries))
        cell_ids = pc.list_value_length(queries["vector"]).to_numpy().astype(np.int64)
        while True:
            child_routes = []
            for cell_id, cell_query_indices in _group_by_cell(query_indices, cell_ids):
                if cell_id in self.children:
                    child_routes += _route_to_children(
                        queries,
                        cell_query_indices,
                        self.children[cell_id],
                        selector,
                        beam,
                    )
                elif cell_id in self.parts:
                    yield cell_id, cell_query_indices
            if not child_routes:
                return
            query_indices, cell_ids, distances = map(
                np.concatenate, zip(*child_routes, strict=True)
            )
            if beam:
                order = np.lexsort((cell_ids, distances, query_indices))
                nearest = order[rank_within_groups(query_indices[order]) <= beam]
                query_indices = query_indices[nearest]
                cell_ids = cell_ids[nearest]

    def block(self, cell_id: int, part: int) -> ItemBlock:
        """Load one partition of a leaf as a searchable `ItemBlock`."""
        filesystem, path = _resolve_filesystem(
            f"{self.folder}/cell={cell_id}/part={part}"
        )
        buffers: dict[int, bytearray] = {}
        for file_info in filesystem.get_file_info(fs.FileSelector(path)):
            if file_info.extension == "parquet":
                with pq.ParquetFile(
                    file_info.path, filesystem=filesystem
                ) as parquet_file:
                    for batch in parquet_file.iter_batches(
                        _CHUNKS_PER_READ, use_threads=False
                    ):
                        _fill_buffers(buffers, batch)
        pickled_block, *array_buffers = (
            buffers[number] for number in range(len(buffers))
        )
        return pickle.loads(pickled_block, buffers=array_buffers)


def _write_leaves(tree: CellTree, directory: str) -> None:
    rule = tree.rule

    def serialise_block(key: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
        block = ItemBlock(items.drop_columns(["_cell", "_part"]), rule)
        array_buffers = []
        # Pickle arrays out-of-band so that neither writing nor reading makes a full copy of them.
        pickled_block = cloudpickle.dumps(
            block, buffer_callback=lambda buffer: array_buffers.append(buffer.raw())
        )
        return pa.concat_tables(
            _buffer_to_chunks(key, *entry)
            for entry in enumerate([pickled_block, *array_buffers])
        )

    grouped_items = spread(tree.placed, "_cell", "_part").groupBy("_cell", "_part")
    chunks_df = grouped_items.applyInArrow(serialise_block, _CHUNK_SCHEMA)
    writer = chunks_df.write.partitionBy("cell", "part").option(
        "parquet.enable.dictionary", "false"
    )
    writer.parquet(directory, compression="none")


def _buffer_to_chunks(
    key: tuple[pa.Scalar, ...], number: int, content: bytes | memoryview
) -> pa.Table:
    """Split one buffer of a block into zero-copy chunk rows. An empty buffer still gets one row."""
    offsets = range(0, max(1, len(content)), _CHUNK_BYTES)
    buffers = [
        None,
        pa.py_buffer(np.int32([*offsets, len(content)])),
        pa.py_buffer(content),
    ]
    chunks = pa.Array.from_buffers(pa.binary(), len(offsets), buffers)
    metadata = {"cell": key[0], "part": key[1], "number": number, "size": len(content)}
    columns = {name: pa.repeat(value, len(offsets)) for name, value in metadata.items()}
    return pa.table(columns | {"start": offsets, "piece": chunks})


def _fill_buffers(buffers: dict[int, bytearray], chunks: pa.RecordBatch) -> None:
    columns = (
        chunks[name].to_pylist() for name in ("number", "size", "start", "piece")
    )
    for number, size, offset, chunk in zip(*columns, strict=True):
        if number not in buffers:
            buffers[number] = bytearray(size)
        buffers[number][offset : offset + len(chunk)] = chunk


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(directory, safe=":/@="))


def _group_by_cell(
    row_indices: np.ndarray, cell_ids: np.ndarray
) -> Iterator[CellQueries]:
    order = np.argsort(cell_ids, kind="stable")
    unique_ids, group_starts = np.unique(cell_ids[order], return_index=True)
    return zip(
        unique_ids.tolist(), np.split(row_indices[order], group_starts)[1:], strict=True
    )


def _route_to_children(
    queries: pa.Table,
    query_indices: np.ndarray,
    children: pa.Table,
    selector: CellSelector,
    beam: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, child IDs and distances of the selected query-child pairs."""
    child_ids = children["_child"].to_numpy()
    for chunk in chunk_slices(
        len(query_indices), max(len(child_ids), len(children["vector"][0]))
    ):
        row_indices, child_indices, distances = select_child_cells(
            selector, beam, queries.take(query_indices[chunk]), children
        )
        yield query_indices[chunk][row_indices], child_ids[child_indices], distances
