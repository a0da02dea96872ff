"""Grouping of documents into runs sorted by id, skipping the shuffle for presorted files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import to_columns

_FILE = "xxhash64(input_file_name())"
_SPLIT = "input_file_block_start()"


def with_sorted_runs(documents: DataFrame) -> DataFrame:
    """Add a `run` column to documents, which must have unique ids.

    Within a partition, consecutive rows with the same `run` are sorted by `doc_id`, and no other
    document's id falls in their range. Presorted files yield one run per input split; any other
    input is range-partitioned and sorted.
    """
    if _is_stored_in_id_order(documents.select("doc_id")):
        return documents.withColumn("run", F.expr(f"xxhash64({_FILE}, {_SPLIT})"))
    sorted_docs = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_docs.withColumn("run", F.lit(0))


def split_batches_by_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that each contains a single `run`."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["run"].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)


def _is_stored_in_id_order(doc_ids: DataFrame) -> bool:
    """Check whether rows are read directly from files sorted by id, with disjoint id ranges.

    Collects one row per input split, which is as much as the driver holds to plan the scan.
    """
    try:
        with_source = doc_ids.selectExpr(
            "doc_id",
            f"{_FILE} AS file",
            f"{_SPLIT} AS split",
            "monotonically_increasing_id() AS n",
        )
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return False
    if any(row.split < 0 for row in with_source.head(1)):
        return False
    previous_id = "lag(doc_id) OVER (PARTITION BY file, split ORDER BY n)"
    stats = to_columns(
        "min(doc_id) AS low", "max(doc_id) AS high", "count_if(astray) AS astray"
    )
    flagged = with_source.selectExpr(
        "*", f"split < 0 OR doc_id < {previous_id} AS astray"
    )
    splits = sorted(
        flagged.groupBy("file", "split").agg(*stats).collect(), key=lambda s: s.low
    )
    files = [file for file, _ in groupby(split.file for split in splits)]
    return (
        not any(split.astray for split in splits)
        and len(files) == len(set(files))
        and all(a.high < b.low for a, b in pairwise(splits))
        and all(a.split < b.split for a, b in pairwise(splits) if a.file == b.file)
    )
