"""Streaming ingestion of delivered CSV lines into a typed table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.operators.frames import create_local_df, union_all
from staycourse.operators.lookup import LookupTable
from staycourse.schemas import INPUT_TABLES, SOURCE_TABLES
from staycourse.session import materialise, run_concurrently
from staycourse.settings import StreamSettings
from staycourse.sources.deliveries import (
    Deliveries,
    parse_file_layouts,
    filter_lines_by_table,
)
from staycourse.sources.tables import KeyedTable, StoredTable
from staycourse.streaming.runner import run_stream

_LINE_KEY_SCHEMA = "file_id bigint, line_no int"
_REJECTED_SCHEMA = (
    f"{_LINE_KEY_SCHEMA}, table_name string, reason string, line_text string"
)


class LineIngestion:
    """Ingests the lines for one source table exactly once, regardless of arrival order.

    A line that arrives before its file's header is quarantined like any line with no header. The
    micro-batch containing the header releases it from quarantine and validates it.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = table
        row_schema = f"{_LINE_KEY_SCHEMA}, {SOURCE_TABLES[table].toDDL()}"
        layouts = parse_file_layouts(
            create_local_df(spark, [], INPUT_TABLES["csv_lines"])
        )
        self._layouts = KeyedTable(
            spark, f"{folder}/layouts", ["file_id"], layouts.schema
        )
        self._rows = StoredTable(spark, f"{folder}/table", row_schema)
        self._rejected = StoredTable(spark, f"{folder}/quarantine", _REJECTED_SCHEMA)

    def run(self, lines: DataFrame, settings: StreamSettings) -> None:
        """Consume a stream of delivered lines."""
        run_stream(
            filter_lines_by_table(lines, self.table), self._load, self.folder, settings
        )

    def rows(self) -> DataFrame:
        """Return the typed rows ingested so far, with their `file_id` and `line_no`."""
        return self._rows.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, including those whose header has not arrived yet."""
        return self._rejected.read()

    def _load(self, batch_df: DataFrame, number: int) -> None:
        new_layouts = materialise(parse_file_layouts(batch_df))
        self._layouts.upsert(new_layouts, number)
        layouts = LookupTable(
            materialise(self._layouts.matching(batch_df.select("file_id"))), "file_id"
        )
        new_headers = LookupTable(new_layouts, "file_id")
        quarantined = self._rejected.read(before=number)
        released = materialise(
            new_headers.join(quarantined.filter("reason = 'header'"), "left_semi")
        )
        lines = Deliveries(union_all([batch_df, released.drop("reason")]), layouts)
        if released.isEmpty():
            write_rejected = partial(self._rejected.append, lines.rejected(), number)
        else:
            remaining = new_headers.join(quarantined, "left_anti").unionByName(
                lines.rejected()
            )
            write_rejected = partial(self._rejected.replace, remaining, number=number)
        run_concurrently(
            self.spark,
            partial(self._rows.append, lines.rows(self.table), number),
            write_rejected,
        )
