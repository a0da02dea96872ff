"""Parse delivered CSV lines into typed rows, or reject them with a reason.

Each line is a row of `file_id`, `line_no`, `table_name`, `delivered_at` and `line_text`. Each header
is parsed into a compact layout that is joined to its file's lines, so lines can be validated in any
partition and any order, and one huge file costs no more per task than many small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from staycourse.functions.csv_fields import (
    NULL_MARKERS,
    NUMBER_PATTERNS,
    is_number_or_null,
    marker_to_null,
    split_fields,
)
from staycourse.functions.sql import to_columns, text, string_array_literal
from staycourse.operators.frames import union_all
from staycourse.operators.lookup import LookupTable
from staycourse.operators.ranking import bucketed_running_total
from staycourse.schemas import INPUT_TABLES, SOURCE_TABLES
from staycourse.session import materialise
from staycourse.sources.dataset import csv_stems
from staycourse.sources.files import FileSystem
from staycourse.sources.workspace import Workspace

IS_HEADER = "line_no = 1"
IS_DATA_LINE = "line_no != 1 AND line_text != ''"
LINEAGE_COLUMNS = ("file_id", "line_no")
LINE_COLUMNS = INPUT_TABLES["csv_lines"].names

_INVALID_VALUE_CHECKS = [
    f"exists(required, p -> fields[p] IN {NULL_MARKERS})",
    *(
        f"exists({t}s, p -> NOT {is_number_or_null('fields[p]', t)})"
        for t in NUMBER_PATTERNS
    ),
]
_REJECTION_REASON_EXPR = f"""
    CASE WHEN positions IS NULL THEN 'header'
         WHEN NOT array_size(fields) <=> num_fields THEN 'shape'
         WHEN {" OR ".join(_INVALID_VALUE_CHECKS)} THEN 'value'
    END"""


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all `*.csv` and compressed `*.csv.*` files in a directory.

    The table is inferred from the file name prefix (`studentVle.csv`, `student_vle_late.csv`),
    falling back to the parent directory name. `file_id` is a hash of the relative path and the
    content, so copying the directory preserves the IDs, while new content under an existing name
    counts as a new file. Large files are split across tasks, and their line numbers are offset by
    the line counts of the preceding splits.
    """
    table_by_stem = {stem: name for name in SOURCE_TABLES for stem in csv_stems(name)}
    map_entries = ", ".join(
        f"{text(stem)}, {text(name)}" for stem, name in table_by_stem.items()
    )
    stem_pattern = "|".join(sorted(table_by_stem, key=len, reverse=True))
    stem_expr = f"regexp_extract(_metadata.file_name, '^(({stem_pattern})(?![a-z])|[A-Za-z_]+)', 0)"
    parent_dir_expr = "split_part(_metadata.file_path, '/', -2)"
    table_lookups = (
        f"try_element_at(map({map_entries}), {expr})"
        for expr in (stem_expr, parent_dir_expr)
    )
    base_path_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{FileSystem(spark, str(folder)).depth(str(folder))}}}"
    raw_df = spark.read.text(
        str(folder), recursiveFileLookup=True, pathGlobFilter="*.{csv,csv.*}"
    )
    lines = raw_df.selectExpr(
        f"xxhash64(regexp_replace(_metadata.file_path, {text(base_path_pattern)}, '')) AS path_id",
        f"coalesce({', '.join(table_lookups)}, {stem_expr}) AS table_name",
        "_metadata.file_modification_time AS delivered_at",
        "value AS line_text",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
    )
    numbered_lines = bucketed_running_total(
        lines, ["path_id"], "split_start", ["read_order"], "1", "n"
    )
    numbered_lines = materialise(numbered_lines.withColumn("line_no", F.expr("int(n)")))
    file_id_expr = F.expr(
        "xxhash64(path_id, bit_xor(xxhash64(line_no, line_text))) AS file_id"
    )
    file_ids = LookupTable(
        materialise(numbered_lines.groupBy("path_id").agg(file_id_expr)), "path_id"
    )
    return file_ids.join(numbered_lines).select(*LINE_COLUMNS)


def parse_file_layouts(lines: DataFrame) -> DataFrame:
    """Parse each file's header into its field count and the positions of its table's columns.

    `positions` covers all columns, in schema order. It is null if the table is unknown or a column
    does not appear exactly once in the header. The other arrays cover the columns to validate.
    """
    numeric_position_exprs = (
        f"{_column_positions_expr(lambda field, dtype=dtype: field.dataType.simpleString() == dtype)} AS {dtype}s"
        for dtype in NUMBER_PATTERNS
    )
    return (
        lines.filter(IS_HEADER)
        .selectExpr("file_id", "table_name", f"{split_fields('line_text')} AS names")
        .selectExpr(
            "file_id",
            "array_size(names) AS num_fields",
            f"{_column_positions_expr(lambda field: True)} AS positions",
            f"{_column_positions_expr(lambda field: not field.nullable)} AS required",
            *numeric_position_exprs,
        )
        .withColumn(
            "positions", F.expr("if(array_min(positions) >= 0, positions, NULL)")
        )
    )


class Deliveries:
    """CSV data lines, split into fields and validated against their file layouts.

    If `layouts` is not provided, it is parsed from the header rows in `lines`.
    """

    def __init__(self, lines: DataFrame, layouts: LookupTable | None = None) -> None:
        layouts = layouts or LookupTable(
            materialise(parse_file_layouts(lines)), "file_id"
        )
        data_lines = lines.filter(IS_DATA_LINE).withColumn(
            "fields", F.expr(split_fields("line_text"))
        )
        validated_lines = layouts.join(data_lines, "left").withColumn(
            "reason", F.expr(_REJECTION_REASON_EXPR)
        )
        self._lines = validated_lines.selectExpr(
            "*", "nvl2(reason, 'rejected', table_name) AS outcome"
        )

    def parsed(self, workspace: Workspace) -> Deliveries:
        """Return a copy persisted and partitioned by outcome, so reading several tables parses only once."""
        parsed_lines = self._lines.selectExpr(
            *LINEAGE_COLUMNS,
            *("table_name", "delivered_at", "positions", "fields", "reason"),
            "nvl2(reason, line_text, NULL) AS line_text",
            "outcome",
        )
        persisted = copy(self)
        persisted._lines = workspace.table("parsed_lines").replace(
            parsed_lines, partition_by=["outcome"]
        )
        return persisted

    def rows(self, table: str, keep: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
        """Return a table's valid rows, with the `keep` columns followed by its typed columns."""
        cast_exprs = (
            f"try_cast({marker_to_null(f'get(fields, get(positions, {i}))')}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for i, field in enumerate(SOURCE_TABLES[table])
        )
        valid_lines = filter_lines_by_table(self._lines, table).filter(
            f"outcome = {text(table)}"
        )
        return valid_lines.selectExpr(*keep, *cast_exprs)

    def rejected(self, table: str | None = None) -> DataFrame:
        """Return the raw rejected lines and their `reason`, for one table or for all tables.

        The reason is 'header' for a missing or invalid file header, 'shape' for a malformed line or
        a field count mismatch, and 'value' for a missing key or an invalid number.
        """
        invalid = (
            filter_lines_by_table(self._lines, table) if table else self._lines
        ).filter("outcome = 'rejected'")
        return invalid.select(*LINEAGE_COLUMNS, "table_name", "reason", "line_text")


def filter_lines_by_table(lines: DataFrame, table: str) -> DataFrame:
    """Return the lines delivered for the given table."""
    return lines.filter(f"table_name = {text(table)}")


def summarise_load(
    lines: DataFrame, loaded_tables: Mapping[str, DataFrame], rejected_lines: DataFrame
) -> DataFrame:
    """Count the delivered files, loaded rows, rejected rows and loaded null values per table."""
    metric_dfs = [
        lines.select("table_name", "file_id")
        .distinct()
        .selectExpr("table_name", "1 AS files"),
        rejected_lines.selectExpr("table_name", "1 AS rejected"),
    ]
    for name, df in loaded_tables.items():
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in SOURCE_TABLES[name].names
        )
        metric_dfs.append(
            df.selectExpr(
                f"{text(name)} AS table_name", f"{null_count_expr} AS num_null"
            )
        )
    agg_exprs = to_columns(
        "count(files) AS num_files",
        "count(num_null) AS rows_loaded",
        "count(rejected) AS rows_rejected",
        "coalesce(sum(num_null), 0) AS null_cells",
    )
    return union_all(metric_dfs).groupBy("table_name").agg(*agg_exprs)


def _column_positions_expr(predicate: Callable[[StructField], bool]) -> str:
    """Build SQL for each matching column's 0-based index in `names`; -1 if missing or duplicated."""
    when_clauses = " ".join(
        f"WHEN {text(table)} THEN {string_array_literal(field.name for field in schema if predicate(field))}"
        for table, schema in SOURCE_TABLES.items()
    )
    return f"""transform(CASE table_name {when_clauses} END, wanted ->
        if(size(filter(names, name -> name = wanted)) = 1,
           int(array_position(names, wanted)) - 1, -1))"""
