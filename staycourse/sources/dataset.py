"""Load input tables from a data directory and validate them against their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.functions.csv_fields import marker_to_null
from staycourse.functions.sql import quoted
from staycourse.schemas import INPUT_TABLES, SOURCE_TABLES
from staycourse.session import run_concurrently, shuffle_partitions
from staycourse.sources.commits import CommitLog
from staycourse.sources.files import FileSystem
from staycourse.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS, StoredTable

_EXTERNAL_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def csv_stems(name: str) -> tuple[str, str]:
    """Return a table's snake_case and camelCase file stems, e.g. `student_info` and `studentInfo`."""
    return name, re.sub("_(.)", lambda match: match[1].upper(), name)


class Dataset(Mapping[str, DataFrame]):
    """A lazily loaded mapping of table names to DataFrames.

    A table is `name.parquet`, a Parquet directory `name` as written by the ingestion job, or a CSV
    file with a header, such as `student_info.csv` or `studentInfo.csv`. Declared columns are
    required and are cast and ordered to match the schema; extra columns pass through after them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = _conform_to_schema(
                self._read(self.location(name)), name
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in INPUT_TABLES and self._find(name) is not None

    def __iter__(self) -> Iterator[str]:
        return (name for name in INPUT_TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def open(self, *names: str) -> Dataset:
        """Open several tables concurrently, so that their file listings and footer reads overlap."""
        unopened_names = [
            name for name in dict.fromkeys(names) if name not in self._opened
        ]
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in unopened_names)
        )
        return self

    def location(self, name: str) -> str:
        """Return the path of a table."""
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(f"table {name} is not in {self.folder}")
        return path

    def create_views(self) -> None:
        """Register each table in the directory as a temporary view of the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def stream(self, name: str, max_files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        path = f"{self.folder}/{name}.parquet"
        if not self._files.exists(path):
            raise FileNotFoundError(f"a stream needs Parquet files at {path}")
        if not self._files.is_folder(path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(path)

    def fingerprint(self, names: Sequence[str]) -> str:
        """Hash the tables' file paths, sizes and modification times, without reading file contents."""
        paths = [self.location(name) for name in names]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest_expr = "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
        return (
            files.coalesce(shuffle_partitions(self.spark))
            .selectExpr(digest_expr)
            .first()[0]
        )

    def export_csv(self, path: str) -> CsvDataset:
        """Export the seven source tables as CSV with headers to a new commit, and return it as a dataset."""

        def write_table(folder: str, name: str) -> None:
            self[name].write.options(**CSV_OPTIONS).csv(
                f"{folder}/{csv_stems(name)[1]}.csv"
            )

        def write_all_tables(folder: str) -> None:
            write_actions = (
                partial(write_table, folder, name) for name in SOURCE_TABLES
            )
            run_concurrently(self.spark, *write_actions)

        commit = CommitLog(self.spark, path).commit(write_all_tables, full=True)
        return _ExportedCsv(self.spark, commit.path)

    def _entries(self, name: str) -> list[str]:
        return [f"{name}.parquet", name, *(f"{stem}.csv" for stem in csv_stems(name))]

    def _find(self, name: str) -> str | None:
        candidate_paths = (f"{self.folder}/{entry}" for entry in self._entries(name))
        return next(filter(self._files.exists, candidate_paths), None)

    def _read(self, path: str) -> DataFrame:
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        if not path.endswith(".csv"):
            stored_table = StoredTable(self.spark, path)
            return (
                stored_table.read()
                if stored_table.exists()
                else self.spark.read.parquet(path)
            )
        raw_df = self.spark.read.csv(path, **_EXTERNAL_CSV_OPTIONS)
        return raw_df.selectExpr(
            *(f"{marker_to_null(c)} AS {c}" for c in map(quoted, raw_df.columns))
        )


class CsvDataset(Dataset):
    """A dataset that reads only the directory's CSV files, which must have headers."""

    def _entries(self, name: str) -> list[str]:
        return [f"{stem}.csv" for stem in csv_stems(name)]


class _ExportedCsv(CsvDataset):
    """The output of `export_csv`, where empty strings are not null and fields may be multiline."""

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.csv(path, **CSV_READ_OPTIONS)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    schema = INPUT_TABLES[name]
    actual_types = dict(df.dtypes)
    missing_columns = [column for column in schema.names if column not in actual_types]
    if missing_columns:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing_columns)}")
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    # Skip the cast for array<double> columns to preserve their precision.
    typed_columns = (
        (
            c.name
            if actual_types[c.name] == "array<double>"
            else F.col(c.name).cast(c.dataType)
        )
        for c in schema
    )
    return df.select(
        *typed_columns,
        *(quoted(name) for name in actual_types if name not in schema.names),
    )
