"""Stored tables with restart-safe overwrite, append and upsert operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycourse.functions.sql import quoted
from staycourse.operators.frames import create_local_df, union_all
from staycourse.operators.lookup import LookupTable
from staycourse.session import materialise
from staycourse.sources.commits import Commit, CommitLog

# These options round-trip any value, including text with line breaks or surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = dict(
    CSV_OPTIONS, mode="FAILFAST", multiLine=True, lineSep="\n", nullValue="\0"
)
_WRITE_OPTIONS = {"parquet": {"compression": "snappy"}, "json": {}, "csv": CSV_OPTIONS}
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}, "csv": CSV_READ_OPTIONS}
_MERGED_PARTS = 16
_NUM_KEY_BUCKETS = 1024


class StoredTable:
    """A Parquet, CSV or JSON table. With a declared schema, it reads as empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.folder.live())

    def last_number(self, default: int) -> int:
        """Return the latest commit number, or `default` if there are no commits."""
        return max((commit.number for commit in self.folder.live()), default=default)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit number `before`."""
        return self.scan(self.folder.live(before))

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan(commits, self.schema or self._stored_schema())

    def replace(
        self,
        rows: DataFrame,
        fingerprint: str | None = None,
        partition_by: Sequence[str] = (),
        number: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        commit = self._write(
            rows,
            full=True,
            number=number,
            fingerprint=fingerprint,
            partition_by=partition_by,
        )
        return self._scan([commit], rows.schema)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows. The write is idempotent for a given commit number.

        Compaction is tiered: every 16th commit merges the previous 15, every 256th the previous
        255, and so on. Read and write amplification therefore grow only logarithmically.
        """
        number = self.last_number(-1) + 1 if number is None else number
        span = 1
        while number and number % (span * _MERGED_PARTS) == 0:
            span *= _MERGED_PARTS
        # Skip compacting the oldest commit: it may be a full snapshot and is often the largest.
        commits = self.folder.live(number) if span > 1 else []
        to_compact = [commit for commit in commits[1:] if commit.number > number - span]
        since = None
        if to_compact:
            rows = self._scan(to_compact, rows.schema).unionByName(rows)
            since = commits[-len(to_compact) - 1].number + 1
        self._write(rows, full=False, number=number, since=since)

    def _scan(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            **_READ_OPTIONS[self.file_format]
        )
        return reader.load([commit.path for commit in commits], self.file_format)

    def _write(
        self,
        rows: DataFrame,
        *,
        full: bool,
        number: int | None = None,
        fingerprint: str | None = None,
        partition_by: Sequence[str] = (),
        since: int | None = None,
    ) -> Commit:
        writer = self._laid_out(rows).write.format(self.file_format)
        writer = writer.options(**_WRITE_OPTIONS[self.file_format])
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        metadata = {"schema": rows.schema.jsonValue(), "fingerprint": fingerprint}
        return self.folder.commit(
            writer.save, full=full, number=number, notes=metadata, since=since
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows

    def _stored_schema(self) -> StructType:
        metadata = self.folder.notes()
        if not metadata:
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        return StructType.fromJson(metadata["schema"])


class KeyedTable(StoredTable):
    """A merge-on-read Parquet table in which new rows for a key replace its earlier rows.

    An upsert writes only the changed keys. Commits are merged at read time and compacted once
    `max_parts` of them have accumulated. Files are sorted by a hash bucket of the key, so
    selective key lookups skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        max_parts: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_parts = max_parts
        self._bucket = (
            f"int(pmod(xxhash64({', '.join(key)}), {_NUM_KEY_BUCKETS})) AS _bucket"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest rows for each key, optionally from before commit number `before`."""
        commits = self.folder.live(before)
        if len(commits) < 2:
            return self.scan(commits)
        return self._latest(self._versions(commits))

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the latest rows for the keys in `keys_df`, which may contain duplicates.

        Filtering happens before ranking, so only versions of the requested keys are sorted.
        """
        commits = self.folder.live(before)
        if not commits:
            return self.scan(commits)
        versions = self._versions(commits)
        distinct_keys = materialise(
            keys_df.to(versions.select(*self.key).schema).distinct()
        )
        bucket_rows = distinct_keys.selectExpr(self._bucket).distinct().collect()
        buckets = ", ".join(str(bucket) for [bucket] in bucket_rows)
        candidates = versions.filter(f"_bucket IS NULL OR _bucket IN ({buckets or -1})")
        return self._latest(
            LookupTable(distinct_keys, *self.key).join(candidates, "left_semi")
        )

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert rows by key. The write is idempotent for a given commit number."""
        commits = self.folder.live(number)
        should_compact = len(commits) >= self.max_parts
        if should_compact:
            rows = self._latest(self._versions(commits, rows))
        self._write(rows, full=should_compact, number=number)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", self._bucket).sortWithinPartitions("_bucket")

    def _versions(self, commits: Sequence[Commit], *updates: DataFrame) -> DataFrame:
        schema = StructType(list(self.schema or self._stored_schema())).add(
            "_bucket", "integer"
        )
        versions = [*(self._scan([commit], schema) for commit in commits), *updates]
        return union_all(
            df.withColumn("_version", F.lit(i)) for i, df in enumerate(versions)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
        )
        latest = versions.withColumn("_age", F.expr(rank_expr)).filter("_age = 1")
        return latest.select(*map(quoted, (self.schema or self._stored_schema()).names))
