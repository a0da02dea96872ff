"""The output folder for a job's tables, models and reports."""

from __future__ import annotations

import json
import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staycourse.operators.frames import create_local_df
from staycourse.session import get_shared_dir
from staycourse.sources.commits import CommitLog
from staycourse.sources.tables import StoredTable

_log = logging.getLogger(__name__)


class Workspace:
    """An output folder. Without one, a new folder under `spark.checkpoint.dir` is used."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.is_new = not folder
        self.root = str(
            folder or f"{get_shared_dir(spark)}/staycourse-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(self.spark, self.path(name), file_format=file_format)

    def report(self, name: str, summary: DataFrame) -> DataFrame:
        """Save and log a summary, and return it as a local DataFrame.

        The summary is collected to the driver, so it must have a small, fixed number of rows.
        """
        rows = summary.collect()
        self.write_report(name, [row.asDict(recursive=True) for row in rows])
        return create_local_df(self.spark, rows, summary.schema)

    def write_report(self, name: str, content: Any) -> None:
        """Save and log a JSON document under `reports/`."""
        commit_log = self._report_folder(name)
        text = json.dumps(content, indent=2)
        commit_log.commit(
            lambda path: commit_log.files.write_text(f"{path}/{name}.json", text),
            full=True,
        )
        _log.info("%s: %s", name, json.dumps(content))

    def read_report(self, name: str) -> Any:
        """Read the latest version of the named report."""
        commit_log = self._report_folder(name)
        commits = commit_log.live()
        if not commits:
            raise FileNotFoundError(f"no report is stored at {commit_log.path}")
        return json.loads(commit_log.files.read_text(f"{commits[-1].path}/{name}.json"))

    def _report_folder(self, name: str) -> CommitLog:
        return CommitLog(self.spark, self.path(f"reports/{name}"))
