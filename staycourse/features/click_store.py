"""Click feature store that ingests late-arriving files incrementally, without rescanning the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.features.clicks import (
    summarise_clicks,
    compute_features_from_summaries,
    merge_summaries,
)
from staycourse.schemas import ENROLMENT_KEY
from staycourse.sources.tables import KeyedTable, StoredTable


class ClickFeatureStore:
    """Stores click features for one cut-off day and the mergeable summaries they are built from.

    Each summary carries the id of its source file. A single write therefore both applies a file and
    records it as applied, which makes ingestion idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff_day: int) -> None:
        self.cutoff_day = cutoff_day
        self._summaries = StoredTable(spark, f"{path}/day_{cutoff_day}/summaries")
        self._features = KeyedTable(
            spark, f"{path}/day_{cutoff_day}/features", ENROLMENT_KEY
        )

    def start(self, clicks: DataFrame) -> None:
        """Initialise the store from the click log before any delivery; no-op if already done."""
        if self._summaries.exists():
            return
        null_file_id = "bigint(NULL) AS file_id"
        self._summaries.append(
            summarise_clicks(clicks, self.cutoff_day, [null_file_id])
        )

    def apply(self, delivered_clicks: DataFrame) -> None:
        """Ingest click rows from complete files, skipping any `file_id` already applied."""
        applied_files = (
            self._summaries.read()
            .filter("file_id IS NOT NULL")
            .select("file_id")
            .distinct()
        )
        summaries = summarise_clicks(delivered_clicks, self.cutoff_day, ["file_id"])
        self._summaries.append(summaries.join(applied_files, "file_id", "left_anti"))

    def features(self) -> DataFrame:
        """Recompute and upsert stale features, then return all. `new_rows` counts delivered rows."""
        last_processed = self._features.last_number(-1)
        pending_commits = [
            commit
            for commit in self._summaries.folder.live()
            if commit.number > last_processed
        ]
        if pending_commits:
            summaries = self._summaries.read()
            if last_processed >= 0:
                stale_keys = (
                    self._summaries.scan(pending_commits)
                    .select(*ENROLMENT_KEY)
                    .distinct()
                )
                summaries = summaries.join(stale_keys, ENROLMENT_KEY, "left_semi")
            summaries = summaries.withColumn(
                "new_rows", F.expr("if(file_id IS NULL, 0, num_rows)")
            )
            merged = merge_summaries(summaries, ["new_rows"])
            updates = compute_features_from_summaries(
                merged, self.cutoff_day, sums=["new_rows"]
            )
            self._features.upsert(updates, pending_commits[-1].number)
        return self._features.read()
