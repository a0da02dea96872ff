"""A persisted registration table that is updated by upserting delivered corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.schemas import ENROLMENT_KEY
from staycourse.sources.tables import KeyedTable

_DATES_STRUCT = "struct(date_registration, date_unregistration)"
_VERSION_STRUCT = "struct(delivered_at, file_id, line_no)"
_NULL_VERSION = (
    "CAST(NULL AS struct<delivered_at: timestamp, file_id: bigint, line_no: int>)"
)


class RegistrationTable:
    """A registration table that keeps the latest delivered change for each enrolment.

    Each row stores the version of its last change, so upserts are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ENROLMENT_KEY)

    def start(self, registrations: DataFrame) -> None:
        """Initialise the table with the pre-delivery snapshot, unless it already exists."""
        if self._table.exists():
            return
        self._table.replace(
            registrations.selectExpr(
                *ENROLMENT_KEY,
                f"{_DATES_STRUCT} AS days",
                f"{_DATES_STRUCT} AS original",
                f"{_NULL_VERSION} AS stamp",
            )
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert registration rows, versioned by their `delivered_at`, `file_id` and `line_no`."""
        latest_changes = changes.groupBy(*ENROLMENT_KEY).agg(
            F.expr(
                f"max(struct({_VERSION_STRUCT} AS stamp, {_DATES_STRUCT} AS days)) AS latest"
            )
        )
        self._table.upsert(
            latest_changes.join(self._table.read(), ENROLMENT_KEY, "left")
            .filter("stamp IS NULL OR latest.stamp > stamp")
            .select(*ENROLMENT_KEY, "latest.days", "original", "latest.stamp")
        )

    def read(self) -> DataFrame:
        """Return the merged registrations, with each row's `status` relative to the initial snapshot."""
        status_expr = """CASE WHEN original IS NULL THEN 'inserted'
                         WHEN original <=> days THEN 'unchanged' ELSE 'updated' END AS status"""
        return self._table.read().selectExpr(*ENROLMENT_KEY, "days.*", status_expr)
