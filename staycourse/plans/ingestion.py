"""Jobs that ingest delivered CSV files and run data quality audits on the source tables.

Deliveries are read from the CSV files under `csv_dir` if given, otherwise from the data directory's
`csv_lines` table. If that table is missing, the data directory itself is read as CSV deliveries.
"""

from __future__ import annotations

from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.dropout import risk
from staycourse.features.click_store import ClickFeatureStore
from staycourse.plans.run import JobContext
from staycourse.schemas import SOURCE_TABLES
from staycourse.session import materialise, run_concurrently
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources import audits
from staycourse.sources.dataset import Dataset
from staycourse.sources.deliveries import (
    LINEAGE_COLUMNS,
    Deliveries,
    summarise_load,
    read_csv_folder,
)
from staycourse.sources.registrations import RegistrationTable
from staycourse.sources.updates import apply_deliveries
from staycourse.sources.workspace import Workspace


def ingest_csv_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load deliveries into the seven typed tables, quarantine bad lines and return a load summary.

    `tables` in the output directory can be used as the `data_dir` of any batch job. Each run
    overwrites the tables with a full load of all deliveries, so the job is idempotent.
    """
    workspace = Workspace(spark, output_dir)
    lines_df = _load_delivered_lines(Dataset(spark, data_dir), csv_dir, workspace)
    deliveries = Deliveries(lines_df).parsed(workspace)

    def load_table(table_name: str) -> DataFrame:
        return workspace.table(f"tables/{table_name}").replace(
            deliveries.rows(table_name, keep=())
        )

    load_tasks = (partial(load_table, table_name) for table_name in SOURCE_TABLES)
    rejected_df, *loaded_dfs = run_concurrently(
        spark, partial(_quarantine_rejected_lines, deliveries, workspace), *load_tasks
    )
    return summarise_load(
        lines_df, dict(zip(SOURCE_TABLES, loaded_dfs, strict=True)), rejected_df
    )


def csv_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Quarantine delivered lines that fail validation and return them with the rejection reason."""
    workspace = Workspace(spark, output_dir)
    lines_df = _load_delivered_lines(Dataset(spark, data_dir), csv_dir, workspace)
    return _quarantine_rejected_lines(Deliveries(lines_df), workspace)


def csv_student_rows(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Return delivered enrolments as typed rows with lineage columns (source file and line)."""
    lines_df = _load_delivered_lines(
        Dataset(spark, data_dir), csv_dir, Workspace(spark)
    )
    return Deliveries(lines_df).rows("student_info")


def merge_registration_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered registrations into the stored table, keeping the latest record per key."""
    table_name = "student_registration"
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table = RegistrationTable(spark, workspace.path("registrations"))
    validate = partial(_validate_deliveries, data, csv_dir, table_name, workspace)
    deliveries, _ = run_concurrently(
        spark, validate, partial(table.start, data[table_name])
    )
    table.apply(deliveries.rows(table_name, keep=["delivered_at", *LINEAGE_COLUMNS]))
    return table.read()


def refresh_click_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored click features with delivered clicks.

    Only the first run in an output directory reads the full click log. Later runs ingest only
    unprocessed files and recompute features only for the affected enrolments.
    """
    table_name = "student_vle"
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    store = ClickFeatureStore(
        spark, workspace.path("click_features"), settings.features.cutoff_day
    )
    validate = partial(_validate_deliveries, data, csv_dir, table_name, workspace)
    deliveries, _ = run_concurrently(
        spark, validate, partial(store.start, data[table_name])
    )
    store.apply(deliveries.rows(table_name, keep=["file_id"]))
    return store.features()


def apply_deliveries_and_rescore(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Merge deliveries into all seven tables, rescore all enrolments and return the risk changes.

    `updates/tables` in the output directory can be used as the `data_dir` of any batch job. Later
    runs in that output directory apply only unprocessed files. The input data is not modified.
    """
    baseline_run = JobContext(spark, data_dir, settings, output_dir, model_path)
    data = baseline_run.data.open(*SOURCE_TABLES)
    workspace = baseline_run.workspace
    model = copy(baseline_run.model)

    def update_and_rescore() -> DataFrame:
        updated_data_dir = apply_deliveries(
            data, _load_delivered_lines(data, csv_dir, workspace), workspace
        )
        updated_run = JobContext(spark, updated_data_dir, settings, workspace.root)
        updated_run.model = model
        return risk.outreach_state(
            updated_run.predictions, updated_run.data, model.settings
        )

    def score_baseline() -> DataFrame:
        return materialise(
            risk.outreach_state(baseline_run.scored(), data, model.settings)
        )

    return risk.risk_changes(
        *run_concurrently(spark, score_baseline, update_and_rescore)
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the seven source tables."""
    return audits.table_sizes(Dataset(spark, data_dir).open(*SOURCE_TABLES))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, infinite and empty values that feature engineering would fill with zero."""
    return audits.audit_missing_values(Dataset(spark, data_dir).open(*SOURCE_TABLES))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned and duplicate rows that feature engineering would drop or double-count."""
    return audits.audit_key_integrity(Dataset(spark, data_dir).open(*SOURCE_TABLES))


def _load_delivered_lines(
    data: Dataset, csv_dir: str | None, workspace: Workspace
) -> DataFrame:
    """Return delivered lines as a Parquet table; raw CSV lines are numbered and staged once."""
    if csv_dir is None and "csv_lines" in data:
        return data["csv_lines"]
    return workspace.table("csv_lines").replace(
        read_csv_folder(data.spark, csv_dir or data.folder)
    )


def _validate_deliveries(
    data: Dataset, csv_dir: str | None, table: str, workspace: Workspace
) -> Deliveries:
    """Quarantine the invalid lines for `table` and return the deliveries."""
    deliveries = Deliveries(_load_delivered_lines(data, csv_dir, workspace))
    _quarantine_rejected_lines(deliveries, workspace, table)
    return deliveries


def _quarantine_rejected_lines(
    deliveries: Deliveries, workspace: Workspace, table: str | None = None
) -> DataFrame:
    return workspace.table(f"quarantine/{table or 'all'}").replace(
        deliveries.rejected(table)
    )
