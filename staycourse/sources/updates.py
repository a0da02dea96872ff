"""Incremental updates to stored copies of the seven source tables from delivered files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.operators.frames import union_all
from staycourse.schemas import (
    COURSE_KEY,
    ENROLMENT_KEY,
    INPUT_TABLES,
    SOURCE_TABLES,
    Tables,
)
from staycourse.session import run_concurrently
from staycourse.sources.deliveries import LINE_COLUMNS, LINEAGE_COLUMNS, Deliveries
from staycourse.sources.tables import StoredTable
from staycourse.sources.workspace import Workspace

# The other two source tables are append-only logs with no primary key.
_PRIMARY_KEYS = {
    "courses": COURSE_KEY,
    "student_info": ENROLMENT_KEY,
    "student_registration": ENROLMENT_KEY,
    "vle": ["id_site"],
    "assessments": ["id_assessment"],
}
_VERSION_COLUMNS = ("delivered_at", *LINEAGE_COLUMNS)


def apply_deliveries(
    base_tables: Tables, lines: DataFrame, workspace: Workspace
) -> str:
    """Apply new deliveries to the workspace's tables and return the resulting data folder.

    Lines from new files are first staged as a numbered batch. Each output then processes the
    batches after its own last commit number, so an interruption at any point neither loses nor
    duplicates rows.
    """
    schema = f"{INPUT_TABLES['csv_lines'].toDDL()}, batch int"
    staging = StoredTable(workspace.spark, workspace.path("updates/lines"), schema)
    batch_id = staging.last_number(0) + 1
    staged_file_ids = staging.read().select("file_id").distinct()
    new_lines = lines.select(*LINE_COLUMNS).join(
        staged_file_ids, "file_id", "left_anti"
    )
    staging.append(new_lines.withColumn("batch", F.lit(batch_id)), batch_id)

    quarantine = workspace.table("quarantine/updates")
    outputs = {
        name: workspace.table(f"updates/tables/{name}") for name in SOURCE_TABLES
    }
    changelogs = {
        name: workspace.table(f"updates/changes/{name}") for name in _PRIMARY_KEYS
    }
    append_tables = [quarantine, *(outputs | changelogs).values()]
    pending = {
        last_id: Deliveries(staging.read().filter(f"batch > {last_id}")).parsed(
            Workspace(workspace.spark)
        )
        for last_id in {table.last_number(0) for table in append_tables}
    }

    def update_table(name: str) -> None:
        base_df, output = base_tables[name], outputs[name]
        if name in _PRIMARY_KEYS:
            rows = pending[changelogs[name].last_number(0)].rows(
                name, keep=_VERSION_COLUMNS
            )
            changelogs[name].append(rows, batch_id)
            output.replace(_upsert_changes(base_df, changelogs[name].read(), name))
            return
        if not output.exists():
            output.append(base_df, 0)
        rows = pending[output.last_number(0)].rows(name, keep=())
        output.append(union_all([base_df.limit(0), rows]), batch_id)

    rejected = pending[quarantine.last_number(0)].rejected()
    updates = (partial(update_table, name) for name in SOURCE_TABLES)
    run_concurrently(
        workspace.spark, partial(quarantine.append, rejected, batch_id), *updates
    )
    return workspace.path("updates/tables")


def _upsert_changes(base_df: DataFrame, changes_df: DataFrame, name: str) -> DataFrame:
    """Upsert the latest change for each primary key into `base_df`."""
    latest_expr = f"max_by(struct({', '.join(SOURCE_TABLES[name].names)}), struct({', '.join(_VERSION_COLUMNS)}))"
    latest = (
        changes_df.groupBy(*_PRIMARY_KEYS[name])
        .agg(F.expr(f"{latest_expr} AS latest"))
        .select("latest.*")
    )
    return union_all([base_df.join(latest, _PRIMARY_KEYS[name], "left_anti"), latest])
