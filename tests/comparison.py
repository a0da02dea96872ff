"""Helpers for running DuckDB queries on a data directory and comparing tables in any row order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycourse.schemas import ENROLMENT_KEY, INPUT_TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, _describe_type(f.type)) for f in left.schema] == [
        (f.name, _describe_type(f.type)) for f in right.schema
    ]
    assert len(left) == len(right)
    double_columns = [
        field.name for field in left.schema if "double" in _describe_type(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in left.schema
        if field.name not in double_columns and not pa.types.is_list(field.type)
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        if name in double_columns:
            assert (
                left[name].is_null().to_pylist() == right[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                _to_numpy(left[name]),
                _to_numpy(right[name]),
                tolerance,
                tolerance,
                False,
                name,
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def index_by_key(
    table: DataFrame | pa.Table, key: Sequence[str] = ENROLMENT_KEY
) -> dict[Any, dict]:
    """Return the rows as a dict sorted by key, asserting that the key is unique."""
    records = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    by_key = {
        tuple(r[name] for name in key) if len(key) > 1 else r[key[0]]: r
        for r in records
    }
    assert len(by_key) == len(records)
    return dict(sorted(by_key.items()))


def _describe_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column.drop_null()
    )
    return values.to_numpy()
