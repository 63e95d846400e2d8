"""Helpers for comparing Spark results with reference queries in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starsift.schemas import TABLES
from starsift.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = result_df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    extra_rows = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing_rows = sorted((expected_rows - actual_rows).elements(), key=repr)
    assert len(extra_rows) == len(missing_rows), (extra_rows[:3], missing_rows[:3])
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, (actual_row, expected_row)


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    types = [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]
    return list(zip(table.column_names, types))


def _count_rows(table: pa.Table) -> Counter:
    columns = [
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))
