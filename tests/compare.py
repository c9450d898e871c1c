"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillhouse.sources.parquet import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Register the input tables found in ``data_dir`` as views and run the query."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return pa.table(conn.sql(sql))


def sql_rows(sql: str, data_dir: Path) -> list[tuple]:
    """Run SQL and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that columns, types and rows match the SQL result, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = _split_exact_and_float_values(actual)
    expected_rows = _split_exact_and_float_values(expected)
    actual_exact, expected_exact = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    assert actual_exact == expected_exact, (
        f"{len(actual_rows)} rows, expected {len(expected_rows)}\n"
        f"unexpected: {list(actual_exact - expected_exact)[:3]}\n"
        f"missing: {list(expected_exact - actual_exact)[:3]}"
    )
    for (exact, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9
        ), exact


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "map" if pa.types.is_map(f.type) else str(f.type))
        for f in table.schema
    ]


def _split_exact_and_float_values(table: pa.Table) -> list[tuple[str, list]]:
    """Split each row into the repr of its non-float values and a list of its float values."""
    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    rows = []
    for row in table.to_pylist():
        exact = [v for k, v in row.items() if k not in float_columns]
        # Arrow returns maps as lists of entries, in no particular order.
        exact = [sorted(v) if isinstance(v, list) else v for v in exact]
        rows.append((repr(exact), [v for k, v in row.items() if k in float_columns]))
    return sorted(rows, key=lambda row: row[0])
