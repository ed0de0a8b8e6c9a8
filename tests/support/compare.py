"""Helpers for collecting and comparing Spark and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pacehouse.specifications import load_specification
from tests.support.rows import table_path


def query(source: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a source directory."""
    with duckdb.connect() as conn:
        pattern = table_path(source, "*")
        for path in pattern.parent.glob(pattern.name):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def run_specification(source: str | Path, name: str) -> pa.Table:
    """Run the named SQL specification in DuckDB to get the expected result."""
    return query(source, load_specification(name))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert all(
            map(_values_match, got, wanted)
        ), f"\n{actual.column_names}\n{got}\n{wanted}"
    assert actual.num_rows == expected.num_rows


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key that orders by exact values and uses floats only to break ties."""
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key + [(True, value) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
