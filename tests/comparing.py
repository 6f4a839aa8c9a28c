"""Helpers for comparing Spark results with DuckDB and collecting rows independently of the local time zone."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps as naive UTC datetimes."""
    table = _strip_time_zones(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, nulls first."""
    return sorted(rows_of(result), key=_row_sort_key)


def sorted_records(result: DataFrame) -> list[dict]:
    """Return `sorted_rows` as dictionaries keyed by column name."""
    return [dict(zip(result.columns, row)) for row in sorted_rows(result)]


def at(text: str) -> datetime:
    """Parse an ISO timestamp for comparison with the output of `rows_of`."""
    return datetime.fromisoformat(text)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal regardless of order, comparing doubles with a tolerance of 1e-9."""
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that the schema and rows match a DuckDB query over the folder's tables, and return the row count."""
    with connect_duckdb(folder) as connection:
        expected = _strip_time_zones(connection.sql(sql).to_arrow_table())
    actual = _strip_time_zones(result)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(rows_of(actual), rows_of(expected))
    return actual.num_rows


def _strip_time_zones(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the rows being compared."""
    exact_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
