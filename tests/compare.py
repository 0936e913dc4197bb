"""Helpers to query a data directory with DuckDB and compare results regardless of row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopheat.definitions import inline_shared_views
from shopheat.schemas import TABLE_SCHEMAS
from shopheat.sources.tables import table_path


def run_sql(data_dir: str, sql: str, **extra_tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, to_arrow(table))
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str, **extra_tables: DataFrame) -> list[tuple]:
    """Return the sorted rows of a query that may reference the shared views and `extra_tables`."""
    return collect_sorted_rows(
        run_sql(data_dir, inline_shared_views(sql), **extra_tables)
    )


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""

    def sort_key(row: tuple) -> list[tuple]:
        return [(value is None, 0 if value is None else value) for value in row]

    columns = (column.to_pylist() for column in to_arrow(result).columns)
    return sorted(zip(*columns, strict=True), key=sort_key)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def make_timestamp(time_of_day: str, day: int = 1) -> datetime:
    """Build a timestamp on the given day of January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d}T{time_of_day}")
