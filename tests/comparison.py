"""Assertions that compare a DataFrame with expected rows or with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("scripts", "tx", "tx_steps", "tx_objects", "dump_lines", "run_catalog")


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _type_category(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_rows(df: DataFrame, *expected_rows: tuple) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual = df.toArrow()
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    _assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result in column names, order and types, and in rows (in any order)."""
    actual = df.toArrow()
    with open_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert [(field.name, _type_category(field.type)) for field in actual.schema] == [
        (field.name, _type_category(field.type)) for field in expected.schema
    ]
    _assert_same_rows(actual, expected)
