"""Helpers for comparing Spark results with plain Python values or DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.sources.dataset import SCHEMAS, table_path


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def list_report_files(folder: str) -> list[Path]:
    """Return the part files of a text report, sorted by name."""
    return sorted(Path(folder).glob("part-*"))


def read_report_lines(folder: str) -> list[str]:
    """Read the lines of a text report in part file order."""
    return [
        line
        for path in list_report_files(folder)
        for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_and_sort_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by their non-float values.

    Timestamps and dates are cast to integers because Python cannot represent year 0.
    """
    int_types = {pa.timestamp("us"): pa.int64(), pa.date32(): pa.int32()}
    arrays = (
        column.cast(int_types.get(_normalize_arrow_type(column.type), column.type))
        for column in table.columns
    )
    columns = [column.to_pylist() for column in arrays]
    return sorted(
        zip(*columns),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_types, expected_types = (
        [(f.name, _normalize_arrow_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert actual_types == expected_types, (actual_types, expected_types)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _normalize_and_sort_rows(actual), _normalize_and_sort_rows(expected)
    ):
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b, (
                actual_row,
                expected_row,
            )
