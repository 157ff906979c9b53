"""Helpers for comparing job results with reference SQL queries."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _to_comparable(value):
    if isinstance(value, float):
        # Round because the last digits of a floating-point sum depend on summation order.
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return repr(value) if isinstance(value, list | dict) else value


def to_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_to_comparable, column.to_pylist()) for column in table.columns))
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    assert _schema_signature(actual) == _schema_signature(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        assert_same_tables(result_df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_tables(
        actual_df.toArrow().select(expected_df.columns), expected_df.toArrow()
    )
