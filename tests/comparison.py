"""Compare Spark and DuckDB results, ignoring row order."""

from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from moodmill.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _sorted_rows(run_sql(data_dir, sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sorted_rows(df.toArrow())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, _kind(field.type)) for field in actual.schema] == [
        (field.name, _kind(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-14) if isinstance(v, float) else v
                for v in expected_row
            )


def _kind(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_kind(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        (tuple(map(strip_timezone, row)) for row in zip(*table.to_pydict().values())),
        key=sort_key,
    )
