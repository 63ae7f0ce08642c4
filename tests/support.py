"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START (midnight UTC)."""
    return START + timedelta(seconds=seconds)


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def deliver(source_dir: Path, schema: str, rows: Iterable[tuple]) -> str:
    """Write rows to a new Parquet file in a streaming source directory and return the directory path."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    return str(source_dir)


def make_message(
    topic: str,
    offset: int,
    seconds: float,
    value: dict | str | None,
    partition: int = 0,
) -> tuple:
    """Build a broker log record. Dict values are serialized as JSON."""
    return (
        topic,
        partition,
        offset,
        timestamp_at(seconds),
        None,
        json.dumps(value) if isinstance(value, dict) else value,
    )


def messages(
    topic: str, values: Iterable[dict | str | None], seconds_apart: float = 0
) -> list[tuple]:
    """Build broker log records with consecutive offsets in a single partition."""
    return [
        make_message(topic, offset, offset * seconds_apart, value)
        for offset, value in enumerate(values)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set Spark session configs, unsetting them on exit."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def collect_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result. Floats are compared with a relative tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = collect_sorted_tuples(actual.select(exact_cols + float_cols))
    expected_rows = collect_sorted_tuples(expected.select(exact_cols + float_cols))
    actual_counts, expected_counts = (
        Counter(row[: len(exact_cols)] for row in rows)
        for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{exact_cols}: unexpected {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        float_pairs = zip(
            actual_row[len(exact_cols) :], expected_row[len(exact_cols) :], strict=True
        )
        assert all(
            a == b or math.isclose(a, b, rel_tol=1e-12) for a, b in float_pairs
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, type_names))
