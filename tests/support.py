"""Helpers for comparing results and reading the test tables without Spark."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellframe.jobs.tables import SCHEMAS

NAN = math.nan


def hours(offset: float) -> dt.datetime:
    """Return the timestamp ``offset`` hours after the base time of the test tables."""
    return dt.datetime(2024, 2, 10) + dt.timedelta(hours=offset)


def connect_duckdb(data_dir: str) -> Any:
    """Open an in-process DuckDB connection with each table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def rows_of(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. Null and NaN are treated as distinct values."""
    actual_rows = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _values_match(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert frame.columns == list(expected.columns)
    assert_rows(frame, expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    exact = [
        str(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded = [
        (
            (1, 0.0)
            if v is None
            else (2, 0.0) if v != v else (0, round(v + 1e-7 * math.pi, 5))
        )
        for v in row
        if v is None or isinstance(v, float)
    ]
    return exact, rounded


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return False


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and return the number of rows its scans output before filtering."""
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as an untruncated string."""
    frame.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return frame._jdf.queryExecution().executedPlan().toString()
