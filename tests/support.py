"""Shared test helpers."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(sql))


def run_concurrently(
    spark: SparkSession, keys: Iterable, action: Callable
) -> dict[object, Future]:
    """Run `action` for each key in a thread pool to save time. Exceptions are deferred until `Future.result()`."""
    with ThreadPoolExecutor(4) as pool:
        return {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_float_values = [
            repr(row[field.name])
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]

    rows = [
        {
            name: (
                value.timestamp().as_integer_ratio()
                if isinstance(value, datetime)
                else value
            )
            for name, value in row
        }
        for row in map(dict.items, table.to_pylist())
    ]
    return sorted(rows, key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-8, abs_tol=1e-10
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value and type(actual_row[name]) is type(
                    value
                ), (name, actual_row, expected_row)


def compute_pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute AUC as the fraction of all default/non-default pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def to_pandas_by_id(df) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, indexed and sorted by `application_id`."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return table.to_pandas().set_index("application_id").sort_index()
