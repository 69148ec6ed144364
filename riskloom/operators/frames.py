"""Helpers for wide projections, named aggregations and small DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import quoted

_MAX_CELLS_PER_CHUNK = 2**22


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def select_columns(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select the given columns, followed by the named SQL expressions."""
    return df.selectExpr(*map(quoted, columns), *_alias_expressions(expressions))


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, preserving column order. All expressions are evaluated against the input columns."""
    projection = {name: quoted(name) for name in df.columns}
    projection.update(zip(expressions, _alias_expressions(expressions)))
    return df.selectExpr(*projection.values())


def aggregate(df: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the keys and compute the named SQL aggregates."""
    return df.groupBy(*map(quoted, keys)).agg(
        *map(F.expr, _alias_expressions(expressions))
    )


def totals(df: DataFrame, expressions: Mapping[Any, str]) -> dict[Any, Any]:
    """Compute global SQL aggregates in one pass and return them with the same keys as `expressions`."""
    row = df.selectExpr(
        *(f"{sql} AS _{i}" for i, sql in enumerate(expressions.values()))
    ).collect()[0]
    return dict(zip(expressions, row))


def get_latest_by_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row for each key that sorts last by the SQL expressions in `order_by`.

    Unlike a ranking window, this uses map-side partial aggregation, so it tolerates skewed keys.
    """
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_df = aggregate(
        df, keys, _row=f"max_by(struct({value_columns}), struct({', '.join(order_by)}))"
    )
    return latest_df.select(*keys, "_row.*")


def melt(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    keep: Sequence[str] = (),
    name: str = "feature",
    value: str = "value",
) -> DataFrame:
    """Unpivot columns, or named SQL expressions of the same type, into (name, value) rows.

    This lets one grouped aggregation cover all columns instead of scanning once per column.
    """
    if isinstance(columns, Mapping):
        df = select_columns(df, *keep, **columns)
    return df.unpivot(list(map(quoted, keep)), list(map(quoted, columns)), name, value)


def aggregate_per_feature(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    keep: Sequence[str] = (),
    **expressions: str,
) -> DataFrame:
    """Compute SQL aggregates over each column's non-null values, referenced as `value` in the expressions.

    Returns one row per column, with its name in `feature`. Columns with no non-null values get null aggregates.
    """
    stats_df = aggregate(
        melt(df, columns, keep).where("value IS NOT NULL"), ["feature"], **expressions
    )
    return create_small_dataframe(df.sparkSession, zip(columns), "feature string").join(
        stats_df, "feature", "left"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids a job and gives Spark size statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(
    df: DataFrame, max_rows: int, description: str
) -> list[dict[str, Any]]:
    """Collect a small DataFrame, such as a model. Raise rather than truncate if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).toArrow()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows.to_pylist()


def collect_as_dicts(report_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a report with one row per feature, model or class as a list of dicts."""
    return collect_bounded(report_df, 10**6, "lines in a report")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def columns_to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix with one row per input column and NaN for nulls."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def pack_array_expr(expressions: Iterable[str]) -> str:
    """Pack same-typed SQL expressions into an array, which transfers to Python much faster than separate columns."""
    return f"array({', '.join(expressions)})"


def unpack_to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert doubles packed by `pack_array_expr` to the `columns_to_matrix` layout. Requires at least one row."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T.copy()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], row_width: int | None = None
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of a few million values, so summaries are much smaller than their input.

    `row_width` is the number of values per row when they are packed with `pack_array_expr`.
    """
    buffer, num_values = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        num_values += batch.num_rows * (row_width or batch.num_columns)
        if num_values >= _MAX_CELLS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_values = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
