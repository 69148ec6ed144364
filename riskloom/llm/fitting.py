"""Fit a small model on a DataFrame of bounded size without collecting the data to the driver."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.memory import release_memory

Fitted = TypeVar("Fitted")


def fit_on_executor(df: DataFrame, fit: Callable[[pa.Table], Fitted]) -> Fitted:
    """Run `fit` on all rows in a single task and collect the result.

    `df` must fit in one task's memory, and the result must contain only plain values and arrays.
    """
    empty_table = to_arrow_schema(df.schema).empty_table()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield pa.record_batch(
                {
                    "fitted": [
                        pickle.dumps(fit(pa.Table.from_batches(non_empty_batches)))
                    ]
                }
            )
            release_memory()

    results = df.repartition(1).mapInArrow(fit_partition, "fitted binary").collect()
    return pickle.loads(results[0].fitted) if results else fit(empty_table)
