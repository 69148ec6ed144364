"""Limit concurrent Spark ML fits so that their cached training data fits in executor memory."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

FIT_BYTES_SETTING = "spark.riskloom.fitBytes"

_BYTES_PER_CORE = 256 * 2**20
# Per-row cache overhead: label, weight, running prediction and object headers.
_BYTES_PER_ROW = 96
# Per-row overhead of each additional model on the same data: its previous and updated running predictions.
_BYTES_PER_MODEL = 16

_BUDGET_CONDITION = threading.Condition()
_ACTIVE_RESERVATIONS: list[int] = []


def _estimate_size_and_budget(
    train: DataFrame, rows: int, feature_bytes: int, models: int
) -> tuple[int, int]:
    spark = train.sparkSession
    budget = int(
        spark.conf.get(
            FIT_BYTES_SETTING,
            str(_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )
    num_features = train.selectExpr("size(point)").first()[0]
    return (
        rows
        * (
            _BYTES_PER_ROW
            + _BYTES_PER_MODEL * (models - 1)
            + feature_bytes * num_features
        ),
        budget,
    )


def max_concurrent_fits(
    train: DataFrame, rows: int, feature_bytes: int, models: int = 1
) -> int:
    """Return how many fits with the given row and model counts can run concurrently within the memory budget."""
    size, budget = _estimate_size_and_budget(train, rows, feature_bytes, models)
    return max(1, budget // size)


@contextmanager
def room_to_cache(
    train: DataFrame, rows: int, feature_bytes: int, models: int = 1
) -> Iterator[None]:
    """Wait until these rows and those of the running fits are within `spark.riskloom.fitBytes` together.

    A fit that is larger than that by itself runs alone.
    """
    size, budget = _estimate_size_and_budget(train, rows, feature_bytes, models)
    with _BUDGET_CONDITION:
        _BUDGET_CONDITION.wait_for(
            lambda: not _ACTIVE_RESERVATIONS
            or sum(_ACTIVE_RESERVATIONS) + size <= budget
        )
        _ACTIVE_RESERVATIONS.append(size)
    try:
        yield
    finally:
        with _BUDGET_CONDITION:
            _ACTIVE_RESERVATIONS.remove(size)
            _BUDGET_CONDITION.notify_all()
