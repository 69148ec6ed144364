"""Tests that concurrent model fits share an executor memory budget."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.ml import Estimator

from riskloom.models.learners import Boosting, Logistic
from riskloom.runtime import run_per_key


@pytest.mark.parametrize(
    "room, patience, together", [(1, 1, False), (15_000, 1, False), (10**6, 60, True)]
)
def test_fits_run_concurrently_only_within_memory_budget(
    spark, monkeypatch, room, patience, together
):
    session = spark.newSession()
    barrier = threading.Barrier(2)
    overlapped = []
    session.conf.set("spark.riskloom.fitBytes", str(room))
    train_df = session.range(100).selectExpr(
        "int(id % 2) AS is_default", "array(double(id), 1D) AS point"
    )

    def fake_fit(estimator, df):
        try:
            barrier.wait(patience)
            overlapped.append(True)
        except threading.BrokenBarrierError:
            overlapped.append(False)
        return SimpleNamespace(summary=SimpleNamespace(totalIterations=1))

    monkeypatch.setattr(Estimator, "fit", fake_fit)
    classifiers = run_per_key(
        session, [Logistic(), Boosting()], lambda learner: learner.fit(train_df)
    )
    assert overlapped == [together] * 2
    assert [classifier.notes["rows"] for classifier in classifiers.values()] == [
        100,
        100,
    ]
