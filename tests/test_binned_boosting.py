"""Tests that histogram-based boosting on large tables builds the same trees as Spark ML, using synthetic data."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from riskloom.models import learners
from riskloom.models.examples import Examples, repartition_deterministically
from riskloom.models.learners import Boosting, Classifier, load_tree_ensemble
from riskloom.operators.frames import with_expressions
from riskloom.runtime import run_per_key
from riskloom.sources.outputs import Output
from tests.support import to_pandas_by_id

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def train(spark):
    """Training data with continuous, binary, integer-valued, sparse and constant features."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(NUM_ROWS, 7))
    x[:, 3], x[:, 4], x[:, 5], x[:, 6] = (
        x[:, 3] > 0.5,
        x[:, 4].round(),
        x[:, 5] * (x[:, 5] > 1),
        2,
    )
    margins = 0.3 * x[:, 0] * x[:, 1] + 0.4 * x[:, 2:6].sum(axis=1) - 1.5
    labels = (rng.random(NUM_ROWS) < 1 / (1 + np.exp(-margins))).astype(np.int32)
    table = pa.table(
        {
            "application_id": np.arange(NUM_ROWS),
            "is_default": labels,
            "point": x.tolist(),
        }
    )
    return repartition_deterministically(spark.createDataFrame(table), NUM_ROWS)


@pytest.fixture
def binned_only(monkeypatch):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("a large table was fitted row by row"),
    )


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(trees=10, depth=3, learning_rate=0.2),
        Boosting(
            trees=2, most_leaves=31, row_share=1.0, feature_share=1.0, default_weight=1
        ),
        Boosting(trees=2, depth=8, row_share=0.5, leaf_rows=200, default_weight=20),
    ],
    ids=["drawn", "small", "deep"],
)
def test_binned_fit_matches_spark_ml_without_calling_gbt_fit(
    spark, train, learner, binned_only, monkeypatch, tmp_path
):
    output = Output(spark, str(tmp_path))
    monkeypatch.setattr("riskloom.models.histograms._ROWS_WORTH_A_TASK", NUM_ROWS // 2)
    learner.fit(train, seed=7).save(output.section("binned"))
    monkeypatch.undo()
    monkeypatch.setattr(learners, "BINNED_FROM_ROWS", NUM_ROWS + 1)
    reference = learner.fit(train, seed=7)
    reference.save(output.section("plain"))

    actual, expected = (
        load_tree_ensemble(output.section(name)).nodes for name in ("binned", "plain")
    )
    np.testing.assert_array_equal(
        np.argwhere(actual["exists"]), np.argwhere(expected["exists"])
    )
    for field in ("feature", "cover", "value", "gain"):
        np.testing.assert_allclose(
            actual[field][actual["exists"]],
            expected[field][expected["exists"]],
            atol=1e-10,
        )

    binned = Classifier.load(output.section("binned"))
    np.testing.assert_allclose(
        binned.model.gain_shares(7), reference.model.featureImportances.toArray()
    )
    scores = (
        to_pandas_by_id(model.score(train).drop("point"))["score"]
        for model in (binned, reference)
    )
    np.testing.assert_allclose(*scores, rtol=1e-10)


def test_binned_fit_unpersists_cached_rdds(train, binned_only, monkeypatch):
    persisted_rdds, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or persist(rdd, level),
    )
    Boosting(trees=9, depth=1).fit(train)
    assert [rdd.is_cached for rdd in persisted_rdds] == [False, False]


def test_early_stopping_builds_each_tree_once(train, binned_only, monkeypatch):
    built_trees, grow_trees = [], learners.grow_trees

    def spy_grow_trees(*args):
        for tree in grow_trees(*args):
            built_trees.append(tree)
            yield tree

    monkeypatch.setattr(learners, "grow_trees", spy_grow_trees)
    learner = Boosting(trees=6, depth=3, row_share=1.0, feature_share=1.0)
    classifier = learner.fit_while_gaining(train, train, patience=1)
    assert classifier.notes["trees"] == len(built_trees) == 6


def test_task_results_exclude_unused_bins(train, binned_only, monkeypatch):
    results, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: results.append(collect(rdd)) or results[-1]
    )
    flags = ", ".join(f"double(point[0] > {i / 10})" for i in range(20))
    Boosting(trees=1, depth=1).fit(
        train.selectExpr("is_default", f"array(point[2], {flags}) AS point")
    )
    assert len(results) == 1 and len(pickle.dumps(results)) < 2 * 3 * 8 * (32 + 20 * 2)


def test_binned_fit_counts_rows_once(train, binned_only, monkeypatch):
    results, collect = [], type(train).collect
    monkeypatch.setattr(
        type(train), "collect", lambda df: results.append(collect(df)) or results[-1]
    )
    Boosting(trees=1, depth=1).fit(train)
    assert sum(NUM_ROWS in map(sum, zip(*rows)) for rows in results) == 1


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record each RDD.collect call, one per pass over the binned blocks."""
    calls, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: calls.append(rdd) or collect(rdd))
    return calls


@pytest.fixture
def examples(train, binned_only, monkeypatch) -> Examples:
    monkeypatch.setattr(learners, "BINNED_FROM_ROWS", NUM_ROWS // 2)
    df = train.selectExpr(
        "*", "'train' AS split", "int(application_id % 5 + 1) AS fold"
    )
    return Examples(df, list("abcdefg"), list("abcdefg"), {})


@pytest.mark.parametrize("room", [10**9, 10**7], ids=["all_at_once", "two_at_once"])
def test_batched_fits_match_individual_fits(spark, examples, room, monkeypatch):
    monkeypatch.setattr(
        "riskloom.models.caching._BYTES_PER_CORE",
        room // spark.sparkContext.defaultParallelism,
    )
    monkeypatch.setattr("riskloom.models.histograms._ROWS_WORTH_A_TASK", NUM_ROWS // 2)
    monkeypatch.setattr("riskloom.models.bins._BLOCK_ROWS", NUM_ROWS // 6)
    learner = Boosting(trees=9, depth=3, leaf_rows=8000)
    conditions = ["fold != 1", "nullif(fold, 2) > 0", "application_id >= 25000"]
    batched = learner.fit_each(examples.train, conditions, seed=7)
    individual = run_per_key(
        spark,
        conditions,
        lambda condition: learner.fit(examples.train.where(condition), seed=7),
    )
    for actual, expected in zip(batched, individual.values(), strict=True):
        assert actual.noting(seconds=0).notes == expected.noting(seconds=0).notes
        for field in ("exists", "feature", "cover", "value", "gain"):
            np.testing.assert_allclose(
                actual.model.nodes[field], expected.model.nodes[field], rtol=1e-9
            )


@pytest.fixture
def sides(examples) -> Examples:
    return replace(
        examples,
        table=with_expressions(
            examples.table, split="IF(application_id < 1000, 'test', 'train')"
        ),
    )


def assert_same_trees(actual: Classifier, expected: Classifier) -> None:
    assert actual.noting(seconds=0).notes == expected.noting(seconds=0).notes
    for field in ("exists", "feature", "cover", "value", "gain"):
        np.testing.assert_allclose(
            actual.model.nodes[field], expected.model.nodes[field], rtol=1e-9
        )


def test_feature_subset_fits_on_shared_blocks_match_individual_fits(examples):
    learner = Boosting(trees=9, depth=3)
    subsets = {"most": list("bcdefg"), "few": list("adf")}
    feature_indices = {
        name: examples.places_of(features) for name, features in subsets.items()
    }
    batched = learners.fit_learners(
        dict.fromkeys(subsets, learner), examples.train, ["true"], 7, feature_indices
    )
    for name, features in subsets.items():
        assert_same_trees(
            batched[name][0],
            learner.fit(examples.restricted_to(features).train, seed=7),
        )


BOOSTING_CONFIGS = {
    "long": Boosting(trees=9, depth=1, learning_rate=0.2),
    "deep": Boosting(trees=2, depth=3, most_leaves=5, leaf_rows=200),
}
