"""Tests for the learners on synthetic data with known default probabilities."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from riskloom.models.examples import repartition_deterministically
from riskloom.models.learners import Boosting, Classifier, Logistic, load_tree_ensemble
from riskloom.models.trees import TreeModels
from riskloom.plans import scoring, training
from riskloom.plans.encoding_sql import standardize_sql
from riskloom.plans.inputs_sql import CLEANED_LOANS, CLEANED_NEW
from riskloom.sources.outputs import Output
from tests.support import compute_pairwise_auc, to_pandas_by_id, run_sql

FAST_BOOSTING_CONFIG = Boosting(
    trees=20, learning_rate=0.2, leaf_rows=20, default_weight=1
)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@pytest.fixture(scope="module")
def points(spark):
    """Train and test sets with quadratic and interaction effects that a linear model cannot capture."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(6000, 4))
    probs = sigmoid(1.5 * x[:, 0] ** 2 + 1.5 * x[:, 1] * (x[:, 0] > 0) - 3.5)
    labels = (rng.random(6000) < probs).astype(np.int32)
    table = pa.table(
        {
            "application_id": np.arange(6000),
            "is_default": labels,
            "chance": probs,
            "point": x.tolist(),
        }
    )
    df = spark.createDataFrame(table).coalesce(2).cache()
    return df.where("application_id < 4000"), df.where("application_id >= 4000")


@pytest.fixture(scope="module")
def boosted(points) -> Classifier:
    return replace(FAST_BOOSTING_CONFIG, most_leaves=31).fit(points[0])


def test_boosting_recovers_true_probabilities_on_holdout(points, boosted):
    scored = to_pandas_by_id(boosted.score(points[1]))
    assert (
        compute_pairwise_auc(scored["is_default"], scored["score"])
        > compute_pairwise_auc(scored["is_default"], scored["chance"]) - 0.03
    )
    assert (scored["score"] - scored["chance"]).abs().mean() < 0.06


def test_saved_model_and_node_table_reproduce_scores(spark, points, boosted, tmp_path):
    output = Output(spark, str(tmp_path))
    features = ["a", "b", "c", "d"]
    boosted.save(output)
    scores = to_pandas_by_id(boosted.score(points[1]))["score"]
    assert to_pandas_by_id(Classifier.load(output).score(points[1]))["score"].equals(
        scores
    )

    nodes_df = load_tree_ensemble(output).node_table(spark, "boosted", features)
    test_df = points[1].selectExpr(
        "application_id", *(f"point[{i}] AS {name}" for i, name in enumerate(features))
    )
    np.testing.assert_allclose(
        to_pandas_by_id(TreeModels.load(nodes_df, features).score(test_df))["score"],
        scores,
        atol=1e-12,
    )

    nodes_pdf = nodes_df.toPandas()
    leaf_counts = nodes_pdf[nodes_pdf["feature"] == "leaf"].groupby("tree_no").size()
    assert (
        len(leaf_counts) == boosted.notes["trees"] == 20
        and 16 < leaf_counts.max() <= 31
    )
    assert [
        count for _, count in load_tree_ensemble(output).shapes()
    ] == leaf_counts.tolist()
    gains = nodes_pdf.groupby("feature")["gain"].sum()[features]
    np.testing.assert_allclose(
        boosted.model.featureImportances.toArray(), gains / gains.sum()
    )


def test_each_tree_fits_residuals_on_all_rows(spark, points, tmp_path):
    output = Output(spark, str(tmp_path))
    replace(
        FAST_BOOSTING_CONFIG, trees=4, depth=2, row_share=1.0, feature_share=1.0
    ).fit(points[0]).save(output)
    ensemble = load_tree_ensemble(output)
    assert (
        ensemble.nodes["cover"][:, 1].tolist()
        == [4000] * 4
        == [output.read_json("notes")["rows"]] * 4
    )
    assert len({tree.tobytes() for tree in ensemble.nodes}) == 4

    scored = to_pandas_by_id(ensemble.with_margins(points[0]))
    margins = np.stack(scored["margins"])
    for tree in (1, 2, 3):
        step = margins[:, tree] - margins[:, tree - 1]
        residuals = scored["is_default"] - sigmoid(margins[:, tree - 1])
        np.testing.assert_allclose(
            step,
            8 * 0.2 * residuals.groupby(step.round(10)).transform("mean"),
            atol=1e-9,
        )


def test_scores_are_independent_of_row_order_partitioning_and_core_count(
    points, monkeypatch
):
    def fit_and_score(df, num_cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        return to_pandas_by_id(
            replace(FAST_BOOSTING_CONFIG, trees=3)
            .fit(repartition_deterministically(df, 40_000))
            .score(points[1])
        )["score"]

    assert fit_and_score(points[0], 1).equals(
        fit_and_score(
            points[0].repartition(5, "chance").sortWithinPartitions("chance"), 64
        )
    )


def compute_pr_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    predictions = scores >= np.unique(scores)[::-1, None]
    true_positives = predictions @ labels
    return np.trapezoid(
        np.r_[1, true_positives / predictions.sum(axis=1)],
        np.r_[0, true_positives / labels.sum()],
    )


def test_early_stopping_keeps_trees_up_to_best_pr_auc(spark, points, tmp_path):
    learner = replace(FAST_BOOSTING_CONFIG, trees=60, depth=2, learning_rate=0.6)
    output = Output(spark, str(tmp_path))
    early_stopped = learner.fit_while_gaining(*points, patience=3)
    learner.fit(points[0]).save(output.section("whole"))
    validation_pdf = to_pandas_by_id(
        load_tree_ensemble(output.section("whole")).with_margins(points[1])
    )
    margins = np.stack(validation_pdf["margins"]).T
    pr_aucs = [
        compute_pr_auc(validation_pdf["is_default"].to_numpy(), round_margins)
        for round_margins in margins
    ]
    stop_round = next(
        num_trees
        for num_trees in range(1, 61)
        if np.argmax(pr_aucs[:num_trees]) + 1 + 3 == num_trees
    )
    assert early_stopped.notes["trees"] == stop_round - 3 > 1

    early_stopped.save(output.section("stopped"))
    for model in (early_stopped, Classifier.load(output.section("stopped"))):
        np.testing.assert_allclose(
            to_pandas_by_id(model.score(points[1]))["score"],
            sigmoid(margins[stop_round - 4]),
            atol=1e-12,
        )


def test_boosting_stops_early_on_random_labels(points):
    label_expr = "int(pmod(hash(application_id), 5) = 0) AS is_default"
    train_df, validation_df = (
        df.selectExpr("application_id", label_expr, "point") for df in points
    )
    model = replace(
        FAST_BOOSTING_CONFIG, trees=500, depth=2, default_weight=None
    ).fit_while_gaining(train_df, validation_df, patience=8)
    assert model.notes["trees"] <= 60
    assert to_pandas_by_id(model.score(train_df))["score"].mean() == pytest.approx(
        0.5, abs=0.03
    )


@pytest.mark.parametrize(
    "learner", [FAST_BOOSTING_CONFIG, Logistic()], ids=["boosting", "logistic"]
)
def test_fit_rejects_single_class_data(points, learner):
    with pytest.raises(ValueError, match="both defaults and non-defaults"):
        learner.fit(points[0].where("is_default = 0"))


def test_logistic_coefficients_minimize_loss_and_reproduce_margins(
    spark, awkward_tables, tmp_path
):
    design = to_pandas_by_id(
        run_sql("FROM " + standardize_sql(CLEANED_LOANS), awkward_tables)
    ).assign(intercept=1.0)
    x = design.to_numpy()
    labels = to_pandas_by_id(run_sql("FROM loan_applications", awkward_tables))[
        "is_default"
    ].to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    ridge = np.diag(design.columns != "intercept")
    coefs = np.zeros(x.shape[1])
    for _ in range(200):
        probs = sigmoid(x @ coefs)
        hessian = (x.T * weights * probs * (1 - probs)) @ x + ridge
        coefs -= 0.5 * np.linalg.solve(
            hessian, x.T @ (weights * (probs - labels)) + ridge @ coefs
        )

    actual = dict(
        training.fit_logistic_regression(spark, awkward_tables, str(tmp_path)).collect()
    )
    assert actual == pytest.approx(dict(zip(design.columns, coefs)), abs=2e-5)
    assert actual["mobile_tag"] == 0

    new_design = to_pandas_by_id(
        run_sql("FROM " + standardize_sql(CLEANED_NEW), awkward_tables)
    ).assign(intercept=1.0)
    margins = to_pandas_by_id(
        scoring.score_with_linear_model(spark, awkward_tables, model_dir=str(tmp_path))
    )["margin"]
    np.testing.assert_allclose(
        margins, new_design @ [actual[name] for name in new_design.columns], atol=1e-7
    )
