"""Check SHAP values against the mean marginal contribution over all feature permutations."""

from itertools import permutations, product

import numpy as np
import pytest

from riskloom.models.shapley import compute_shap_values
from riskloom.models.trees import TreeModels
from riskloom.operators.frames import create_small_dataframe
from riskloom.plans import scoring, scoring_sql
from riskloom.schema import NUMERIC_ATTRIBUTES
from riskloom.sources.outputs import get_published
from tests.support import run_sql

FEATURES = ["a", "b", "c", "d"]
NODE_SCHEMA = "model_name string, tree_no int, node_no int, feature string, node_value double, null_left boolean, cover double"


def generate_random_tree(
    rng: np.random.Generator, node_no: int = 1, cover: float = 1000.0
) -> dict[int, tuple]:
    """Generate a random tree up to six splits deep over four features, so that features repeat along a path."""
    if node_no >= 64 or (node_no > 1 and rng.random() < 0.2):
        return {node_no: ("leaf", rng.normal(), False, cover)}
    left_cover = cover * rng.uniform(0.05, 0.95)
    split = (
        str(rng.choice(FEATURES)),
        float(rng.integers(1, 3)),
        bool(rng.integers(2)),
        cover,
    )
    return (
        {node_no: split}
        | generate_random_tree(rng, 2 * node_no, left_cover)
        | generate_random_tree(rng, 2 * node_no + 1, cover - left_cover)
    )


def compute_conditional_expectation(
    tree: dict[int, tuple], observed: dict[str, float | None], node_no: int = 1
) -> float:
    feature, value, null_left, cover = tree[node_no]
    if feature == "leaf":
        return value
    if feature in observed:
        goes_left = (
            null_left if observed[feature] is None else observed[feature] < value
        )
        return compute_conditional_expectation(
            tree, observed, 2 * node_no + (not goes_left)
        )
    return (
        sum(
            tree[child][3] * compute_conditional_expectation(tree, observed, child)
            for child in (2 * node_no, 2 * node_no + 1)
        )
        / cover
    )


def test_shap_values_match_brute_force(spark):
    rng = np.random.default_rng(6)
    trees = [
        generate_random_tree(rng),
        generate_random_tree(rng),
        {1: ("leaf", 0.5, False, 9.0)},
    ]
    nodes = [
        ("model", tree_no, node_no, *node)
        for tree_no, tree in enumerate(trees)
        for node_no, node in tree.items()
    ]
    rows = list(product([None, 0.0, 1.0, 2.0], repeat=4))[::5]
    df = create_small_dataframe(
        spark,
        [(i, *row, 1.0) for i, row in enumerate(rows)],
        "application_id long, a double, b double, c double, d double, unused double",
    )
    models = TreeModels.load(
        create_small_dataframe(spark, nodes, NODE_SCHEMA), [*FEATURES, "unused"]
    )

    shap_rows = compute_shap_values(models, df).orderBy("application_id").collect()
    for values, actual in zip(rows, shap_rows, strict=True):
        expected = dict.fromkeys(FEATURES, 0.0)
        for order in permutations(zip(FEATURES, values)):
            coalition_values = [
                sum(
                    compute_conditional_expectation(tree, dict(order[:size]))
                    for tree in trees
                )
                for size in range(5)
            ]
            for (feature, _), contribution in zip(order, np.diff(coalition_values)):
                expected[feature] += contribution / 24
        assert actual[2:] == pytest.approx(
            (coalition_values[0], coalition_values[-1], *expected.values(), 0),
            abs=1e-12,
        )


def test_shap_values_and_feature_importance_of_saved_models(
    cluster_like, awkward_tables, tmp_path
):
    keys = ["model_name", "application_id"]
    attributes = list(NUMERIC_ATTRIBUTES)
    shap_pdf = (
        scoring.explain_tree_models(cluster_like, awkward_tables)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    margins = (
        run_sql(scoring_sql.TREE_SCORES, awkward_tables)
        .to_pandas()
        .set_index(keys)
        .sort_index()["margin"]
    )
    np.testing.assert_allclose(shap_pdf["margin"], margins, atol=1e-12)
    np.testing.assert_allclose(
        shap_pdf["base_value"] + shap_pdf[attributes].sum(axis=1), margins, atol=1e-12
    )

    importance_pdf = scoring.inspect_saved_tree_models(
        cluster_like, awkward_tables, str(tmp_path)
    ).toPandas()
    importance_pdf = importance_pdf.set_index(["model_name", "feature"]).sort_index()
    mean_abs_shap = (
        shap_pdf[attributes].abs().groupby("model_name").mean().stack().sort_index()
    )
    gains = (
        run_sql("FROM tree_model_nodes", awkward_tables)
        .to_pandas()
        .groupby(["model_name", "feature"])["gain"]
    )
    np.testing.assert_allclose(
        importance_pdf["mean_abs_contribution"], mean_abs_shap, atol=1e-12
    )
    np.testing.assert_allclose(
        importance_pdf[["splits", "mean_gain"]],
        gains.agg(["size", "mean"]).reindex(importance_pdf.index).fillna(0),
    )
    by_model = importance_pdf.groupby("model_name")
    np.testing.assert_array_equal(
        importance_pdf["gain_rank"],
        by_model["mean_gain"].rank(method="first", ascending=False),
    )
    np.testing.assert_allclose(by_model["gain_share"].sum(), 1)
    assert (
        get_published(cluster_like, str(tmp_path)).read("leading_correlations").count()
        == 3 * 15 * 14 // 2
    )


def test_adjacent_leaves_share_lookup_tables(spark, monkeypatch):
    splits = [
        ("model", 0, node, FEATURES[node % 4], node / 64, False, 1.0)
        for node in range(1, 64)
    ]
    leaves = [
        ("model", 0, node, "leaf", node / 100, False, 1.0) for node in range(64, 128)
    ]
    models = TreeModels.load(
        create_small_dataframe(spark, splits + leaves, NODE_SCHEMA), FEATURES
    )
    schema = "application_id long, a double, b double, c double, d double"
    df = create_small_dataframe(spark, [(1, 0.5, 0.2, None, 0.7)], schema)
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda tables: broadcast_values.append(tables) or original_broadcast(tables),
    )

    shared_result = compute_shap_values(models, df).first()
    monkeypatch.setattr("riskloom.models.shapley._SHARED_SPLITS", 0, raising=False)
    assert shared_result[2:] == pytest.approx(
        compute_shap_values(models, df).first()[2:], abs=1e-12
    )
    assert [len(tables["model"][1]) for tables in broadcast_values] == [16, 64]
