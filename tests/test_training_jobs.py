"""Training jobs run on the small tables report consistent metrics and write loadable outputs."""

import numpy as np
import pandas as pd
import pytest
from riskloom.models.learners import Boosting, load_tree_ensemble
from riskloom.plans import training
from riskloom.plans.inputs import load_loan_examples
from riskloom.sources.outputs import get_published
from riskloom.sources.tables import read_table
from tests.support import run_sql

MODELS = ["boosted", "boosted_small", "logistic"]
# These tests check relationships between metrics, which hold for any number of trees.
NUM_TREES = 6
PARAM_GRID = {"depth": (2, 3), "learning_rate": (0.05, 0.2), "trees": (2, 4)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("training")
    return lambda job: str(root / job.__name__)


@pytest.fixture(scope="module")
def sizes(small_tables) -> dict[str, int]:
    num_defaults = run_sql(
        "FROM loan_applications WHERE is_default = 1", small_tables
    ).num_rows
    num_test_defaults = int(num_defaults / 5 + 0.5)
    return {
        "test_defaults": num_test_defaults,
        "train_others": 800 - num_defaults + num_test_defaults,
    }


def assert_metrics_match_counts(metrics: pd.DataFrame, num_defaults) -> None:
    np.testing.assert_allclose(metrics["recall"], metrics["tp"] / num_defaults)
    np.testing.assert_allclose(
        metrics["precision"],
        (metrics["tp"] / (metrics["tp"] + metrics["fp"])).fillna(0),
    )
    np.testing.assert_allclose(
        metrics["f1"],
        2 * metrics["tp"] / (metrics["tp"] + metrics["fp"] + num_defaults),
    )


def find_min_cost_threshold(
    scored_pdf: pd.DataFrame, score_col: str
) -> tuple[int, float]:
    labels = scored_pdf["is_default"]
    scores = scored_pdf[score_col]
    return min(
        (
            315_000 * labels[scores < threshold].sum()
            + 1_000 * (1 - labels[scores >= threshold]).sum(),
            threshold,
        )
        for threshold in scores
    )


def test_reported_training_counts_match_fitted_model(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training,
        "ON_OVERSAMPLED",
        {"stump": Boosting(depth=0, row_share=1.0, default_weight=1)},
    )
    summary = training.train_balanced_boosting(
        spark, small_tables, str(tmp_path), trees=1
    ).first()
    root = load_tree_ensemble(
        get_published(spark, str(tmp_path)).section("models/stump")
    ).nodes[0, 1]
    assert root["cover"] == summary.train_rows > 800
    # The first tree's value is twice the mean label, with labels encoded as -1 and 1.
    assert root["value"] == pytest.approx(
        4 * summary.train_defaults / summary.train_rows - 2
    )
