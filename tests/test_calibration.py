"""Tests for isotonic calibration and AUC bounds against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import evaluation
from tests.support import compute_pairwise_auc, run_sql

SCORED_SQL = """
    SELECT DISTINCT application_id, model_name, score, is_default, strftime(scored_at, '%Y-%m') AS month
    FROM model_scores JOIN loan_applications USING (application_id) WHERE score BETWEEN 0 AND 1
"""


@pytest.fixture(scope="module")
def scored(awkward_tables) -> pd.DataFrame:
    return run_sql(SCORED_SQL, awkward_tables).to_pandas()


def brute_force_isotonic_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute the calibrated default rate for each score using the max-min formula for isotonic regression."""
    counts = (
        pdf.groupby("score")["is_default"]
        .agg(applications="size", defaults="sum")
        .reset_index()
    )
    cum_rows, cum_defaults = (
        np.r_[0, counts[name].cumsum()] for name in ("applications", "defaults")
    )
    rates = (cum_defaults[1:] - cum_defaults[:-1, None]) / np.maximum(
        cum_rows[1:] - cum_rows[:-1, None], 1
    )
    return counts.assign(
        calibrated_rate=[
            rates[: i + 1, i:].min(axis=1).max() for i in range(len(counts))
        ]
    )


def test_isotonic_map_matches_brute_force_fit(cluster_like, awkward_tables, scored):
    actual = (
        evaluation.fit_isotonic_map(cluster_like, awkward_tables)
        .orderBy("block_no")
        .toPandas()
    )
    assert set(actual["model_name"]) == set(scored["model_name"])
    for model, group in scored.groupby("model_name"):
        blocks = brute_force_isotonic_fit(group).groupby(
            "calibrated_rate", as_index=False
        )
        expected = blocks.agg(
            score_low=("score", "min"),
            score_high=("score", "max"),
            applications=("applications", "sum"),
            defaults=("defaults", "sum"),
        ).assign(block_no=lambda pdf: pdf.index + 1)
        np.testing.assert_array_equal(
            actual.loc[actual["model_name"] == model, expected.columns], expected
        )


def test_monthly_recalibration_fits_on_prior_months(
    cluster_like, awkward_tables, scored
):
    actual = {
        tuple(row[:2]): row[2:]
        for row in evaluation.monthly_recalibration(
            cluster_like, awkward_tables
        ).collect()
    }
    expected = {}
    for (model, month), group in scored.groupby(["model_name", "month"]):
        history = scored[(scored["model_name"] == model) & (scored["month"] < month)]
        if len(history):
            isotonic_map = brute_force_isotonic_fit(history)
            labels = group["is_default"]
            calibrated = np.interp(
                group["score"], isotonic_map["score"], isotonic_map["calibrated_rate"]
            )
            metrics = (
                group["score"],
                calibrated,
                labels,
                (group["score"] - labels) ** 2,
                (calibrated - labels) ** 2,
            )
            expected[model, month] = pytest.approx(
                (len(history), len(group), *map(np.mean, metrics)), abs=1e-10
            )
    assert actual == expected


def test_auc_bounds_hold_for_clustered_and_tied_scores(
    cluster_like, awkward_tables, scored
):
    bounds_by_model = {
        row.model_name: row
        for row in evaluation.approx_auc(cluster_like, awkward_tables).collect()
    }
    for model, group in scored.groupby("model_name"):
        bounds = bounds_by_model.pop(model)
        assert (bounds.applications, bounds.defaults) == (
            len(group),
            group["is_default"].sum(),
        )
        if group["is_default"].nunique() == 1:
            assert bounds.auc_low is bounds.auc_estimate is bounds.auc_high is None
        else:
            assert (
                bounds.auc_low - 1e-12
                <= compute_pairwise_auc(group["is_default"], group["score"])
                <= bounds.auc_high + 1e-12
            )
            assert (
                0
                <= bounds.auc_low
                <= bounds.auc_estimate
                <= bounds.auc_high
                <= min(1, bounds.auc_low + 0.002)
            )
    assert not bounds_by_model
