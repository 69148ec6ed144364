"""Check model review metrics against brute-force calculations, using synthetic score logs."""

import numpy as np
import pytest

from riskloom.operators import review
from riskloom.operators.frames import create_small_dataframe
from riskloom.plans.inputs import cleaned_new
from riskloom.plans.review import adverse_action_reasons
from riskloom.plans.scoring import explain_tree_models
from riskloom.schema import NUMERIC_ATTRIBUTES

SCORED_SCHEMA = "application_id long, model_name string, score double, is_default int"


def test_paired_auc_test_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    labels = rng.random(300) < 0.3
    scores = {
        name: np.round((labels * signal + rng.random(300)) / 2, 1)
        for name, signal in (("a", 0.6), ("b", 0.1))
    }
    rows = [
        (i, name, float(score), int(labels[i]))
        for name in scores
        for i, score in enumerate(scores[name])
    ]
    rows += [(900, "a", 0.0, 1), (0, "c", 0.5, int(labels[0]))]
    comparisons = review.compute_auc_differences(
        create_small_dataframe(spark, rows, SCORED_SCHEMA), 0.95
    ).collect()
    by_pair = {(row.model_1, row.model_2): row for row in comparisons}

    wins_a, wins_b = (
        (np.sign(y_score[labels][:, None] - y_score[~labels]) + 1) / 2
        for y_score in scores.values()
    )
    variance = sum(
        means.var(ddof=1) / len(means)
        for means in ((wins_a - wins_b).mean(axis) for axis in (0, 1))
    )
    a_vs_b = by_pair["a", "b"]
    assert (a_vs_b.auc_1, a_vs_b.auc_2, a_vs_b.standard_error) == pytest.approx(
        (wins_a.mean(), wins_b.mean(), variance**0.5)
    )
    assert a_vs_b.applications == 300 and a_vs_b.is_significant
    assert by_pair["a", "c"].auc_1 is None and by_pair["a", "c"].is_significant is None


def test_small_and_null_groups_are_not_used_as_reference_or_flagged(spark):
    approval_counts = {
        "x": (8, 10),
        "y": (5, 10),
        "tiny": (2, 2),
        "few": (0, 2),
        None: (0, 10),
    }
    rows = [
        (0, "m", float(i >= approved), i % 2, level)
        for level, (approved, size) in approval_counts.items()
        for i in range(size)
    ]
    metrics = review.compute_fairness_metrics(
        create_small_dataframe(spark, rows, f"{SCORED_SCHEMA}, kind string"),
        ["kind"],
        0.5,
        10,
    ).collect()
    assert {row.level: row.impact_ratio for row in metrics if row.is_adverse} == {
        "y": 5 / 8
    }


def test_empty_score_log_produces_empty_reports(spark):
    empty_df = create_small_dataframe(spark, [], SCORED_SCHEMA)
    reports = (
        review.compute_gains(empty_df),
        review.compute_swap_sets(empty_df, 0.5),
        review.compute_auc_differences(empty_df, 0.95),
    )
    assert all(report.isEmpty() for report in reports)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_adverse_action_reasons_are_top_contributions_of_flagged_applications(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    applications_by_id = {
        row.application_id: row for row in cleaned_new(spark, data_dir).collect()
    }
    expected = set()
    for row in explain_tree_models(spark, data_dir).filter("margin >= 0").collect():
        risk_factors = sorted(
            (-row[name], name) for name in NUMERIC_ATTRIBUTES if row[name] > 1e-12
        )
        for reason_no, (_, name) in enumerate(risk_factors[:4], 1):
            feature_value = applications_by_id[row.application_id][name]
            expected.add(
                (
                    row.application_id,
                    row.model_name,
                    reason_no,
                    name,
                    feature_value,
                    row[name],
                )
            )
    actual = adverse_action_reasons(spark, data_dir).drop("score").collect()
    assert (
        expected
        and len(actual) == len(expected)
        and set(map(tuple, actual)) == expected
    )
