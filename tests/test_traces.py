"""Check a synthetic model's metrics after each tree against a reference with one row per application and tree."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models import traces
from riskloom.models.ensembles import NO_FEATURE, NODE_DTYPE, TreeEnsemble
from riskloom.operators.curves import RANKING_METRICS, compute_threshold_curve
from riskloom.operators.frames import aggregate


@pytest.fixture(scope="module")
def stumps() -> TreeEnsemble:
    nodes = np.zeros((6, 4), NODE_DTYPE)
    for tree_no, (threshold, left, right) in enumerate(
        np.random.default_rng(1).normal(size=(6, 3))
    ):
        nodes[tree_no, 1:] = [
            (True, tree_no % 3, threshold, 2, 1),
            (True, NO_FEATURE, left, 1, 0),
            (True, NO_FEATURE, right, 1, 0),
        ]
    return TreeEnsemble(nodes)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(400) < 0.2).astype(np.int32)
    features = rng.normal(size=(400, 3)).tolist()
    return spark.createDataFrame(
        pa.table(
            {"is_default": labels, "point": features, "split": ["train", "test"] * 200}
        )
    )


@pytest.mark.parametrize(
    "band_rows, among", [(10**6, "true"), (70, "true"), (70, "is_default = 0")]
)
def test_auc_is_exact_across_bands_and_ties(
    stumps, rows, monkeypatch, band_rows, among
):
    monkeypatch.setattr(traces, "_ROWS_PER_BAND", band_rows)
    curve_df = compute_threshold_curve(
        stumps.by_tree(rows.filter(among), "is_default").withColumnRenamed(
            "margin", "score"
        ),
        ["tree_no"],
    )
    expected = aggregate(
        curve_df,
        ["tree_no"],
        auc_roc=RANKING_METRICS["auc_roc"],
        auc_pr=RANKING_METRICS["auc_pr"],
    ).collect()
    actual = traces.auc_by_tree(stumps, rows.filter(among)).collect()
    np.testing.assert_allclose(
        np.array(sorted(actual), float), np.array(sorted(expected), float), rtol=1e-13
    )
