"""Tests for categorical encoders, with helpers that recompute target encodings per row from the assigned folds."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.encoding import LevelEncoder, OneHotEncoder
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.model_input import TARGET_ENCODED_COLUMNS
from riskloom.plans import preparation_sql
from tests.support import to_pandas_by_id, run_sql


@pytest.fixture(scope="module")
def prepared(awkward_tables) -> pd.DataFrame:
    return to_pandas_by_id(run_sql(preparation_sql.FEATURE_TABLE, awkward_tables))


def smoothed_rate(level: str, levels: np.ndarray, labels: np.ndarray) -> float:
    prior = labels.mean()
    level_labels = labels[levels == level]
    if not len(level_labels) or not labels.var():
        return prior
    weight = (
        len(level_labels)
        * labels.var()
        / (len(level_labels) * labels.var() + level_labels.var())
    )
    return weight * level_labels.mean() + (1 - weight) * prior


def assert_cross_fitted(encoded: pd.DataFrame, source: pd.DataFrame) -> None:
    folds = encoded["fold"].to_numpy()
    labels = source["is_default"].to_numpy()
    for column in TARGET_ENCODED_COLUMNS:
        levels = source[column].fillna("missing").to_numpy()
        out_of_fold_masks = (~np.isnan(folds) & (folds != fold) for fold in folds)
        expected = [
            smoothed_rate(level, levels[mask], labels[mask])
            for level, mask in zip(levels, out_of_fold_masks)
        ]
        np.testing.assert_allclose(encoded[column], expected, atol=1e-12)


def test_dummy_list_supports_high_cardinality_columns(cluster_like):
    train_df = cluster_like.range(20_000).selectExpr(
        "string(id) AS many", "string(id % 2) AS two"
    )
    rows = [(1, "0", "0"), (2, "19999", "1"), (3, "20000", None)]
    new_df = create_small_dataframe(
        cluster_like, rows, "application_id long, many string, two string"
    )
    encoded_df = (
        LevelEncoder.fit(train_df, train_df.columns)
        .with_dummy_list(new_df, ["two", "many"])
        .drop("many", "two")
    )
    assert sorted(map(tuple, encoded_df.collect())) == [
        (1, ["many=0"], 0, 20_001),
        (2, ["many=19999", "two=1"], 0, 20_001),
        (3, [], 2, 20_001),
    ]


def test_one_hot_encoder_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="encode by target or frequency"):
        OneHotEncoder.fit(
            spark.range(20_000).selectExpr("string(id) AS level"), ["level"]
        )
