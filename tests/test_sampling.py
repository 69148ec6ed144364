"""Splits, folds and samples have exact sizes and depend only on IDs, labels and the seed."""

import math

import pytest

from riskloom.operators.frames import with_expressions
from riskloom.operators.sampling import exact_sample, build_split_expressions
from riskloom.plans import sampling
from tests.support import to_pandas_by_id


def make_labelled_df(spark, num_rows: int, num_defaults: int):
    return spark.range(num_rows).selectExpr(
        "id - 3 AS application_id", f"int(id < {num_defaults}) AS is_default"
    )


def assert_balanced_folds(pdf) -> None:
    for subset in (pdf, pdf[pdf["is_default"] == 0], pdf[pdf["is_default"] == 1]):
        fold_sizes = subset["fold"].value_counts().reindex(range(1, 6), fill_value=0)
        assert (
            fold_sizes.sum() == len(subset) and fold_sizes.max() - fold_sizes.min() <= 1
        )


@pytest.mark.parametrize(
    "rows, defaults", [(1, 1), (10, 0), (15, 7), (10, 5), (1003, 84)]
)
def test_splits_and_folds_have_exact_sizes(spark, rows, defaults):
    df = make_labelled_df(spark, rows, defaults)
    split_pdf = to_pandas_by_id(with_expressions(df, **build_split_expressions(df)))
    test_pdf = split_pdf[split_pdf["split"] == "test"]
    assert len(test_pdf) == math.ceil(rows / 5)
    assert test_pdf["is_default"].sum() == math.floor(
        len(test_pdf) * defaults / rows + 0.5
    )
    assert test_pdf["fold"].isna().all()
    assert_balanced_folds(split_pdf[split_pdf["split"] == "train"])


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    df = make_labelled_df(spark, 2000, 200)
    shuffled_df = df.repartition(7).sortWithinPartitions(
        "application_id", ascending=False
    )
    baseline_pdf = to_pandas_by_id(with_expressions(df, **build_split_expressions(df)))
    assert baseline_pdf.equals(
        to_pandas_by_id(
            with_expressions(shuffled_df, **build_split_expressions(shuffled_df))
        )
    )
    reseeded_pdf = to_pandas_by_id(
        with_expressions(df, **build_split_expressions(df, seed=43))
    )
    assert (
        (baseline_pdf["split"] == "test") & (reseeded_pdf["split"] == "test")
    ).mean() == pytest.approx(0.04, abs=0.015)
    assert (baseline_pdf["split"].iloc[1000:] == "test").mean() == pytest.approx(
        0.2, abs=0.03
    )


def test_split_and_fold_jobs_assign_every_row(spark, small_tables):
    assert to_pandas_by_id(sampling.stratified_split(spark, small_tables))[
        "split"
    ].value_counts().tolist() == [800, 200]
    assert_balanced_folds(
        to_pandas_by_id(sampling.stratified_folds(spark, small_tables))
    )


def test_sample_larger_than_table_returns_all_rows(spark):
    assert exact_sample(make_labelled_df(spark, 7, 1), 1000).count() == 7
