"""Tests for ordered target encoding across multiple slices of the sort order, using synthetic categories."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.encoding import ordered_target_encode
from riskloom.operators.sampling import SEED, ClassCounts, random_hash_expr


@pytest.mark.parametrize("slice_rows", [40, 1000])
def test_ordered_target_encoding_accumulates_across_slices_without_join(
    spark, monkeypatch, capsys, slice_rows
):
    monkeypatch.setattr(
        "riskloom.operators.encoding._ROWS_PER_SLICE", slice_rows, raising=False
    )
    input_df = spark.range(300).selectExpr(
        "id AS application_id",
        "int(id % 7 < 2) AS is_default",
        "string(nullif(id % 4, 0)) AS few",
        "id % 90 AS many",
    )
    encoded_df, encoder = ordered_target_encode(
        input_df, ["few", "many"], ClassCounts.of(input_df)
    )
    actual, source = (
        df.sort(F.expr(random_hash_expr("order", SEED))).toPandas()
        for df in (encoded_df, input_df)
    )
    for name in ("few", "many"):
        labels = source.groupby(name, dropna=False)["is_default"]
        expected = (labels.cumsum() - source["is_default"] + encoder.prior) / (
            labels.cumcount() + 1
        )
        np.testing.assert_array_equal(actual[name], expected)
    encoded_df.explain()
    assert "Join" not in capsys.readouterr().out
