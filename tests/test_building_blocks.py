"""Edge-case tests for exact quantiles, running totals, lookup joins and SQL generation."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.functions.sql import balanced_sum, literal
from riskloom.operators import distributions as quantiles
from riskloom.operators.frames import collect_bounded, create_small_dataframe
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import with_running_totals
from riskloom.operators.summaries import approx_describe


@pytest.fixture(scope="module")
def hard_columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "crowded": 1e9 + rng.random(3001) * 1e-3,
        "vast": rng.choice([-1, 1], 3001) * 10 ** rng.uniform(-150, 150, 3001),
        "hot": np.where(rng.random(3001) < 1 / 3, 0.0, rng.normal(size=3001)),
        "ten_close_values": 1 + rng.integers(10, size=3001) * 1e-12,
        "eleven_close_values": 1 + rng.integers(11, size=3001) * 1e-12,
    }


@pytest.mark.parametrize("most_parts", [2**16, 32], ids=["two_passes", "more_passes"])
def test_deciles_are_exact(spark, hard_columns, monkeypatch, most_parts):
    monkeypatch.setattr(quantiles, "_MOST_PARTS", most_parts)
    actual = quantiles.compute_distributions(
        spark.createDataFrame(pa.table(hard_columns)), list(hard_columns), parts=10
    )
    for name, values in hard_columns.items():
        assert actual[name].cuts(10) == np.sort(values)[300:-1:300].tolist()
        assert actual[name].is_discrete == (name == "ten_close_values")


def test_distributions_handle_all_null_and_single_value_columns(spark):
    df = create_small_dataframe(
        spark, [(None, 2.5), (None, None)], "empty double, single double"
    )
    actual = quantiles.compute_distributions(df, df.columns, parts=4)
    assert (actual["empty"].missing, actual["empty"].mean, actual["empty"].cuts(4)) == (
        2,
        None,
        [None] * 3,
    )
    assert (
        actual["single"].missing,
        actual["single"].mean,
        actual["single"].cuts(4),
    ) == (1, 2.5, [2.5] * 3)


def test_approx_describe_is_within_error_bounds(spark, hard_columns):
    df = (
        spark.createDataFrame(pa.table(hard_columns))
        .selectExpr("*", "double(NULL) AS empty")
        .repartition(4)
    )
    profile = {row.feature: row for row in approx_describe(df, df.columns).collect()}
    assert tuple(profile["empty"]) == ("empty", 0, 0, None, None, None, None, None)
    for name, values in hard_columns.items():
        row = profile[name]
        assert (row.present, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.02)
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).mean() <= quantile + 0.001 and (
                values <= estimate
            ).mean() >= quantile - 0.001


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "whole_table"])
def test_running_totals_carry_across_partitions_for_skewed_key(cluster_like, keys):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(list("aaaabc"), 900),
            "at": range(900),
            "amount": rng.integers(9, size=900),
        }
    )
    totals_df = with_running_totals(
        cluster_like.createDataFrame(pa.table(pdf)), keys, ["at"], so_far="amount"
    )
    actual = totals_df.toArrow().sort_by("at").to_pandas()
    amounts = pdf.groupby(keys or np.zeros(900))["amount"]
    assert list(actual.columns.sort_values()) == [
        "amount",
        "at",
        "key",
        "so_far",
        "so_far_total",
    ]
    assert actual["so_far"].tolist() == amounts.cumsum().tolist()
    assert actual["so_far_total"].tolist() == amounts.transform("sum").tolist()


def test_large_lookup_skips_broadcast_and_splits_skewed_key(cluster_like):
    df = cluster_like.range(3000).selectExpr(
        "id AS application_id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup = Lookup.of(cluster_like.range(2000).selectExpr("id AS key", "-id AS found"))
    joined = (
        lookup.join_to(df, ["key"], "left")
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert not lookup.is_small
    assert sorted(joined["application_id"]) == list(range(3000))
    assert joined["found"].equals(
        (-joined["key"]).where(joined["key"] < 2000).rename("found")
    )
    assert joined.loc[joined["key"] == 0, "task"].nunique() > 1


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "back\\slash",
        "${spark.master}",
        "line\nbreak",
        "🚚",
        -7,
        0.1,
        5e-324,
        -math.inf,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_balanced_sum_avoids_deep_nesting(spark):
    assert spark.range(1, 2).selectExpr(
        balanced_sum(["double(id)"] * 2000), balanced_sum([])
    ).first() == (2000, 0)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
