"""Statistics over many numeric columns are computed without unpivoting to one row per cell."""

import re

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models.ensembles import NODE_DTYPE, TreeEnsemble
from riskloom.models.examples import Examples, assemble_features
from riskloom.operators.distributions import compute_distributions
from riskloom.operators.frames import melt, select_columns
from riskloom.operators.model_input import FeatureEncoder
from riskloom.plans import scoring
from riskloom.runtime import checkpoint
from riskloom.sources.outputs import Output
from riskloom.sources.tables import LOANS, read_table, table_path


@pytest.fixture
def unmelted(spark, monkeypatch):
    """Return a factory for multi-partition DataFrames and fail the test if `unpivot` is called."""
    monkeypatch.setattr(
        type(spark.range(0)),
        "unpivot",
        lambda *_: pytest.fail("a row was made of every cell"),
    )
    return lambda **columns: spark.createDataFrame(pa.table(columns)).repartition(3)


def test_quantiles_and_moments_are_merged_across_partitions(unmelted):
    values = 1e6 + np.random.default_rng(1).normal(size=1001)
    null_mask = np.arange(1001) % 7 == 0
    labels = np.arange(1001) % 2
    df = unmelted(
        full=values,
        gappy=pa.array(-values, mask=null_mask),
        empty=pa.nulls(1001, pa.float64()),
        hit=labels,
    )
    distributions = compute_distributions(
        df, ["full", "gappy", "empty"], parts=4, label="hit"
    )
    assert distributions["full"].cuts(4) == np.sort(values)[[250, 500, 750]].tolist()
    assert distributions["full"].squares_around(
        distributions["full"].mean
    ) == pytest.approx(1001 * values.var(), rel=1e-9)
    assert distributions["gappy"].median == pytest.approx(
        np.median(-values[~null_mask]), rel=1e-15
    )
    assert distributions["gappy"].buckets["positives"].sum() == labels[~null_mask].sum()
    assert [dist.missing for dist in distributions.values()] == [
        0,
        null_mask.sum(),
        1001,
    ]


@pytest.mark.parametrize("own, limit", [(None, "8000"), ("20000", "20000")])
def test_reading_applications_sets_huge_method_limit_if_unset(
    spark, tmp_path, own, limit
):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(conf_key)
    if own:
        session.conf.set(conf_key, own)
    session.range(1).write.parquet(table_path(str(tmp_path), LOANS))
    assert read_table(session, str(tmp_path), LOANS).count() == 1
    assert session.conf.get(conf_key) == limit


def test_encoded_features_pass_through_lookup_joins_as_arrays(spark, capsys):
    numeric_exprs = {f"measure_{i}": f"double(id % {i + 2})" for i in range(12)}
    key_exprs = {
        "application_id": "id",
        "fold": "int(id % 5 + 1)",
        "is_default": "int(id % 3 = 0)",
    }
    df = checkpoint(
        select_columns(
            spark.range(60),
            **key_exprs,
            client_occupation="string(id % 4)",
            **numeric_exprs,
        )
    )
    encoded_df = FeatureEncoder.fit(
        df, ["client_occupation", *numeric_exprs]
    ).transform(df, "fold")
    encoded_df.explain("formatted")
    post_join_match = re.search(
        r"Join condition: None.*?Input \[(\d+)\]", capsys.readouterr().out, re.DOTALL
    )
    assert int(post_join_match[1]) < len(numeric_exprs)
    assert encoded_df.columns == df.columns
    assert [row.measure_0 for row in encoded_df.sort("application_id").collect()] == [
        -1,
        1,
    ] * 30


def test_feature_vectors_are_stored_as_floats_and_read_as_doubles(spark, monkeypatch):
    checkpoint_inputs = []
    monkeypatch.setattr(
        "riskloom.models.examples.checkpoint",
        lambda df: checkpoint_inputs.append(df) or checkpoint(df),
    )
    key_exprs = {
        "application_id": "id",
        "split": "'train'",
        "fold": "1",
        "is_default": "int(id % 2)",
    }
    encoded_df = select_columns(
        spark.range(5), **key_exprs, third="id / 3", huge="id * 1E300D"
    )
    vectors_df = Examples.of(
        encoded_df, {"third": "third", "huge": "huge"}
    ).table.select("point")
    assert [dict(df.dtypes)["point"] for df in (*checkpoint_inputs, vectors_df)] == [
        "array<float>",
        "array<double>",
    ]
    assert (
        vectors_df.collect()
        == select_columns(
            encoded_df, point=assemble_features(["third", "huge"])
        ).collect()
    )


def test_exact_quantiles_scan_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = select_columns(spark.range(1001), close="1E6D + id", same="1D").mapInArrow(
        count_rows, "close double, same double"
    )
    distributions = compute_distributions(
        df.coalesce(1), ["close", "same"], parts=2, label="1"
    )
    assert distributions["close"].median == 1e6 + 500
    assert distributions["same"].buckets[["rows", "positives"]].to_numpy().tolist() == [
        [1001, 1001]
    ]
    assert rows_read.value == 1001


def test_mean_contributions_are_aggregated_before_unpivot(spark, monkeypatch, tmp_path):
    melt_inputs = []
    monkeypatch.setattr(
        scoring,
        "melt",
        lambda df, *args, **kwargs: melt_inputs.append(df) or melt(df, *args, **kwargs),
    )
    stump = np.array(
        [
            [
                (False, 0, 0, 0, 0),
                (True, 0, 5, 10, 1),
                (True, -1, -1, 5, 0),
                (True, -1, 1, 5, 0),
            ]
        ],
        NODE_DTYPE,
    )
    input_df = select_columns(
        spark.range(10), application_id="id", **{"a.b": "id", "idle": "0"}
    )
    features = ["a.b", "idle"]
    nodes_df = TreeEnsemble(stump).node_table(spark, "stump", features)
    importance_df = scoring.write_inspection(
        nodes_df, input_df, features, Output(spark, str(tmp_path))
    )
    assert dict(
        importance_df.select("feature", "mean_abs_contribution").collect()
    ) == pytest.approx({"a.b": 1, "idle": 0})
    assert [df.count() for df in melt_inputs] == [1]


@pytest.fixture
def widths(spark, monkeypatch) -> list[int]:
    """Record the column count of each DataFrame passed to Python through `mapInArrow`."""
    column_counts, df_class = [], type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: column_counts.append(len(df.columns))
        or original_map_in_arrow(df, *args),
    )
    return column_counts


def test_exact_quantiles_pack_columns_into_one_array(spark, widths):
    columns = {f"x{i}": f"IF(id < {2 * i}, NULL, id * {i + 1}D)" for i in range(20)}
    distributions = compute_distributions(
        select_columns(spark.range(101), **columns), list(columns), parts=2
    )
    assert widths[0] == 2
    assert [(dist.missing, dist.median) for dist in distributions.values()] == [
        (2 * i, (50 + i) * (i + 1)) for i in range(20)
    ]
