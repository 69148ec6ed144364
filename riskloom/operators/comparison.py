"""Statistical comparisons of applications: baseline vs. current drift, and defaults vs. non-defaults."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import flag, value_or_null
from riskloom.functions.statistics import chi_squared_sf
from riskloom.operators.distributions import LOW_CARDINALITY_LIMIT
from riskloom.operators.frames import (
    aggregate,
    collect_as_dicts,
    with_expressions,
    melt,
    select_columns,
    create_small_dataframe,
    union_all,
)
from riskloom.operators.running import with_running_totals
from riskloom.runtime import checkpoint
from riskloom.schema import LABEL

MIN_P_VALUE = 1e-9
_MIN_EXPECTED_COUNT = 5
_PERIOD_COUNT_EXPRS = {"past": "count_if(NOT is_new)", "new": "count_if(is_new)"}


def compute_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute per-column drift from `baseline_df` to `current_df` as (feature, bins, psi, unseen_rows, ks).

    Categorical columns, and numeric columns with at most ten distinct baseline values, get one bin per value.
    Other numeric columns are binned by baseline decile. Nulls get their own bin.

    `psi` is the population stability index, smoothed by adding 0.5 to every bin populated in either dataset.
    `unseen_rows` counts current rows in bins with no baseline rows. `ks` is the exact Kolmogorov-Smirnov
    statistic of the non-null numeric values. A single cumulative count over the distinct values provides
    both `ks` and the deciles.
    """
    columns = (*numeric_columns, *categorical_columns)
    combined_df = select_columns(baseline_df, *columns, is_new="false").union(
        select_columns(current_df, *columns, is_new="true")
    )

    def count_values(features: Sequence[str] | dict[str, str]) -> DataFrame:
        return aggregate(
            melt(combined_df, features, keep=["is_new"]),
            ["feature", "value"],
            **_PERIOD_COUNT_EXPRS,
        )

    value_counts_df = checkpoint(
        count_values({name: f"double({name})" for name in numeric_columns})
    )
    running_total_exprs = {
        "place": "1",
        "past_values": flag("past > 0"),
        "past_so_far": "past",
        "new_so_far": "new",
    }
    cumulative_df = with_running_totals(
        value_counts_df.filter("value IS NOT NULL"),
        ["feature"],
        ["value"],
        **running_total_exprs,
    )
    decile_expr = "least(9, 10 * (past_so_far - past) DIV past_so_far_total)"
    numeric_bins_df = aggregate(
        with_expressions(
            cumulative_df,
            bin=f"IF(past_values_total <= {LOW_CARDINALITY_LIMIT}, place, {decile_expr})",
        ),
        ["feature", "bin"],
        past="sum(past)",
        new="sum(new)",
        gap="max(abs(try_divide(past_so_far, past_so_far_total) - try_divide(new_so_far, new_so_far_total)))",
    )
    null_and_category_dfs = (
        value_counts_df.filter("value IS NULL"),
        count_values(categorical_columns),
    )
    bins_df = checkpoint(
        union_all(
            [
                numeric_bins_df.drop("bin"),
                *(
                    select_columns(df, "feature", *_PERIOD_COUNT_EXPRS, gap="NULL")
                    for df in null_and_category_dfs
                ),
            ]
        )
    )

    totals_df = aggregate(
        bins_df,
        ["feature"],
        **{
            f"{period}_size": f"sum({period}) + count(*) / 2"
            for period in _PERIOD_COUNT_EXPRS
        },
    )
    share_exprs = {
        f"{period}_share": f"({period} + 0.5D) / {period}_size"
        for period in _PERIOD_COUNT_EXPRS
    }
    drift_df = aggregate(
        with_expressions(
            bins_df.join(F.broadcast(totals_df), "feature"), **share_exprs
        ),
        ["feature"],
        bins="count(*)",
        psi="sum((new_share - past_share) * ln(new_share / past_share))",
        unseen_rows="sum(IF(past = 0, new, 0))",
        ks="max(gap)",
    )
    features_df = create_small_dataframe(
        baseline_df.sparkSession, zip(columns), "feature string"
    )
    return features_df.join(drift_df, "feature", "left").fillna(
        0, ["bins", "psi", "unseen_rows"]
    )


def run_independence_tests(
    labelled_df: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-square test of each categorical column against the label, ignoring null values.

    Returns (feature, present, levels, chi_square, p_value, cramers_v, sparse_levels). The three statistics are
    null unless there are at least two levels and both classes. `sparse_levels` counts levels with an expected
    count below five for either class, which makes the test unreliable.
    """
    melted_df = melt(labelled_df, categorical_columns, keep=[LABEL]).filter(
        "value IS NOT NULL"
    )
    level_counts_df = checkpoint(
        aggregate(melted_df, ["feature", "value"], n="count(*)", d=f"sum({LABEL})")
    )
    totals_df = aggregate(
        level_counts_df,
        ["feature"],
        present="sum(n)",
        defaults="sum(d)",
        rate="sum(d) / sum(n)",
    )
    minority_count_expr = "CAST(least(defaults, present - defaults) AS DECIMAL(19))"
    stats_df = aggregate(
        level_counts_df.join(F.broadcast(totals_df), "feature"),
        ["feature", "present"],
        levels="count(*)",
        chi_square=value_or_null(
            "count(*) > 1",
            "sum(try_divide(pow(d - n * rate, 2), n * rate * (1 - rate)))",
        ),
        sparse_levels=f"count_if(n * {minority_count_expr} < {_MIN_EXPECTED_COUNT} * present)",
    )

    def build_result_row(
        feature: str, present=0, levels=0, chi_square=None, sparse_levels=0
    ) -> tuple:
        if chi_square is None:
            return feature, present, levels, None, None, None, sparse_levels
        p_value = max(chi_squared_sf(chi_square, levels - 1), MIN_P_VALUE)
        return (
            feature,
            present,
            levels,
            chi_square,
            p_value,
            min(1.0, math.sqrt(chi_square / present)),
            sparse_levels,
        )

    stats_by_feature = {
        stats.pop("feature"): stats for stats in collect_as_dicts(stats_df)
    }
    return create_small_dataframe(
        labelled_df.sparkSession,
        [
            build_result_row(name, **stats_by_feature.get(name, {}))
            for name in categorical_columns
        ],
        "feature string, present bigint, levels bigint, chi_square double, p_value double, cramers_v double, "
        "sparse_levels bigint",
    )
