"""Descriptive statistics of numeric columns whose values are finite or null."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    literal,
    value_or_null,
    quoted,
    conditional_string_array,
)
from riskloom.operators.distributions import (
    Distribution,
    Distributions,
    compute_distributions,
)
from riskloom.operators.frames import (
    aggregate,
    melt,
    aggregate_per_feature,
    select_columns,
    create_small_dataframe,
)
from riskloom.operators.running import ordered_list_expr, top_n_per_group
from riskloom.runtime import run_concurrently
from riskloom.schema import LABEL


def _sample_stddev(stats: Distribution) -> float | None:
    if stats.count < 2:
        return None
    return (
        0.0
        if stats.is_constant
        else math.sqrt(stats.squares_around(stats.mean) / (stats.count - 1))
    )


def describe(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Compute each column's count, missing percentage, mean, sample stddev, min, max and exact quartiles."""
    return build_summary_table(
        df.sparkSession, compute_distributions(df, columns, parts=4)
    )


def build_summary_table(spark: SparkSession, distributions: Distributions) -> DataFrame:
    """Build the `describe` output from distributions with precomputed quartiles."""
    rows = [
        (
            name,
            stats.count,
            100 * stats.missing / stats.rows if stats.rows else None,
            stats.mean,
            _sample_stddev(stats),
            stats.minimum,
            *stats.cuts(4),
            stats.maximum,
        )
        for name, stats in distributions.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, present bigint, missing_pct double, mean double, stddev double, "
        "min_value double, q1 double, median double, q3 double, max_value double",
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns in a single pass with mergeable sketches.

    Distinct counts have a standard error of about 0.4%, and quartiles a rank error of at most 0.05%.
    """
    approx_stats_df = aggregate_per_feature(
        df,
        columns,
        n="count(*)",
        different="hll_sketch_estimate(hll_sketch_agg(xxhash64(value), 16))",
        low="min(value)",
        quartiles="percentile_approx(value, array(0.25D, 0.5D, 0.75D), 2000)",
        high="max(value)",
    )
    return select_columns(
        approx_stats_df,
        "feature",
        present="coalesce(n, 0)",
        distinct_estimate="coalesce(least(different, n), 0)",
        min_value="low",
        q1="quartiles[0]",
        median="quartiles[1]",
        q3="quartiles[2]",
        max_value="high",
    )


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 50) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins. A constant column has one bin."""
    column_ranges = aggregate(
        melt(df, columns), ["feature"], low="min(value)", high="max(value)"
    ).collect()
    return compute_histograms_from_ranges(df, column_ranges, num_bins)


def compute_histograms_from_ranges(
    df: DataFrame, column_ranges: Iterable[tuple], num_bins: int = 50
) -> DataFrame:
    """Build the `histograms` output from precomputed (name, minimum, maximum) tuples."""
    ranges = {name: (low, high) for name, low, high in column_ranges if low is not None}

    def bin_index_expr(name: str, low: float, high: float) -> str:
        return f"floor(({quoted(name)} - {literal(low)}) * {num_bins} / {literal(high - low or 1.0)})"

    counts = Counter()
    if ranges:
        binned_df = melt(
            df, {name: bin_index_expr(name, *bounds) for name, bounds in ranges.items()}
        ).filter("value IS NOT NULL")
        for name, bin_idx, count in aggregate(
            binned_df, ["feature", "value"], n="count(*)"
        ).collect():
            counts[name, min(bin_idx, num_bins - 1)] += count
    rows = [
        (
            name,
            bin_idx,
            low + (high - low) * bin_idx / num_bins,
            low + (high - low) * (bin_idx + 1) / num_bins,
            counts[name, bin_idx],
        )
        for name, (low, high) in ranges.items()
        for bin_idx in range(num_bins if low < high else 1)
    ]
    schema = "feature string, bin_no int, bin_low double, bin_high double, applications bigint"
    return create_small_dataframe(df.sparkSession, rows, schema)


def compare_cohorts(cleaned_df: DataFrame, cohorts: Mapping[str, str]) -> DataFrame:
    """Compare income, employment tenure, default rate and most common occupations across cohorts.

    `cohorts` maps each cohort name to a SQL predicate. Cohorts may overlap.
    """
    cohort_exprs = {
        f"{cohort} {column}": value_or_null(condition, column)
        for cohort, condition in cohorts.items()
        for column in (LABEL, "client_income", "employed_days")
    }
    memberships_expr = conditional_string_array(
        (condition, literal(cohort)) for cohort, condition in cohorts.items()
    )
    members_df = select_columns(
        cleaned_df, "client_occupation", cohort=f"explode({memberships_expr})"
    ).dropna()
    counts_df = aggregate(members_df, ["cohort", "client_occupation"], n="count(*)")
    top_occupations_df = top_n_per_group(
        counts_df, ["cohort"], [F.desc("n"), "client_occupation"], 5
    )
    distributions, occupations = run_concurrently(
        cleaned_df.sparkSession,
        lambda: compute_distributions(cleaned_df, cohort_exprs, parts=2),
        lambda: dict(
            aggregate(
                top_occupations_df,
                ["cohort"],
                names=ordered_list_expr("client_occupation"),
            ).collect()
        ),
    )

    def build_row(cohort: str) -> tuple:
        labels, income, tenure = (
            distributions[f"{cohort} {column}"]
            for column in (LABEL, "client_income", "employed_days")
        )
        size_stats = (labels.count, 100 * labels.count / max(labels.rows, 1))
        income_stats = (income.mean, _sample_stddev(income), income.median)
        return (
            cohort,
            *size_stats,
            *income_stats,
            tenure.count,
            tenure.median,
            labels.mean,
            occupations.get(cohort, []),
        )

    return create_small_dataframe(
        cleaned_df.sparkSession,
        map(build_row, cohorts),
        "cohort string, applications bigint, share_pct double, income_mean double, income_stddev double, "
        "income_median double, with_employment bigint, employed_days_median double, default_rate double, "
        "top_occupations array<string>",
    )
