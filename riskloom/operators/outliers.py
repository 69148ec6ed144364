"""Outlier detection and capping based on the interquartile range (IQR)."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, value_or_null, quoted
from riskloom.operators.distributions import compute_distributions
from riskloom.operators.frames import with_expressions, create_small_dataframe, totals


@dataclass(frozen=True)
class OutlierBounds:
    """IQR bounds and outlier counts for one numeric column."""

    feature: str
    q1: float
    q3: float
    lower_bound: float
    upper_bound: float
    below: int
    above: int
    outlier_pct: float
    is_capped: bool


def compute_outlier_bounds(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = 1.5,
    max_outlier_pct: float = 0.1,
) -> list[OutlierBounds]:
    """Compute bounds `iqr_multiplier` IQRs beyond the quartiles for each column with more than ten distinct values.

    A column is marked for capping when more than `max_outlier_pct` percent of all rows fall outside its bounds.
    """
    distributions = compute_distributions(df, columns, parts=4)
    bounds_by_column = {}
    for name, dist in distributions.items():
        if not dist.is_discrete:
            q1, _, q3 = dist.cuts(4)
            bounds_by_column[name] = (
                q1,
                q3,
                q1 - iqr_multiplier * (q3 - q1),
                q3 + iqr_multiplier * (q3 - q1),
            )
    if not bounds_by_column:
        return []

    count_exprs = {}
    for name, (_, _, lower, upper) in bounds_by_column.items():
        count_exprs[name, "below"] = f"count_if({quoted(name)} < {literal(lower)})"
        count_exprs[name, "above"] = f"count_if({quoted(name)} > {literal(upper)})"
    outlier_counts = totals(df, count_exprs)

    outlier_bounds = []
    for name, bounds in bounds_by_column.items():
        below = outlier_counts[name, "below"]
        above = outlier_counts[name, "above"]
        outlier_pct = 100 * (below + above) / distributions[name].rows
        outlier_bounds.append(
            OutlierBounds(
                name, *bounds, below, above, outlier_pct, outlier_pct > max_outlier_pct
            )
        )
    return outlier_bounds


def cap(df: DataFrame, outlier_bounds: Sequence[OutlierBounds]) -> DataFrame:
    """Clip the columns marked for capping to their bounds, preserving nulls."""

    def build_clip_expr(bounds: OutlierBounds) -> str:
        column = quoted(bounds.feature)
        clipped = f"least(greatest({column}, {literal(bounds.lower_bound)}), {literal(bounds.upper_bound)})"
        return value_or_null(f"{column} IS NOT NULL", clipped)

    return with_expressions(
        df,
        **{
            bounds.feature: build_clip_expr(bounds)
            for bounds in outlier_bounds
            if bounds.is_capped
        },
    )


def build_outlier_report(
    spark: SparkSession, outlier_bounds: Sequence[OutlierBounds]
) -> DataFrame:
    """Build a report of bounds and outlier counts, with one row per feature."""
    return create_small_dataframe(
        spark,
        map(astuple, outlier_bounds),
        "feature string, q1 double, q3 double, lower_bound double, upper_bound double, "
        "below bigint, above bigint, outlier_pct double, is_capped boolean",
    )
