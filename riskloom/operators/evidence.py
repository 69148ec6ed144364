"""Weight of evidence (WoE) and information value (IV) for scorecard development."""

from collections.abc import Iterator, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.distributions import Distribution, compute_distributions
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    melt,
    select_columns,
    create_small_dataframe,
)
from riskloom.operators.sampling import ClassCounts
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.schema import LABEL

_BIN_SCHEMA = "feature string, level string, bin_no int, up_to double, applications bigint, defaults bigint"

# Conventional information value thresholds for predictive strength (Siddiqi 2006).
_IV_STRENGTH_EXPR = """CASE WHEN information_value < 0.02 THEN 'none' WHEN information_value < 0.1 THEN 'weak'
                    WHEN information_value < 0.3 THEN 'medium' ELSE 'strong' END"""


def _build_numeric_bins(
    distribution: Distribution, total_defaults: int, num_bins: int
) -> Iterator[tuple]:
    """(number, upper end, rows, defaults) of a column's non-empty bins, then of its nulls."""
    if distribution.is_discrete:
        upper_bounds = distribution.buckets["high"].tolist()
        bins = distribution.buckets
    else:
        upper_bounds = sorted({*distribution.cuts(num_bins), distribution.maximum})
        bins = distribution.binned(upper_bounds[:-1])
    row_counts = bins["rows"].tolist()
    for bin_no, bin_stats in enumerate(
        compress(zip(upper_bounds, row_counts, bins["positives"].tolist()), row_counts),
        1,
    ):
        yield bin_no, *bin_stats
    if distribution.missing:
        yield None, None, distribution.missing, total_defaults - int(
            bins["positives"].sum()
        )


def compute_woe_by_bin(
    labelled_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Return one row per feature and non-empty bin, with the bin's `woe` and the feature's `information_value`.

    Categorical columns get one bin per `level`. Numeric columns are split at their exact quantiles, or at each
    value if there are at most ten distinct values. Numeric bins ascend with `bin_no`, and `up_to` is the inclusive
    upper bound. Nulls get a separate bin in which `level`, `bin_no` and `up_to` are all null.

    `woe` is ln(share of non-defaults / share of defaults), so it is positive for low-risk bins.
    Both class counts in every bin are smoothed by adding 0.5, which keeps it finite.
    """
    spark = labelled_df.sparkSession
    melted_df = melt(labelled_df, categorical_columns, keep=[LABEL], value="level")
    bin_exprs = {
        "bin_no": "int(NULL)",
        "up_to": "double(NULL)",
        "applications": "count(*)",
        "defaults": f"sum({LABEL})",
    }
    categorical_bins_df, distributions, class_counts = run_concurrently(
        spark,
        lambda: checkpoint(aggregate(melted_df, ["feature", "level"], **bin_exprs)),
        lambda: compute_distributions(labelled_df, numeric_columns, num_bins, LABEL),
        lambda: ClassCounts.of(labelled_df),
    )
    numeric_bin_rows = [
        (name, None, *row)
        for name in numeric_columns
        for row in _build_numeric_bins(
            distributions[name], class_counts.defaults, num_bins
        )
    ]
    bins_df = create_small_dataframe(spark, numeric_bin_rows, _BIN_SCHEMA).unionByName(
        categorical_bins_df
    )

    def with_feature_totals(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.join(F.broadcast(aggregate(df, ["feature"], **agg_exprs)), "feature")

    shares_df = with_expressions(
        with_feature_totals(bins_df, bins="count(*)"),
        safe=f"(applications - defaults + 0.5D) / ({class_counts.others} + bins / 2)",
        risky=f"(defaults + 0.5D) / ({class_counts.defaults} + bins / 2)",
    )
    woe_df = with_feature_totals(
        with_expressions(shares_df, woe="ln(safe / risky)"),
        information_value="sum((safe - risky) * woe)",
    )
    return select_columns(
        woe_df, *bins_df.columns, "woe", "information_value", strength=_IV_STRENGTH_EXPR
    )
