"""Ranking metrics, plus classification metrics and misclassification costs by score threshold.

The functions take scored applications with a `score` column and the label, and evaluate each
group of `keys` independently. All exact metrics are derived from a single cumulative threshold curve.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.metrics import (
    CLASSIFICATION_METRICS,
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    MisclassificationCosts,
)
from riskloom.functions.sql import flag, literal, value_or_null
from riskloom.operators.frames import aggregate, with_expressions, select_columns
from riskloom.operators.lookup import Lookup
from riskloom.operators.rates import RATE
from riskloom.operators.running import with_running_totals
from riskloom.runtime import checkpoint
from riskloom.schema import ID, LABEL

CLASS_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}

_PREVIOUS_PRECISION = (
    "coalesce(try_divide(tp - positives, tp - positives + fp - negatives), 1D)"
)

# Aggregates over a threshold curve. Ties get half weight in auc_roc, and auc_pr starts at recall 0, precision 1.
RANKING_METRICS = {
    "applications": "sum(positives + negatives)",
    "defaults": "sum(positives)",
    "auc_roc": "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives))",
    "auc_pr": f"try_divide(sum(positives * (tp / (tp + fp) + {_PREVIOUS_PRECISION}) / 2), sum(positives))",
    "average_precision": "try_divide(sum(positives * (tp / (tp + fp))), sum(positives))",
}


def join_outcomes(score_log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Join valid scores to known outcomes, deduplicating redelivered score records."""
    valid_df = with_expressions(
        score_log_df.filter("score >= 0 AND score <= 1"), score="score + 0D"
    )
    return valid_df.distinct().join(outcomes_df, ID)


def compute_threshold_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute tp, fp, fn and tn at each distinct score, predicting positive when score >= `threshold`.

    `positives` and `negatives` count the rows with exactly that score. `point_no` ranks thresholds in descending order.
    """
    counts_df = aggregate(
        with_expressions(scored_df, threshold="score"),
        [*keys, "threshold"],
        **CLASS_COUNTS,
    )
    cumulative_df = with_running_totals(
        counts_df,
        keys,
        [F.desc("threshold")],
        point_no="1",
        tp="positives",
        fp="negatives",
    )
    return select_columns(
        cumulative_df,
        *counts_df.columns,
        "point_no",
        "tp",
        "fp",
        fn="tp_total - tp",
        tn="fp_total - fp",
    )


def _exact_fraction(numerator: str, denominator: str) -> str:
    """Build SQL encoding a fraction <= 1 as two 18-digit integers, so that ratios of counts compare exactly."""
    scaled = f"CAST({numerator} AS DECIMAL(19)) * {10**18}BD"
    divisor = f"CAST({denominator} AS DECIMAL(19))"
    return f"{scaled} div {divisor}, ({scaled} % {divisor}) * {10**18}BD div {divisor}"


def operating_points(costs: MisclassificationCosts = DEFAULT_COSTS) -> dict[str, str]:
    """Return an aggregate expression per strategy that selects a curve point (threshold, tp, fp, fn, tn).

    Ties are broken by the lowest threshold.
    """

    def argmax_expr(objective: str, condition: str = "true") -> str:
        return f"max_by(struct(threshold, tp, fp, fn, tn), struct({objective}, -threshold)) FILTER (WHERE {condition})"

    predicted_positive = f"threshold >= {DEFAULT_THRESHOLD}D"
    standard_point = f"""named_struct(
        'threshold', {DEFAULT_THRESHOLD}D,
        'tp', sum(IF({predicted_positive}, positives, 0)), 'fp', sum(IF({predicted_positive}, negatives, 0)),
        'fn', sum(IF({predicted_positive}, 0, positives)), 'tn', sum(IF({predicted_positive}, 0, negatives)))"""
    return {
        "standard": standard_point,
        "cheapest": argmax_expr(f"-({costs.figures()['total_cost']})"),
        # An F-score can only increase at a threshold that adds a true positive, so skip the others.
        "best_f1": argmax_expr(
            _exact_fraction("2 * tp", "2 * tp + fp + fn"), condition="positives > 0"
        ),
        "balanced": argmax_expr(
            _exact_fraction("5 * tp", "5 * tp + 4 * fp + fn"), condition="positives > 0"
        ),
        "recall_70": argmax_expr("-abs(10 * tp - 7 * (tp + fn))"),
        "precision_30": f"coalesce({argmax_expr('tp', condition='10 * tp >= 3 * (tp + fp)')}, {standard_point})",
    }


def evaluate_strategies(
    curve_df: DataFrame,
    keys: Sequence[str],
    strategies: Sequence[str],
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Return ranking metrics, the operating point, classification metrics and costs per group and `strategy`."""
    point_exprs = operating_points(costs)
    selected_points_df = aggregate(
        curve_df,
        keys,
        **RANKING_METRICS,
        **{name: point_exprs[name] for name in strategies},
    )
    strategy_structs = ", ".join(
        f"named_struct('strategy', '{name}', 'point', {name})" for name in strategies
    )
    flattened_df = (
        selected_points_df.selectExpr(
            *keys, *RANKING_METRICS, f"inline(array({strategy_structs}))"
        )
        .select("*", "point.*")
        .drop("point")
    )
    return with_expressions(flattened_df, **CLASSIFICATION_METRICS, **costs.figures())


def cost_grid(
    scored_df: DataFrame,
    keys: Sequence[str],
    costs: MisclassificationCosts = DEFAULT_COSTS,
    grid_size: int = 1000,
) -> DataFrame:
    """Compute confusion counts, classification metrics and costs at evenly spaced thresholds from 0 to 1.

    `is_best` marks the lowest-cost threshold. Scores are aggregated per grid step, so only the grid is sorted.
    """
    last_index = grid_size - 1
    nearest_index = f"int(rint(score * {last_index}))"
    binned_df = with_expressions(
        scored_df,
        grid_no=f"{nearest_index} - {flag(f'score < {nearest_index} / {last_index}')}",
    )
    counts_df = checkpoint(aggregate(binned_df, [*keys, "grid_no"], **CLASS_COUNTS))
    grid_df = with_expressions(
        counts_df.select(*keys).distinct(),
        grid_no=f"explode(sequence(0, {last_index}))",
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative_window = f"OVER ({partition_by} ORDER BY grid_no DESC)"
    confusion_df = select_columns(
        grid_df.join(counts_df, [*keys, "grid_no"], "left").fillna(
            0, list(CLASS_COUNTS)
        ),
        *keys,
        "grid_no",
        threshold=f"grid_no / {last_index}",
        tp=f"sum(positives) {cumulative_window}",
        fp=f"sum(negatives) {cumulative_window}",
        fn=f"sum(positives) OVER ({partition_by}) - sum(positives) {cumulative_window}",
        tn=f"sum(negatives) OVER ({partition_by}) - sum(negatives) {cumulative_window}",
    )
    metrics_df = with_expressions(
        confusion_df, **CLASSIFICATION_METRICS, **costs.figures()
    )
    return with_expressions(
        metrics_df,
        is_best=f"row_number() OVER ({partition_by} ORDER BY total_cost, grid_no) = 1",
    )


def compute_calibration_curve(
    scored_df: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and default rate for each non-empty, equal-width, right-closed score bin."""
    bin_expr = " + ".join(
        [
            "1",
            *(
                flag(f"score > {literal(edge / num_bins)}")
                for edge in range(1, num_bins)
            ),
        ]
    )
    bins_df = aggregate(
        with_expressions(scored_df, bin_no=bin_expr),
        [*keys, "bin_no"],
        **RATE,
        mean_score="avg(score)",
    )
    return bins_df.select(
        *keys, "bin_no", "applications", "defaults", "mean_score", "default_rate"
    )


def auc_bounds(
    scored_df: DataFrame, keys: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Compute lower and upper AUC-ROC bounds per group, at most `tolerance` apart, without sorting the scores.

    Scores are counted in narrow log-odds buckets. The order of a default/non-default pair is unknown only when
    both fall in the same multi-valued bucket. Oversized buckets are split until few enough such pairs remain.
    """
    bound_exprs = {"low": "min(score)", "high": "max(score)"}
    bucketed_scores_df = with_expressions(
        scored_df, coarse="floor(512 * (ln(score + 1E-30) - ln(1 - score + 1E-30)))"
    )
    buckets_df = aggregate(
        bucketed_scores_df, [*keys, "coarse"], **CLASS_COUNTS, **bound_exprs
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    while True:
        pair_counts_df = with_expressions(
            buckets_df,
            pairs=f"double(sum(positives) OVER ({partition_by})) * sum(negatives) OVER ({partition_by})",
            ordered=f"double(positives) * (sum(negatives) OVER ({partition_by} ORDER BY low) - negatives / 2)",
            unknown="IF(low < high, double(positives) * negatives, 0)",
            share=f"try_divide(positives, sum(positives) OVER ({partition_by}))",
        )
        # Once no unresolved bucket holds over `tolerance` of the defaults, the share of unknown pairs is within it too.
        split_condition = f"unknown > 0 AND share > {tolerance / 2}D AND sum(unknown) OVER ({partition_by}) > {0.99 * tolerance}D * pairs"
        pair_counts_df = checkpoint(
            with_expressions(pair_counts_df, is_crowded=split_condition)
        )
        to_split_df = select_columns(
            pair_counts_df.filter("is_crowded"),
            *keys,
            "coarse",
            start="low",
            stop="high",
        )
        if to_split_df.isEmpty():
            break
        in_range_df = (
            Lookup.of(to_split_df)
            .join_to(bucketed_scores_df, [*keys, "coarse"])
            .filter("score >= start AND score <= stop")
        )
        rebucketed_df = with_expressions(
            in_range_df, part="floor((score - start) / (stop - start) * 1024)"
        )
        sub_buckets_df = aggregate(
            rebucketed_df,
            [*keys, "coarse", "start", "part"],
            **CLASS_COUNTS,
            **bound_exprs,
        )
        buckets_df = (
            pair_counts_df.filter("NOT is_crowded")
            .select(buckets_df.columns)
            .unionByName(sub_buckets_df.select(buckets_df.columns))
        )

    return aggregate(
        pair_counts_df,
        keys,
        applications=RANKING_METRICS["applications"],
        defaults=RANKING_METRICS["defaults"],
        auc_estimate="try_divide(sum(ordered), max(pairs))",
        auc_low="try_divide(sum(ordered - unknown / 2), max(pairs))",
        auc_high=value_or_null(
            "max(pairs) > 0", "least(1D, sum(ordered + unknown / 2) / max(pairs))"
        ),
    )
