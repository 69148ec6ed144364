"""Pre-deployment model validation: gains tables, fairness metrics and pairwise model comparisons.

The functions take scored applications (application_id, model_name, score, label), unique by id and model name.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from riskloom.functions.metrics import confusion_counts
from riskloom.functions.sql import literal
from riskloom.operators.curves import compute_threshold_curve
from riskloom.operators.frames import aggregate, with_expressions, melt, select_columns
from riskloom.operators.lookup import Lookup
from riskloom.operators.rates import RATE
from riskloom.runtime import checkpoint
from riskloom.schema import ID, LABEL

MODEL_PAIR_KEYS = ["model_1", "model_2"]

# Four-fifths rule: a group whose approval rate is below this fraction of the highest group's rate needs review.
MIN_IMPACT_RATIO = 0.8


def compute_gains(scored_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute each model's lift and cumulative gains over equal-sized score bands, highest risk first.

    Tied scores all go to the band of the last tied row, so a band can be missing. `ks` is the maximum, over all
    thresholds, of the true positive rate minus the false positive rate, and is repeated on all of a model's rows.
    """
    total_expr = "(tp + fp + fn + tn)"
    curve_df = with_expressions(
        compute_threshold_curve(scored_df, ["model_name"]),
        band=f"int(({num_bands} * (tp + fp) - 1) DIV {total_expr} + 1)",
    )
    gains_df = aggregate(
        curve_df,
        ["model_name", "band"],
        lowest_score="min(threshold)",
        applications="sum(positives + negatives)",
        defaults="sum(positives)",
        lift=f"try_divide(sum(positives) / sum(positives + negatives), max((tp + fn) / {total_expr}))",
        reviewed_share=f"max((tp + fp) / {total_expr})",
        captured_share="max(try_divide(tp, tp + fn))",
        ks="max(try_divide(tp, tp + fn) - try_divide(fp, fp + tn))",
    )
    return with_expressions(gains_df, ks="max(ks) OVER (PARTITION BY model_name)")


def compute_fairness_metrics(
    scored_df: DataFrame, attributes: Sequence[str], threshold: float, min_rows: int
) -> DataFrame:
    """Compute approval and error rates per model, `attribute` and `level`. Attributes must be string columns.

    Scores below the threshold are approved. `impact_ratio` divides a level's approval rate by the highest among
    the attribute's non-null levels with at least `min_rows` applications; only those levels can be `is_adverse`.
    """
    keys = ["model_name", "attribute"]
    unpivoted_df = melt(
        scored_df,
        attributes,
        keep=["model_name", "score", LABEL],
        name="attribute",
        value="level",
    )
    confusion_exprs = confusion_counts(f"score >= {literal(threshold)}")
    counts_df = checkpoint(
        aggregate(
            unpivoted_df,
            [*keys, "level"],
            **RATE,
            mean_score="avg(score)",
            **confusion_exprs,
        )
    )
    rates_df = with_expressions(
        counts_df,
        approval_rate="(fn + tn) / applications",
        false_alarm_rate="try_divide(fp, fp + tn)",
        recall="try_divide(tp, tp + fn)",
    ).drop(*confusion_exprs)
    is_eligible = f"level IS NOT NULL AND applications >= {min_rows}"
    max_rate_lookup = Lookup.of(
        aggregate(rates_df.filter(is_eligible), keys, best="max(approval_rate)")
    )
    return select_columns(
        max_rate_lookup.join_to(rates_df, keys, "left", spread_by="level"),
        *rates_df.columns,
        impact_ratio="try_divide(approval_rate, best)",
        is_adverse=f"{is_eligible} AND approval_rate < {literal(MIN_IMPACT_RATIO)} * best",
    )


def pair_model_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row per application and pair of models that both scored it, with `model_1` < `model_2`."""
    left_df = select_columns(
        scored_df, ID, LABEL, model_1="model_name", score_1="score"
    )
    return left_df.join(
        select_columns(scored_df, ID, model_2="model_name", score_2="score"), ID
    ).filter("model_1 < model_2")


def compute_swap_sets(scored_df: DataFrame, threshold: float) -> DataFrame:
    """For each model pair, compute the size and default rate of the sets flagged by both, one or neither model."""
    flag_exprs = {
        f"flagged_by_{side}": f"score_{side} >= {literal(threshold)}" for side in (1, 2)
    }
    swap_sets_df = aggregate(
        with_expressions(pair_model_scores(scored_df), **flag_exprs),
        [*MODEL_PAIR_KEYS, *flag_exprs],
        **RATE,
    )
    return with_expressions(
        swap_sets_df,
        share=f"applications / sum(applications) OVER (PARTITION BY {', '.join(MODEL_PAIR_KEYS)})",
    )


def compute_auc_differences(scored_df: DataFrame, confidence: float) -> DataFrame:
    """Run DeLong's paired AUC-ROC test for each model pair on the applications that both models scored.

    An application's placement value is the fraction of the opposite class ranked correctly relative to it. The
    AUC is the mean placement, and the variance of an AUC difference is derived from the placements (Sun and Xu
    2014). Placements come from the threshold curves, which avoids a cross join of defaults and non-defaults. The
    standard error and confidence interval are null unless each class has at least two applications.
    """
    keys = [*MODEL_PAIR_KEYS, "side"]
    unpivoted_df = checkpoint(
        melt(
            pair_model_scores(scored_df),
            ["score_1", "score_2"],
            [*MODEL_PAIR_KEYS, ID, LABEL],
            name="side",
            value="score",
        )
    )
    score_placements_df = select_columns(
        compute_threshold_curve(unpivoted_df, keys),
        *keys,
        score="threshold",
        as_default="try_divide(tn + negatives / 2, fp + tn)",
        as_other="try_divide(tp - positives / 2, tp + fn)",
    )
    placement_expr = f"IF({LABEL} = 1, as_default, as_other)"
    placements_df = aggregate(
        Lookup.of(score_placements_df).join_to(unpivoted_df, [*keys, "score"]),
        [*MODEL_PAIR_KEYS, ID, LABEL],
        **{
            f"placement_{side}": f"max({placement_expr}) FILTER (WHERE side = 'score_{side}')"
            for side in (1, 2)
        },
    )
    variance_expr = " + ".join(
        f"try_divide(var_samp(placement_1 - placement_2) FILTER (WHERE {LABEL} = {label}), count_if({LABEL} = {label}))"
        for label in (0, 1)
    )
    auc_exprs = {f"auc_{side}": f"avg(placement_{side})" for side in (1, 2)}
    differences_df = aggregate(
        placements_df,
        MODEL_PAIR_KEYS,
        applications=RATE["applications"],
        defaults=RATE["defaults"],
        **auc_exprs,
        difference="avg(placement_1 - placement_2)",
        standard_error=f"sqrt({variance_expr})",
    )
    margin_expr = (
        f"{literal(NormalDist().inv_cdf((1 + confidence) / 2))} * standard_error"
    )
    return with_expressions(
        differences_df,
        low=f"difference - {margin_expr}",
        high=f"difference + {margin_expr}",
        is_significant=f"abs(difference) > {margin_expr}",
    )
