"""Jobs that evaluate models by comparing logged scores with observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import (
    CLASSIFICATION_METRICS,
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    MisclassificationCosts,
    confusion_counts,
)
from riskloom.functions.sql import literal, utc_month
from riskloom.operators import curves
from riskloom.operators.cleaning import ANOMALIES
from riskloom.operators.frames import aggregate, with_expressions, select_columns
from riskloom.operators.isotonic import apply_maps, fit_maps, fit_maps_on_history
from riskloom.operators.running import report_rank_expr
from riskloom.plans.inputs import load_logged_scores
from riskloom.runtime import checkpoint
from riskloom.schema import LABEL
from riskloom.sources.outputs import publishing

MODEL_KEYS = ["model_name"]
STRATEGIES = ("best_f1", "balanced", "recall_70", "precision_30", "standard")


def _load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_threshold_curve(
        load_logged_scores(spark, data_dir), MODEL_KEYS
    )


def compute_curve_points(curve_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall coordinates along each model's threshold curve."""
    return select_columns(
        curve_df,
        *MODEL_KEYS,
        "point_no",
        "threshold",
        "tp",
        "fp",
        recall="try_divide(tp, tp + fn)",
        false_positive_rate="try_divide(fp, fp + tn)",
        precision="tp / (tp + fp)",
    )


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return compute_curve_points(_load_curves(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC-ROC, AUC-PR and average precision."""
    return aggregate(
        _load_curves(spark, data_dir), MODEL_KEYS, **curves.RANKING_METRICS
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each model's AUC-ROC, at most 0.002 apart, without building the full curve."""
    return curves.auc_bounds(load_logged_scores(spark, data_dir), MODEL_KEYS)


def business_metrics(
    spark: SparkSession, data_dir: str, costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute each model's confusion matrix, classification metrics, costs and savings at the standard threshold."""
    confusion_df = aggregate(
        load_logged_scores(spark, data_dir),
        MODEL_KEYS,
        **confusion_counts(f"score >= {DEFAULT_THRESHOLD}D"),
    )
    return with_expressions(
        confusion_df, **CLASSIFICATION_METRICS, **costs.figures()
    ).drop("annual_savings")


def threshold_by_cost(
    spark: SparkSession, data_dir: str, costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Find each model's minimum-cost threshold and its cost reduction relative to a threshold of 0.5."""
    strategies_df = curves.evaluate_strategies(
        _load_curves(spark, data_dir), MODEL_KEYS, ["cheapest", "standard"], costs
    )
    cost_reduction_expr = "sum(IF(strategy = 'standard', total_cost, -total_cost)) OVER (PARTITION BY model_name)"
    metrics_df = with_expressions(
        strategies_df,
        missed="fn",
        false_alarms="fp",
        caught="tp",
        cost_reduction=cost_reduction_expr,
    )
    min_cost_df = metrics_df.filter("strategy = 'cheapest'")
    return min_cost_df.select(
        *MODEL_KEYS,
        "threshold",
        "missed",
        "false_alarms",
        "caught",
        "total_cost",
        "cost_reduction",
    )


def threshold_by_cost_grid(
    spark: SparkSession, data_dir: str, costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute each model's cost at 1,000 evenly spaced thresholds and flag the minimum."""
    grid_df = with_expressions(
        curves.cost_grid(load_logged_scores(spark, data_dir), MODEL_KEYS, costs),
        missed="fn",
        false_alarms="fp",
    )
    return grid_df.select(
        *MODEL_KEYS,
        "grid_no",
        "threshold",
        "missed",
        "false_alarms",
        "total_cost",
        "net_savings",
        "is_best",
    )


def threshold_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold under five operating strategies and report the classification metrics of each."""
    strategies_df = curves.evaluate_strategies(
        _load_curves(spark, data_dir), MODEL_KEYS, STRATEGIES
    ).filter("defaults > 0")
    return strategies_df.select(
        *MODEL_KEYS, "strategy", "threshold", "tp", "fp", "fn", *CLASSIFICATION_METRICS
    )


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed default rates in ten score bins."""
    return curves.compute_calibration_curve(
        load_logged_scores(spark, data_dir), MODEL_KEYS
    )


def rank_models_by_savings(cheapest: DataFrame) -> DataFrame:
    """Rank models by net savings at their minimum-cost thresholds and return their business metrics."""
    ranked_df = with_expressions(
        cheapest,
        savings_rank=report_rank_expr("net_savings DESC, model_name"),
        defaults_prevented_pct="100 * recall",
        investigation_accuracy_pct="100 * precision",
    )
    financial_columns = ("net_savings", "annual_savings", "roi_pct")
    return ranked_df.select(
        *MODEL_KEYS,
        "savings_rank",
        "threshold",
        *financial_columns,
        "defaults_prevented_pct",
        "investigation_accuracy_pct",
    )


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Rank models by net savings at their minimum-cost thresholds and write a summary of the best model."""
    ranking_df = rank_models_by_savings(
        curves.evaluate_strategies(
            _load_curves(spark, data_dir), MODEL_KEYS, ["cheapest"], costs
        )
    )
    with publishing(spark, output_dir) as output:
        stored_df = output.write("ranking", ranking_df)
        output.write_all(
            summary=stored_df.filter("savings_rank = 1"),
            thresholds=stored_df.select(*MODEL_KEYS, "threshold"),
        )
    return stored_df


def model_metrics_by_organization(
    spark: SparkSession, data_dir: str, costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute each model's AUC-ROC and misclassification cost by employer organization type."""
    org_column = "type_organization"
    keys = [*MODEL_KEYS, org_column]
    scores_df = load_logged_scores(spark, data_dir, org_column).filter(
        f"{org_column} != {literal(ANOMALIES[org_column])}"
    )
    metric_exprs = {
        "applications": curves.RANKING_METRICS["applications"],
        "defaults": curves.RANKING_METRICS["defaults"],
        "mean_score": "sum(threshold * (positives + negatives)) / sum(positives + negatives)",
        "auc_roc": curves.RANKING_METRICS["auc_roc"],
    }
    metrics_df = aggregate(
        curves.compute_threshold_curve(scores_df, keys),
        keys,
        **metric_exprs,
        point=curves.operating_points()["standard"],
    )
    return select_columns(
        metrics_df.select("*", "point.*"),
        *keys,
        *metric_exprs,
        total_cost=costs.figures()["total_cost"],
    )


def fit_isotonic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration map from each model's scores to the observed default rates."""
    return fit_maps(load_logged_scores(spark, data_dir), MODEL_KEYS)


def monthly_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate each model monthly on all earlier outcomes and compare Brier scores before and after."""
    keys = [*MODEL_KEYS, "scored_month"]
    scores_df = checkpoint(
        load_logged_scores(spark, data_dir, scored_month=utc_month("scored_at"))
    )
    with publishing(spark, output_dir) as output:
        calibration_maps_df = output.write(
            "maps", fit_maps_on_history(scores_df, MODEL_KEYS, "scored_month")
        )
    metric_exprs = {
        "applications": "count(*)",
        "mean_score": "avg(score)",
        "mean_calibrated": "avg(calibrated_score)",
        "default_rate": f"avg({LABEL})",
        "brier_before": f"avg(pow(score - {LABEL}, 2))",
        "brier_after": f"avg(pow(calibrated_score - {LABEL}, 2))",
    }
    monthly_metrics_df = aggregate(
        apply_maps(scores_df, calibration_maps_df, keys), keys, **metric_exprs
    )
    return aggregate(calibration_maps_df, keys, history_rows="sum(applications)").join(
        monthly_metrics_df, keys
    )
