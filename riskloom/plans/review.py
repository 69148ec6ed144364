"""Model review jobs for pre-deployment validation and production monitoring."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import DEFAULT_THRESHOLD
from riskloom.models.reasons import principal_reasons
from riskloom.models.trees import TreeModels
from riskloom.operators import review
from riskloom.operators.curves import join_outcomes
from riskloom.operators.frames import select_columns
from riskloom.plans.inputs import cleaned_loans, cleaned_new, load_logged_scores
from riskloom.schema import ID, LABEL
from riskloom.sources.tables import SCORE_LOG, TREE_NODES, read_table

# Protected attributes under fair-lending rules. Cleaned ages are negative day counts.
PROTECTED_ATTRIBUTES = {
    "gender": "client_gender",
    "marital_status": "client_marital_status",
    "age": """CASE WHEN -age_days < 25 * 365.25D THEN 'under 25' WHEN -age_days < 62 * 365.25D THEN '25 to 61'
                   WHEN age_days IS NOT NULL THEN '62 or over' END""",
}


def gains_table(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compute each model's lift and default capture rate by score band, and its Kolmogorov-Smirnov statistic."""
    return review.compute_gains(load_logged_scores(spark, data_dir), bands)


def fairness_audit(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    least_rows: int = 30,
) -> DataFrame:
    """Compare each model's approval and error rates by gender, marital status and age, applying the four-fifths rule."""
    scores_df = read_table(spark, data_dir, SCORE_LOG).select(ID, "model_name", "score")
    labeled_scores_df = join_outcomes(
        scores_df,
        select_columns(
            cleaned_loans(spark, data_dir), ID, LABEL, **PROTECTED_ATTRIBUTES
        ),
    )
    return review.compute_fairness_metrics(
        labeled_scores_df, list(PROTECTED_ATTRIBUTES), threshold, least_rows
    )


def swap_set_analysis(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report the count and default rate of applications whose decision would change if one model replaced another."""
    return review.compute_swap_sets(load_logged_scores(spark, data_dir), threshold)


def auc_difference_tests(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Test each pair of models for a significant AUC difference on the applications that both scored."""
    return review.compute_auc_differences(
        load_logged_scores(spark, data_dir), confidence
    )


def adverse_action_reasons(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    most: int = 4,
) -> DataFrame:
    """Return the top `most` score-increasing attributes for each new application flagged by a saved tree model."""
    models = TreeModels.load(read_table(spark, data_dir, TREE_NODES))
    return principal_reasons(models, cleaned_new(spark, data_dir), threshold, most)
