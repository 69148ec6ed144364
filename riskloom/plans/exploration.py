"""Jobs for exploratory analysis of defaults across the loan portfolio."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling, rates, summaries
from riskloom.operators.association import label_correlations
from riskloom.operators.cleaning import clean
from riskloom.operators.comparison import run_independence_tests
from riskloom.operators.distributions import compute_distributions
from riskloom.operators.evidence import compute_woe_by_bin
from riskloom.operators.features import RISK_FEATURES, with_features
from riskloom.plans.inputs import cleaned_loans, load_raw_loans
from riskloom.runtime import run_concurrently
from riskloom.schema import (
    CATEGORICAL_COLUMNS,
    ID,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_ATTRIBUTES,
)
from riskloom.sources.outputs import Output, publishing
from riskloom.sources.tables import repartition_for_reuse

KEY_MEASURES = (
    "client_income",
    "credit_amount",
    "loan_annuity",
    "age_days",
    "employed_days",
)
PREVIEW_ROWS = 5


def _write_numeric_profile(cleaned_df: DataFrame, output: Output) -> None:
    """Write summary statistics, decile default rates, histograms and class counts, computing the distributions once."""
    num_quantiles = dict.fromkeys((*NUMERIC_ATTRIBUTES, LABEL), 4) | dict.fromkeys(
        KEY_MEASURES, 20
    )
    distributions = compute_distributions(
        cleaned_df, list(num_quantiles), num_quantiles, LABEL
    )
    label_distribution = distributions.pop(LABEL)
    output.report(
        "class_balance",
        rows=label_distribution.rows,
        defaults=int(label_distribution.buckets["positives"].sum()),
    )
    ranges = [
        (name, distributions[name].minimum, distributions[name].maximum)
        for name in MEASURE_COLUMNS
    ]
    output.write_all(
        numeric_summary=summaries.build_summary_table(output.spark, distributions),
        rates_by_decile=rates.quantile_rates(
            output.spark, {name: distributions[name] for name in KEY_MEASURES}
        ),
        histograms=summaries.compute_histograms_from_ranges(cleaned_df, ranges),
    )


def explore_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a data profile of the loan portfolio and return the default rate of every category level."""
    raw_df = load_raw_loans(spark, data_dir)
    cleaned_df = repartition_for_reuse(clean(raw_df))
    with publishing(spark, output_dir) as output:
        return run_concurrently(
            spark,
            lambda: output.write(
                "rates_by_level", rates.by_level(cleaned_df, CATEGORICAL_COLUMNS)
            ),
            lambda: _write_numeric_profile(cleaned_df, output),
            lambda: output.write(
                "missing_values", profiling.count_missing_values(raw_df)
            ),
            lambda: output.write(
                "label_correlations", label_correlations(cleaned_df, NUMERIC_ATTRIBUTES)
            ),
            lambda: output.write(
                "rates_by_segment", rates.by_segment(cleaned_df, CATEGORICAL_COLUMNS)
            ),
            lambda: output.write("preview", raw_df.orderBy(ID).limit(PREVIEW_ROWS)),
            lambda: output.report(
                "shape", **profiling.shape(raw_df), types=dict(cleaned_df.dtypes)
            ),
        )[0]


def income_type_gap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare applicants whose income type is missing with unemployed applicants and with all applicants."""
    cohorts = {
        "missing_type": "client_income_type IS NULL",
        "unemployed": "client_income_type = 'Unemployed'",
        "all": "true",
    }
    return summaries.compare_cohorts(cleaned_loans(spark, data_dir), cohorts)


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by decile of income, credit, annuity, age and job tenure."""
    return rates.by_quantile(cleaned_loans(spark, data_dir), KEY_MEASURES)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for every observed combination of the nine categorical columns."""
    return rates.by_segment(cleaned_loans(spark, data_dir), CATEGORICAL_COLUMNS)


def default_rate_by_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rule-based composite risk score using default rate, lift and capture rate."""
    return rates.by_points(
        with_features(cleaned_loans(spark, data_dir), RISK_FEATURES),
        "composite_risk_score",
    )


def default_rate_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether missingness predicts default, which would justify keeping missing-value indicators."""
    return rates.by_missingness(
        cleaned_loans(spark, data_dir), (*MEASURE_COLUMNS, *CATEGORICAL_COLUMNS)
    )


def category_significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical column for a significant association with default and report the effect size."""
    return run_independence_tests(cleaned_loans(spark, data_dir), CATEGORICAL_COLUMNS)


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin every attribute and compute the weight of evidence per bin and the information value per attribute."""
    return compute_woe_by_bin(
        cleaned_loans(spark, data_dir), NUMERIC_ATTRIBUTES, CATEGORICAL_COLUMNS
    )
