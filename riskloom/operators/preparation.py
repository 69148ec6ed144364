"""Fitted preprocessing that transforms cleaned applications into the 56 prepared features."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.operators.features import get_feature_expressions
from riskloom.operators.frames import with_expressions, select_columns
from riskloom.operators.imputation import MISSINGNESS_FLAGS, ContextImputer
from riskloom.operators.outliers import OutlierBounds, cap, compute_outlier_bounds
from riskloom.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    DAY_COUNT_COLUMNS,
    FLAG_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    TAG_COLUMNS,
)
from riskloom.sources.outputs import Output

DERIVED_FEATURES = (
    "credit_income_ratio",
    "annuity_income_ratio",
    "monthly_payment_burden",
    "credit_annuity_ratio",
    "is_unemployed",
    "employment_years",
    "age_years",
    "total_assets_owned",
    "min_external_score",
)
PREPARED_FEATURES = (*ATTRIBUTES, *MISSINGNESS_FLAGS, *DERIVED_FEATURES)
NUMERIC_FEATURES = tuple(
    name for name in PREPARED_FEATURES if name not in CATEGORICAL_COLUMNS
)
BINARY_FEATURES = (
    *FLAG_COLUMNS,
    *TAG_COLUMNS,
    *(name for name in MISSINGNESS_FLAGS if name != "num_credit_scores_available"),
    "is_unemployed",
)


@dataclass(frozen=True)
class Preparer:
    """Outlier bounds and imputer fitted on historical applications, used to prepare any application."""

    fences: list[OutlierBounds]
    imputer: ContextImputer

    @classmethod
    def fit(cls, cleaned_df: DataFrame, cap_outliers: bool = False) -> "Preparer":
        """Fit the imputer, optionally capping outliers first. Linear models need capping; tree models do not."""
        cappable_columns = [
            name for name in MEASURE_COLUMNS if name not in DAY_COUNT_COLUMNS
        ]
        bounds = (
            compute_outlier_bounds(cleaned_df, cappable_columns) if cap_outliers else []
        )
        return cls(bounds, ContextImputer.fit(cap(cleaned_df, bounds)))

    def transform(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the key columns, the 56 features and the label, if present. Supports streaming DataFrames."""
        key_columns = [
            name for name in cleaned_df.columns if name not in (*ATTRIBUTES, LABEL)
        ]
        label_columns = [LABEL] if LABEL in cleaned_df.columns else []
        imputed_df = self.imputer.transform(cap(cleaned_df, self.fences))
        return select_columns(
            with_expressions(imputed_df, **get_feature_expressions(DERIVED_FEATURES)),
            *key_columns,
            *PREPARED_FEATURES,
            *label_columns
        )

    def save(self, output: Output) -> None:
        output.write_json("fill_values", asdict(self))

    @classmethod
    def load(cls, output: Output) -> "Preparer":
        state = output.read_json("fill_values")
        return cls(
            [OutlierBounds(**bounds) for bounds in state["fences"]],
            ContextImputer(**state["imputer"]),
        )
