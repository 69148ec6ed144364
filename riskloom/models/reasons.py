"""Adverse action reasons reported to applicants."""

from pyspark.sql import DataFrame

from riskloom.functions.metrics import PREDICTION_EXPRS
from riskloom.functions.sql import literal, quoted
from riskloom.models.shapley import compute_shap_values
from riskloom.models.trees import TreeModels
from riskloom.operators.frames import with_expressions, select_columns
from riskloom.schema import ID

# Rounding error from contributions that cancel out is far below this threshold.
_MIN_CONTRIBUTION = 1e-12


def principal_reasons(
    models: TreeModels, cleaned_df: DataFrame, threshold: float, max_reasons: int
) -> DataFrame:
    """Return the top score-increasing features for each application that a model scores at or above the threshold.

    Rows are (application_id, model_name, score, reason_no, feature, value, contribution), ranked by descending SHAP
    value and then by feature name. `value` is the applicant's feature value, or null if a missing value is the reason.
    Only positive contributions are reported, so there may be fewer than `max_reasons`. No shuffle is required.
    """
    # Use separate columns: a single array would make Spark infer a constraint for every subset of the features.
    value_exprs = {
        f"_value_{i}": f"double({quoted(name)})"
        for i, name in enumerate(models.features)
    }
    shap_df = compute_shap_values(
        models, with_expressions(cleaned_df, **value_exprs), keep=list(value_exprs)
    )
    flagged_df = with_expressions(shap_df, score=PREDICTION_EXPRS["score"]).filter(
        f"score >= {literal(threshold)}"
    )
    structs_sql = ", ".join(
        f"named_struct('fall', -{quoted(name)}, 'feature', {literal(name)}, 'value', _value_{i})"
        for i, name in enumerate(models.features)
    )
    positive_entries = f"filter(array({structs_sql}), entry -> entry.fall < {literal(-_MIN_CONTRIBUTION)})"
    base_columns = (ID, "model_name", "score")
    reasons_df = flagged_df.selectExpr(
        *base_columns,
        f"posexplode(slice(sort_array({positive_entries}), 1, {max_reasons})) AS (earlier, reason)",
    )
    reason_exprs = {
        "feature": "reason.feature",
        "value": "reason.value",
        "contribution": "-reason.fall",
    }
    return select_columns(
        reasons_df, *base_columns, reason_no="earlier + 1", **reason_exprs
    )
