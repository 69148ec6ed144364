"""Row-level features derived from a single application.

Each feature group is a sequence of steps, and a step may reference features from earlier steps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import flag, map_values, is_in, value_or_null
from riskloom.operators.frames import with_expressions
from riskloom.operators.imputation import SCORE_COLUMNS

FeatureGroup = Sequence[Mapping[str, str]]

# Inclusive upper bound of each age group.
AGE_GROUPS = {"18-25": 25, "26-35": 35, "36-45": 45, "46-55": 55, "55+": 100}

# Points that each risk flag adds to the composite risk score.
RISK_POINTS = {
    "is_unemployed": 3,
    "has_no_assets": 2,
    "high_risk_income_type": 1,
    "is_revolving_loan": 1,
    "applied_alone": 1,
    "unstable_housing": 1,
    "low_education": 1,
    "social_default_risk": 1,
}


def _days_to_years(days: str) -> str:
    """Build a SQL expression that converts days to years, rounded half to even at one decimal place."""
    return f"rint(({days}) / 365 * 10) / 10 + 0D"


AFFORDABILITY_FEATURES: FeatureGroup = (
    {
        "credit_income_ratio": "try_divide(credit_amount, client_income + 1)",
        "annuity_income_ratio": "try_divide(loan_annuity, client_income + 1)",
        "monthly_payment_burden": "try_divide(12 * loan_annuity, client_income + 1)",
        "credit_annuity_ratio": "try_divide(credit_amount, loan_annuity + 1)",
        "dependents_per_income": "try_divide(child_count, client_income / 10000 + 1)",
        "avg_external_score": "try_divide({}, {})".format(
            " + ".join(f"coalesce({score}, 0D)" for score in SCORE_COLUMNS),
            " + ".join(flag(f"{score} IS NOT NULL") for score in SCORE_COLUMNS),
        ),
        "min_external_score": f"least({', '.join(SCORE_COLUMNS)})",
        "max_external_score": f"greatest({', '.join(SCORE_COLUMNS)})",
    },
    {
        "score_range": "max_external_score - min_external_score",
        "has_credit_history": flag("credit_bureau > 0"),
        "high_credit_inquiries": flag("credit_bureau > 3"),
        "high_child_count": flag("child_count >= 3"),
    },
)

RISK_FEATURES: FeatureGroup = (
    {
        "is_unemployed": flag("client_income_type = 'Unemployed'"),
        "high_risk_income_type": flag(
            is_in("client_income_type", ["Unemployed", "Student"])
        ),
        "is_revolving_loan": flag("loan_contract_type = 'RL'"),
        "applied_alone": flag("accompany_client = 'Alone'"),
        "unstable_housing": flag(is_in("client_housing_type", ["Shared", "Rental"])),
        "low_education": flag(
            is_in("client_education", ["Secondary", "Junior secondary"])
        ),
        "social_default_risk": flag("social_circle_default > 0"),
        "total_assets_owned": "car_owned + bike_owned + house_own",
    },
    {"has_no_assets": flag("total_assets_owned = 0")},
    {
        "composite_risk_score": " + ".join(
            f"{points} * {name}" for name, points in RISK_POINTS.items()
        )
    },
)

STABILITY_FEATURES: FeatureGroup = (
    {
        "age_years": _days_to_years("-age_days"),
        "employment_years": _days_to_years("-employed_days"),
        "registration_years": _days_to_years("-registration_days"),
        "id_change_years": _days_to_years("-id_days"),
        "phone_change_years": _days_to_years("phone_change"),
    },
    {
        "job_stability": flag("employment_years > 5"),
        "address_stability": flag("registration_years > 3"),
        "recent_id_change": flag("id_change_years < 1"),
        "recent_phone_change": flag("phone_change_years < 1"),
    },
    {
        "frequent_changes": "recent_id_change + recent_phone_change",
        "age_group": value_or_null(
            "age_years > 0",
            "CASE {} END".format(
                " ".join(
                    f"WHEN age_years <= {max_age} THEN '{group}'"
                    for group, max_age in AGE_GROUPS.items()
                )
            ),
        ),
    },
    {
        "age_group_ordinal": map_values(
            "age_group", {group: i for i, group in enumerate(AGE_GROUPS, 1)}
        ),
        "contact_verification_score": "mobile_tag + homephone_tag + workphone_working",
    },
    {
        "full_contact_verified": flag("contact_verification_score = 3"),
        "applied_weekend": flag("application_process_day IN (0, 6)"),
        "applied_business_hours": flag(
            "application_process_hour >= 9 AND application_process_hour <= 17"
        ),
    },
)

ALL_DERIVED_FEATURES: FeatureGroup = (
    *AFFORDABILITY_FEATURES,
    *RISK_FEATURES,
    *STABILITY_FEATURES,
)


def get_feature_names(feature_group: FeatureGroup) -> list[str]:
    """Return the names of the features in a group, in order."""
    return [name for step in feature_group for name in step]


def get_feature_expressions(names: Sequence[str]) -> dict[str, str]:
    """Return the SQL expression for each named feature."""
    expressions = {
        name: sql for step in ALL_DERIVED_FEATURES for name, sql in step.items()
    }
    return {name: expressions[name] for name in names}


def with_features(df: DataFrame, feature_group: FeatureGroup) -> DataFrame:
    """Append a feature group's columns to cleaned applications."""
    for step in feature_group:
        df = with_expressions(df, **step)
    return df
