"""DuckDB reference queries for the preparation jobs."""

from riskloom.plans.inputs_sql import (
    CLEANED_LOANS,
    cells,
    format_per_column,
    parse_number_expr,
)
from riskloom.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    DAY_COUNT_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    PLAIN_NUMERIC_COLUMNS,
    TAG_COLUMNS,
)

# Imputed and derived columns. These lists are duplicated on purpose to catch mistakes in the jobs' own lists.
IMPUTABLE_COLUMNS = (*MEASURE_COLUMNS, *CATEGORICAL_COLUMNS)
SCORE_COLUMNS = ("score_source_1", "score_source_2", "score_source_3")
ZERO_FILL_COLUMNS = (*SCORE_COLUMNS, "credit_bureau", "social_circle_default")
_EMPLOYMENT_COLUMNS = (
    "client_income_type",
    "employed_days",
    "client_occupation",
    "type_organization",
)
CONTEXT_COLUMNS = (*_EMPLOYMENT_COLUMNS, "own_house_age", *ZERO_FILL_COLUMNS)
MISSINGNESS_FLAGS = """has_house_age_info score_source_1_available score_source_2_available score_source_3_available
    num_credit_scores_available has_credit_bureau_record social_circle_data_available has_employment_history
    occupation_disclosed""".split()
_DERIVED_FEATURES = """credit_income_ratio annuity_income_ratio monthly_payment_burden credit_annuity_ratio is_unemployed
    employment_years age_years total_assets_owned min_external_score""".split()
PREPARED_FEATURES = (*ATTRIBUTES, *MISSINGNESS_FLAGS, *_DERIVED_FEATURES)
NUMERIC_FEATURES = tuple(
    name for name in PREPARED_FEATURES if name not in CATEGORICAL_COLUMNS
)
BINARY_FEATURES = (
    *FLAG_COLUMNS,
    *TAG_COLUMNS,
    *(name for name in MISSINGNESS_FLAGS if not name.startswith("num_")),
    "is_unemployed",
)

CLEANED_APPLICATIONS = f"SELECT * FROM {CLEANED_LOANS}"

CLEANING_RULE_COUNTS = f"""
SELECT feature AS column_name, rule, count(*) AS cells FROM (
    SELECT feature, CASE
        WHEN value = '$' AND feature IN ('client_income', 'credit_amount', 'loan_annuity')
          OR value = '#VALUE!' AND feature = 'loan_annuity'
          OR value IN ('@', '#') AND feature = 'population_region_relative'
          OR value = 'x' AND feature LIKE '%days'
          OR value = '&' AND feature = 'score_source_3' THEN 'placeholder'
        WHEN value IS NOT NULL AND {parse_number_expr("value")} IS NULL THEN 'unparseable'
        WHEN feature = 'employed_days' AND {parse_number_expr("value")} = 365243 THEN 'sentinel'
        WHEN feature LIKE '%days' AND {parse_number_expr("value")} > 0 THEN 'sign_flipped' END AS rule
    FROM {cells("loan_applications", NUMERIC_TEXT_COLUMNS)}
    UNION ALL SELECT feature, 'not_finite' FROM {cells("loan_applications", PLAIN_NUMERIC_COLUMNS)} WHERE NOT isfinite(value)
    UNION ALL SELECT feature, 'anomaly' FROM {cells("loan_applications", CATEGORICAL_COLUMNS)}
        WHERE value = '##' AND feature = 'accompany_client'
           OR value = 'XNA' AND feature IN ('client_gender', 'type_organization')
    UNION ALL SELECT feature, 'set_to_zero' FROM {cells("loan_applications", FLAG_COLUMNS)}
        WHERE value IS NULL OR value NOT IN (0, 1)
    UNION ALL SELECT feature, 'set_to_zero' FROM {cells("loan_applications", TAG_COLUMNS)}
        WHERE value IS NULL OR value NOT IN ('Yes', 'No'))
WHERE rule IS NOT NULL GROUP BY ALL
"""

_COERCION_EXPRESSIONS = {
    name: (
        parse_number_expr(name)
        if name in NUMERIC_TEXT_COLUMNS
        else f"if(isfinite({name}), {name}::DOUBLE, NULL)"
    )
    for name in ATTRIBUTES
    if name in (*MEASURE_COLUMNS, *FLAG_COLUMNS)
}

COERCED_NUMBERS = f"""
SELECT application_id, {format_per_column("coalesce(n.{0}, 0) AS {0}", list(_COERCION_EXPRESSIONS))},
       {format_per_column("(n.{0} IS NULL)::INT", list(_COERCION_EXPRESSIONS), " + ")} AS zeroed_cells
FROM (SELECT application_id, {", ".join(f"{sql} AS {name}" for name, sql in _COERCION_EXPRESSIONS.items())}
      FROM new_applications) AS n
"""

OUTLIER_BOUNDS = f"""
WITH measures AS {cells(CLEANED_LOANS, MEASURE_COLUMNS)},
fences AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM measures GROUP BY feature HAVING count(DISTINCT value) > 10)
SELECT feature, q1, q3, lower_bound, upper_bound,
       count(*) FILTER (value < lower_bound) AS below, count(*) FILTER (value > upper_bound) AS above,
       100 * (below + above) / count(*) AS outlier_pct, 1000 * (below + above) > count(*) AS is_capped
FROM measures JOIN fences USING (feature) GROUP BY feature, q1, q3, lower_bound, upper_bound
"""

_NON_CONTEXT_COLUMNS = [
    name for name in IMPUTABLE_COLUMNS if name not in CONTEXT_COLUMNS
]
_NON_WORKING_CONDITION = "coalesce(client_income_type, usual_type) IN ('Unemployed', 'Student', 'Maternity leave')"


def _imputation_value_sql(name: str) -> str:
    if name in MEASURE_COLUMNS:
        return f"(SELECT median({name}) FROM past)"
    return f"(SELECT {name} FROM past WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"


def _low_missing_fill_expr(name: str) -> str:
    return f"if((SELECT 20 * (count(*) - count({name})) < count(*) FROM past), {_imputation_value_sql(name)}, NULL)"


def impute_by_context_sql(training_source: str, source: str = "past") -> str:
    """Build a subquery that imputes `source` using statistics from `training_source` and adds missingness flags.

    Both inputs must already be cleaned.
    """
    return f"""(
    WITH past AS MATERIALIZED {training_source},
    usual AS (SELECT {_imputation_value_sql("client_income_type")} AS usual_type),
    filled AS (
        SELECT * EXCLUDE (usual_type) REPLACE (
            coalesce(client_income_type, usual_type) AS client_income_type,
            coalesce(own_house_age, if(house_own = 1, (SELECT median(own_house_age) FROM past WHERE house_own = 1), 0))
                AS own_house_age,
            coalesce(employed_days,
                     if({_NON_WORKING_CONDITION}, 0, (SELECT median(employed_days) FROM past, usual WHERE ({_NON_WORKING_CONDITION}) IS NOT TRUE)))
                AS employed_days,
            coalesce(client_occupation,
                     if(coalesce(client_income_type, usual_type) = 'Unemployed', 'Unemployed', 'Not_Disclosed'))
                AS client_occupation,
            coalesce(type_organization, if({_NON_WORKING_CONDITION}, 'Not_Applicable', 'Not_Disclosed')) AS type_organization,
            {format_per_column("coalesce({0}, 0) AS {0}", ZERO_FILL_COLUMNS)},
            {", ".join(f"coalesce({name}, {_low_missing_fill_expr(name)}) AS {name}" for name in _NON_CONTEXT_COLUMNS)}),
            {format_per_column("({0} IS NOT NULL)::INT AS {0}_available", SCORE_COLUMNS)},
            {format_per_column("({0} IS NOT NULL)::INT", SCORE_COLUMNS, " + ")} AS num_credit_scores_available,
            (social_circle_default IS NOT NULL)::INT AS social_circle_data_available
        FROM {source}, usual)
    SELECT *, if(own_house_age > 0, 1, 0) AS has_house_age_info,
           if(credit_bureau > 0, 1, 0) AS has_credit_bureau_record,
           if(employed_days < 0, 1, 0) AS has_employment_history,
           if(client_occupation <> 'Not_Disclosed', 1, 0) AS occupation_disclosed
    FROM filled)"""


_RATIOS = """
    credit_amount / nullif(client_income + 1, 0) AS credit_income_ratio,
    loan_annuity / nullif(client_income + 1, 0) AS annuity_income_ratio,
    12 * loan_annuity / nullif(client_income + 1, 0) AS monthly_payment_burden,
    credit_amount / nullif(loan_annuity + 1, 0) AS credit_annuity_ratio"""


def prepare_features_sql(training_source: str, source: str = "past") -> str:
    """Build a subquery that adds the nine derived features to the output of `impute_by_context_sql`."""
    return f"""(
    SELECT *, {_RATIOS}, if(client_income_type = 'Unemployed', 1, 0) AS is_unemployed,
           round_even(-employed_days / 365, 1) AS employment_years, round_even(-age_days / 365, 1) AS age_years,
           car_owned + bike_owned + house_own AS total_assets_owned, least({", ".join(SCORE_COLUMNS)}) AS min_external_score
    FROM {impute_by_context_sql(training_source, source)})"""


IMPUTED_BY_CONTEXT = f"""
SELECT application_id, {", ".join((*ATTRIBUTES, *MISSINGNESS_FLAGS))}, is_default FROM {impute_by_context_sql(CLEANED_LOANS)}
"""

_CAP_TEMPLATE = """coalesce((SELECT least(greatest({0}, lower_bound), upper_bound) FROM capping
                        WHERE feature = '{0}' AND is_capped AND {0} IS NOT NULL), {0}) AS {0}"""
_CAPPED_LOANS = f"""(
    WITH capping AS MATERIALIZED ({OUTLIER_BOUNDS})
    SELECT * REPLACE ({format_per_column(_CAP_TEMPLATE, [name for name in MEASURE_COLUMNS if name not in DAY_COUNT_COLUMNS])}) FROM {CLEANED_LOANS})"""

_FEATURE_COLUMNS = f"application_id, {', '.join(PREPARED_FEATURES)}, is_default"
FEATURE_TABLE = f"SELECT {_FEATURE_COLUMNS} FROM {prepare_features_sql(CLEANED_LOANS)}"
CAPPED_FEATURE_TABLE = (
    f"SELECT {_FEATURE_COLUMNS} FROM {prepare_features_sql(_CAPPED_LOANS)}"
)

_NULL_CONDITIONS = {name: f"{name} IS NULL" for name in IMPUTABLE_COLUMNS}

IMPUTATION_PROGRESS = f"""
WITH past AS MATERIALIZED {CLEANED_LOANS},
before AS (SELECT feature, count(*) AS n, count(*) FILTER (value) AS missing_before FROM {cells("past", _NULL_CONDITIONS)} GROUP BY ALL),
after AS (
    SELECT feature, count(*) FILTER (value) AS missing_after FROM {cells(f"({IMPUTED_BY_CONTEXT})", _NULL_CONDITIONS)} GROUP BY ALL),
lines AS (
    SELECT feature AS column_name, missing_before, missing_after, medians.value AS median, modes.value AS mode,
           CASE WHEN feature IN {CONTEXT_COLUMNS} THEN 'context' WHEN 20 * missing_before >= n THEN 'left'
                WHEN feature IN {MEASURE_COLUMNS} THEN 'median' ELSE 'mode' END AS method
    FROM before JOIN after USING (feature)
    LEFT JOIN {cells("range(1)", {name: _imputation_value_sql(name) for name in MEASURE_COLUMNS})} AS medians USING (feature)
    LEFT JOIN {cells("range(1)", {name: _imputation_value_sql(name) for name in CATEGORICAL_COLUMNS})} AS modes USING (feature))
SELECT column_name, method, missing_before, missing_after,
       if(missing_before = 0, 100, 100 * (1 - missing_after / missing_before)) AS success_pct,
       if(method = 'median', median, NULL) AS fill_number, if(method = 'mode', mode, NULL) AS fill_text
FROM (FROM lines UNION ALL BY NAME
      SELECT 'ALL' AS column_name, sum(missing_before)::BIGINT AS missing_before,
             sum(missing_after)::BIGINT AS missing_after
      FROM lines)
"""

_MISSING_INDICATOR_TEMPLATE = "if({0} IS NULL AND 20 * count_if({0} IS NULL) OVER () > count(*) OVER (), ['{0}'], [])"

IMPUTED_BY_MEDIANS = f"""
SELECT * EXCLUDE (is_default) REPLACE (
           {format_per_column("coalesce({0}, median({0}) OVER ()) AS {0}", MEASURE_COLUMNS)},
           {format_per_column("coalesce({0}, 'Unknown') AS {0}", CATEGORICAL_COLUMNS)}),
       flatten([{format_per_column(_MISSING_INDICATOR_TEMPLATE, sorted(IMPUTABLE_COLUMNS))}]) AS missing_flags, is_default
FROM {CLEANED_LOANS}
"""

RISK_FLAGS = f"""
SELECT application_id, if(client_income_type = 'Unemployed', 1, 0) AS is_unemployed,
       if(client_income_type IN ('Unemployed', 'Student'), 1, 0) AS high_risk_income_type,
       if(loan_contract_type = 'RL', 1, 0) AS is_revolving_loan, if(accompany_client = 'Alone', 1, 0) AS applied_alone,
       if(client_housing_type IN ('Shared', 'Rental'), 1, 0) AS unstable_housing,
       if(client_education IN ('Secondary', 'Junior secondary'), 1, 0) AS low_education,
       if(social_circle_default > 0, 1, 0) AS social_default_risk,
       car_owned + bike_owned + house_own AS total_assets_owned, if(total_assets_owned = 0, 1, 0) AS has_no_assets,
       3 * is_unemployed + 2 * has_no_assets + high_risk_income_type + is_revolving_loan + applied_alone
           + unstable_housing + low_education + social_default_risk AS composite_risk_score
FROM {CLEANED_LOANS}
"""

STABILITY_FEATURES = f"""
SELECT application_id, round_even(-age_days / 365, 1) AS age_years,
       round_even(-employed_days / 365, 1) AS employment_years,
       round_even(-registration_days / 365, 1) AS registration_years, round_even(-id_days / 365, 1) AS id_change_years,
       round_even(phone_change / 365, 1) AS phone_change_years,
       if(employment_years > 5, 1, 0) AS job_stability, if(registration_years > 3, 1, 0) AS address_stability,
       if(id_change_years < 1, 1, 0) AS recent_id_change, if(phone_change_years < 1, 1, 0) AS recent_phone_change,
       recent_id_change + recent_phone_change AS frequent_changes,
       CASE WHEN age_years > 100 THEN NULL WHEN age_years > 55 THEN '55+' WHEN age_years > 45 THEN '46-55'
            WHEN age_years > 35 THEN '36-45' WHEN age_years > 25 THEN '26-35' WHEN age_years > 0 THEN '18-25'
            END AS age_group,
       list_position(['18-25', '26-35', '36-45', '46-55', '55+'], age_group) AS age_group_ordinal,
       mobile_tag + homephone_tag + workphone_working AS contact_verification_score,
       if(contact_verification_score = 3, 1, 0) AS full_contact_verified,
       if(application_process_day IN (0, 6), 1, 0) AS applied_weekend,
       if(application_process_hour BETWEEN 9 AND 17, 1, 0) AS applied_business_hours
FROM {CLEANED_LOANS}
"""

AFFORDABILITY_FEATURES = f"""
SELECT application_id, {_RATIOS}, child_count / nullif(client_income / 10000 + 1, 0) AS dependents_per_income,
       list_avg([{", ".join(SCORE_COLUMNS)}]) AS avg_external_score, least({", ".join(SCORE_COLUMNS)}) AS min_external_score,
       greatest({", ".join(SCORE_COLUMNS)}) AS max_external_score, max_external_score - min_external_score AS score_range,
       if(credit_bureau > 0, 1, 0) AS has_credit_history, if(credit_bureau > 3, 1, 0) AS high_credit_inquiries,
       if(child_count >= 3, 1, 0) AS high_child_count
FROM {CLEANED_LOANS}
"""

FEATURE_CHECKS = f"""
WITH features AS MATERIALIZED (SELECT * EXCLUDE (application_id, is_default) FROM ({FEATURE_TABLE})),
columns AS (
    SELECT feature, count(*) FILTER (value IS NULL OR isnan(value)) AS missing_cells,
           count(*) FILTER (isinf(value)) AS infinite_cells, 0 AS non_numeric_columns,
           (count(DISTINCT value) <= 1)::INT AS constant_columns,
           (feature IN {BINARY_FEATURES} AND bool_or(value IS NULL OR value NOT IN (0, 1)))::INT AS non_binary_flags
    FROM {cells("features", NUMERIC_FEATURES)} GROUP BY feature
    UNION ALL
    SELECT feature, count(*) - count(value), 0, 1, (count(DISTINCT value) <= 1)::INT, 0
    FROM {cells("features", CATEGORICAL_COLUMNS)} GROUP BY feature),
figures AS (
    SELECT check_name, sum(faults)::BIGINT AS figure, list_sort(list(feature) FILTER (faults > 0)) AS hit
    FROM (UNPIVOT columns ON COLUMNS (* EXCLUDE (feature)) INTO NAME check_name VALUE faults) GROUP BY check_name
    UNION ALL SELECT 'row_count', count(*), NULL FROM features
    UNION ALL SELECT 'duplicate_rows', count(*) - count(DISTINCT features), NULL FROM features
    UNION ALL SELECT 'feature_count', count(*), NULL FROM columns
    UNION ALL SELECT 'duplicate_column_names', count(*) - count(DISTINCT feature), NULL FROM columns
    UNION ALL SELECT 'label_in_features', count(*), list(feature) FROM columns WHERE feature = 'is_default')
SELECT check_name, figure, if(check_name LIKE '%count', figure > 0, figure = 0) AS passed,
       coalesce(hit, []) AS columns_hit
FROM figures
"""
