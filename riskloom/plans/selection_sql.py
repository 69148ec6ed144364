"""DuckDB reference queries for the association and feature selection jobs."""

from riskloom.plans.inputs_sql import NUMERIC_CELLS, cells, deciles_sql
from riskloom.plans.preparation_sql import FEATURE_TABLE, NUMERIC_FEATURES
from riskloom.schema import CATEGORICAL_COLUMNS

# The protected features. Intentionally duplicated here so that mistakes in the jobs' own list are caught.
BUSINESS_CRITICAL = frozenset(
    """credit_bureau active_loan house_own client_family_members has_credit_bureau_record employment_years
    client_income_type is_unemployed credit_income_ratio annuity_income_ratio monthly_payment_burden
    total_assets_owned age_years client_income credit_amount loan_annuity""".split()
)


def _correlation_expr(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"if(min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}, corr({x}, {y}), NULL)"


_FEATURE_PAIRS = f"""
    SELECT a.feature AS feature_1, b.feature AS feature_2, count(a.value + b.value) AS pair_rows,
           {_correlation_expr("a.value", "b.value")} AS correlation
    FROM numbers AS a JOIN numbers AS b ON a.application_id = b.application_id AND a.feature < b.feature
    GROUP BY a.feature, b.feature"""

_MUTUAL_INFORMATION = f"""
    WITH zeroed AS (SELECT feature, coalesce(value, 0) AS value, is_default FROM numbers),
    cuts AS (SELECT feature, list(edge) AS edges FROM {deciles_sql("zeroed")} WHERE k BETWEEN 1 AND 9 GROUP BY feature),
    kinds AS (SELECT feature, count(DISTINCT value) <= 10 AS is_discrete FROM zeroed GROUP BY feature),
    joint AS (
        SELECT feature, if(is_discrete, value, len([edge FOR edge IN edges IF edge < value])) AS bin, is_default,
               count(*) AS n
        FROM zeroed JOIN cuts USING (feature) JOIN kinds USING (feature) GROUP BY ALL),
    margins AS (
        SELECT *, sum(n) OVER (PARTITION BY feature) AS total, sum(n) OVER (PARTITION BY feature, bin) AS in_bin,
               sum(n) OVER (PARTITION BY feature, is_default) AS in_class
        FROM joint)
    SELECT feature, count(DISTINCT bin)::INT AS bins,
           greatest(sum(n / total * ln(n * total / (in_bin * in_class))), 0) AS information
    FROM margins GROUP BY feature"""

PAIR_CORRELATIONS = f"""
WITH numbers AS MATERIALIZED {NUMERIC_CELLS} SELECT *, coalesce(abs(correlation) > 0.9, false) AS is_high FROM ({_FEATURE_PAIRS})
"""

BINNED_MUTUAL_INFORMATION = f"WITH numbers AS {NUMERIC_CELLS} SELECT *, information < 0.001 AS is_low FROM ({_MUTUAL_INFORMATION})"

LABEL_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INT AS strength_rank,
       coalesce(abs(correlation) < 0.001, false) AS is_low
FROM (SELECT feature, count(value) AS present, {_correlation_expr("value", "is_default")} AS correlation
      FROM {NUMERIC_CELLS} GROUP BY feature)
"""

F_SCORES = f"""
WITH centred AS (
    SELECT *, avg(value) OVER (PARTITION BY feature) AS mean, avg(value) OVER class AS class_mean,
           min(value) OVER class < max(value) OVER class AS class_varies
    FROM {NUMERIC_CELLS} WINDOW class AS (PARTITION BY feature, is_default)),
scores AS (
    SELECT feature, count(value) AS present, avg(value) FILTER (is_default = 1) AS mean_default,
           avg(value) FILTER (is_default = 0) AS mean_other,
           if(mean_default + mean_other IS NOT NULL AND bool_or(class_varies),
              sum(pow(class_mean - mean, 2)) FILTER (value IS NOT NULL)
                  / (sum(pow(value - class_mean, 2)) / (present - 2)),
              NULL) AS f_score
    FROM centred GROUP BY feature)
SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS f_rank FROM scores
"""


def _feature_selection_sql(
    max_correlation: float, min_importance: float, protected_features: list[str]
) -> str:
    return f"""
    WITH prepared AS MATERIALIZED ({FEATURE_TABLE}),
    numbers AS MATERIALIZED {cells("prepared", NUMERIC_FEATURES, "application_id", "is_default")},
    features AS (
        SELECT *, list_contains({protected_features}::VARCHAR[], feature) AS is_protected,
               row(is_protected, coalesce(round(target_corr, 9), 0), feature) AS standing
        FROM (SELECT feature, count(DISTINCT value) AS levels, abs({_correlation_expr("value", "is_default")}) AS target_corr
              FROM numbers GROUP BY feature
              UNION ALL
              SELECT feature, count(DISTINCT value), NULL FROM {cells("prepared", CATEGORICAL_COLUMNS)} GROUP BY feature)),
    redundant AS MATERIALIZED (
        SELECT feature_1, feature_2, pair_rows, correlation, a.is_protected::INT + b.is_protected::INT AS protected,
               if(protected < 2, least(a.standing, b.standing)[3], NULL) AS loser,
               if(protected < 2, greatest(a.standing, b.standing)[3], NULL) AS victor
        FROM ({_FEATURE_PAIRS}) JOIN features AS a ON a.feature = feature_1 JOIN features AS b ON b.feature = feature_2
        WHERE round(abs(correlation), 9) > {max_correlation}),
    defeats AS (
        SELECT loser AS feature, min(row(round(abs(correlation), 9), victor))[2] AS winner FROM redundant GROUP BY 1),
    reasons AS (
        SELECT *, CASE WHEN levels <= 1 THEN 'constant'
                       WHEN NOT is_protected AND round(target_corr, 9) < {min_importance} AND information < {min_importance}
                           THEN 'low_importance'
                       WHEN winner IS NOT NULL THEN 'high_correlation' END AS reason
        FROM features LEFT JOIN ({_MUTUAL_INFORMATION}) USING (feature) LEFT JOIN defeats USING (feature)),
    verdicts AS (
        SELECT feature, target_corr, reason IS NULL AS is_kept, reason,
               if(reason = 'high_correlation', winner, NULL) AS partner
        FROM reasons)"""


BUSINESS_SELECTION_DECISIONS = (
    f"{_feature_selection_sql(0.9, 0.001, sorted(BUSINESS_CRITICAL))} FROM verdicts"
)
STRICT_SELECTION_DECISIONS = f"{_feature_selection_sql(0.8, 0.01, [])} FROM verdicts"

PAIR_DECISIONS = f"""{_feature_selection_sql(0.9, 0.001, sorted(BUSINESS_CRITICAL))}
SELECT feature_1, feature_2, pair_rows, correlation,
       ['weaker_target', 'one_protected', 'both_protected'][protected + 1] AS rule, loser AS removed,
       printf('High correlation with %s (r=%.3f)', victor, correlation) AS reason,
       coalesce(partner = victor, false) AS is_cited
FROM redundant LEFT JOIN verdicts ON feature = loser
"""
