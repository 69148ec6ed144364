"""DuckDB reference queries for the exploration jobs."""

from riskloom.plans.inputs_sql import (
    CLEANED_LOANS,
    NUMERIC_CELLS,
    cells,
    deciles_sql,
    format_per_column,
)
from riskloom.plans.preparation_sql import RISK_FLAGS
from riskloom.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS

KEY_MEASURES = (
    "client_income",
    "credit_amount",
    "loan_annuity",
    "age_days",
    "employed_days",
)

DEFAULT_RATE_AGGREGATES = """count(is_default) AS applications, count(*) FILTER (is_default = 1) AS defaults,
          defaults / nullif(applications, 0) AS default_rate"""

RATES_BY_LEVEL = f"""
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY default_rate DESC, level))::INT AS rate_rank
FROM (SELECT feature, value AS level, {DEFAULT_RATE_AGGREGATES} FROM {cells(CLEANED_LOANS, CATEGORICAL_COLUMNS, "is_default")}
      WHERE value IS NOT NULL GROUP BY feature, value)
"""

INCOME_TYPE_COHORTS = f"""
WITH members AS (
    SELECT * FROM (VALUES ('missing_type'), ('unemployed'), ('all')) AS cohorts (cohort)
    LEFT JOIN {CLEANED_LOANS} ON CASE cohort WHEN 'missing_type' THEN client_income_type IS NULL
                                            WHEN 'unemployed' THEN client_income_type = 'Unemployed' ELSE true END),
occupations AS (
    SELECT cohort, list(client_occupation ORDER BY n DESC, client_occupation)[:5] AS names
    FROM (SELECT cohort, client_occupation, count(*) AS n FROM members WHERE client_occupation IS NOT NULL GROUP BY ALL)
    GROUP BY cohort)
SELECT cohort, count(application_id) AS applications,
       100 * count(application_id) / (SELECT count(*) FROM loan_applications) AS share_pct,
       avg(client_income) AS income_mean, stddev_samp(client_income) AS income_stddev,
       median(client_income) AS income_median, count(employed_days) AS with_employment,
       median(employed_days) AS employed_days_median, avg(is_default) AS default_rate,
       coalesce(any_value(names), []) AS top_occupations
FROM members LEFT JOIN occupations USING (cohort) GROUP BY cohort
"""

RATES_BY_DECILE = f"""
WITH measures AS (SELECT * FROM {cells(CLEANED_LOANS, KEY_MEASURES, "is_default")} WHERE value IS NOT NULL),
bins AS (
    SELECT feature, (row_number() OVER rising)::INT AS bin_no, edge AS bin_low, lead(edge) OVER rising AS bin_high
    FROM (SELECT DISTINCT feature, edge FROM {deciles_sql("measures")})
    WINDOW rising AS (PARTITION BY feature ORDER BY edge) QUALIFY bin_high IS NOT NULL)
SELECT bins.*, {DEFAULT_RATE_AGGREGATES}
FROM bins LEFT JOIN measures ON measures.feature = bins.feature AND value <= bin_high AND (value > bin_low OR bin_no = 1)
GROUP BY bins.feature, bin_no, bin_low, bin_high
"""

RATES_BY_SEGMENT = f"""
SELECT {", ".join(CATEGORICAL_COLUMNS)}, {DEFAULT_RATE_AGGREGATES} FROM {CLEANED_LOANS}
WHERE {format_per_column("{0} IS NOT NULL", CATEGORICAL_COLUMNS, " AND ")} GROUP BY {", ".join(CATEGORICAL_COLUMNS)}
"""

RATES_BY_RISK_SCORE = f"""
SELECT *, default_rate / nullif(sum(defaults) OVER () / sum(applications) OVER (), 0) AS lift,
       sum(applications) OVER falling / sum(applications) OVER () AS reviewed_share,
       sum(defaults) OVER falling / nullif(sum(defaults) OVER (), 0) AS captured_share
FROM (SELECT composite_risk_score, {DEFAULT_RATE_AGGREGATES} FROM ({RISK_FLAGS}) JOIN loan_applications USING (application_id)
      GROUP BY composite_risk_score)
WINDOW falling AS (ORDER BY composite_risk_score DESC)
"""

RATES_BY_MISSINGNESS = f"""
SELECT feature, count(*) FILTER (value) AS missing_rows, count(*) FILTER (NOT value) AS present_rows,
       avg(is_default) FILTER (value) AS missing_rate, avg(is_default) FILTER (NOT value) AS present_rate,
       missing_rate / nullif(present_rate, 0) AS rate_ratio
FROM {cells(CLEANED_LOANS, {name: f"{name} IS NULL" for name in (*MEASURE_COLUMNS, *CATEGORICAL_COLUMNS)}, "is_default")}
GROUP BY feature
"""

WOE_BY_BIN = f"""
WITH numbers AS MATERIALIZED {NUMERIC_CELLS},
present AS (FROM numbers WHERE value IS NOT NULL),
cuts AS (SELECT feature, list(edge) AS edges FROM {deciles_sql("present")} WHERE k > 0 GROUP BY feature),
kinds AS (SELECT feature, count(DISTINCT value) AS kinds FROM numbers GROUP BY feature),
binned AS (
    SELECT feature, NULL::VARCHAR AS level,
           if(kinds > 10, list_min([edge FOR edge IN edges IF edge >= value]), value) AS up_to, is_default
    FROM numbers JOIN kinds USING (feature) LEFT JOIN cuts USING (feature)
    UNION ALL SELECT feature, value, NULL, is_default FROM {cells(CLEANED_LOANS, CATEGORICAL_COLUMNS, "is_default")}),
shares AS (
    SELECT *, (applications - defaults + 0.5) / sum(applications - defaults + 0.5) OVER whole AS safe,
           (defaults + 0.5) / sum(defaults + 0.5) OVER whole AS risky
    FROM (SELECT feature, level, up_to, {DEFAULT_RATE_AGGREGATES} FROM binned GROUP BY feature, level, up_to)
    WINDOW whole AS (PARTITION BY feature))
SELECT *, ['none', 'weak', 'medium', 'strong'][1 + len([k FOR k IN [0.02, 0.1, 0.3] IF k <= information_value])]
              AS strength
FROM (SELECT feature, level,
             if(up_to IS NULL, NULL, rank() OVER (PARTITION BY feature ORDER BY up_to NULLS LAST))::INT AS bin_no,
             up_to, applications, defaults, ln(safe / risky) AS woe,
             sum((safe - risky) * ln(safe / risky)) OVER (PARTITION BY feature) AS information_value FROM shares)
"""
