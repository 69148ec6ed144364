"""DuckDB reference queries for the output of the monitors after all input is processed."""

from riskloom.plans.inputs_sql import (
    CLEANED_LOANS,
    cells,
    clean_attributes_sql,
    parse_number_expr,
)
from riskloom.schema import MEASURE_COLUMNS, NUMERIC_TEXT_COLUMNS
from riskloom.streaming.applications_sql import DEDUPLICATED_MESSAGES

_MONTH_SQL_TEMPLATE = "strftime(make_timestamp(epoch_us({})), '%Y-%m')"
_UNPARSEABLE_CONDITIONS = {
    name: (
        f"{name} IS NOT NULL AND {parse_number_expr(name)} IS NULL"
        if name in NUMERIC_TEXT_COLUMNS
        else f"NOT isfinite({name})"
    )
    for name in MEASURE_COLUMNS
}

MONTHLY_QUALITY = f"""
WITH messages AS MATERIALIZED (SELECT *, {_MONTH_SQL_TEMPLATE.format("sent_at")} AS sent_month FROM {DEDUPLICATED_MESSAGES}),
gaps AS (
    SELECT sent_month, feature, count(*) AS messages, count(*) - count(value) AS missing, avg(value) AS mean_value
    FROM {cells(clean_attributes_sql("messages"), MEASURE_COLUMNS, "sent_month")} GROUP BY ALL),
junk AS (
    SELECT sent_month, feature, count(*) FILTER (value) AS unreadable
    FROM {cells("messages", _UNPARSEABLE_CONDITIONS, "sent_month")} GROUP BY ALL),
baselines AS (
    SELECT feature, 100 * (count(*) - count(value)) / count(*) AS baseline_missing_pct, avg(value) AS baseline_mean
    FROM {cells(CLEANED_LOANS, MEASURE_COLUMNS)} GROUP BY ALL)
SELECT sent_month, feature, messages, missing, unreadable, 100 * missing / messages AS missing_pct, mean_value,
       baseline_missing_pct, baseline_mean
FROM gaps JOIN junk USING (sent_month, feature) JOIN baselines USING (feature)
"""

MONTHLY_MODEL_FIGURES = f"""
WITH entries AS (
    SELECT model_name, {_MONTH_SQL_TEMPLATE.format("scored_at")} AS scored_month, score,
           coalesce(score BETWEEN 0 AND 1, false) AS is_valid, if(is_valid, is_default, NULL) AS label
    FROM (SELECT DISTINCT * FROM model_scores) LEFT JOIN loan_applications USING (application_id))
SELECT model_name, scored_month, count(*) FILTER (NOT is_valid) AS invalid,
       count(*) FILTER (is_valid AND label IS NULL) AS unlabelled,
       count(*) FILTER (label = 1 AND score >= 0.5) AS tp, count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (label = 1 AND score < 0.5) AS fn, count(*) FILTER (label = 0 AND score < 0.5) AS tn,
       315000 * fn + 1000 * fp AS total_cost, avg(score) FILTER (label IS NOT NULL) AS mean_score,
       avg(label) AS default_rate
FROM entries GROUP BY model_name, scored_month
"""
