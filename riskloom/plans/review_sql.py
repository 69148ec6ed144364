"""DuckDB reference queries for the model review jobs."""

from riskloom.plans.inputs_sql import CLEANED_LOANS

_SCORED_CTE = f"""
WITH scored AS MATERIALIZED (
    SELECT application_id, model_name, score, is_default, client_gender, client_marital_status, age_days
    FROM (SELECT DISTINCT * FROM model_scores) JOIN {CLEANED_LOANS} USING (application_id) WHERE score BETWEEN 0 AND 1),
pairs AS (
    SELECT a.model_name AS model_1, b.model_name AS model_2, a.score AS score_1, b.score AS score_2, a.is_default
    FROM scored AS a JOIN scored AS b USING (application_id) WHERE a.model_name < b.model_name)
"""

GAINS_BY_DECILE = f"""{_SCORED_CTE},
ranked AS (
    SELECT *, ceil(10 * count(*) OVER falling / count(*) OVER whole)::INT AS band, cume_dist() OVER falling AS reviewed,
           avg(is_default) OVER whole AS overall,
           sum(is_default) OVER falling / nullif(sum(is_default) OVER whole, 0) AS captured,
           sum(1 - is_default) OVER falling / nullif(sum(1 - is_default) OVER whole, 0) AS troubled
    FROM scored WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC))
SELECT model_name, band, min(score) AS lowest_score, count(*) AS applications, sum(is_default)::BIGINT AS defaults,
       avg(is_default) / nullif(max(overall), 0) AS lift, max(reviewed) AS reviewed_share,
       max(captured) AS captured_share, max(max(captured - troubled)) OVER (PARTITION BY model_name) AS ks
FROM ranked GROUP BY model_name, band
"""

RATES_BY_PROTECTED_GROUP = f"""{_SCORED_CTE},
members AS (
    SELECT model_name, score, is_default, (score >= 0.5)::INT AS flagged,
           unnest(['gender', 'marital_status', 'age']) AS attribute,
           unnest([client_gender, client_marital_status,
                   ['under 25', '25 to 61', '62 or over'][1 + (age_days <= -9131.25)::INT + (age_days <= -22645.5)::INT]
           ]) AS level
    FROM scored),
rates AS (
    SELECT model_name, attribute, level, count(*) AS applications, sum(is_default)::BIGINT AS defaults,
           avg(is_default) AS default_rate, avg(score) AS mean_score, sum(1 - flagged) / count(*) AS approval_rate,
           avg(flagged) FILTER (is_default = 0) AS false_alarm_rate, avg(flagged) FILTER (is_default = 1) AS recall,
           level IS NOT NULL AND count(*) >= 30 AS is_judged
    FROM members GROUP BY model_name, attribute, level)
SELECT * EXCLUDE (is_judged, best), approval_rate / nullif(best, 0) AS impact_ratio,
       is_judged AND approval_rate < 0.8 * best AS is_adverse
FROM (SELECT *, max(if(is_judged, approval_rate, NULL)) OVER (PARTITION BY model_name, attribute) AS best FROM rates)
"""

SWAP_SETS = f"""{_SCORED_CTE}
SELECT model_1, model_2, score_1 >= 0.5 AS flagged_by_1, score_2 >= 0.5 AS flagged_by_2, count(*) AS applications,
       sum(is_default)::BIGINT AS defaults, avg(is_default) AS default_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY model_1, model_2) AS share
FROM pairs GROUP BY model_1, model_2, flagged_by_1, flagged_by_2
"""


def _placement_expr(score_column: str) -> str:
    def midrank_expr(partition_keys: str) -> str:
        window_spec = f"(PARTITION BY {partition_keys} ORDER BY {score_column})"
        return f"(rank() OVER {window_spec} + count(*) OVER {window_spec}) / 2"

    pair_keys = "model_1, model_2"
    class_keys = "model_1, model_2, is_default"
    opposite_class_count = f"count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {class_keys})"
    return f"abs(1 - is_default - ({midrank_expr(pair_keys)} - {midrank_expr(class_keys)}) / nullif({opposite_class_count}, 0))"


AUC_DIFFERENCES = f"""{_SCORED_CTE},
placed AS (SELECT *, {_placement_expr("score_1")} AS one, {_placement_expr("score_2")} AS two FROM pairs)
SELECT model_1, model_2, count(*) AS applications, sum(is_default)::BIGINT AS defaults,
       avg(one) FILTER (is_default = 1) AS auc_1, avg(two) FILTER (is_default = 1) AS auc_2, auc_1 - auc_2 AS difference,
       sqrt(var_samp(one - two) FILTER (is_default = 1) / defaults
            + var_samp(one - two) FILTER (is_default = 0) / (applications - defaults)) AS standard_error,
       difference - 1.959963984540054 * standard_error AS low, difference + 1.959963984540054 * standard_error AS high,
       low > 0 OR high < 0 AS is_significant
FROM placed GROUP BY model_1, model_2
"""
