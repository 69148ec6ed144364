"""DuckDB reference queries for the evaluation jobs."""

_CURVES_CTE = """
WITH scored AS (
    SELECT model_name, score, is_default, type_organization
    FROM (SELECT DISTINCT * FROM model_scores) JOIN loan_applications USING (application_id)
    WHERE score BETWEEN 0 AND 1),
curves AS (
    SELECT model_name, score AS threshold, (sum(sum(is_default)) OVER falling)::BIGINT AS tp,
           (sum(sum(1 - is_default)) OVER falling)::BIGINT AS fp,
           (sum(sum(is_default)) OVER (PARTITION BY model_name))::BIGINT - tp AS fn,
           (sum(sum(1 - is_default)) OVER (PARTITION BY model_name))::BIGINT - fp AS tn
    FROM scored GROUP BY model_name, score WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)),
standard AS (
    SELECT model_name, 0.5::DOUBLE AS threshold,
           count(*) FILTER (score >= 0.5 AND is_default = 1) AS tp, count(*) FILTER (score >= 0.5) - tp AS fp,
           count(*) FILTER (score < 0.5 AND is_default = 1) AS fn, count(*) FILTER (score < 0.5) - fn AS tn
    FROM scored GROUP BY model_name),
cheapest AS (
    FROM curves QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY 315000 * fn + 1000 * fp, threshold) = 1)
"""

_CLASSIFICATION_METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _rank_sum_auc_sql(keys: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS applications, sum(is_default)::BIGINT AS defaults, avg(score) AS mean_score,
               (sum(midrank * is_default) - defaults * (defaults + 1) / 2)
                   / nullif(defaults * (applications - defaults), 0) AS auc_roc,
               sum(if(score < 0.5, 315000 * is_default, 1000 * (1 - is_default)))::BIGINT AS total_cost
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
              FROM scored WINDOW rising AS (PARTITION BY {keys} ORDER BY score))
        GROUP BY {keys})"""


CURVE_POINTS = f"""{_CURVES_CTE}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no, threshold, tp, fp,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM curves
"""

RANKING_METRICS = f"""{_CURVES_CTE},
steps AS (
    SELECT model_name, (tp - lag(tp, 1, 0) OVER falling) / nullif(tp + fn, 0) AS gain, tp / (tp + fp) AS here,
           lag(tp / (tp + fp), 1, 1) OVER falling AS before
    FROM curves WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC))
SELECT model_name, applications, defaults, auc_roc, sum(gain * (here + before) / 2) AS auc_pr,
       sum(gain * here) AS average_precision
FROM {_rank_sum_auc_sql("model_name")} JOIN steps USING (model_name) GROUP BY ALL
"""

METRICS_BY_ORGANIZATION = f"""{_CURVES_CTE}
SELECT * FROM {_rank_sum_auc_sql("model_name, type_organization")} WHERE type_organization <> 'XNA'
"""

BUSINESS_METRICS = f"""{_CURVES_CTE}
SELECT model_name, tp, fp, fn, tn, {_CLASSIFICATION_METRICS}, 315000 * fn AS default_loss, 1000 * fp AS investigation_cost,
       default_loss + investigation_cost AS total_cost, total_cost / (tp + fp + fn + tn) AS cost_per_application,
       315000 * tp AS potential_savings, potential_savings - investigation_cost AS net_savings,
       coalesce(100 * net_savings / nullif(investigation_cost, 0), 0) AS roi_pct
FROM standard
"""

MIN_COST_THRESHOLDS = f"""{_CURVES_CTE}
SELECT model_name, c.threshold, c.fn AS missed, c.fp AS false_alarms, c.tp AS caught,
       315000 * c.fn + 1000 * c.fp AS total_cost, 315000 * s.fn + 1000 * s.fp - total_cost AS cost_reduction
FROM cheapest AS c JOIN standard AS s USING (model_name)
"""

COST_GRID = f"""{_CURVES_CTE},
grid AS (
    SELECT model_name, grid_no::INT AS grid_no, grid_no / 999 AS threshold,
           count(*) FILTER (is_default = 1 AND score < grid_no / 999) AS missed,
           count(*) FILTER (is_default = 0 AND score >= grid_no / 999) AS false_alarms,
           315000 * missed + 1000 * false_alarms AS total_cost,
           315000 * sum(is_default)::BIGINT - total_cost AS net_savings
    FROM (SELECT *, unnest(range(1000)) AS grid_no FROM scored) GROUP BY model_name, grid_no)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY total_cost, grid_no) = 1 AS is_best FROM grid
"""

STRATEGY_THRESHOLDS = f"""{_CURVES_CTE},
merits AS (
    SELECT *, unnest(['best_f1', 'balanced', 'recall_70', 'precision_30']) AS strategy,
           unnest([2 * tp / (2 * tp + fp + fn), 5 * tp / (5 * tp + 4 * fp + fn), -abs(10 * tp - 7 * (tp + fn)),
                   if(10 * tp >= 3 * (tp + fp), tp, -2)]) AS merit
    FROM curves
    UNION ALL SELECT *, unnest(['precision_30', 'standard']), -1 FROM standard)
SELECT model_name, strategy, threshold, tp, fp, fn, {_CLASSIFICATION_METRICS} FROM merits WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY model_name, strategy ORDER BY merit DESC, threshold) = 1
"""

RELIABILITY_BANDS = f"""{_CURVES_CTE}
SELECT model_name, (1 + len([k FOR k IN range(1, 10) IF k / 10 < score]))::INT AS bin_no, count(*) AS applications,
       sum(is_default)::BIGINT AS defaults, avg(score) AS mean_score, avg(is_default) AS default_rate
FROM scored GROUP BY model_name, bin_no
"""

SAVINGS_RANKING = f"""{_CURVES_CTE}
SELECT model_name, (row_number() OVER (ORDER BY 315000 * tp - 1000 * fp DESC, model_name))::INT AS savings_rank,
       threshold, 315000 * tp - 1000 * fp AS net_savings, 12 * net_savings AS annual_savings,
       coalesce(100 * net_savings / nullif(1000 * fp, 0), 0) AS roi_pct,
       coalesce(100 * tp / nullif(tp + fn, 0), 0) AS defaults_prevented_pct,
       100 * tp / (tp + fp) AS investigation_accuracy_pct
FROM cheapest
"""
