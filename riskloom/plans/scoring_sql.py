"""DuckDB reference queries for saved-model scores, scorecard explanations and population drift."""

from riskloom.plans.inputs_sql import (
    CLEANED_LOANS,
    CLEANED_NEW,
    cells,
    format_per_column,
)
from riskloom.schema import CATEGORICAL_COLUMNS, NUMERIC_ATTRIBUTES

_DECISION_COLUMNS = (
    "1 / (1 + exp(least(-margin, 700))) AS score, margin >= 0 AS is_flagged"
)
_NUMERIC_TERM_TEMPLATE = "WHEN term_name = '{0}' THEN coalesce({0}, fill_value)"
_CATEGORICAL_TERM_TEMPLATE = (
    "WHEN starts_with(term_name, '{0}=') THEN if(term_name = '{0}=' || {0}, 1, 0)"
)


def _term_values_sql(relation: str) -> str:
    return f"""(
        SELECT application_id, term_name, centre, weight / if(spread = 0, 1, spread) AS slope,
               CASE WHEN term_name = 'intercept' THEN 1 {format_per_column(_NUMERIC_TERM_TEMPLATE, NUMERIC_ATTRIBUTES, " ")}
                    {format_per_column(_CATEGORICAL_TERM_TEMPLATE, CATEGORICAL_COLUMNS, " ")} END AS x
        FROM {relation}, linear_model_terms)"""


def scorecard_scores_sql(relation: str) -> str:
    """Build a query for the scorecard margin, score and decision of each cleaned application in `relation`."""
    return f"""
    SELECT application_id, coalesce(sum(slope * (x - centre)), 0) AS margin, {_DECISION_COLUMNS}
    FROM {_term_values_sql(relation)} GROUP BY application_id"""


SCORECARD_SCORES = scorecard_scores_sql(CLEANED_NEW)

TERM_CONTRIBUTIONS = f"""
WITH baselines AS (
    SELECT term_name, if(min(x) = max(x), min(x), avg(x)) AS baseline FROM {_term_values_sql(CLEANED_LOANS)}
    WHERE x IS NOT NULL AND term_name <> 'intercept' GROUP BY term_name)
SELECT *, (row_number() OVER (ORDER BY mean_abs_contribution DESC, term_name))::INT AS importance_rank
FROM (SELECT term_name, baseline, avg(slope * (x - baseline)) AS mean_contribution,
             avg(abs(slope * (x - baseline))) AS mean_abs_contribution
      FROM {_term_values_sql(CLEANED_NEW)} JOIN baselines USING (term_name) GROUP BY term_name, baseline)
"""

TREE_SCORES = f"""
WITH RECURSIVE attributes AS MATERIALIZED {cells(CLEANED_NEW, NUMERIC_ATTRIBUTES, "application_id")},
walks AS (
    SELECT application_id, model_name, tree_no, 1 AS node_no
    FROM new_applications, (SELECT DISTINCT model_name, tree_no FROM tree_model_nodes)
    UNION ALL
    SELECT application_id, model_name, tree_no, 2 * node_no + if(coalesce(value < node_value, null_left), 0, 1)
    FROM walks JOIN tree_model_nodes USING (model_name, tree_no, node_no)
    LEFT JOIN attributes USING (application_id, feature) WHERE feature <> 'leaf')
SELECT application_id, model_name, sum(if(feature = 'leaf', node_value, 0)) AS margin, {_DECISION_COLUMNS}
FROM walks LEFT JOIN tree_model_nodes USING (model_name, tree_no, node_no) GROUP BY application_id, model_name
"""


def _union_past_and_new_sql(columns: tuple[str, ...]) -> str:
    scored_relations = (
        f"{relation} JOIN ({scorecard_scores_sql(relation)}) USING (application_id)"
        for relation in (CLEANED_LOANS, CLEANED_NEW)
    )
    return " UNION ALL ".join(
        cells(relation, columns, f"{bool(i)} AS is_new")
        for i, relation in enumerate(scored_relations)
    )


POPULATION_DRIFT = f"""
WITH numbers AS MATERIALIZED ({_union_past_and_new_sql((*NUMERIC_ATTRIBUTES, "margin"))}),
cuts AS (
    SELECT feature, kinds, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, count(DISTINCT value) AS kinds, list(value ORDER BY value) AS sorted
          FROM numbers WHERE NOT is_new AND value IS NOT NULL GROUP BY feature)),
binned AS (
    SELECT feature, is_new,
           if(kinds > 10 AND value IS NOT NULL, len([edge FOR edge IN edges IF edge < value]), value) AS number,
           NULL::VARCHAR AS level
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL SELECT feature, is_new, NULL, value FROM ({_union_past_and_new_sql(CATEGORICAL_COLUMNS)})),
shares AS (
    SELECT feature, past_rows, new_rows, (past_rows + 0.5) / sum(past_rows + 0.5) OVER (PARTITION BY feature) AS p,
           (new_rows + 0.5) / sum(new_rows + 0.5) OVER (PARTITION BY feature) AS q
    FROM (SELECT feature, count(*) FILTER (NOT is_new) AS past_rows, count(*) FILTER (is_new) AS new_rows
          FROM binned GROUP BY feature, number, level)),
gaps AS (
    SELECT feature, abs(sum(is_new::INT) OVER so_far / nullif(sum(is_new::INT) OVER whole, 0)
                        - sum(1 - is_new::INT) OVER so_far / nullif(sum(1 - is_new::INT) OVER whole, 0)) AS gap
    FROM numbers WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS psi,
       sum(if(past_rows = 0, new_rows, 0))::BIGINT AS unseen_rows, max(ks) AS ks
FROM shares LEFT JOIN (SELECT feature, max(gap) AS ks FROM gaps GROUP BY feature) USING (feature) GROUP BY feature
"""
