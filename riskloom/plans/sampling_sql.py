"""DuckDB reference queries for the sampling jobs that use no randomness."""

from riskloom.plans.encoding_sql import standardize_sql
from riskloom.plans.inputs_sql import CLEANED_LOANS, format_per_column
from riskloom.schema import NUMERIC_ATTRIBUTES

CLASS_WEIGHTS = """
SELECT is_default, count(*) AS applications, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
       (SELECT sum(1 - is_default) / nullif(sum(is_default), 0) FROM loan_applications) AS imbalance_ratio,
       if(is_default = 1, (sum(count(*)) OVER () - count(*)) / count(*), 1) AS boosting_weight
FROM loan_applications GROUP BY is_default
"""

MINORITY_NEIGHBORS = f"""
WITH points AS MATERIALIZED {standardize_sql(f"(FROM {CLEANED_LOANS} WHERE is_default = 1)")},
nearest AS (
    SELECT a.application_id,
           min(row(sqrt({format_per_column("pow(a.{0} - b.{0}, 2)", NUMERIC_ATTRIBUTES, " + ")}), b.application_id), 5) AS found
    FROM points AS a JOIN points AS b ON a.application_id <> b.application_id GROUP BY a.application_id)
SELECT application_id, place::INT AS neighbor_rank, found[place][2] AS neighbor_id, found[place][1] AS distance
FROM (SELECT *, generate_subscripts(found, 1) AS place FROM nearest)
"""
