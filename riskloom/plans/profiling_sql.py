"""DuckDB reference queries for the profiling jobs."""

from riskloom.plans.inputs_sql import (
    CLEANED_LOANS,
    NUMERIC_CELLS,
    TEXT_COLUMNS,
    cells,
    parse_number_expr,
)
from riskloom.schema import APPLICATION_TYPES, ATTRIBUTES, MEASURE_COLUMNS

_TEXT_CELLS = cells("loan_applications", TEXT_COLUMNS)
_RAW_CELLS = "({})".format(
    " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS stored_type, "
        + (
            f"{name} AS text_value"
            if dtype == "string"
            else f"if(isnan({name}), NULL, {name}::DOUBLE) AS number_value"
        )
        + " FROM loan_applications"
        for position, (name, dtype) in enumerate(APPLICATION_TYPES.items(), 1)
    )
)

COLUMN_DIAGNOSIS = f"""
SELECT column_name, stored_type,
       count(*) - count(text_value) - count(number_value) AS null_count,
       count(DISTINCT text_value) + count(DISTINCT number_value) AS distinct_count,
       if(stored_type = 'string', coalesce(100 * count({parse_number_expr("text_value")}) / nullif(count(text_value), 0), 0), NULL)
           AS convertible_pct,
       CASE WHEN convertible_pct > 95 THEN 'force_numeric'
            WHEN stored_type = 'string' THEN 'categorical'
            WHEN bool_or(number_value NOT IN (0, 1)) THEN 'continuous_numeric'
            ELSE 'binary_flags' END AS verdict,
       coalesce(convertible_pct > 50 AND convertible_pct <= 95, false) AS is_mixed,
       stored_type <> 'string' AND distinct_count <= 10 AS is_low_cardinality,
       coalesce(list_sort(list(DISTINCT text_value) FILTER (text_value IS NOT NULL))[:10], []) AS samples
FROM {_RAW_CELLS} WHERE column_name <> 'is_default' GROUP BY column_name, stored_type
"""

UNPARSEABLE_VALUES = f"""
WITH parsed AS (SELECT *, {parse_number_expr("value")} AS number FROM {_TEXT_CELLS} WHERE value IS NOT NULL)
SELECT feature AS column_name, value AS raw_value, count(*) AS cells,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS value_rank,
       (sum(count(*)) OVER (PARTITION BY feature))::BIGINT AS column_cells
FROM parsed
WHERE number IS NULL AND feature IN (SELECT feature FROM parsed GROUP BY feature HAVING 2 * count(number) > count(*))
GROUP BY feature, value
"""

_CLEANED_CELLS = cells(
    CLEANED_LOANS,
    {name: f"row(typeof({name}), {name} IS NULL)" for name in APPLICATION_TYPES},
)

MISSING_VALUES = f"""
WITH raw AS (
    SELECT column_name, count(*) AS n, count(*) - count(text_value) - count(number_value) AS raw_missing
    FROM {_RAW_CELLS} GROUP BY ALL),
cleaned AS (
    SELECT feature AS column_name, value[1] AS kind, count(*) FILTER (value[2]) AS cleaned_missing
    FROM {_CLEANED_CELLS} GROUP BY ALL)
SELECT column_name, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END AS cleaned_type,
       raw_missing, cleaned_missing, 100 * raw_missing / n AS raw_missing_pct,
       100 * cleaned_missing / n AS cleaned_missing_pct,
       (row_number() OVER (ORDER BY cleaned_missing DESC, column_name))::INT AS missing_rank,
       (sum(cleaned_missing) OVER ())::BIGINT AS total_missing
FROM raw JOIN cleaned USING (column_name)
"""

VALUE_COUNTS = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value, number_value))::INT AS value_rank,
       text_value, number_value, count(*) AS cells, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM {_RAW_CELLS} WHERE text_value IS NOT NULL OR number_value IS NOT NULL
GROUP BY column_name, text_value, number_value
QUALIFY count(*) OVER (PARTITION BY column_name) <= 20
"""

NUMERIC_SUMMARY = f"""
SELECT feature, count(value) AS present, 100 * (count(*) - count(value)) / count(*) AS missing_pct,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {NUMERIC_CELLS} GROUP BY feature
"""

HISTOGRAMS = f"""
WITH measures AS (SELECT * FROM {cells(CLEANED_LOANS, MEASURE_COLUMNS)} WHERE value IS NOT NULL),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM measures GROUP BY feature),
counts AS (
    SELECT feature, if(hi = lo, 0, least(49, floor((value - lo) * 50 / (hi - lo))))::INT AS bin_no, count(*) AS n
    FROM measures JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature, bin_no, lo + (hi - lo) * bin_no / 50 AS bin_low, lo + (hi - lo) * (bin_no + 1) / 50 AS bin_high,
       coalesce(n, 0) AS applications
FROM (SELECT *, unnest(range(if(hi = lo, 1, 50)))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)
"""

DUPLICATE_APPLICATIONS = f"""
SELECT application_id, min(application_id) OVER alike AS first_id, count(*) OVER alike AS group_size,
       is_default = arg_min(is_default, application_id) OVER alike AS same_label
FROM {CLEANED_LOANS} WINDOW alike AS (PARTITION BY {", ".join(ATTRIBUTES)}) QUALIFY application_id > first_id
"""

DICTIONARY_MATCHES = f"""
WITH columns AS (
    SELECT column_name, position, stored_type, count(text_value) + count(number_value) AS filled_cells
    FROM {_RAW_CELLS} GROUP BY ALL),
entries AS (
    SELECT lower(trim(variable_name, ' ')) AS column_name, true AS is_listed,
           list_sort(list(DISTINCT description) FILTER (description IS NOT NULL)) AS texts
    FROM data_dictionary WHERE trim(variable_name, ' ') <> '' GROUP BY column_name)
SELECT column_name, CASE WHEN position IS NULL THEN 'not_in_table' WHEN is_listed THEN 'documented'
                         ELSE 'undocumented' END AS status,
       coalesce(texts, []) AS descriptions, position, stored_type, filled_cells
FROM columns FULL JOIN entries USING (column_name)
"""

YES_NO_COUNTS = f"""
SELECT feature AS column_name, count(*) FILTER (regexp_full_match(value, '[Yy][Ee][Ss]')) AS yes_cells,
       count(*) FILTER (regexp_full_match(value, '[Nn][Oo]')) AS no_cells,
       count(value) - yes_cells - no_cells AS other_cells, count(*) - count(value) AS null_cells,
       other_cells = 0 AS is_yes_no
FROM {_TEXT_CELLS} GROUP BY feature
"""

FRAGMENT_MATCHES = f"""
SELECT fragment, feature AS column_name, value AS raw_value, count(*) AS cells
FROM {_TEXT_CELLS} JOIN (VALUES ('[5E-1]'), ('$'), ('#')) AS fragments (fragment) ON contains(value, fragment)
GROUP BY ALL
"""
