"""DuckDB reference queries for the deterministic encoding jobs."""

from riskloom.plans.inputs_sql import (
    CLEANED_LOANS,
    CLEANED_NEW,
    NUMERIC_CELLS,
    cells,
    format_per_column,
)
from riskloom.schema import CATEGORICAL_COLUMNS, NUMERIC_ATTRIBUTES

# Columns for each encoding. Deliberately duplicated here to catch mistakes in the jobs' own lists.
ONE_HOT_COLUMNS = (
    "client_gender",
    "loan_contract_type",
    "client_marital_status",
    "accompany_client",
    "client_housing_type",
)
ORDINAL_COLUMNS = ("client_education", "cleint_city_rating")
TARGET_ENCODED_COLUMNS = (
    "client_occupation",
    "type_organization",
    "client_income_type",
)
DUMMY_COLUMNS = ("client_gender", "loan_contract_type", "client_marital_status")
FREQUENCY_COLUMNS = ("client_occupation", "type_organization")
CODE_COLUMNS = (
    "client_income_type",
    "client_education",
    "client_housing_type",
    "accompany_client",
)

_DUMMY_TEMPLATE = "if({0} > min({0}) OVER (), ['{0}=' || {0}], [])"

UNSUPERVISED_ENCODINGS = f"""
SELECT application_id, list_sort(flatten([{format_per_column(_DUMMY_TEMPLATE, DUMMY_COLUMNS)}])) AS dummies,
       {format_per_column("count(*) OVER (PARTITION BY {0}) / count(*) OVER () AS {0}_frequency", FREQUENCY_COLUMNS)},
       {format_per_column("(dense_rank() OVER (ORDER BY {0}) - 1)::INT AS {0}_code", CODE_COLUMNS)}
FROM (SELECT application_id, {format_per_column("coalesce({0}, 'Unknown') AS {0}", CATEGORICAL_COLUMNS)} FROM {CLEANED_LOANS})
"""


def _unpivot_levels_sql(
    source: str, columns: tuple[str, ...], *passthrough_columns: str
) -> str:
    return cells(
        source,
        {name: f"coalesce({name}, 'missing')" for name in columns},
        *passthrough_columns,
    )


NEW_DUMMIES = f"""
WITH seen AS (
    SELECT feature, value,
           count(*) OVER (PARTITION BY feature) <> 2 OR value = max(value) OVER (PARTITION BY feature) AS has_dummy
    FROM {_unpivot_levels_sql(CLEANED_LOANS, ONE_HOT_COLUMNS)} GROUP BY feature, value)
SELECT application_id, coalesce(list_sort(list(feature || '=' || value) FILTER (has_dummy)), []) AS dummies,
       (count(*) - count(has_dummy))::INT AS unseen_levels, (SELECT count(*) FROM seen WHERE has_dummy)::INT AS dummy_count
FROM {_unpivot_levels_sql(CLEANED_NEW, ONE_HOT_COLUMNS, "application_id")} LEFT JOIN seen USING (feature, value)
GROUP BY application_id
"""

_ORDINAL_TEMPLATE = """coalesce(list_position(
    (SELECT list_sort(list(DISTINCT {0})) FROM past WHERE {0} IS NOT NULL),
    coalesce({0}, (SELECT {0} FROM past WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1))
) - 1, -1) AS {0}"""

NEW_ORDINAL_CODES = f"""
WITH past AS {CLEANED_LOANS} SELECT application_id, {format_per_column(_ORDINAL_TEMPLATE, ORDINAL_COLUMNS)} FROM {CLEANED_NEW}
"""

NEW_SMOOTHED_RATES = f"""
WITH overall AS (SELECT avg(is_default) AS p, p * (1 - p) AS v FROM loan_applications),
levels AS (
    SELECT feature, value, count(*) AS n, avg(is_default) AS m
    FROM {_unpivot_levels_sql(CLEANED_LOANS, TARGET_ENCODED_COLUMNS, "is_default")} GROUP BY ALL),
rates AS (
    SELECT application_id, feature, n * v / (n * v + m * (1 - m)) AS w,
           if(n IS NULL OR v = 0, p, w * m + (1 - w) * p) AS rate
    FROM {_unpivot_levels_sql(CLEANED_NEW, TARGET_ENCODED_COLUMNS, "application_id")} LEFT JOIN levels USING (feature, value), overall)
SELECT application_id, {format_per_column("max(rate) FILTER (feature = '{0}') AS {0}", TARGET_ENCODED_COLUMNS)} FROM rates GROUP BY ALL
"""


def standardize_sql(source: str) -> str:
    """Build a subquery that imputes and standardizes cleaned numeric attributes using historical application statistics."""
    return f"""(
    WITH past AS (SELECT *, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill FROM {NUMERIC_CELLS}),
    scales AS (
        SELECT feature, fill, favg(coalesce(value, fill)) AS centre,
               if(min(value) < max(value), stddev_pop(coalesce(value, fill)), 1) AS spread
        FROM past GROUP BY ALL),
    scaled AS (
        SELECT application_id, feature, (coalesce(value, fill) - centre) / spread AS z
        FROM {cells(source, NUMERIC_ATTRIBUTES, "application_id")} JOIN scales USING (feature))
    SELECT application_id, {format_per_column("max(z) FILTER (feature = '{0}') AS {0}", NUMERIC_ATTRIBUTES)}
    FROM scaled GROUP BY application_id)"""


NEW_STANDARDIZED = f"SELECT * FROM {standardize_sql(CLEANED_NEW)}"
