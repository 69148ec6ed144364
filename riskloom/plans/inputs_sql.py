"""DuckDB queries for the cleaned tables, and SQL builders shared by the other query modules."""

from collections.abc import Mapping, Sequence

from riskloom.schema import (
    APPLICATION_TYPES,
    ATTRIBUTES,
    DAY_COUNT_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    NUMERIC_ATTRIBUTES,
    PLAIN_NUMERIC_COLUMNS,
    TAG_COLUMNS,
)

TEXT_COLUMNS = [name for name, dtype in APPLICATION_TYPES.items() if dtype == "string"]


def format_per_column(
    template: str, columns: Sequence[str], separator: str = ", "
) -> str:
    """Substitute each column name for {0} in the template and join the results."""
    return separator.join(template.format(name) for name in columns)


def cells(
    source: str, columns: Sequence[str] | Mapping[str, str], *id_columns: str
) -> str:
    """Build a subquery that unpivots columns or named expressions into (feature, value) rows."""
    value_exprs = columns.values() if isinstance(columns, Mapping) else columns
    name_literals = format_per_column("'{0}'", list(columns))
    unpivot_sql = f"unnest([{name_literals}]) AS feature, unnest([{', '.join(value_exprs)}]) AS value"
    return f"(SELECT {', '.join([*id_columns, unpivot_sql])} FROM {source})"


def parse_number_expr(text_expr: str) -> str:
    """Build an expression that parses text as a finite decimal number, or returns NULL if it is invalid."""
    cast_expr = f"TRY_CAST(trim({text_expr}) AS DOUBLE)"
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text_expr}, '{number_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _clean_column_expr(name: str) -> str:
    if name == "employed_days":
        return f"0 - abs(nullif({parse_number_expr(name)}, 365243))"
    if name in NUMERIC_TEXT_COLUMNS:
        return (
            f"0 - abs({parse_number_expr(name)})"
            if name in DAY_COUNT_COLUMNS
            else parse_number_expr(name)
        )
    if name in PLAIN_NUMERIC_COLUMNS:
        return f"CASE WHEN isfinite({name}) THEN {name} END"
    if name in FLAG_COLUMNS:
        return f"if({name} = 1, 1, 0)"
    if name in TAG_COLUMNS:
        return f"if({name} = 'Yes', 1, 0)"
    if name in ("client_gender", "type_organization"):
        return f"nullif({name}, 'XNA')"
    return f"nullif({name}, '##')" if name == "accompany_client" else name


def clean_attributes_sql(source: str) -> str:
    """Build a subquery that cleans the attributes of a raw table."""
    return f"(SELECT * REPLACE ({', '.join(f'{_clean_column_expr(name)} AS {name}' for name in ATTRIBUTES)}) FROM {source})"


def deciles_sql(source: str) -> str:
    """Build a subquery for the 11 exact decile edges (feature, k, edge) of non-null (feature, value) rows."""
    return f"""(
        SELECT feature, k, low + (coalesce(high, low) - low) * (position % 10 / 10) AS edge
        FROM (SELECT feature, k, (len(sorted) - 1) * k AS position,
                     sorted[position // 10 + 1] AS low, sorted[position // 10 + 2] AS high
              FROM (SELECT feature, list(value ORDER BY value) AS sorted, unnest(range(11)) AS k
                    FROM {source} GROUP BY feature)))"""


CLEANED_LOANS = clean_attributes_sql("loan_applications")
CLEANED_NEW = clean_attributes_sql("new_applications")
NUMERIC_CELLS = cells(CLEANED_LOANS, NUMERIC_ATTRIBUTES, "application_id", "is_default")
