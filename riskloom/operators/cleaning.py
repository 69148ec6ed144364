"""Cleaning rules for placeholders, sentinel values, signs and types. Each row is cleaned independently."""

from pyspark.sql import DataFrame

from riskloom.functions.parsing import parse_decimal, finite_or_null, is_finite
from riskloom.functions.sql import flag, literal, is_in, value_or_null
from riskloom.operators.frames import aggregate, with_expressions, melt, select_columns
from riskloom.schema import (
    ATTRIBUTES,
    DAY_COUNT_COLUMNS,
    FLAG_COLUMNS,
    ID,
    MEASURE_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    PLAIN_NUMERIC_COLUMNS,
    TAG_COLUMNS,
    require_columns,
)

# Placeholders that the source systems use for missing values.
PLACEHOLDERS = {
    "client_income": ("$",),
    "credit_amount": ("$",),
    "loan_annuity": ("$", "#VALUE!"),
    "population_region_relative": ("@", "#"),
    "age_days": ("x",),
    "employed_days": ("x",),
    "registration_days": ("x",),
    "id_days": ("x",),
    "score_source_3": ("&",),
}
ANOMALIES = {
    "accompany_client": "##",
    "client_gender": "XNA",
    "type_organization": "XNA",
}
SENTINELS = {"employed_days": 365243}


def parse_numeric_strings(raw_df: DataFrame) -> DataFrame:
    """Parse numeric string columns as doubles. Values not in decimal notation become null."""
    return with_expressions(
        require_columns(raw_df, ATTRIBUTES),
        **{name: parse_decimal(name) for name in NUMERIC_TEXT_COLUMNS},
    )


def _clean_measure_expr(name: str) -> str:
    is_valid = is_finite(name) + (
        f" AND {name} != {SENTINELS[name]}" if name in SENTINELS else ""
    )
    return value_or_null(
        is_valid, f"0D - abs({name})" if name in DAY_COUNT_COLUMNS else f"{name} + 0D"
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Clean the 38 attributes and convert them to their proper types; other columns pass through.

    Measures become finite doubles or null, day counts are never positive, flags and tags become
    0 or 1, and anomalous category levels become null. Supports streaming DataFrames.
    """
    return with_expressions(
        parse_numeric_strings(raw_df),
        **{name: _clean_measure_expr(name) for name in MEASURE_COLUMNS},
        **{name: flag(f"{name} = 1") for name in FLAG_COLUMNS},
        **{name: flag(f"{name} = 'Yes'") for name in TAG_COLUMNS},
        **{
            name: value_or_null(f"{name} != {literal(level)}", name)
            for name, level in ANOMALIES.items()
        },
    )


def _matching_rule_expr(name: str) -> str:
    if name in NUMERIC_TEXT_COLUMNS:
        parsed_column = f"_number_{name}"
        rules = {
            "placeholder": is_in(name, PLACEHOLDERS[name]),
            "unparseable": f"{name} IS NOT NULL AND {is_finite(parsed_column)} IS NOT TRUE",
        }
        if name in SENTINELS:
            rules["sentinel"] = f"{parsed_column} = {SENTINELS[name]}"
        if name in DAY_COUNT_COLUMNS:
            rules["sign_flipped"] = f"{parsed_column} > 0"
    elif name in PLAIN_NUMERIC_COLUMNS:
        rules = {"not_finite": f"NOT {is_finite(name)}"}
    elif name in ANOMALIES:
        rules = {"anomaly": f"{name} = {literal(ANOMALIES[name])}"}
    else:
        rules = {
            "set_to_zero": f"{is_in(name, ('Yes', 'No') if name in TAG_COLUMNS else (0, 1))} IS NOT TRUE"
        }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{rule}'" for rule, condition in rules.items()
        )
        + " END"
    )


def audit_cleaning_rules(raw_df: DataFrame) -> DataFrame:
    """Count the cells that each cleaning rule changes, returning (column_name, rule, cells)."""
    parsed_df = with_expressions(
        raw_df,
        **{f"_number_{name}": parse_decimal(name) for name in NUMERIC_TEXT_COLUMNS},
    )
    rules = {
        name: _matching_rule_expr(name)
        for name in (*MEASURE_COLUMNS, *FLAG_COLUMNS, *TAG_COLUMNS, *ANOMALIES)
    }
    matches_df = melt(parsed_df, rules, name="column_name", value="rule").filter(
        "rule IS NOT NULL"
    )
    return aggregate(matches_df, ["column_name", "rule"], cells="count(*)")


def coerce_numbers(raw_df: DataFrame) -> DataFrame:
    """Cast measures and flags to finite doubles. Missing or invalid values become 0 and are counted in `zeroed_cells`."""
    columns = [
        name for name in ATTRIBUTES if name in MEASURE_COLUMNS or name in FLAG_COLUMNS
    ]
    numeric_df = select_columns(
        parse_numeric_strings(raw_df),
        ID,
        **{name: finite_or_null(f"double({name})") for name in columns},
    )
    return with_expressions(
        numeric_df,
        **{name: f"coalesce({name}, 0D)" for name in columns},
        zeroed_cells=" + ".join(flag(f"{name} IS NULL") for name in columns),
    )
