"""Helpers for building Spark SQL expression strings.

The tables here are 40 to 80 columns wide and most steps touch every column. Passing Spark one
expression string per column builds such a projection many times faster than composing `Column`
objects, each of which requires a JVM call, and yields the same plan.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

INFINITY = "double('Infinity')"

LiteralValue = str | int | float | None


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: LiteralValue) -> str:
    """Format a value as an exact SQL literal.

    Strings with special characters are hex-encoded so that parser settings cannot alter them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if re.fullmatch(r"[\w .,:=+#/-]*", value, re.ASCII):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, Integral):
        return f"({int(value)})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    """Build an IN predicate, or `false` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def map_values(expression: str, mapping: Mapping[LiteralValue, LiteralValue]) -> str:
    """Build a CASE expression from a small mapping. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} END" if mapping else "NULL"


def flag(condition: str) -> str:
    """Build an indicator that is 1 when the condition is true and 0 when it is false or null."""
    return f"IF({condition}, 1, 0)"


def value_or_null(condition: str, expression: str) -> str:
    """Build a CASE expression that yields `expression` when the condition is true and null otherwise."""
    return f"CASE WHEN {condition} THEN {expression} END"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum doubles as a balanced expression tree to avoid deep nesting with thousands of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def stable_mean(expression: str) -> str:
    """Build a mean aggregate that has no rounding error when all values are equal."""
    return f"IF(min({expression}) = max({expression}), min({expression}), avg({expression}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, yielding 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def percent(part: str, total: str) -> str:
    """Express `part` as a percentage of `total`, or null when `total` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def conditional_string_array(entries: Iterable[tuple[str, str]]) -> str:
    """Build an array from (condition, text) pairs, keeping the non-empty strings whose condition is true."""
    elements = [f"IF({condition}, {text}, '')" for condition, text in entries] or ["''"]
    return f"array_remove(array({', '.join(elements)}), '')"


def double_array(columns: Iterable[str]) -> str:
    """Cast the columns to double and combine them into an array."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def utc_month(timestamp: str) -> str:
    """Format a timestamp as 'YYYY-MM' in UTC, regardless of the session time zone."""
    return f"date_format(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))), 'yyyy-MM')"
