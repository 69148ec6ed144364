"""SQL expressions for strict parsing of numeric strings.

Spark's built-in cast is too lenient for dirty exports: it accepts '18d' and '7f' as numbers. Each cast is
therefore guarded by a regex. The regexes use possessive quantifiers to reject long invalid input in linear time.
"""

from riskloom.functions.sql import INFINITY, literal, value_or_null

_DECIMAL_PATTERN = literal(
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = literal(r"\A[+-]?+[0-9]++\z")


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, or null if invalid. Values too large for a double become infinite."""
    return value_or_null(f"{text} RLIKE {_DECIMAL_PATTERN}", f"CAST({text} AS DOUBLE)")


def parse_integer(text: str, data_type: str) -> str:
    """Parse an optionally signed integer string as `data_type`, or null if invalid or out of range."""
    return value_or_null(
        f"{text} RLIKE {_INTEGER_PATTERN}", f"TRY_CAST({text} AS {data_type})"
    )


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Null input yields null."""
    return f"(abs({number}) < {INFINITY})"


def is_decimal(text: str) -> str:
    """Check whether a string is a finite number in decimal notation. The result is never null."""
    return f"coalesce({is_finite(parse_decimal(text))}, false)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null, and normalize -0 to 0."""
    return value_or_null(is_finite(number), f"{number} + 0D")
