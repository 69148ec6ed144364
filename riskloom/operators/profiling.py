"""Column profiling for raw tables: value counts, inferred types, and unparseable and missing values."""

from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import is_decimal
from riskloom.functions.sql import (
    flag,
    literal,
    map_values,
    value_or_null,
    quoted,
    ratio_or_zero,
    conditional_string_array,
)
from riskloom.operators.cleaning import clean
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    melt,
    select_columns,
    create_small_dataframe,
    union_all,
    totals,
)
from riskloom.operators.running import (
    ordered_list_expr,
    with_running_totals,
    top_n_per_group,
)
from riskloom.schema import get_string_columns

# List all values of columns with at most this many distinct values.
MAX_LISTED_VALUES = 20
# Percentages of parseable numbers above which a string column is classified as mixed or numeric.
MIXED_THRESHOLD_PCT = 50
NUMERIC_THRESHOLD_PCT = 95


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str] | dict[str, str]
) -> DataFrame:
    return melt(df, columns, name="column_name")


def _nan_to_null_expr(name: str, dtype: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    return f"nanvl({quoted(name)}, NULL)" if dtype == "double" else quoted(name)


def shape(df: DataFrame) -> dict[str, Any]:
    """Return the row count, column count and number of columns per data type."""
    dtype_counts = Counter(dtype for _, dtype in df.dtypes)
    return {
        "rows": df.count(),
        "columns": len(df.columns),
        "columns_per_type": dict(dtype_counts),
    }


def compute_value_counts(df: DataFrame) -> DataFrame:
    """Return value counts for every column as (column_name, cells, text_value, number_value).

    A column's nulls and NaNs are counted in one row where both value columns are null.
    """

    def count_values_for_dtype(dtype: str) -> DataFrame:
        columns = {
            name: _nan_to_null_expr(name, dtype)
            for name, column_dtype in df.dtypes
            if column_dtype == dtype
        }
        counts_df = aggregate(
            _unpivot_columns(df, columns), ["column_name", "value"], cells="count(*)"
        )
        text_expr, number_expr = (
            ("value", "NULL") if dtype == "string" else ("NULL", "value")
        )
        return select_columns(
            counts_df,
            "column_name",
            "cells",
            text_value=f"string({text_expr})",
            number_value=f"double({number_expr})",
        )

    return union_all(
        map(count_values_for_dtype, sorted({dtype for _, dtype in df.dtypes}))
    )


def find_low_cardinality_columns(
    df: DataFrame, max_distinct: int = MAX_LISTED_VALUES
) -> list[str]:
    """Return a superset of the columns with at most `max_distinct` distinct values, without shuffling values.

    At such low cardinalities the sketch cannot overestimate by a factor of two, so no such column is missed.
    """
    hashes_df = _unpivot_columns(
        df, {name: f"xxhash64({quoted(name)})" for name in df.columns}
    )
    estimates = dict(
        aggregate(
            hashes_df, ["column_name"], n="approx_count_distinct(value, 0.1)"
        ).collect()
    )
    return [
        name for name in df.columns if estimates.get(name, 0) <= 2 * (max_distinct + 2)
    ]


def rank_low_cardinality_values(
    value_counts_df: DataFrame, max_distinct: int = MAX_LISTED_VALUES
) -> DataFrame:
    """Rank `compute_value_counts` output by frequency for columns with at most `max_distinct` distinct values."""
    non_null_df = value_counts_df.filter(
        "text_value IS NOT NULL OR number_value IS NOT NULL"
    )
    top_values_df = top_n_per_group(
        non_null_df,
        ["column_name"],
        [F.desc("cells"), "text_value", "number_value"],
        max_distinct + 1,
    )
    over_clause = "OVER (PARTITION BY column_name)"
    shares_df = with_expressions(
        top_values_df,
        value_rank="place",
        share=f"cells / sum(cells) {over_clause}",
        listed=f"count(*) {over_clause}",
    )
    low_cardinality_df = shares_df.filter(f"listed <= {max_distinct}")
    return low_cardinality_df.select(
        "column_name", "value_rank", "text_value", "number_value", "cells", "share"
    )


def infer_column_types(df: DataFrame, value_counts_df: DataFrame) -> DataFrame:
    """Recommend a type for each column based on the output of `compute_value_counts`."""
    is_not_null = "(text_value IS NOT NULL OR number_value IS NOT NULL)"
    stats_df = aggregate(
        value_counts_df,
        ["column_name"],
        nulls=f"sum(IF({is_not_null}, 0, cells))",
        filled=f"sum(IF({is_not_null}, cells, 0))",
        different=f"count_if({is_not_null})",
        numbers=f"sum(IF({is_decimal('text_value')}, cells, 0))",
        beyond_flags="count_if(number_value NOT IN (0, 1))",
    )
    smallest_values_df = top_n_per_group(
        value_counts_df.filter("text_value IS NOT NULL"),
        ["column_name"],
        ["text_value"],
        10,
    )
    samples_df = aggregate(
        smallest_values_df, ["column_name"], smallest=ordered_list_expr("text_value")
    )
    columns_df = create_small_dataframe(
        df.sparkSession, df.dtypes, "column_name string, stored_type string"
    )
    is_string = "stored_type = 'string'"
    convertible_pct = ratio_or_zero("100 * numbers", "filled")
    return select_columns(
        columns_df.join(stats_df, "column_name", "left").join(
            samples_df, "column_name", "left"
        ),
        "column_name",
        "stored_type",
        null_count="coalesce(nulls, 0)",
        distinct_count="coalesce(different, 0)",
        convertible_pct=value_or_null(is_string, convertible_pct),
        verdict=f"""CASE WHEN {is_string} THEN IF({convertible_pct} > {NUMERIC_THRESHOLD_PCT}, 'force_numeric', 'categorical')
                         ELSE IF(beyond_flags > 0, 'continuous_numeric', 'binary_flags') END""",
        is_mixed=f"{convertible_pct} > {MIXED_THRESHOLD_PCT} AND {convertible_pct} <= {NUMERIC_THRESHOLD_PCT}",
        is_low_cardinality=f"NOT {is_string} AND coalesce(different, 0) <= 10",
        samples="coalesce(smallest, array())",
    )


def find_unparseable_values(df: DataFrame) -> DataFrame:
    """Rank the non-numeric values of mostly numeric string columns by frequency."""
    values_df = _unpivot_columns(df, get_string_columns(df)).filter("value IS NOT NULL")
    # Collapse each column's numeric values into one null group, so only unparseable values are shuffled.
    masked_df = select_columns(
        values_df,
        "column_name",
        raw_value=value_or_null(f"NOT {is_decimal('value')}", "value"),
    )
    ranked_df = with_running_totals(
        aggregate(masked_df, ["column_name", "raw_value"], cells="count(*)"),
        ["column_name"],
        [F.desc("cells"), "raw_value"],
        value_rank=flag("raw_value IS NOT NULL"),
        junk="IF(raw_value IS NULL, 0, cells)",
        filled="cells",
    )
    unparseable_df = ranked_df.filter(
        f"raw_value IS NOT NULL AND 100 * (filled_total - junk_total) > {MIXED_THRESHOLD_PCT} * filled_total"
    )
    return select_columns(
        unparseable_df,
        "column_name",
        "raw_value",
        "cells",
        "value_rank",
        column_cells="junk_total",
    )


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count missing values before and after cleaning in one pass, and rank columns by the count after cleaning."""
    combined_df = clean(
        with_expressions(
            raw_df,
            **{
                f"_raw_{name}": _nan_to_null_expr(name, dtype)
                for name, dtype in raw_df.dtypes
            },
        )
    )
    non_null_counts = totals(
        combined_df,
        {
            "*": "count(*)",
            **{name: f"count({quoted(name)})" for name in combined_df.columns},
        },
    )
    row_count = non_null_counts["*"]
    dtypes = dict(combined_df.dtypes)
    missing_counts = {
        name: (
            row_count - non_null_counts[f"_raw_{name}"],
            row_count - non_null_counts[name],
        )
        for name in raw_df.columns
    }
    total_missing = sum(
        cleaned_missing for _, cleaned_missing in missing_counts.values()
    )
    rows = [
        (
            name,
            dtypes[name],
            *missing_counts[name],
            *(
                100 * count / row_count if row_count else None
                for count in missing_counts[name]
            ),
            rank,
            total_missing,
        )
        for rank, name in enumerate(
            sorted(missing_counts, key=lambda name: (non_null_counts[name], name)), 1
        )
    ]
    return create_small_dataframe(
        raw_df.sparkSession,
        rows,
        "column_name string, cleaned_type string, raw_missing bigint, cleaned_missing bigint, "
        "raw_missing_pct double, cleaned_missing_pct double, missing_rank int, total_missing bigint",
    )


def _parse_yes_no_expr(expr: str) -> str:
    """Return a SQL expression mapping 'yes' to 1, 'no' to 0 and anything else to null, ignoring ASCII case."""
    return value_or_null(
        f"octet_length({expr}) <= 3", map_values(f"lower({expr})", {"yes": 1, "no": 0})
    )


def count_yes_no_values(df: DataFrame) -> DataFrame:
    """Count yes, no, other and null values per string column, and flag columns with only yes, no or null."""
    columns = get_string_columns(df)
    category_exprs = {
        name: f"coalesce({_parse_yes_no_expr(quoted(name))}, IF({quoted(name)} IS NULL, 3, 2))"
        for name in columns
    }
    rows = aggregate(
        _unpivot_columns(df, category_exprs), ["column_name", "value"], cells="count(*)"
    ).collect()
    counts = Counter({(row.column_name, row.value): row.cells for row in rows})
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                name,
                *(counts[name, category] for category in (1, 0, 2, 3)),
                counts[name, 2] == 0,
            )
            for name in columns
        ],
        "column_name string, yes_cells bigint, no_cells bigint, other_cells bigint, null_cells bigint, "
        "is_yes_no boolean",
    )


def encode_yes_no_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode yes/no as 1/0 in the given columns, and cast all boolean columns to integers."""
    boolean_casts = {
        name: f"int({quoted(name)})" for name, dtype in df.dtypes if dtype == "boolean"
    }
    return with_expressions(
        df,
        **boolean_casts,
        **{name: _parse_yes_no_expr(quoted(name)) for name in columns},
    )


def find_fragments(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Count the string values that contain each literal substring, grouped by column and value."""
    matches_expr = conditional_string_array(
        (f"contains(value, {literal(substring)})", literal(substring))
        for substring in dict.fromkeys(substrings)
    )
    matches_df = select_columns(
        _unpivot_columns(df, get_string_columns(df)),
        "column_name",
        raw_value="value",
        fragment=f"explode({matches_expr})",
    )
    return aggregate(
        matches_df, ["fragment", "column_name", "raw_value"], cells="count(*)"
    )


def match_dictionary(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Reconcile a table's columns with its data dictionary entries (variable_name, description)."""
    non_null_counts = totals(
        df,
        {name: f"count({_nan_to_null_expr(name, dtype)})" for name, dtype in df.dtypes},
    )
    columns_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, position, dtype, non_null_counts[name])
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ],
        "column_name string, position int, stored_type string, filled_cells bigint",
    )
    normalized_df = with_expressions(
        dictionary_df, column_name="lower(trim(variable_name))"
    ).filter("column_name != ''")
    entries_df = aggregate(
        normalized_df, ["column_name"], texts="sort_array(collect_set(description))"
    )
    joined_df = with_expressions(
        columns_df.join(entries_df, "column_name", "full"),
        status="CASE WHEN position IS NULL THEN 'not_in_table' WHEN texts IS NULL THEN 'undocumented' "
        "ELSE 'documented' END",
        descriptions="coalesce(texts, array())",
    )
    return joined_df.select(
        "column_name",
        "status",
        "descriptions",
        "position",
        "stored_type",
        "filled_cells",
    )
