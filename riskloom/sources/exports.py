"""Strict parsing of labelled application CSV exports, and a writer for the same CSV dialect.

Spark's CSV reader tolerates malformed quoting and parses '18d' as a number, so it cannot identify
invalid lines. Lines are instead validated and split with regexes that run in linear time on any input.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.parsing import parse_decimal, parse_integer, is_finite
from riskloom.functions.sql import literal, map_values, is_in, value_or_null, quoted
from riskloom.operators.frames import aggregate, with_expressions, select_columns
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import with_running_totals
from riskloom.runtime import checkpoint
from riskloom.schema import APPLICATION_TYPES, ID, LABEL
from riskloom.sources import files
from riskloom.sources.tables import EXPORT_LINES, read_table, table_path

STATUS_OK = "ok"

# Tokens that represent null in the exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_INFINITIES = {"inf": float("inf"), "-inf": float("-inf")}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = literal(
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(APPLICATION_TYPES) - 1}}}+\z"
)
_SPLIT_FIELDS_SQL = f"""CASE
    WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
    WHEN line_text RLIKE {_CSV_LINE_PATTERN} THEN transform(
        regexp_extract_all(line_text || ',', {literal(f"({_CSV_FIELD_PATTERN}),")}),
        field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame to a new directory as CSV files with headers. Arrays are serialized as JSON."""
    format_exprs = {
        name: f"to_json({quoted(name)})"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    } | {
        name: f"replace(string({quoted(name)}), 'Infinity', 'inf')"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    with_expressions(df, **format_exprs).write.csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as a DataFrame of raw lines: (line_id, file_name, line_no, line_text).

    `line_id` is sequential across files, ordered by file name; `line_no` starts at 1 in each file.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS step",
        "value AS line_text",
    )
    numbered = checkpoint(
        with_running_totals(lines, [], ["file_name", "block", "step"], line_id="1")
    )
    file_offsets = Lookup.of(
        aggregate(numbered, ["file_name"], first_id="min(line_id)")
    )
    with_offsets = file_offsets.join_to(numbered, ["file_name"], spread_by="line_id")
    return select_columns(
        with_offsets,
        "line_id",
        "file_name",
        line_no="int(line_id - first_id + 1)",
        line_text="line_text",
    )


def list_export_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that `read_exports` would read."""
    lines_path = table_path(path, EXPORT_LINES)
    return list(
        map(
            unquote,
            spark.read.text(
                lines_path if files.exists(spark, lines_path) else path
            ).inputFiles(),
        )
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the export lines table under `path` if it exists; otherwise read the lines of the CSV files at `path`."""
    if files.exists(spark, table_path(path, EXPORT_LINES)):
        return read_table(spark, path, EXPORT_LINES)
    return read_export_files(spark, path)


def _cast_field(column: str, dtype: str) -> str:
    if dtype == "double":
        return f"coalesce({parse_decimal(column)}, {map_values(column, _INFINITIES)})"
    return column if dtype == "string" else parse_integer(column, dtype)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation `status` and parse valid lines into 40 typed columns, skipping headers and empty lines.

    The status is the first match among 'bad_shape', 'bad_value', 'no_id', 'bad_label' and 'ok'.
    """
    line_columns = ("line_id", "file_name", "line_no", "line_text")
    split = select_columns(
        lines.filter("line_no != 1 AND line_text != ''"),
        *line_columns,
        fields=_SPLIT_FIELDS_SQL,
    )
    raw_fields = select_columns(
        split,
        *line_columns,
        is_whole=f"size(fields) <=> {len(APPLICATION_TYPES)}",
        **{f"_{name}": f"get(fields, {i})" for i, name in enumerate(APPLICATION_TYPES)},
    )
    normalized = with_expressions(
        raw_fields,
        **{
            f"_{name}": value_or_null(
                f"NOT {is_in(f'_{name}', NULL_TOKENS)}", f"_{name}"
            )
            for name in APPLICATION_TYPES
        },
    )
    typed = with_expressions(
        normalized,
        **{
            name: _cast_field(f"_{name}", dtype)
            for name, dtype in APPLICATION_TYPES.items()
        },
    )

    def is_unparseable(name: str, dtype: str) -> str:
        if dtype == "double":
            return f"(NOT {is_in(f'_{name}', _INFINITIES)} AND {is_finite(name)} IS NOT TRUE)"
        return f"(_{name} IS NOT NULL AND {name} IS NULL)"

    any_unparseable = " OR ".join(
        is_unparseable(name, dtype)
        for name, dtype in APPLICATION_TYPES.items()
        if dtype != "string"
    )
    status_expr = f"""CASE WHEN NOT is_whole THEN 'bad_shape'
                      WHEN {any_unparseable} THEN 'bad_value'
                      WHEN {ID} IS NULL THEN 'no_id'
                      WHEN {LABEL} IN (0, 1) THEN '{STATUS_OK}'
                      ELSE 'bad_label' END"""
    return select_columns(
        select_columns(typed, *line_columns, *APPLICATION_TYPES, status=status_expr),
        *line_columns,
        "status",
        **{
            name: value_or_null(f"status = '{STATUS_OK}'", name)
            for name in APPLICATION_TYPES
        },
    )
