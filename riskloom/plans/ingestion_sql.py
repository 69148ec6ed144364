"""DuckDB reference queries for the ingestion jobs."""

from riskloom.plans.inputs_sql import (
    clean_attributes_sql,
    format_per_column,
    parse_number_expr,
)
from riskloom.schema import APPLICATION_TYPES, ATTRIBUTES


def _cast_field_expr(field: str, data_type: str) -> str:
    if data_type == "double":
        return f"CASE WHEN {field} IN ('inf', '-inf') THEN TRY_CAST({field} AS DOUBLE) ELSE {parse_number_expr(field)} END"
    if data_type == "string":
        return field
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {data_type}) END"


_COLUMNS = list(enumerate(APPLICATION_TYPES.items(), 1))
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'

PARSED_EXPORT_LINES = f"""
WITH split AS (
    SELECT line_id, file_name, regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{40}}') AS is_whole,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS unquoted,
           [if(f IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, f)
            FOR f IN unquoted] AS fields
    FROM application_csv_lines WHERE line_no <> 1 AND line_text <> ''),
typed AS (
    SELECT *, {", ".join(f"{_cast_field_expr(f'fields[{i}]', data_type)} AS {name}" for i, (name, data_type) in _COLUMNS)} FROM split),
judged AS (
    SELECT *, CASE
        WHEN NOT is_whole THEN 'bad_shape'
        WHEN {" OR ".join(f"fields[{i}] IS NOT NULL AND {name} IS NULL" for i, (name, _) in _COLUMNS)}
            THEN 'bad_value'
        WHEN application_id IS NULL THEN 'no_id'
        WHEN is_default IS NULL OR is_default NOT IN (0, 1) THEN 'bad_label'
        ELSE 'ok' END AS status
    FROM typed)
SELECT line_id, file_name, status, {format_per_column("if(status = 'ok', {0}, NULL) AS {0}", list(APPLICATION_TYPES))} FROM judged
"""

LATEST_MESSAGES = """(
    SELECT * FROM application_feed
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY sent_at DESC, message_id DESC) = 1)"""

MERGED_APPLICATIONS = f"""
WITH merged AS (
    SELECT *, if(application_id IN (SELECT application_id FROM new_applications), 'updated', 'inserted') AS merge_action
    FROM {LATEST_MESSAGES}
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM new_applications ANTI JOIN application_feed USING (application_id))
SELECT application_id, merge_action, message_id, {", ".join(ATTRIBUTES)} FROM {clean_attributes_sql("merged")}
"""
