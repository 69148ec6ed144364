"""Build a copy of the small tables with schema-valid edge cases. All modified values are synthetic."""

from pathlib import Path

from riskloom.schema import APPLICATION_TYPES
from tests.support import connect_duckdb

_ATTRIBUTE_OVERRIDES_SQL = r"""
    CASE n % 29 WHEN 0 THEN ' +1.5e4 ' WHEN 1 THEN '1e999' WHEN 2 THEN '-1' WHEN 3 THEN '9e12'
        ELSE client_income END AS client_income,
    CASE n WHEN 1 THEN '7f' WHEN 2 THEN '5.' WHEN 4 THEN '.5' WHEN 5 THEN '12' || chr(10) WHEN 7 THEN chr(9) || '3'
        WHEN 8 THEN '0x1p3' WHEN 10 THEN '-0' WHEN 11 THEN '#$[5E-1]$' WHEN 13 THEN '-1'
        ELSE loan_annuity END AS loan_annuity,
    CASE n % 31 WHEN 0 THEN '3.65243e5' WHEN 1 THEN '-365243' WHEN 2 THEN '0' ELSE employed_days END AS employed_days,
    if(n % 5 = 1, 'note ' || (n % 40), registration_days) AS registration_days,
    NULL::DOUBLE AS score_source_1,
    if(n % 50 = 1, NULL, 0.1)::DOUBLE AS application_process_hour,
    if(own_house_age IS NULL, 1e9 + n / 8, 7) AS phone_change,
    CASE n % 97 WHEN 1 THEN '-0'::DOUBLE WHEN 2 THEN 'nan' WHEN 4 THEN '-inf' ELSE child_count END AS child_count,
    1::BIGINT AS mobile_tag,
    if(n % 17 = 1, 2, car_owned) AS car_owned,
    if(n % 4 = 1, NULL, ['yes', 'NO', 'Yes', 'nO'][n % 7 % 4 + 1]) AS client_contact_work_tag,
    if(n % 41 = 1, 'yeſ', client_permanent_match_tag) AS client_permanent_match_tag,
    CASE n % 23 WHEN 1 THEN 'm' WHEN 2 THEN 'it''s a `b`.c\d' WHEN 4 THEN '' WHEN 5 THEN '${{x}} %s'
        ELSE client_marital_status END AS client_marital_status,
    CASE n % 19 WHEN 1 THEN 'ｚ' WHEN 2 THEN '🎓' WHEN 4 THEN 'missing' ELSE client_education END AS client_education,
    if(n % 2 = 0, 'Unemployed', client_income_type) AS client_income_type,
    NULL::VARCHAR AS accompany_client
"""

_APPLICATIONS_SQL_TEMPLATE = f"""
    SELECT * REPLACE ({_ATTRIBUTE_OVERRIDES_SQL})
    FROM (SELECT *, dense_rank() OVER (ORDER BY {{key}}) AS n FROM {{table}})
"""


def _make_export_line(**fields: str) -> str:
    return ",".join(fields.get(name, "1") for name in APPLICATION_TYPES)


_EXPORT_LINES = [
    _make_export_line(),
    _make_export_line() + ",",
    _make_export_line(
        client_income='"1,5"',
        client_occupation='"a ""b"", c"',
        type_organization='""',
        car_owned='"NA"',
    ),
    _make_export_line(client_income='1"5'),
    _make_export_line(client_income='"1"5'),
    _make_export_line(client_income=' "1"'),
    _make_export_line(client_income='"' + 'x""' * 30_000 + '"'),
    _make_export_line(client_income='"' + "x," * 30_000),
    _make_export_line(client_income='"two\nlines 🚚"', application_id="+007"),
    _make_export_line(car_owned="inf", bike_owned="-inf", child_count=" 1e2 "),
    _make_export_line(car_owned="+inf"),
    _make_export_line(car_owned="1e999"),
    _make_export_line(car_owned="1d"),
    _make_export_line(mobile_tag="1.0"),
    _make_export_line(mobile_tag=" 1"),
    _make_export_line(application_id="9223372036854775808"),
    _make_export_line(application_id="-9223372036854775808"),
    _make_export_line(application_id="None", is_default="7"),
    _make_export_line(is_default="2147483648"),
    _make_export_line(is_default=""),
    _make_export_line(is_default="1\n"),
    " ",
]

_TABLE_QUERIES = {
    # A third of the rows duplicate the attributes of one application.
    "loan_applications": f"""
        WITH changed AS ({_APPLICATIONS_SQL_TEMPLATE.format(key="application_id", table="loan_applications")})
        SELECT copied.* EXCLUDE (n) REPLACE (own.application_id AS application_id, own.is_default AS is_default)
        FROM changed AS own JOIN changed AS copied ON copied.n = if(own.n % 3 = 0, 6, own.n)""",
    "new_applications": f"""
        SELECT * EXCLUDE (n) FROM ({_APPLICATIONS_SQL_TEMPLATE.format(key="application_id", table="new_applications")})""",
    # A third of the messages share one application ID and timestamp, and one message is delivered 100 times.
    "application_feed": f"""
        SELECT * EXCLUDE (n, copy) REPLACE (
            if(n % 3 = 0, 5, application_id) AS application_id,
            if(n % 3 = 0, TIMESTAMPTZ '2025-03-31 23:59:59.999999Z', sent_at) AS sent_at)
        FROM (SELECT *, unnest(range(if(n = 4, 100, 1))) AS copy
              FROM ({_APPLICATIONS_SQL_TEMPLATE.format(key="message_id", table="application_feed")}))""",
    "application_csv_lines": """
        FROM application_csv_lines
        UNION ALL SELECT generate_subscripts($lines, 1), 'made_up.csv', 2, unnest($lines)""",
    "model_scores": """
        FROM model_scores
        UNION ALL SELECT application_id, name, score, TIMESTAMPTZ '2025-01-01 00:00:00Z' + to_days(n % 90)
        FROM (SELECT *, (hash(application_id) % 1000)::INT AS n,
                     unnest(['only_defaults', 'no_defaults', 'constant', 'crowded', 'edges']) AS name,
                     unnest([if(is_default = 1, n / 1000, NULL), if(is_default = 0, n / 1000, 'nan'), '-0'::DOUBLE,
                             (n + 300 * is_default) * 1e-300, if(n % 2 = 0, n / 999, n % 11 / 10)]) AS score
              FROM loan_applications)""",
    "linear_model_terms": r"""
        FROM linear_model_terms
        UNION ALL VALUES ('client_marital_status=it''s a `b`.c\d', 0, 0.5, 0, 2), ('client_marital_status=', 0, 0, 1, 1),
                         ('client_gender=a=b', 0, 0, 1, 1), ('shoe_size', 1, 0, 1, 9), ('child_count=1', 0, 0, 1, 9),
                         ('client_gender', 0, 0, 1, 9)""",
    "tree_model_nodes": """
        FROM tree_model_nodes WHERE tree_no <= 8
        UNION ALL VALUES ('it''s odd', 1, 1, 'leaf', 0.25, false, 4, 0), ('it''s odd', 2, 1, 'shoe_size', 1, true, 4, 1),
                         ('it''s odd', 2, 2, 'child_count', 1, false, 3, 1), ('it''s odd', 2, 3, 'leaf', 9, false, 1, 0),
                         ('it''s odd', 2, 4, 'leaf', -1, false, 2, 0), ('it''s odd', 3, 2, 'leaf', 9, false, 1, 0)""",
    "data_dictionary": "FROM data_dictionary UNION ALL VALUES ('  ', 'blank'), (' IS_DEFAULT ', NULL), (NULL, NULL)",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    with connect_duckdb(source_dir) as connection:
        for name, sql in _TABLE_QUERIES.items():
            parameters = {"lines": _EXPORT_LINES} if "$lines" in sql else None
            connection.sql(sql, params=parameters).write_parquet(
                str(target_dir / f"{name}.parquet")
            )
