"""Loan application schema: column names, types and roles."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ID = "application_id"
LABEL = "is_default"

# The 38 attributes in table order, as (name, storage type, role).
_ATTRIBUTE_SPECS = (
    ("client_income", "string", "number_text"),
    ("car_owned", "double", "flag"),
    ("bike_owned", "double", "flag"),
    ("active_loan", "double", "flag"),
    ("house_own", "double", "flag"),
    ("child_count", "double", "number"),
    ("credit_amount", "string", "number_text"),
    ("loan_annuity", "string", "number_text"),
    ("accompany_client", "string", "category"),
    ("client_income_type", "string", "category"),
    ("client_education", "string", "category"),
    ("client_marital_status", "string", "category"),
    ("client_gender", "string", "category"),
    ("loan_contract_type", "string", "category"),
    ("client_housing_type", "string", "category"),
    ("population_region_relative", "string", "number_text"),
    ("age_days", "string", "number_text"),
    ("employed_days", "string", "number_text"),
    ("registration_days", "string", "number_text"),
    ("id_days", "string", "number_text"),
    ("own_house_age", "double", "number"),
    ("mobile_tag", "bigint", "flag"),
    ("homephone_tag", "bigint", "flag"),
    ("workphone_working", "bigint", "flag"),
    ("client_occupation", "string", "category"),
    ("client_family_members", "double", "number"),
    ("cleint_city_rating", "double", "number"),
    ("application_process_day", "double", "number"),
    ("application_process_hour", "double", "number"),
    ("client_permanent_match_tag", "string", "tag"),
    ("client_contact_work_tag", "string", "tag"),
    ("type_organization", "string", "category"),
    ("score_source_1", "double", "number"),
    ("score_source_2", "double", "number"),
    ("score_source_3", "string", "number_text"),
    ("social_circle_default", "double", "number"),
    ("phone_change", "double", "number"),
    ("credit_bureau", "double", "number"),
)


def _get_columns_by_role(*roles: str) -> tuple[str, ...]:
    return tuple(name for name, _, role in _ATTRIBUTE_SPECS if role in roles)


ATTRIBUTE_TYPES = {name: dtype for name, dtype, _ in _ATTRIBUTE_SPECS}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
NUMERIC_TEXT_COLUMNS = _get_columns_by_role("number_text")
PLAIN_NUMERIC_COLUMNS = _get_columns_by_role("number")
FLAG_COLUMNS = _get_columns_by_role("flag")
TAG_COLUMNS = _get_columns_by_role("tag")
CATEGORICAL_COLUMNS = _get_columns_by_role("category")
MEASURE_COLUMNS = _get_columns_by_role("number_text", "number")
NUMERIC_ATTRIBUTES = _get_columns_by_role("number_text", "number", "flag", "tag")
DAY_COUNT_COLUMNS = ("age_days", "employed_days", "registration_days", "id_days")

APPLICATION_TYPES = {ID: "bigint", **ATTRIBUTE_TYPES, LABEL: "int"}
FEED_TYPES = {
    "message_id": "bigint",
    ID: "bigint",
    "sent_at": "timestamp",
    "received_at": "timestamp",
    **ATTRIBUTE_TYPES,
}
SCORE_LOG_TYPES = {
    ID: "bigint",
    "model_name": "string",
    "score": "double",
    "scored_at": "timestamp",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or fail fast with a ValueError if any required column is missing."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(f"the input lacks the columns {', '.join(missing_columns)}")
    return df
