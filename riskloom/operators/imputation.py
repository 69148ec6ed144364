"""Missing value imputation for cleaned applications, using either business rules or plain medians."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    flag,
    literal,
    is_in,
    value_or_null,
    conditional_string_array,
)
from riskloom.operators.distributions import compute_distributions
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    melt,
    create_small_dataframe,
    totals,
)
from riskloom.runtime import run_concurrently
from riskloom.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS

SCORE_COLUMNS = ("score_source_1", "score_source_2", "score_source_3")
IMPUTABLE_COLUMNS = (*MEASURE_COLUMNS, *CATEGORICAL_COLUMNS)

# Income types of applicants who have no employer.
NON_WORKING_INCOME_TYPES = ("Unemployed", "Student", "Maternity leave")
# Columns where null means that no record exists.
ZERO_FILL_COLUMNS = (*SCORE_COLUMNS, "credit_bureau", "social_circle_default")
CONTEXT_COLUMNS = (
    "client_income_type",
    "own_house_age",
    *ZERO_FILL_COLUMNS,
    "employed_days",
    "client_occupation",
    "type_organization",
)
MISSINGNESS_FLAGS = (
    "has_house_age_info",
    *(f"{score}_available" for score in SCORE_COLUMNS),
    "num_credit_scores_available",
    "has_credit_bureau_record",
    "social_circle_data_available",
    "has_employment_history",
    "occupation_disclosed",
)
# Null percentage that separates incidental from informative missingness.
LOW_MISSING_THRESHOLD_PCT = 5
UNKNOWN_LEVEL = "Unknown"

_NON_WORKING_CONDITION = is_in("client_income_type", NON_WORKING_INCOME_TYPES)


def count_nulls(
    df: DataFrame, columns: Sequence[str] = IMPUTABLE_COLUMNS
) -> dict[str, int]:
    """Count each column's nulls in one pass."""
    return totals(df, {name: f"count(*) - count({name})" for name in columns})


def _compute_modes(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, str], dict[str, int]]:
    """Return each column's mode and non-null count. Ties resolve to the smallest value."""
    counts_df = aggregate(
        melt(df, columns).filter("value IS NOT NULL"),
        ["feature", "value"],
        n="count(*)",
    )
    rows = aggregate(
        counts_df, ["feature"], mode="min_by(value, struct(-n, value))", n="sum(n)"
    ).collect()
    return {row.feature: row.mode for row in rows}, {row.feature: row.n for row in rows}


@dataclass(frozen=True)
class ContextImputer:
    """Imputes missing values using business rules and adds nine missingness flags.

    `stray_fills` holds the median or mode of each column that has no dedicated rule and a null
    rate below `LOW_MISSING_THRESHOLD_PCT`. Other columns without a rule are not imputed.
    """

    income_type: str | None
    owner_house_age: float | None
    working_days: float | None
    stray_fills: dict[str, float | str]

    @classmethod
    def fit(cls, cleaned_df: DataFrame) -> "ContextImputer":
        """Compute the fill values from cleaned applications."""
        expressions = {
            name: name for name in MEASURE_COLUMNS if name not in CONTEXT_COLUMNS
        }
        expressions["owners"] = value_or_null("house_own = 1", "own_house_age")
        # Whether rows with a null income type count as working depends on the imputed mode.
        # Compute the median for both cases so the two passes can run concurrently.
        expressions["known_working"] = value_or_null(
            f"{_NON_WORKING_CONDITION} IS FALSE", "employed_days"
        )
        expressions["not_known_idle"] = value_or_null(
            f"{_NON_WORKING_CONDITION} IS NOT TRUE", "employed_days"
        )
        distributions, (modes, non_null_counts) = run_concurrently(
            cleaned_df.sparkSession,
            lambda: compute_distributions(cleaned_df, expressions, parts=2),
            lambda: _compute_modes(cleaned_df, CATEGORICAL_COLUMNS),
        )
        fill_values = modes | {
            name: dist.median for name, dist in distributions.items()
        }
        non_null_counts |= {name: dist.count for name, dist in distributions.items()}
        num_rows = distributions["owners"].rows
        income_type = modes.get("client_income_type")
        return cls(
            income_type=income_type,
            owner_house_age=fill_values["owners"],
            working_days=fill_values[
                (
                    "known_working"
                    if income_type in NON_WORKING_INCOME_TYPES
                    else "not_known_idle"
                )
            ],
            stray_fills={
                name: fill_values[name]
                for name in IMPUTABLE_COLUMNS
                if name not in CONTEXT_COLUMNS
                and 100 * (num_rows - non_null_counts.get(name, 0))
                < LOW_MISSING_THRESHOLD_PCT * num_rows
            },
        )

    def transform(self, cleaned_df: DataFrame) -> DataFrame:
        """Impute missing values and append the missingness flags. Supports streaming DataFrames."""
        fill_values = (
            self.stray_fills
            | dict.fromkeys(ZERO_FILL_COLUMNS, 0.0)
            | {"client_income_type": self.income_type}
        )
        availability_flags = {
            f"{score}_available": flag(f"{score} IS NOT NULL")
            for score in SCORE_COLUMNS
        }
        constant_filled_df = with_expressions(
            cleaned_df,
            **{
                name: f"coalesce({name}, {literal(value)})"
                for name, value in fill_values.items()
            },
            **availability_flags,
            num_credit_scores_available=" + ".join(availability_flags.values()),
            social_circle_data_available=flag("social_circle_default IS NOT NULL"),
        )
        context_fills = {
            "own_house_age": f"IF(house_own = 1, {literal(self.owner_house_age)}, 0D)",
            "employed_days": f"IF({_NON_WORKING_CONDITION}, 0D, {literal(self.working_days)})",
            "client_occupation": "IF(client_income_type = 'Unemployed', 'Unemployed', 'Not_Disclosed')",
            "type_organization": f"IF({_NON_WORKING_CONDITION}, 'Not_Applicable', 'Not_Disclosed')",
        }
        imputed_df = with_expressions(
            constant_filled_df,
            **{name: f"coalesce({name}, {sql})" for name, sql in context_fills.items()},
        )
        return with_expressions(
            imputed_df,
            has_house_age_info=flag("own_house_age > 0"),
            has_credit_bureau_record=flag("credit_bureau > 0"),
            has_employment_history=flag("employed_days < 0"),
            occupation_disclosed=flag("client_occupation != 'Not_Disclosed'"),
        )

    def report(self, cleaned_df: DataFrame) -> DataFrame:
        """Report each column's method, fill value and null counts before and after, plus an 'ALL' total row."""
        snapshot_df = with_expressions(
            cleaned_df, **{f"_before_{name}": name for name in IMPUTABLE_COLUMNS}
        )
        null_counts = count_nulls(
            self.transform(snapshot_df),
            [*IMPUTABLE_COLUMNS, *(f"_before_{name}" for name in IMPUTABLE_COLUMNS)],
        )
        rows = []
        for name in IMPUTABLE_COLUMNS:
            fill_value = self.stray_fills.get(name)
            if fill_value is None:
                method = "context" if name in CONTEXT_COLUMNS else "left"
                fill_fields = (None, None)
            else:
                method, fill_fields = (
                    ("median", (fill_value, None))
                    if name in MEASURE_COLUMNS
                    else ("mode", (None, fill_value))
                )
            rows.append(
                (
                    name,
                    method,
                    *_compute_imputation_progress(
                        null_counts[f"_before_{name}"], null_counts[name]
                    ),
                    *fill_fields,
                )
            )
        nulls_before, nulls_after = (
            sum(null_counts[prefix + name] for name in IMPUTABLE_COLUMNS)
            for prefix in ("_before_", "")
        )
        return create_small_dataframe(
            cleaned_df.sparkSession,
            [
                *rows,
                (
                    "ALL",
                    None,
                    *_compute_imputation_progress(nulls_before, nulls_after),
                    None,
                    None,
                ),
            ],
            "column_name string, method string, missing_before bigint, missing_after bigint, "
            "success_pct double, fill_number double, fill_text string",
        )


def _compute_imputation_progress(
    nulls_before: int, nulls_after: int
) -> tuple[int, int, float]:
    return (
        nulls_before,
        nulls_after,
        100 * (1 - nulls_after / nulls_before) if nulls_before else 100.0,
    )


@dataclass(frozen=True)
class MedianImputer:
    """Imputes numeric columns with their median and categorical columns with 'Unknown'."""

    medians: dict[str, float | None]
    often_missing: list[str]

    @classmethod
    def fit(cls, cleaned_df: DataFrame) -> "MedianImputer":
        """Compute the medians and find the columns whose null rate exceeds `LOW_MISSING_THRESHOLD_PCT`."""
        distributions, null_counts = run_concurrently(
            cleaned_df.sparkSession,
            lambda: compute_distributions(cleaned_df, MEASURE_COLUMNS, parts=2),
            lambda: count_nulls(cleaned_df, CATEGORICAL_COLUMNS),
        )
        null_counts |= {name: dist.missing for name, dist in distributions.items()}
        num_rows = distributions[MEASURE_COLUMNS[0]].rows
        return cls(
            medians={name: dist.median for name, dist in distributions.items()},
            often_missing=sorted(
                name
                for name, count in null_counts.items()
                if 100 * count > LOW_MISSING_THRESHOLD_PCT * num_rows
            ),
        )

    def transform(self, cleaned_df: DataFrame) -> DataFrame:
        """Impute missing values and add `missing_flags`, listing the `often_missing` columns that were null."""
        fill_values = self.medians | dict.fromkeys(CATEGORICAL_COLUMNS, UNKNOWN_LEVEL)
        return with_expressions(
            cleaned_df,
            **{
                name: f"coalesce({name}, {literal(value)})"
                for name, value in fill_values.items()
            },
            missing_flags=conditional_string_array(
                (f"{name} IS NULL", literal(name)) for name in self.often_missing
            ),
        )
