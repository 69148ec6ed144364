"""Scoring and explanation of a saved linear scorecard using plain column arithmetic."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.metrics import PREDICTION_EXPRS
from riskloom.functions.sql import balanced_sum, flag, literal, stable_mean
from riskloom.operators.frames import (
    aggregate,
    collect_bounded,
    with_expressions,
    melt,
    create_small_dataframe,
)
from riskloom.schema import CATEGORICAL_COLUMNS, NUMERIC_ATTRIBUTES

INTERCEPT = "intercept"
MAX_TERMS = 10_000


class Term(NamedTuple):
    """One additive term of the margin; `value` is its SQL expression over a cleaned application."""

    name: str
    value: str
    centre: float
    spread: float
    weight: float

    def effect_from(self, baseline: float) -> str:
        """Return a SQL expression for the term's log-odds contribution relative to `baseline`."""
        return f"{literal(self.weight)} * ({self.value} - {literal(baseline)}) / {literal(self.spread or 1.0)}"


def _build_term_expr(name: str, fill_value: float) -> str | None:
    category, separator, level = name.partition("=")
    if name == INTERCEPT:
        return "1D"
    if name in NUMERIC_ATTRIBUTES:
        return f"coalesce(double({name}), {literal(fill_value)})"
    if separator and category in CATEGORICAL_COLUMNS:
        return f"double({flag(f'{category} = {literal(level)}')})"
    return None


@dataclass(frozen=True)
class Scorecard:
    """A linear model with weights for an intercept, scaled numeric attributes and 'category=level' indicators."""

    terms: Sequence[Term]

    @classmethod
    def load(cls, terms_df: DataFrame) -> "Scorecard":
        """Load a scorecard from (term_name, fill_value, centre, spread, weight) rows. Unknown terms are ignored."""
        terms = []
        for row in collect_bounded(terms_df, MAX_TERMS, "terms in a scorecard"):
            if expr := _build_term_expr(row["term_name"], row["fill_value"]):
                terms.append(
                    Term(
                        row["term_name"],
                        expr,
                        row["centre"],
                        row["spread"],
                        row["weight"],
                    )
                )
        return cls(sorted(terms))

    def score(self, cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns plus `margin`, `score` and `is_flagged`. Supports streaming DataFrames."""
        margin_expr = balanced_sum(
            [term.effect_from(term.centre) for term in self.terms]
        )
        return with_expressions(
            cleaned_df.selectExpr(*keep, f"{margin_expr} AS margin"), **PREDICTION_EXPRS
        )

    def explain(self, cleaned_df: DataFrame, background: DataFrame) -> DataFrame:
        """Rank the terms by mean absolute SHAP value, using the `background` means as the baseline."""
        terms = {
            str(i): term for i, term in enumerate(self.terms) if term.name != INTERCEPT
        }

        def compute_means(
            df: DataFrame, exprs: dict[str, str]
        ) -> dict[str, tuple[float, float]]:
            means = dict.fromkeys(exprs, (None, None))
            if exprs:
                melted_df = melt(df, exprs)
                means_df = aggregate(
                    melted_df,
                    ["feature"],
                    plain=stable_mean("value"),
                    size="avg(abs(value))",
                )
                means.update(
                    (key, (mean, mean_abs))
                    for key, mean, mean_abs in means_df.collect()
                )
            return means

        baselines = compute_means(
            background, {key: term.value for key, term in terms.items()}
        )
        contributions = compute_means(
            cleaned_df,
            {key: term.effect_from(baselines[key][0]) for key, term in terms.items()},
        )
        ranked_keys = sorted(
            terms, key=lambda key: (-(contributions[key][1] or 0), terms[key].name)
        )
        return create_small_dataframe(
            cleaned_df.sparkSession,
            [
                (terms[key].name, baselines[key][0], *contributions[key], rank)
                for rank, key in enumerate(ranked_keys, 1)
            ],
            "term_name string, baseline double, mean_contribution double, mean_abs_contribution double, "
            "importance_rank int",
        )
