"""Median imputation and standardisation of numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.parsing import finite_or_null, is_finite
from riskloom.functions.sql import literal, quoted
from riskloom.operators.distributions import Distribution, compute_distributions
from riskloom.operators.frames import with_expressions


class Scale(NamedTuple):
    """A column's median, and its mean and population standard deviation after median imputation."""

    fill: float
    centre: float
    spread: float

    @classmethod
    def of(cls, stats: Distribution) -> "Scale":
        fill_value = stats.median if stats.count else 0.0
        if stats.is_constant:
            return cls(fill_value, fill_value, 1.0)
        mean = stats.mean + (fill_value - stats.mean) * (stats.missing / stats.rows)
        sum_of_squares = stats.squares_around(mean) + stats.missing * (
            fill_value - mean
        ) * (fill_value - mean)
        return cls(fill_value, mean, math.sqrt(sum_of_squares / stats.rows) or 1.0)


@dataclass(frozen=True)
class Standardizer:
    """Scales columns to zero mean and unit variance after imputing null and non-finite values with the median."""

    scales: dict[str, Scale]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Fit the scales. Post-imputation moments are derived from the original ones, avoiding an extra pass."""
        finite_exprs = {name: finite_or_null(quoted(name)) for name in columns}
        distributions = (
            compute_distributions(df, finite_exprs, parts=2) if finite_exprs else {}
        )
        return cls({name: Scale.of(stats) for name, stats in distributions.items()})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        scaled_exprs = {}
        for name, scale in self.scales.items():
            fill_value, mean, stddev = map(literal, scale)
            scaled_exprs[name] = (
                f"(IF({is_finite(quoted(name))}, {quoted(name)}, {fill_value}) - {mean}) / {stddev}"
            )
        return with_expressions(df, **scaled_exprs)
