"""Tail probabilities for significance tests."""

import math


def chi_squared_sf(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function P(X > `statistic`) for integer degrees of freedom.

    The tail is a finite sum of Poisson-like terms, truncated to those within 40 standard deviations of the peak.
    """
    rate = statistic / 2
    if rate <= 0:
        return 1.0
    radius = 40 * (math.sqrt(rate) + 1)
    indices = range(max(0, int(rate - radius)), min(dof // 2, int(rate + radius)))
    powers = (i + dof % 2 / 2 for i in indices)
    series = sum(
        math.exp(power * math.log(rate) - rate - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(rate)) if dof % 2 else 0.0))
