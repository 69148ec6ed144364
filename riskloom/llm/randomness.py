"""Statistical tests for whether a short string was drawn uniformly at random from its inferred alphabet."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from riskloom.functions.statistics import chi_squared_sf

# Character classes per encoding, narrowest first. A string matches the first that contains all its characters.
ENCODINGS = {
    "decimal": (string.digits,),
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.ascii_uppercase, string.ascii_lowercase, string.digits),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}
_ALPHABETS = {name: "".join(classes) for name, classes in ENCODINGS.items()}

# Per-character increase in the combined statistic for code identifiers, the most random-looking ordinary text.
_DRIFT_PER_CHAR = 1.1
_MIXTURE_TERMS = 40


def infer_encoding(token: str) -> str | None:
    """Return the narrowest encoding that could have produced the token, or None.

    Ordinary words also fit the single-case alphabets, so those are inferred only for tokens with digits.
    """
    chars = set(token)
    if token.isalpha():
        return "base62" if token.isascii() else None
    return next(
        (name for name, alphabet in _ALPHABETS.items() if chars.issubset(alphabet)),
        None,
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def uniformity_test(counts: Counter, bins: Sequence[str]) -> float:
    """Return the p-value of Pearson's chi-squared test that all characters in `bins` are equally likely."""
    expected_per_char = counts.total() / sum(map(len, bins))
    pairs = [
        (sum(counts[char] for char in chars), expected_per_char * len(chars))
        for chars in bins
    ]
    statistic = sum(
        (observed - expected) ** 2 / expected for observed, expected in pairs
    )
    return chi_squared_sf(statistic, len(bins) - 1) if len(bins) > 1 else 1.0


def runs_test(signs: Sequence[bool]) -> float:
    """Return the p-value of the Wald-Wolfowitz runs test that the signs are in random order."""
    n = len(signs)
    mixed_pairs = 2 * sum(signs) * (len(signs) - sum(signs))
    if mixed_pairs <= n:
        return 2.0 ** (1 - n)
    changes = sum(prev != curr for prev, curr in pairwise(signs))
    return _two_sided_p_value(
        (changes - mixed_pairs / n)
        / math.sqrt(mixed_pairs * (mixed_pairs - n) / (n**2 * (n - 1)))
    )


def serial_correlation_test(values: Sequence[int]) -> float:
    """Return the p-value for the null hypothesis of no lag-1 autocorrelation."""
    n, mean = len(values), sum(values) / len(values)
    sum_squares = sum((value - mean) ** 2 for value in values)
    if not sum_squares:
        return 0.0
    correlation = (
        sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
        / sum_squares
    )
    return _two_sided_p_value((correlation + 1 / n) * math.sqrt(n))


def run_randomness_tests(token: str, encoding: str) -> list[float]:
    """Return p-values for character uniformity, class uniformity, runs and serial correlation, assuming randomness."""
    alphabet = _ALPHABETS[encoding]
    counts = Counter(token)
    values = list(map(alphabet.index, token))
    return [
        uniformity_test(counts, alphabet),
        uniformity_test(counts, ENCODINGS[encoding]),
        runs_test([2 * value >= len(alphabet) for value in values]),
        serial_correlation_test(values),
    ]


def ordinary_text_p_value(token: str, encoding: str) -> float:
    """Return the probability that ordinary text of this length looks at least as random as the token.

    Fisher's combined statistic is approximately chi-squared for a random token. Ordinary text fails the
    tests more clearly as it gets longer, which is modeled as a noncentrality parameter that grows with
    length. Passing is therefore weak evidence for a short token and strong evidence for a long one.
    Returns 1 if the combined test rejects randomness at the 0.001 significance level.
    """
    p_values = run_randomness_tests(token, encoding)
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    if chi_squared_sf(statistic, 2 * len(p_values)) < 1e-3:
        return 1.0
    # A noncentral chi-squared variable is a Poisson mixture of central ones with more degrees of freedom.
    poisson_mean = _DRIFT_PER_CHAR * len(token) / 2
    return sum(
        math.exp(k * math.log(poisson_mean) - poisson_mean - math.lgamma(k + 1))
        * (1 - chi_squared_sf(statistic, 2 * (len(p_values) + k)))
        for k in range(_MIXTURE_TERMS)
    )


def adjust_p_values(p_values: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Return FDR-adjusted p-values using the weighted Benjamini-Hochberg procedure (Genovese et al. 2006)."""
    total_weight = sum(weights)
    weighted = sorted(
        (p_value * total_weight / weight, i)
        for i, (p_value, weight) in enumerate(zip(p_values, weights))
    )
    adjusted, running_min = [1.0] * len(weighted), 1.0
    for rank in range(len(weighted), 0, -1):
        scaled, i = weighted[rank - 1]
        running_min = adjusted[i] = min(running_min, scaled / rank)
    return adjusted
