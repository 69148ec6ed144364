"""Reproducible random splits, folds and samples of exact size.

Each application is assigned a seeded hash of its id. The hash is one-to-one on 64-bit ids, so it
defines a random order without ties. A subset of exact size is then a hash range, whose boundaries
require only a few order statistics. Membership is a plain SQL expression: the table is never sorted
or shuffled, and the result is independent of row order and partitioning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from riskloom.functions.sql import flag, literal, value_or_null, percent
from riskloom.operators.distributions import Distributions, compute_order_statistics
from riskloom.operators.frames import (
    aggregate,
    collect_as_dicts,
    with_expressions,
    select_columns,
    totals,
)
from riskloom.schema import ID, LABEL

SEED = 42
NUM_FOLDS = 5
TEST_PCT = 20

# Maps the non-default and default counts to the part sizes within each class.
PartSizes = Callable[[int, int], tuple[Sequence[int], Sequence[int]]]


def random_hash_expr(salt: str, seed: int, key: str = ID) -> str:
    """Return a SQL expression for a random 64-bit hash per key, independent across salts and seeds."""
    return f"xxhash64({literal(salt)}, {int(seed)}L, {key})"


def uniform(salt: str, seed: int, key: str = ID) -> str:
    """Return a SQL expression for a uniform random double in [0, 1) per key."""
    return f"(shiftrightunsigned({random_hash_expr(salt, seed, key)}, 11) / {literal(2.0**53)})"


def _stratified_part_expr(
    labelled_df: DataFrame, compute_part_sizes: PartSizes, hash_expr: str
) -> str:
    """Return a SQL expression for each row's 0-based part index, stratified by label."""

    def get_boundary_ranks(distributions: Distributions, label: str) -> list[int]:
        part_sizes = compute_part_sizes(
            distributions["0"].count, distributions["1"].count
        )[int(label)]
        return [
            rank for rank in accumulate(part_sizes) if rank < distributions[label].count
        ]

    distributions = compute_order_statistics(
        labelled_df,
        {label: value_or_null(f"{LABEL} = {label}", hash_expr) for label in "01"},
        get_boundary_ranks,
    )
    part_exprs = {
        label: " + ".join(
            flag(f"{hash_expr} >= {hash_stats.value_at(rank)}L")
            for rank in get_boundary_ranks(distributions, label)
        )
        or "0"
        for label, hash_stats in distributions.items()
    }
    return f"IF({LABEL} = 1, {part_exprs['1']}, {part_exprs['0']})"


def _compute_fold_sizes(
    non_defaults: int, defaults: int, num_folds: int
) -> tuple[list[int], list[int]]:
    """Split each class evenly across folds. The classes' remainders go to opposite ends to balance fold totals."""
    return (
        [(non_defaults + fold) // num_folds for fold in range(num_folds)],
        [(defaults + fold) // num_folds for fold in reversed(range(num_folds))],
    )


def fold_number_expr(
    labelled_df: DataFrame,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    salt: str = "fold",
) -> str:
    """Return a SQL expression for each row's 1-based fold. Fold sizes differ by at most one row per class."""
    part_expr = _stratified_part_expr(
        labelled_df,
        lambda *counts: _compute_fold_sizes(*counts, num_folds),
        random_hash_expr(salt, seed),
    )
    return f"({part_expr} + 1)"


def build_split_expressions(
    labelled_df: DataFrame,
    test_pct: int = TEST_PCT,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> dict[str, str]:
    """Build SQL expressions for `split` ('train' or 'test') and for the `fold` of training rows.

    The test set contains `test_pct` percent of the rows, rounded up, and preserves the overall default rate.
    """

    def compute_part_sizes(
        non_defaults: int, defaults: int
    ) -> tuple[list[int], list[int]]:
        row_count = non_defaults + defaults
        test_size = -(-row_count * test_pct // 100)
        test_defaults = (
            (2 * test_size * defaults + row_count) // (2 * row_count)
            if row_count
            else 0
        )
        test_non_defaults = test_size - test_defaults
        non_default_fold_sizes, default_fold_sizes = _compute_fold_sizes(
            non_defaults - test_non_defaults, defaults - test_defaults, num_folds
        )
        return [test_non_defaults, *non_default_fold_sizes], [
            test_defaults,
            *default_fold_sizes,
        ]

    part_expr = _stratified_part_expr(
        labelled_df, compute_part_sizes, random_hash_expr("split", seed)
    )
    return {
        "split": f"IF({part_expr} = 0, 'test', 'train')",
        "fold": f"nullif({part_expr}, 0)",
    }


def summarize_splits(split_df: DataFrame) -> dict[str, dict]:
    """The rows, defaults and default share of each side of a split."""
    summary_df = aggregate(
        split_df,
        ["split"],
        rows="count(*)",
        defaults=f"sum({LABEL})",
        default_share=f"avg({LABEL})",
    )
    return {row.pop("split"): row for row in collect_as_dicts(summary_df)}


def exact_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample `size` rows uniformly without replacement, numbered by ascending id in `sample_no`."""
    hash_expr = random_hash_expr("sample", seed)

    def get_cutoff_ranks(distributions: Distributions, name: str) -> list[int]:
        return [size] if size < distributions[name].count else []

    hash_stats = compute_order_statistics(df, {"draw": hash_expr}, get_cutoff_ranks)[
        "draw"
    ]
    sample_df = (
        df.filter(f"{hash_expr} < {hash_stats.value_at(size)}L")
        if size < hash_stats.count
        else df
    )
    return sample_df.selectExpr(f"row_number() OVER (ORDER BY {ID}) AS sample_no", "*")


@dataclass(frozen=True)
class ClassCounts:
    """Total row count and number of defaults in a labelled DataFrame."""

    rows: int
    defaults: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassCounts":
        return cls(
            **totals(
                labelled_df, {"rows": "count(*)", "defaults": f"count_if({LABEL} = 1)"}
            )
        )

    @property
    def others(self) -> int:
        return self.rows - self.defaults

    @property
    def has_both(self) -> bool:
        return 0 < self.defaults < self.rows


def compute_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Return one row per class with its size and the training weights that correct for class imbalance."""
    class_counts_df = with_expressions(
        aggregate(labelled_df, [LABEL], applications="count(*)"),
        rows="sum(applications) OVER ()",
        defaults=f"sum(applications * {LABEL}) OVER ()",
        classes="count(*) OVER ()",
    )
    imbalance_expr = "try_divide(rows - defaults, defaults)"
    return select_columns(
        class_counts_df,
        LABEL,
        "applications",
        share_pct=percent("applications", "rows"),
        balanced_weight="rows / (classes * applications)",
        imbalance_ratio=imbalance_expr,
        boosting_weight=f"IF({LABEL} = 1, {imbalance_expr}, 1D)",
    )
