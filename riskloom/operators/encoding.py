"""Encoders that map categorical levels to numbers. Levels are matched exactly.

Only dense one-hot encoding requires low cardinality. Ordinal, frequency, target and sparse one-hot
encodings join a lookup table, so they support any number of levels. Every encoder is fitted from
the output of `count_levels`, so several can share a single pass over the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    flag,
    literal,
    map_values,
    is_in,
    value_or_null,
    quoted,
    conditional_string_array,
)
from riskloom.operators.frames import (
    aggregate,
    collect_bounded,
    with_expressions,
    melt,
    select_columns,
)
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import with_running_totals
from riskloom.operators.sampling import SEED, ClassCounts, random_hash_expr
from riskloom.runtime import checkpoint
from riskloom.schema import ID, LABEL, get_string_columns

MISSING_LEVEL = "missing"
MAX_DUMMIES = 10_000

_ROWS_PER_SLICE = 2**16


def _level_expr(column: str, null_level: str | None) -> str:
    return f"coalesce(string({quoted(column)}), {literal(null_level)})"


def count_levels(
    df: DataFrame,
    null_levels: Mapping[str, str | None],
    fold: str = "0",
    label: str = "0",
) -> DataFrame:
    """Compute the row count `n` and label sum `d` by feature, level and fold in a single aggregation.

    `null_levels` maps each column to count to the level that replaces its nulls. For numeric columns,
    `number` holds the level's numeric value.
    """
    level_exprs = {
        name: _level_expr(name, null_level) for name, null_level in null_levels.items()
    }
    melted_df = melt(
        with_expressions(df, fold=fold, _label=label),
        level_exprs,
        keep=["fold", "_label"],
        value="level",
    )
    counts_df = aggregate(
        melted_df, ["feature", "level", "fold"], n="count(*)", d="sum(_label)"
    )
    numeric_columns = sorted(set(null_levels) - set(get_string_columns(df)))
    return with_expressions(
        counts_df,
        number=value_or_null(
            is_in("feature", numeric_columns), "try_cast(level AS double)"
        ),
    )


def _filter_levels(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return counts_df.where(f"{is_in('feature', columns)} AND level IS NOT NULL")


def _count_dropped_levels(num_levels: int, drop_first: bool) -> int:
    return min(num_levels, int(drop_first or num_levels == 2))


def _join_lookup(
    df: DataFrame,
    lookup: Lookup,
    column: str,
    join_keys: dict[str, str],
    value_column: str,
) -> DataFrame:
    """Left-join the lookup rows for `column` on the `join_keys` expressions, adding `value_column` as `_found`."""
    lookup_df = lookup.table.where(f"feature = {literal(column)}")
    lookup_df = select_columns(
        lookup_df, **{f"_{key}": key for key in join_keys}, _found=value_column
    )
    key_exprs = {f"_{key}": sql for key, sql in join_keys.items()}
    return (
        replace(lookup, table=lookup_df)
        .join_to(with_expressions(df, **key_exprs), list(key_exprs), "left")
        .drop(*key_exprs)
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each fitted level as a 0/1 dummy named 'column=level'. Unseen levels encode as all zeros.

    A column's first level in sorted order is dropped if `drop_first` is set or the column has exactly two levels.
    Nulls are treated as `null_level`, or encode as all zeros if that is None.
    """

    levels: dict[str, list[str]]
    null_level: str | None = MISSING_LEVEL
    drop_first: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        null_level: str | None = MISSING_LEVEL,
        drop_first: bool = False,
    ) -> "OneHotEncoder":
        """Learn each column's levels. Fails above `MAX_DUMMIES` levels in total; use another encoder in that case."""
        return cls.from_counts(
            count_levels(df, dict.fromkeys(columns, null_level)),
            columns,
            null_level,
            drop_first,
        )

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        null_level: str | None = MISSING_LEVEL,
        drop_first: bool = False,
    ) -> "OneHotEncoder":
        """Fit from level counts precomputed with the same `null_level`."""
        distinct_df = (
            _filter_levels(counts_df, columns).select("feature", "level").distinct()
        )
        level_rows = collect_bounded(
            distinct_df,
            MAX_DUMMIES,
            "levels for dummies; encode by target or frequency",
        )
        levels = {
            name: sorted(row["level"] for row in level_rows if row["feature"] == name)
            for name in columns
        }
        return cls(levels, null_level, drop_first)

    def _kept(self, column: str) -> list[str]:
        levels = self.levels[column]
        return levels[_count_dropped_levels(len(levels), self.drop_first) :]

    def dummies(self) -> dict[str, str]:
        """Map each dummy name to its 0/1 SQL expression."""
        return {
            f"{column}={level}": flag(
                f"{_level_expr(column, self.null_level)} = {literal(level)}"
            )
            for column in self.levels
            for level in self._kept(column)
        }

    def dummy_columns(self) -> dict[str, str]:
        """Return the dummy expressions under sanitised column names, since Spark ignores case and expands '${...}'."""
        columns, used_names = {}, set()
        for dummy, sql in self.dummies().items():
            name = dummy.replace("${", "$_{")
            while name.casefold() in used_names:
                name += "#"
            used_names.add(name.casefold())
            columns[name] = sql
        return columns

    def listed_from_columns(self) -> str:
        """Build an expression for the sorted names of the dummies set to 1. Requires the `dummy_columns` to exist."""
        name_column_pairs = sorted(zip(self.dummies(), self.dummy_columns()))
        return conditional_string_array(
            (f"{quoted(column)} = 1", literal(name))
            for name, column in name_column_pairs
        )


@dataclass(frozen=True)
class LevelEncoder:
    """Unsupervised categorical encodings: ordinal, frequency and sparse one-hot.

    `lookup` has the columns feature, level, code and share.
    """

    lookup: Lookup
    usual_codes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LevelEncoder":
        """Count and rank the non-null levels: strings by code point, numbers by value."""
        return cls.from_counts(count_levels(df, dict.fromkeys(columns)), columns)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, columns: Sequence[str]
    ) -> "LevelEncoder":
        """Fit from precomputed level counts."""
        totals_df = aggregate(
            _filter_levels(counts_df, columns),
            ["feature", "level"],
            n="sum(n)",
            number="min(number)",
        )
        ranked_df = with_running_totals(
            totals_df, ["feature"], ["number", "level"], place="1", rows="n"
        )
        lookup = Lookup.of(
            select_columns(
                ranked_df,
                "feature",
                "level",
                code="int(place - 1)",
                share="n / rows_total",
            )
        )
        mode_codes = dict(
            aggregate(
                lookup.table, ["feature"], code="min_by(code, struct(-share, code))"
            ).collect()
        )
        return cls(lookup, {name: mode_codes.get(name, -1) for name in columns})

    def with_codes(
        self, df: DataFrame, columns: Sequence[str], suffix: str = ""
    ) -> DataFrame:
        """Ordinal-encode levels from 0. Nulls are imputed with the most frequent level, and unseen levels get -1."""
        for name in columns:
            joined_df = _join_lookup(
                df, self.lookup, name, {"level": _level_expr(name, None)}, "code"
            )
            code_expr = f"IF({quoted(name)} IS NULL, {self.usual_codes[name]}, coalesce(_found, -1))"
            df = with_expressions(joined_df, **{name + suffix: code_expr}).drop(
                "_found"
            )
        return df

    def with_frequencies(
        self, df: DataFrame, columns: Sequence[str], suffix: str = ""
    ) -> DataFrame:
        """Encode each level as its relative frequency among the fitted non-null values, or 0 if unseen."""
        for name in columns:
            joined_df = _join_lookup(
                df, self.lookup, name, {"level": _level_expr(name, None)}, "share"
            )
            df = with_expressions(
                joined_df, **{name + suffix: "coalesce(_found, 0D)"}
            ).drop("_found")
        return df

    def with_dummy_list(
        self, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> DataFrame:
        """Apply sparse one-hot encoding, following the rules of `OneHotEncoder` but with no cardinality limit.

        Appends `dummies`, the sorted names of the row's dummies set to 1; `unseen_levels`, the number of its
        values that are null or unseen during fitting; and `dummy_count`, the number of possible dummies.
        """
        cardinalities = dict(
            aggregate(self.lookup.table, ["feature"], levels="count(*)").collect()
        )
        dropped_counts = {
            name: _count_dropped_levels(cardinalities.get(name, 0), drop_first)
            for name in columns
        }
        code_columns = {
            name: f"_code_{index}"
            for index, name in enumerate(sorted(columns, key=lambda name: name + "="))
        }
        for name, code_column in code_columns.items():
            joined_df = _join_lookup(
                df, self.lookup, name, {"level": _level_expr(name, None)}, "code"
            )
            df = joined_df.withColumnRenamed("_found", code_column)
        dummy_name_exprs = {
            name: f"concat({literal(name + '=')}, {_level_expr(name, None)})"
            for name in columns
        }
        encoded_df = with_expressions(
            df,
            dummies=conditional_string_array(
                (f"{code_column} >= {dropped_counts[name]}", dummy_name_exprs[name])
                for name, code_column in code_columns.items()
            ),
            unseen_levels=" + ".join(
                flag(f"{code_column} IS NULL") for code_column in code_columns.values()
            ),
            dummy_count=str(
                sum(
                    cardinalities.get(name, 0) - dropped_counts[name]
                    for name in columns
                )
            ),
        )
        return encoded_df.drop(*code_columns.values())


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each level as its default rate. Unseen levels get the overall rate, `prior`.

    `lookup` has the columns feature, level, fold and rate. Fold 0 holds the rates over all fitted rows;
    every other fold holds out-of-fold rates.
    """

    lookup: Lookup
    columns: list[str]
    prior: float
    null_level: str | None = MISSING_LEVEL

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        columns: Sequence[str],
        fold: str = "0",
        smooth: bool = True,
        null_level: str | None = MISSING_LEVEL,
    ) -> "TargetEncoder":
        """Learn the rates in one aggregation; out-of-fold counts are the totals minus the in-fold counts.

        Smoothing shrinks a level's rate towards the overall rate using an empirical Bayes weight.
        Shrinkage is stronger for rare levels and for levels with high label variance.
        """
        counts_df = checkpoint(
            count_levels(labelled_df, dict.fromkeys(columns, null_level), fold, LABEL)
        )
        return cls.from_counts(counts_df, columns, smooth, null_level)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        smooth: bool = True,
        null_level: str | None = MISSING_LEVEL,
    ) -> "TargetEncoder":
        """Fit from materialised level counts and label sums computed with the same `null_level`."""
        fold_counts_df = counts_df.where(is_in("feature", columns)).drop("number")
        totals_df = with_expressions(
            aggregate(fold_counts_df, ["feature", "level"], n="sum(n)", d="sum(d)"),
            fold="0",
        )
        out_of_fold_exprs = {
            name: f"sum({name}) OVER (PARTITION BY feature, level) - {name}"
            for name in "nd"
        }
        combined_df = totals_df.unionByName(
            with_expressions(fold_counts_df.where("fold > 0"), **out_of_fold_exprs)
        )

        fold_totals = aggregate(
            fold_counts_df.where(f"feature = {literal(columns[0])}"),
            ["fold"],
            n="sum(n)",
            d="sum(d)",
        ).collect()
        total_rows = sum(row.n for row in fold_totals)
        total_defaults = sum(row.d for row in fold_totals)
        priors = {
            row.fold: (total_defaults - row.d) / max(total_rows - row.n, 1)
            for row in fold_totals
        }
        priors[0] = total_defaults / max(total_rows, 1)

        rates_df = with_expressions(
            combined_df, p=map_values("fold", priors), m="try_divide(d, n)"
        )
        weight_expr = (
            "try_divide(n * p * (1 - p), n * p * (1 - p) + m * (1 - m))"
            if smooth
            else "1D"
        )
        rate_expr = f"coalesce({weight_expr} * m + (1 - {weight_expr}) * p, p)"
        return cls(
            Lookup.of(
                select_columns(rates_df, "feature", "level", "fold", rate=rate_expr)
            ),
            list(columns),
            priors[0],
            null_level,
        )

    def transform(self, df: DataFrame, fold: str = "0") -> DataFrame:
        """Replace the fitted columns with their rates. Rows with a fold get out-of-fold rates to avoid target leakage."""
        for name in self.columns:
            join_keys = {
                "level": _level_expr(name, self.null_level),
                "fold": f"coalesce({fold}, 0)",
            }
            joined_df = _join_lookup(df, self.lookup, name, join_keys, "rate")
            df = with_expressions(
                joined_df, **{name: f"coalesce(_found, {literal(self.prior)})"}
            ).drop("_found")
        return df


def _target_encode_slice(
    columns: Sequence[str], prior: float, table: pa.Table, preceding_counts: pa.Table
) -> pa.Table:
    """Target-encode one slice of the permutation, starting from each level's `n` and `d` in the preceding slices."""
    table = table.sort_by("_drawn")
    labels = table[LABEL].to_pandas().astype(float)
    sort_keys = table["_drawn"].to_numpy()
    for name in columns:
        level_counts = preceding_counts.filter(pc.field("feature") == name)
        level_indices = pc.index_in(table[name], level_counts["level"]).to_numpy()
        n = (
            level_counts["n"].to_numpy()[level_indices]
            + labels.groupby(level_indices).cumcount()
            + 1
        )
        d = (
            level_counts["d"].to_numpy()[level_indices]
            + labels.groupby(level_indices).cumsum()
        )
        # Rows with the same ID share a sort key, so they all get the maximum of their rates.
        rates = (
            ((d - labels + prior) / n).groupby(sort_keys, sort=False).transform("max")
        )
        table = table.drop_columns(name).append_column(name, pa.array(rates))
    return table.drop_columns(["_drawn", "_slice"])


def ordered_target_encode(
    labelled_df: DataFrame,
    columns: Sequence[str],
    class_counts: ClassCounts,
    seed: int = SEED,
) -> tuple[DataFrame, TargetEncoder]:
    """Encode levels with ordered target statistics (Prokhorenkova et al. 2018); also return an encoder for new data.

    Rows are randomly permuted, and each gets the default rate of the preceding rows with the same level, which
    avoids target leakage. The overall rate acts as a prior with a weight of one row. The permutation is split into
    evenly sized slices, each starting from the cumulative counts of the preceding ones, so each row is shuffled once.
    """
    prior = class_counts.defaults / max(class_counts.rows, 1)
    sort_key_expr = random_hash_expr("order", seed)
    num_slices = math.ceil(class_counts.rows / _ROWS_PER_SLICE)
    level_exprs = {name: _level_expr(name, MISSING_LEVEL) for name in columns}
    passthrough_columns = [
        ID,
        *(name for name in labelled_df.columns if name not in (ID, *columns)),
    ]
    slice_expr = f"int(({sort_key_expr} / {literal(2.0**64)} + 0.5D) * {num_slices})"
    sliced_df = select_columns(
        labelled_df,
        *passthrough_columns,
        **level_exprs,
        _drawn=sort_key_expr,
        _slice=slice_expr,
    )

    counts_df = checkpoint(
        count_levels(
            labelled_df, dict.fromkeys(columns, MISSING_LEVEL), slice_expr, LABEL
        )
    )
    preceding_window = "OVER (PARTITION BY feature, level ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    preceding_counts_df = with_expressions(
        counts_df,
        **{name: f"coalesce(sum({name}) {preceding_window}, 0)" for name in "nd"},
    )
    encoded_df = (
        sliced_df.groupBy("_slice")
        .cogroup(preceding_counts_df.groupBy("fold"))
        .applyInArrow(
            lambda table, preceding_counts: _target_encode_slice(
                columns, prior, table, preceding_counts
            ),
            select_columns(
                labelled_df,
                *passthrough_columns,
                **dict.fromkeys(columns, "double(NULL)"),
            ).schema,
        )
    )
    rates_df = aggregate(
        counts_df,
        ["feature", "level"],
        fold="0",
        rate=f"(sum(d) + {literal(prior)}) / (sum(n) + 1)",
    )
    return encoded_df.where(f"{ID} IS NOT NULL"), TargetEncoder(
        Lookup.of(rates_df), list(columns), prior
    )
