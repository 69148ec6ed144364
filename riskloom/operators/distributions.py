"""Exact quantiles of many columns at once, without sorting or shuffling their values.

Spark's exact `percentile` collects every distinct value of a column in one task. Here, a first pass
builds a histogram of narrow buckets to locate the bucket containing each requested rank. Later
passes subdivide only those buckets until each holds a single value. Tasks pre-aggregate their rows per
column, so only bucket summaries are shuffled. The number of summaries collected is bounded by the range
of a double, not by the row count. Two passes are enough for millions of rows, and each extra pass scales
that by a factor of thousands. The input is scanned once: all passes read the persisted per-partition value counts.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from riskloom.functions.sql import is_in, quoted
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    coalesce_batches,
    pack_array_expr,
    select_columns,
)

# A column with at most this many distinct values is treated as discrete.
LOW_CARDINALITY_LIMIT = 10

# Values in a first-pass bucket differ only in this many low-order bits of a double, i.e. by less than 1%.
_FINE_BITS = 45
_MOST_PARTS = 2**16
_MAX_BUCKETS_PER_PASS = 2**22


@dataclass(frozen=True)
class Distribution:
    """A histogram of a column's values, with disjoint buckets in ascending order.

    `buckets` has the columns low, high, rows, positives (the sum of the label), mean and variance.
    """

    missing: int
    buckets: pd.DataFrame

    @property
    def count(self) -> int:
        """The number of non-null values."""
        return int(self.buckets["rows"].sum())

    @property
    def rows(self) -> int:
        """The total number of rows, including nulls."""
        return self.count + self.missing

    @property
    def minimum(self) -> float | None:
        return self.buckets["low"].iloc[0].item() if self.count else None

    @property
    def maximum(self) -> float | None:
        return self.buckets["high"].iloc[-1].item() if self.count else None

    @property
    def is_constant(self) -> bool:
        """Whether there is at most one distinct value."""
        return self.minimum == self.maximum

    @property
    def is_discrete(self) -> bool:
        """Whether there are at most ten distinct values, in which case each has its own bucket."""
        return len(self.buckets) <= LOW_CARDINALITY_LIMIT

    @property
    def mean(self) -> float | None:
        if self.is_constant:
            return self.minimum
        return float(np.average(self.buckets["mean"], weights=self.buckets["rows"]))

    @property
    def median(self) -> float | None:
        return self.quantile(1, 2)

    def squares_around(self, centre: float) -> float:
        """Return the sum of squared deviations from `centre`."""
        buckets = self.buckets
        return float(
            (
                buckets["rows"]
                * (buckets["variance"] + (buckets["mean"] - centre) ** 2)
            ).sum()
        )

    def value_at(self, rank: int) -> float | int:
        """Return the value at the zero-based `rank` in sorted order."""
        bucket_index = self._holding([rank])[0]
        low = self.buckets["low"].iloc[bucket_index]
        high = self.buckets["high"].iloc[bucket_index]
        if low != high:
            raise LookupError(
                f"rank {rank} was not asked for when the column was summarised"
            )
        return low.item()

    def quantile(self, step: int, parts: int) -> float | None:
        """Return the `step / parts` quantile, interpolating linearly between adjacent values."""
        if not self.count:
            return None
        rank, remainder = divmod((self.count - 1) * step, parts)
        lower = self.value_at(rank)
        upper = self.value_at(rank + 1) if remainder else lower
        return (
            lower if lower == upper else lower + (upper - lower) * (remainder / parts)
        )

    def cuts(self, parts: int) -> list[float | None]:
        """Return the interior cut points that divide the values into `parts` equal-frequency bins."""
        return [self.quantile(step, parts) for step in range(1, parts)]

    def binned(self, cut_points: Sequence[float]) -> pd.DataFrame:
        """Count rows and positives per right-closed bin. `cut_points` must be quantiles of this column."""
        bin_indices = np.searchsorted(
            cut_points, self.buckets["high"].to_numpy(), side="left"
        )
        bin_totals = self.buckets[["rows", "positives"]].groupby(bin_indices).sum()
        return bin_totals.reindex(range(len(cut_points) + 1), fill_value=0)

    def _holding(self, ranks: Iterable[int]) -> np.ndarray:
        return np.searchsorted(
            self.buckets["rows"].cumsum().to_numpy(), list(ranks), side="right"
        )

    def unsettled(self, ranks: Iterable[int]) -> pd.DataFrame:
        """Return the multi-valued buckets that must be split to resolve `ranks` or the distinct count."""
        candidates = (
            self.buckets
            if self.is_discrete
            else self.buckets.iloc[np.unique(self._holding(ranks))]
        )
        return candidates[candidates["low"] < candidates["high"]]


Distributions = dict[str, Distribution]


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    parts: int | Mapping[str, int],
    label: str = "0",
) -> Distributions:
    """Compute distributions with exact `parts`-quantiles for columns or named SQL expressions.

    `parts` is 2 for medians, 4 for quartiles, 10 for deciles and 20 for all three. Pass one value for all
    columns or a mapping by name. Values must not be NaN.
    """
    series = (
        columns
        if isinstance(columns, Mapping)
        else {name: quoted(name) for name in columns}
    )

    def get_quantile_ranks(distributions: Distributions, name: str) -> list[int]:
        max_rank = distributions[name].count - 1
        num_parts = parts[name] if isinstance(parts, Mapping) else parts
        return [
            (max_rank * step + offset) // num_parts
            for step in range(1, num_parts)
            for offset in (0, num_parts - 1)
        ]

    double_exprs = {name: f"double({sql})" for name, sql in series.items()}
    return compute_order_statistics(df, double_exprs, get_quantile_ranks, label)


def compute_order_statistics(
    df: DataFrame,
    series: Mapping[str, str],
    ranks: Callable[[Distributions, str], Iterable[int]],
    label: str = "0",
) -> Distributions:
    """Compute distributions, exact at the requested ranks, for SQL expressions of the same numeric type.

    `ranks` is a callback that returns the ranks to resolve for a series once the counts of all series are known.
    """
    packed_df = select_columns(
        df, cells=pack_array_expr(series.values()), label=f"coalesce({label}, 0L)"
    )
    element_type = packed_df.schema["cells"].dataType.elementType.simpleString()
    value_counts_df = packed_df.mapInArrow(
        partial(_count_partition_values, len(series)),
        "series int, missing long, counts binary",
    )
    value_counts_df.persist(StorageLevel.DISK_ONLY)
    try:
        return _refine_buckets(
            list(series),
            partial(_aggregate_summaries, value_counts_df, element_type),
            ranks,
        )
    finally:
        value_counts_df.unpersist()


def _refine_buckets(
    series: Sequence[str],
    summarise: Callable,
    ranks: Callable[[Distributions, str], Iterable[int]],
) -> Distributions:
    """Subdivide buckets until each one containing a requested rank holds a single value."""
    coarse_summary = summarise(
        dict.fromkeys(range(len(series)), _assign_coarse_buckets)
    )
    null_counts = {
        row["series"]: row["rows"]
        for row in coarse_summary.filter(coarse_summary["part"].is_null()).to_pylist()
    }
    buckets = coarse_summary.drop_null().to_pandas()
    while True:
        buckets = buckets.sort_values("low", ignore_index=True)
        buckets_by_series = dict(list(buckets.groupby("series")))
        distributions = {
            name: Distribution(
                null_counts.get(index, 0), buckets_by_series.get(index, buckets[:0])
            )
            for index, name in enumerate(series)
        }
        unresolved = pd.concat(
            [
                distributions[name].unsettled(ranks(distributions, name))
                for name in series
            ]
        )
        if unresolved.empty:
            return distributions
        num_sub_buckets = max(
            2, min(_MOST_PARTS, _MAX_BUCKETS_PER_PASS // len(unresolved))
        )
        bucket_assigners = {
            int(index): partial(
                _assign_fine_buckets,
                *(series_buckets[name].to_numpy() for name in ("low", "high", "rows")),
                num_sub_buckets,
            )
            for index, series_buckets in unresolved.groupby("series")
        }
        buckets = pd.concat(
            [
                buckets.drop(unresolved.index),
                summarise(bucket_assigners).drop_null().to_pandas(),
            ]
        )


def _assign_coarse_buckets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign all values to parent bucket 0, with sub-buckets on a signed logarithmic scale."""
    magnitudes = np.abs(values.astype(np.float64)).view(np.int64) >> _FINE_BITS
    return np.zeros(len(values), np.int64), (np.sign(values) * (magnitudes + 1)).astype(
        values.dtype
    )


def _assign_fine_buckets(
    lows: np.ndarray,
    highs: np.ndarray,
    held: np.ndarray,
    parts: int,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's parent bucket index (-1 if none) and its sub-bucket within that parent.

    `lows`, `highs` and `held` are the bounds and row counts of the parent buckets, in ascending bucket order.
    """
    parent_ids = np.searchsorted(lows, values, side="right") - 1
    parent_ids[values > highs[parent_ids]] = -1
    # A bucket with at most `parts` rows is split into one sub-bucket per distinct value.
    sub_bucket_ids = values.copy()
    in_large_bucket = (parent_ids >= 0) & (held[parent_ids] > parts)
    low = lows[parent_ids[in_large_bucket]]
    high = highs[parent_ids[in_large_bucket]]
    sub_bucket_ids[in_large_bucket] = np.floor(
        (values[in_large_bucket] - low) / (high - low) * parts
    )
    return parent_ids, sub_bucket_ids


def _serialise_value_counts(values: np.ndarray, labels: np.ndarray) -> bytes:
    """Pickle the sorted distinct values with their row counts and label sums, both downcast to the smallest dtype that fits."""
    distinct, counts = np.unique(values + 0, return_counts=True)
    nonzero_indices = np.flatnonzero(labels)
    positives = np.bincount(
        np.searchsorted(distinct, values[nonzero_indices]),
        labels[nonzero_indices],
        len(distinct),
    )
    downcast_arrays = (
        array.astype(np.min_scalar_type(-1 - int(np.abs(array).max(initial=0))))
        for array in (counts, positives)
    )
    return pickle.dumps((distinct, *downcast_arrays))


def _count_partition_values(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to null counts and serialised value counts per series, a few million values at a time."""

    def stack_by_series(parts: Iterable[pa.Array]) -> np.ndarray:
        return np.hstack(
            [
                chunk.to_numpy(zero_copy_only=False).reshape(-1, width).T.copy()
                for chunk in parts
            ]
        )

    for table in coalesce_batches(batches, width):
        labels, chunks = table["label"].to_numpy(), [
            chunk.flatten() for chunk in table["cells"].chunks
        ]
        columns = stack_by_series(
            chunk.fill_null(0) if chunk.null_count else chunk for chunk in chunks
        )
        null_counts, value_counts = [], []
        for column, is_valid in zip(
            columns, stack_by_series(chunk.is_valid() for chunk in chunks)
        ):
            null_counts.append(len(is_valid) - np.count_nonzero(is_valid))
            row_selector = is_valid if null_counts[-1] else slice(None)
            value_counts.append(
                _serialise_value_counts(column[row_selector], labels[row_selector])
            )
        yield pa.record_batch(
            {
                "series": np.arange(width, dtype=np.int32),
                "missing": null_counts,
                "counts": value_counts,
            }
        )


def _summarise_column(value_counts: bytes, divide: Callable) -> dict[str, np.ndarray]:
    """Compute statistics for each sub-bucket assigned by `divide`, skipping values with no parent bucket."""
    distinct, *downcast_arrays = pickle.loads(value_counts)
    counts, positives = (array.astype(np.int64) for array in downcast_arrays)
    parent_ids, sub_bucket_ids = divide(distinct)
    has_parent = parent_ids >= 0
    distinct, counts, positives, parent_ids, sub_bucket_ids = (
        array[has_parent]
        for array in (distinct, counts, positives, parent_ids, sub_bucket_ids)
    )

    is_bucket_start = np.ones(len(sub_bucket_ids), bool)
    is_bucket_start[1:] = (parent_ids[1:] != parent_ids[:-1]) | (
        sub_bucket_ids[1:] != sub_bucket_ids[:-1]
    )
    starts = np.flatnonzero(is_bucket_start)
    bucket_indices = is_bucket_start.cumsum() - 1
    row_counts = np.add.reduceat(counts, starts)
    weights = counts / row_counts[bucket_indices]
    with np.errstate(over="ignore", invalid="ignore"):
        mean = np.add.reduceat(weights * distinct, starts)
        variance = np.add.reduceat(
            weights * (distinct - mean[bucket_indices]) ** 2, starts
        )
    return {
        "stretch": parent_ids[starts],
        "part": sub_bucket_ids[starts],
        "low": distinct[starts],
        "high": np.maximum.reduceat(distinct, starts),
        "rows": row_counts,
        "positives": np.add.reduceat(positives, starts),
        "mean": mean,
        "variance": variance,
    }


def _summarise_partition(
    dividers: Mapping[int, Callable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise a partition's value counts per series. Rows with a null `part` hold the series' null counts."""
    for batch in filter(len, batches):
        summaries = []
        for series_index, null_count, value_counts in zip(
            batch["series"].to_pylist(), batch["missing"].to_pylist(), batch["counts"]
        ):
            stats = _summarise_column(value_counts.as_py(), dividers[series_index])
            summaries.append(
                pa.table(
                    {
                        "series": np.full(len(stats["rows"]), series_index, np.int32),
                        **stats,
                    }
                )
            )
            if null_count:
                summaries.append(
                    pa.Table.from_pylist(
                        [{"series": series_index, "rows": null_count}],
                        summaries[-1].schema,
                    )
                )
        yield from pa.concat_tables(summaries).combine_chunks().to_batches()


def _aggregate_summaries(
    counted: DataFrame, kind: str, dividers: Mapping[int, Callable]
) -> pa.Table:
    """Run one bucketing pass over the series in `dividers` and return one row per non-empty sub-bucket."""
    keys = ["series", "stretch", "part"]
    partial_stats_df = counted.where(is_in("series", dividers)).mapInArrow(
        partial(_summarise_partition, dividers),
        f"series int, stretch long, part {kind}, low {kind}, high {kind}, "
        "rows long, positives long, mean double, variance double",
    )
    bucket_window = f"OVER (PARTITION BY {', '.join(keys)})"
    return aggregate(
        with_expressions(
            partial_stats_df,
            shift=f"mean - sum(rows * mean) {bucket_window} / sum(rows) {bucket_window}",
        ),
        keys,
        low="min(low)",
        high="max(high)",
        rows="sum(rows)",
        positives="sum(positives)",
        mean="IF(min(low) < max(high), sum(rows * mean) / sum(rows), double(min(low)))",
        variance="IF(min(low) < max(high), sum(rows * (variance + shift * shift)) / sum(rows), 0D)",
    ).toArrow()
