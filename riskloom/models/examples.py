"""Applications split and encoded for modelling."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom.functions.sql import quoted
from riskloom.operators.frames import with_expressions, select_columns
from riskloom.operators.sampling import SEED, ClassCounts, summarize_splits
from riskloom.runtime import checkpoint
from riskloom.schema import ID, LABEL

# Non-feature columns of an encoded table.
METADATA_COLUMNS = (ID, "split", "fold", LABEL)

# Model fits make many short passes, so their partitions should be neither tiny nor too large to cache.
_ROWS_WORTH_A_TASK = 3_000
_MAX_ROWS_PER_TASK = 250_000


def _cast_to_float(columns: Iterable[str]) -> list[str]:
    return [
        f"float(greatest(-3E38D, least(3E38D, {quoted(name)})))" for name in columns
    ]


def assemble_features(columns: Iterable[str]) -> str:
    """Build a SQL expression that assembles encoded columns into a feature vector, rounded to single precision.

    Rounding removes the floating-point noise that summation order introduces into means and deviations. Without it,
    a value exactly on a split threshold could take a different branch from one run to the next.
    """
    rounded_exprs = (f"double({float_expr})" for float_expr in _cast_to_float(columns))
    return f"array({', '.join(rounded_exprs)})"


def project_features(df: DataFrame, indices: Sequence[int] | None) -> DataFrame:
    """Keep only the features at the given indices of `point`, or all features if `indices` is None."""
    return (
        df
        if indices is None
        else with_expressions(
            df, point=f"array({', '.join(f'point[{idx}]' for idx in indices)})"
        )
    )


def repartition_deterministically(df: DataFrame, num_rows: int) -> DataFrame:
    """Checkpoint with a layout determined only by IDs and row count, so seeded fits are reproducible on any cluster."""
    num_partitions = max(
        1,
        math.isqrt(num_rows // _ROWS_WORTH_A_TASK),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )
    return checkpoint(df.repartition(num_partitions, ID).sortWithinPartitions(ID))


@dataclass(frozen=True)
class Examples:
    """A checkpointed dataset with columns (application_id, split, fold, is_default, point).

    `names` lists the features in the `point` vector, and `columns` lists their corresponding column names.
    """

    table: DataFrame
    names: list[str]
    columns: list[str]
    counts: dict[str, ClassCounts]
    seed: int = SEED

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        feature_names: Mapping[str, str],
        seed: int = SEED,
        split_df: DataFrame | None = None,
    ) -> "Examples":
        """Build examples from an encoded DataFrame. `feature_names` maps each feature column to its feature name.

        Pass the same rows after splitting but before encoding as `split_df` to count them without the encoding lookups.
        """
        split_stats = summarize_splits(encoded_df if split_df is None else split_df)
        counts = dict.fromkeys(("train", "test"), ClassCounts(0, 0))
        counts.update(
            (split, ClassCounts(stats["rows"], stats["defaults"]))
            for split, stats in split_stats.items()
        )
        # Features are rounded to single precision anyway, so use floats to halve their shuffle and storage size.
        float_df = select_columns(
            encoded_df,
            *METADATA_COLUMNS,
            point=f"array({', '.join(_cast_to_float(feature_names))})",
        )
        partitioned_df = repartition_deterministically(
            float_df, sum(split_counts.rows for split_counts in counts.values())
        )
        table = with_expressions(partitioned_df, point="CAST(point AS array<double>)")
        return cls(
            table, list(feature_names.values()), list(feature_names), counts, seed
        )

    @property
    def train(self) -> DataFrame:
        return self.table.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.table.filter("split = 'test'")

    def places_of(self, feature_names: Sequence[str]) -> list[int]:
        """Return the indices of the named features in `point`, in ascending order."""
        return [idx for idx, name in enumerate(self.names) if name in feature_names]

    def restricted_to(self, feature_names: Sequence[str]) -> "Examples":
        """Return a copy with only the named features, preserving their existing order."""
        indices = self.places_of(feature_names)
        return replace(
            self,
            table=project_features(self.table, indices),
            names=[self.names[idx] for idx in indices],
            columns=[self.columns[idx] for idx in indices],
        )


def union_synthetic_rows(
    real_df: DataFrame, synthetic_df: DataFrame, total_rows: int
) -> DataFrame:
    """Union real rows with synthetic defaults and repartition for training. `total_rows` is their combined count."""
    labelled_df = select_columns(
        synthetic_df, "point", **{ID: "-sample_no", LABEL: "1"}
    )
    return repartition_deterministically(
        select_columns(real_df, ID, LABEL, "point").unionByName(labelled_df), total_rows
    )
