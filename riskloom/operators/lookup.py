"""Skew-tolerant joins against lookup tables whose size is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.sql import is_in, quoted
from riskloom.operators.frames import with_expressions, select_columns, totals
from riskloom.runtime import checkpoint
from riskloom.schema import ID

BROADCAST_BYTES_SETTING = "spark.riskloom.broadcastBytes"

# A key is hot if it covers at least this fraction of rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and whether its measured size is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint a DataFrame and compare its estimated size with `spark.riskloom.broadcastBytes`."""
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20))
        )
        length_exprs = [
            f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            for field in df.schema
            if not isinstance(field.dataType, NumericType)
        ]
        row_bytes = " + ".join([str(16 * len(df.columns)), *length_exprs])
        lookup_df = checkpoint(df)
        return cls(
            lookup_df,
            totals(lookup_df, {"bytes": f"coalesce(sum({row_bytes}), 0)"})["bytes"]
            <= broadcast_threshold,
        )

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        spread_by: str = ID,
    ) -> DataFrame:
        """Join the lookup table to `df`, broadcasting it if small and otherwise shuffling with salted hot keys.

        Rows with a hot key are salted by `spread_by`, and matching lookup rows are replicated to every salt bucket.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        key_hash = f"xxhash64({', '.join(map(quoted, join_keys))})"
        hot_keys = (
            select_columns(df, key=key_hash)
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()[0]
        )
        num_salts = f"IF({is_in(key_hash, hot_keys)}, {df.sparkSession.conf.get('spark.sql.shuffle.partitions')}L, 1L)"
        salted_df = with_expressions(
            df, _salt=f"pmod(xxhash64({spread_by}), {num_salts})"
        )
        replicated_lookup_df = with_expressions(
            self.table, _salt=f"explode(sequence(0L, {num_salts} - 1))"
        )
        return salted_df.join(
            replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
        ).drop("_salt")
