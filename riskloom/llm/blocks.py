"""Corpus-wide aggregates over word n-grams, joined back to every occurrence of each n-gram.

Equivalent to `sum(value) OVER (PARTITION BY ngram)`, or `min`, but optimized for tables with one row per
word of a corpus. Documents are hash-partitioned into blocks and n-grams into shards. Each block pre-aggregates
its n-grams and sends each shard one Spark row with that shard's slice of the columns. The shard merges the
slices and returns the totals in the same order. Each key is therefore shuffled once per block, regardless of
its frequency, and costs 2 to 5 shuffle bytes instead of the 30 needed for a separate row.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.arrays import lengths_to_offsets, run_start_mask
from riskloom.llm.memory import release_memory
from riskloom.llm.texts import doc_id, text_or_empty

# Target bytes of text per block. A task needs about 25 times as much memory; larger blocks shuffle less data.
BLOCK_BYTES_SETTING = "spark.riskloom.llm.blockBytes"

SLICE_SCHEMA = pa.schema(
    {"block": pa.int32(), "shard": pa.int32(), "size": pa.int32()}
    | {"key_steps": pa.binary(), "checks": pa.binary(), "values": pa.binary()}
)
_TOTALS_SCHEMA = pa.schema(
    [SLICE_SCHEMA.field(name) for name in ("block", "shard", "size", "values")]
)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd after grouping bytes by significance, like Parquet's BYTE_STREAM_SPLIT."""
    return pa.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack(slices: pa.Table, column: str) -> list[np.ndarray]:
    return [
        np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
        for packed, size in zip(slices[column].to_pylist(), slices["size"].to_pylist())
    ]


@dataclass(frozen=True)
class Groups:
    """Sort-based grouping by key: `order` holds the sort indices and `starts` each group's offset in sorted order."""

    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def by(cls, keys: np.ndarray, secondary_keys: np.ndarray | None = None) -> "Groups":
        """Group rows by `keys` and, if given, `secondary_keys`."""
        if secondary_keys is None:
            order = np.argsort(keys)
            return cls(order, np.flatnonzero(run_start_mask(keys[order])))
        order = np.lexsort((secondary_keys, keys))
        return cls(
            order, np.flatnonzero(run_start_mask(keys[order], secondary_keys[order]))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def aggregate(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Reduce each group's values with `combine`."""
        return combine.reduceat(values[self.order], self.starts, dtype=np.int64)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map each group's value back to its rows, in the original row order."""
        row_values = np.empty(len(self.order), np.int64)
        row_values[self.order] = np.repeat(group_values, self.sizes)
        return row_values


@dataclass(frozen=True)
class ShardedTable:
    """Aggregates keyed by the leading `key_bits` bits of a hash and range-partitioned into `shards` shards.

    When 64 bits are not enough, `check_hashes` (the `checks` column) extends the key with a second hash.
    """

    shards: int
    key_bits: int = 64
    combine: np.ufunc = np.add

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.key_bits)

    def partial(
        self,
        block_id: int,
        hashes: np.ndarray,
        values: np.ndarray,
        check_hashes: np.ndarray | None = None,
    ) -> pa.Table:
        """Return one block's partial aggregates in `SLICE_SCHEMA`, with one row per shard that receives keys."""
        keys = self._keys(hashes)
        groups = Groups.by(keys, check_hashes)
        first_indices = groups.order[groups.starts]
        keys = keys[first_indices]
        values = groups.aggregate(values, self.combine)
        split_points = np.arange(1, self.shards, dtype=np.uint64) * np.uint64(
            (2**self.key_bits - 1) // self.shards
        )
        offsets = np.r_[0, np.searchsorted(keys, split_points), len(keys)]
        rows = []
        for shard_id in np.flatnonzero(np.diff(offsets)):
            shard_slice = slice(offsets[shard_id], offsets[shard_id + 1])
            rows.append(
                {
                    "block": block_id,
                    "shard": shard_id,
                    "size": shard_slice.stop - shard_slice.start,
                    "key_steps": _pack(
                        np.diff(keys[shard_slice], prepend=np.uint64(0))
                    ),
                    "checks": (
                        None
                        if check_hashes is None
                        else _pack(check_hashes[first_indices[shard_slice]])
                    ),
                    "values": _pack(values[shard_slice]),
                }
            )
        return pa.Table.from_pylist(rows, SLICE_SCHEMA)

    def totals(self, partials_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates within each shard and replace each key's partial value with its total."""

        def merge_shard(slices: pa.Table) -> pa.Table:
            groups = Groups.by(
                np.concatenate(
                    [deltas.cumsum() for deltas in _unpack(slices, "key_steps")]
                ),
                (
                    None
                    if slices["checks"].null_count
                    else np.concatenate(_unpack(slices, "checks"))
                ),
            )
            merged = groups.aggregate(
                np.concatenate(_unpack(slices, "values")).view(np.int64), self.combine
            )
            by_slice = np.split(
                groups.spread(merged),
                lengths_to_offsets(slices["size"].to_numpy())[1:-1],
            )
            return pa.table(
                [
                    slices["block"],
                    slices["shard"],
                    slices["size"],
                    list(map(_pack, by_slice)),
                ],
                schema=_TOTALS_SCHEMA,
            )

        by_shard = partials_df.repartitionById(self.shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(merge_shard, from_arrow_schema(_TOTALS_SCHEMA))

    def look_up(
        self,
        totals: np.ndarray,
        hashes: np.ndarray,
        check_hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the total for each of the hashes that a block passed to `partial`."""
        return Groups.by(self._keys(hashes), check_hashes).spread(totals)


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into `count` blocks.

    Block assignment depends only on row contents, so it is deterministic across task retries.
    """

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, *passthrough_cols: str) -> "Blocks":
        """Partition documents into blocks, keeping `doc_id`, `text` (empty if null) and `passthrough_cols`."""
        conf = docs.sparkSession.conf
        df = docs.select(doc_id(), text_or_empty().alias("text"), *passthrough_cols)
        # Add a per-row overhead so that blocks of empty texts are also bounded in size.
        text_bytes = df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
        min_blocks = math.ceil(
            text_bytes / int(conf.get(BLOCK_BYTES_SETTING, str(8 * 2**20)))
        )
        n_blocks = max(min_blocks, int(conf.get("spark.sql.shuffle.partitions")))
        keyed_df = df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
        )
        return cls(keyed_df.repartitionById(n_blocks, "block"), n_blocks, text_bytes)

    def counters(self, cells_per_byte: float) -> ShardedTable:
        """Create a sparse count table whose key space scales with the corpus. Only occupied cells are stored."""
        return ShardedTable(
            self.count,
            min(64, math.ceil(self.text_bytes * cells_per_byte).bit_length()),
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: pa.Schema, *totals: DataFrame
    ) -> DataFrame:
        """Call `func(block_id, docs, *block_totals)` on every block, with its values from each of `totals`.

        Within a query, Spark shuffles the documents once and reuses the shuffle output for later calls.
        """

        def process_block(
            key: tuple, docs: pa.Table, *block_totals: np.ndarray
        ) -> pa.Table:
            result = func(key[0].as_py(), docs, *block_totals)
            release_memory()
            return result

        by_block = self.rows.groupBy("block")
        if not totals:
            return by_block.applyInArrow(
                lambda key, docs: process_block(key, docs), from_arrow_schema(schema)
            )

        source_ids = range(len(totals))

        def process_cogroup(key: tuple, docs: pa.Table, slices: pa.Table) -> pa.Table:
            parts = (
                _unpack(
                    slices.filter(pc.field("source") == i).sort_by("shard"), "values"
                )
                for i in source_ids
            )
            block_totals = [
                np.concatenate([np.empty(0, np.uint64), *part]).view(np.int64)
                for part in parts
            ]
            return process_block(key, docs, *block_totals)

        slices_df = reduce(
            DataFrame.union,
            (totals[i].withColumn("source", F.lit(i)) for i in source_ids),
        )
        cogrouped = by_block.cogroup(
            slices_df.repartitionById(self.count, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(process_cogroup, from_arrow_schema(schema))
