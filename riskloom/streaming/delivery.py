"""Exactly-once processing of streams with late, out-of-order and duplicate rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.frames import (
    with_expressions,
    get_latest_by_key,
    create_small_dataframe,
)
from riskloom.sources.outputs import find_published, publishing

FILES_PER_BATCH = 1000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MOST_PARTS = 16


def _deduplicate_within_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        yield (
            batch
            if len(first_indices) == len(batch)
            else batch.take(first_indices.combine_chunks())
        )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, no matter how late a duplicate arrives.

    No watermark is set, because late rows must not be dropped. Duplicates are first removed within
    each Arrow batch before the shuffle, so a hot key does not overload a single task.
    """
    locally_deduplicated = stream.mapInArrow(
        partial(_deduplicate_within_batches, list(keys)), stream.schema
    )
    return locally_deduplicated.dropDuplicates(list(keys))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Run a streaming query until all available input is processed.

    Deduplication state is unbounded, so it is kept on disk in RocksDB unless the session sets a state store provider.
    """
    is_provider_unset = spark.conf.get(_STATE_STORE_SETTING, None) is None
    if is_provider_unset:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        query = (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if is_provider_unset:
            spark.conf.unset(_STATE_STORE_SETTING)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, updated from a stream of changed rows.

    Each micro-batch publishes only its changes, plus a manifest of the active parts. Every sixteenth
    batch compacts the parts into one. Replaying a batch rewrites the same rows, so upserts are idempotent.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]

    def _parts(self) -> list[str]:
        latest = find_published(self.spark, self.folder)
        return latest.read_json("parts") if latest else []

    def _read(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{version}/rows" for version in parts)
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows of a micro-batch."""
        parts = self._parts()
        df = with_expressions(changes, _batch_no=f"{batch_id}L")
        if len(parts) >= _MOST_PARTS:
            parts, df = [], get_latest_by_key(
                df.unionByName(self._read(parts)), self.keys, "_batch_no"
            )
        with publishing(self.spark, self.folder) as output:
            output.write("rows", df)
            output.write_json("parts", [*parts, output.folder.rpartition("/")[2]])

    def read(self) -> DataFrame | None:
        """Return the latest row for each key, or None before the first batch."""
        parts = self._parts()
        if not parts:
            return None
        df = self._read(parts)
        return (
            df if len(parts) == 1 else get_latest_by_key(df, self.keys, "_batch_no")
        ).drop("_batch_no")


def upsert_aggregate(
    aggregated: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into the table at `<output_dir>/current` and return its current rows."""
    spark = aggregated.sparkSession
    table = UpsertTable(spark, f"{output_dir}/current", keys)
    run_available_now(
        spark,
        aggregated.writeStream.outputMode("update").foreachBatch(table.apply),
        output_dir,
    )
    df = table.read()
    return (
        create_small_dataframe(spark, [], aggregated.schema.toDDL())
        if df is None
        else df
    )
