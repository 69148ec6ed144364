"""Atomic, versioned publishing of a job's tables, models and reports.

Each run writes to a new version directory under its output directory and adds a commit marker once
all writes succeed. Readers use the latest committed version, so a rerun replaces all outputs
atomically and a failed run leaves the previous outputs intact. Old versions are not deleted;
cleanup is left to the storage retention policy.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quoted
from riskloom.runtime import run_per_key, new_scratch_path
from riskloom.sources import files

_LOG = logging.getLogger("riskloom")
_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Output:
    """One version of a job's outputs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def section(self, name: str) -> "Output":
        """Return an `Output` for a subdirectory that is published with this version."""
        return Output(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, truncating its lineage."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        reloaded = self.spark.read.schema(df.schema).parquet(self.path(name))
        return (
            reloaded.selectExpr(*map(quoted, df.columns)) if partition_by else reloaded
        )

    def write_all(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write several DataFrames concurrently and return the reloaded copies by name."""
        return run_per_key(self.spark, dfs, lambda name: self.write(name, dfs[name]))

    def read(self, name: str) -> DataFrame:
        """Read the named output table."""
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, value: Any) -> None:
        """Write a small value, such as fitted statistics, as JSON."""
        files.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(value, indent=2) + "\n"
        )

    def read_json(self, name: str) -> Any:
        """Read a value written by `write_json` or `report`."""
        return json.loads(files.read_text(self.spark, self.path(f"{name}.json")))

    def write_list(self, name: str, entries: Iterable[str]) -> None:
        """Write entries as a numbered list in plain text."""
        lines = (f"{number}. {entry}\n" for number, entry in enumerate(entries, 1))
        files.write_text(self.spark, self.path(f"{name}.txt"), "".join(lines))

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and save them as JSON with the outputs."""
        _LOG.info("%s: %s", name, metrics)
        self.write_json(name, metrics)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a new path in the cluster's shared scratch directory."""
    return output_dir or new_scratch_path(spark)


def _list_versions(spark: SparkSession, output_dir: str) -> list[str]:
    return [
        name
        for name in files.list_dir(spark, output_dir)
        if _VERSION_PATTERN.fullmatch(name)
    ]


@contextmanager
def publishing(spark: SparkSession, output_dir: str | None) -> Iterator[Output]:
    """Yield the next output version and publish it if the block exits without an exception."""
    root = resolve_output_dir(spark, output_dir)
    versions = _list_versions(spark, root)
    next_version = (
        int(_VERSION_PATTERN.fullmatch(versions[-1])[1]) + 1 if versions else 1
    )
    output = Output(spark, f"{root}/v{next_version:08d}-{uuid.uuid4().hex[:8]}")
    yield output
    files.write_text(spark, output.path(_PUBLISHED_MARKER), "")
    _LOG.info("published %s", output.folder)


def find_published(spark: SparkSession, output_dir: str) -> Output | None:
    """Return the latest published version in `output_dir`, or None if there is none."""
    for name in reversed(_list_versions(spark, output_dir)):
        if files.exists(spark, f"{output_dir}/{name}/{_PUBLISHED_MARKER}"):
            return Output(spark, f"{output_dir}/{name}")
    return None


def publish_if_absent(
    spark: SparkSession, output_dir: str, write_fn: Callable[[Output], Any]
) -> Output:
    """Return the latest published version, calling `write_fn` to create one only if none exists."""
    if published := find_published(spark, output_dir):
        return published
    with publishing(spark, output_dir) as output:
        write_fn(output)
    return output


def get_published(spark: SparkSession, output_dir: str) -> Output:
    """Return the latest published version in `output_dir`, or raise FileNotFoundError."""
    output = find_published(spark, output_dir)
    if output is None:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    return output
