"""Spark session setup, checkpointing of intermediate results and concurrent Spark actions."""

import atexit
import gc
import pickle
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

PARALLEL_ACTIONS_SETTING = "spark.riskloom.parallelActions"

# The JVM does not JIT-compile methods over 8,000 bytes, a limit that a stage with 40 columns easily exceeds.
# Such a stage runs about three times faster without whole-stage code generation.
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_METHOD_BYTES = 8000

# A task allocates a few thousand objects, while the worker's imported libraries allocate many times this number.
_GC_FREEZE_THRESHOLD = 30_000

_SHARED_DIR_LOCK = threading.Lock()


def build_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a SparkSession: local with `cores` threads if given, otherwise as configured by spark-submit."""
    builder = (
        SparkSession.builder.appName("riskloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config(_METHOD_LIMIT_SETTING, _MAX_COMPILED_METHOD_BYTES)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if cores:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.driver.memory", memory)
        )
    return builder.getOrCreate()


def configure_codegen_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, unless it is already set."""
    if spark.conf.get(_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_METHOD_LIMIT_SETTING, _MAX_COMPILED_METHOD_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that the whole cluster shares"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as compressed Parquet so that later scans can prune columns."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _PickleByValue:
    """Wrapper that serializes this package's classes by value and unpickles as the wrapped object."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: Result) -> Broadcast[Result]:
    """Broadcast an object of bounded size without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def freeze_worker_gc() -> None:
    """Exclude the Python worker's loaded libraries from garbage collection. Call this from within a task.

    A reused worker runs GC after every task, and scanning all library objects takes longer than a short task itself.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    A single action rarely saturates the cluster in every stage. The session setting
    `spark.riskloom.parallelActions` limits how many run at a time.
    """
    with ThreadPoolExecutor(int(spark.conf.get(PARALLEL_ACTIONS_SETTING, "8"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_per_key(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run `action` concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
