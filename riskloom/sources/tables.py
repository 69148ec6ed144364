"""Input table readers. Each table is a Parquet file or directory named `<name>.parquet` in a data directory."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import checkpoint, configure_codegen_limit
from riskloom.schema import ID, to_ddl
from riskloom.sources import files

LOANS = "loan_applications"
NEW_APPLICATIONS = "new_applications"
FEED = "application_feed"
EXPORT_LINES = "application_csv_lines"
SCORE_LOG = "model_scores"
SCORECARD_TERMS = "linear_model_terms"
TREE_NODES = "tree_model_nodes"
DICTIONARY = "data_dictionary"

_SMALL_FILE_BYTES = 64 * 2**20
_MIN_BYTES_PER_TASK = 2**19


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. For the wide application tables, configure the session's codegen limit first."""
    if name in (LOANS, NEW_APPLICATIONS):
        configure_codegen_limit(spark)
    return spark.read.parquet(table_path(data_dir, name))


def repartition_for_reuse(df: DataFrame, key: str = ID) -> DataFrame:
    """Prepare an input DataFrame for multiple passes, or for one pass that costs far more than the scan.

    A small file is scanned by a single task, so it is repartitioned by its unique `key` for parallelism
    and checkpointed. A large table already has multiple splits and is cheaper to rescan than to materialize.
    """
    spark = df.sparkSession
    input_files = df.inputFiles()
    if (
        len(input_files) != 1
        or (size_bytes := files.size(spark, unquote(input_files[0])))
        > _SMALL_FILE_BYTES
    ):
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return checkpoint(df.repartition(num_partitions, key) if num_partitions > 1 else df)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    column_types: Mapping[str, str],
    files_per_batch: int,
) -> DataFrame:
    """Read a table as a streaming file source with an explicit schema."""
    # The file source accepts directories and globs but not single files; a single-alternative glob matches both layouts.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(column_types))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
