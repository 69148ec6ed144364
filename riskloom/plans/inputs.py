"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.examples import Examples
from riskloom.operators.cleaning import clean
from riskloom.operators.curves import join_outcomes
from riskloom.operators.frames import with_expressions, select_columns
from riskloom.operators.model_input import encode_sides
from riskloom.operators.preparation import Preparer
from riskloom.operators.sampling import SEED, build_split_expressions
from riskloom.runtime import run_concurrently
from riskloom.schema import APPLICATION_TYPES, ATTRIBUTES, ID, LABEL, require_columns
from riskloom.sources import files
from riskloom.sources.outputs import find_published
from riskloom.sources.tables import (
    LOANS,
    NEW_APPLICATIONS,
    SCORE_LOG,
    read_table,
    table_path,
    repartition_for_reuse,
)


def load_raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw labeled applications and validate that all 40 required columns are present."""
    return require_columns(read_table(spark, data_dir, LOANS), APPLICATION_TYPES)


def load_labels(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Load application IDs and labels, plus any requested raw attributes."""
    return read_table(spark, data_dir, LOANS).select(ID, LABEL, *attributes)


def load_logged_scores(
    spark: SparkSession, data_dir: str, *attributes: str, **from_log: str
) -> DataFrame:
    """Load valid scores per model and application, joined to the label and any requested raw attributes."""
    scores_df = select_columns(
        read_table(spark, data_dir, SCORE_LOG), ID, "model_name", "score", **from_log
    )
    return join_outcomes(scores_df, load_labels(spark, data_dir, *attributes))


def cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled applications, cleaned and cast to their target types."""
    return clean(load_raw_loans(spark, data_dir))


def cleaned_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabeled applications, cleaned and cast to their target types."""
    return clean(read_table(spark, data_dir, NEW_APPLICATIONS))


def load_training_loans(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Load application IDs, cleaned attributes and labels, repartitioned for repeated reads."""
    return repartition_for_reuse(
        cleaned_loans(spark, data_dir).select(ID, *attributes, LABEL)
    )


def load_prepared_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, 56 prepared features and label of each labeled application."""
    cleaned_df = load_training_loans(spark, data_dir)
    return Preparer.fit(cleaned_df).transform(cleaned_df)


def divided_loans(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the prepared labeled applications with their `split` and `fold` assignments."""
    prepared_df, split_exprs = run_concurrently(
        spark,
        lambda: load_prepared_loans(spark, data_dir),
        lambda: build_split_expressions(load_labels(spark, data_dir), seed=seed),
    )
    return with_expressions(prepared_df, **split_exprs)


def load_loan_examples(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> Examples:
    """Prepare, split and encode the labeled applications for modeling."""
    split_df = divided_loans(spark, data_dir, seed)
    encoded_df, encoder = encode_sides(split_df)
    return Examples.of(encoded_df, encoder.names, seed, split_df)


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    version = find_published(spark, folder)
    for path in (
        [version.path(name)]
        if version
        else [f"{folder}/{name}", table_path(folder, name)]
    ):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"there is no stored table '{name}' in {folder}")


def load_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table from the folder's published version, or from the folder itself if none is published."""
    return spark.read.parquet(_resolve_table_path(spark, folder, name))


def load_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the `features` table and validate that it has the ID and label columns."""
    return require_columns(load_stored_table(spark, folder, "features"), (ID, LABEL))


def load_encoded_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Load the `encoded` table, where `split` is either a regular column or a partition column."""
    path = _resolve_table_path(spark, folder, "encoded")
    if any(name.startswith("split=") for name in files.list_dir(spark, path)):
        train_df, test_df = (
            spark.read.parquet(_resolve_table_path(spark, path, f"split={split}"))
            for split in ("train", "test")
        )
        if mismatched_columns := sorted(set(train_df.columns) ^ set(test_df.columns)):
            raise ValueError(
                f"only one of the two sides has the columns {', '.join(mismatched_columns)}"
            )
    encoded_df = require_columns(spark.read.parquet(path), (ID, "split", LABEL))
    return (
        encoded_df
        if "fold" in encoded_df.columns
        else with_expressions(encoded_df, fold="int(NULL)")
    )
