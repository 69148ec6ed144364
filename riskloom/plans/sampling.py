"""Jobs that split, sample and rebalance the labeled applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import double_array
from riskloom.operators import sampling
from riskloom.operators.cleaning import clean
from riskloom.operators.frames import with_expressions, select_columns
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.operators.oversampling import (
    NEIGHBOR_RECALL,
    shortfall,
    synthetic_defaults,
)
from riskloom.operators.sampling import SEED, ClassCounts
from riskloom.operators.scaling import Standardizer
from riskloom.plans.inputs import load_training_loans, load_labels
from riskloom.schema import ID, LABEL, NUMERIC_ATTRIBUTES
from riskloom.sources.outputs import publishing
from riskloom.sources.tables import LOANS, read_table


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly split the applications 80/20 into train and test sets, stratified by label."""
    labels_df = load_labels(spark, data_dir)
    split_df = with_expressions(
        labels_df, split=sampling.build_split_expressions(labels_df, seed=seed)["split"]
    )
    with publishing(spark, output_dir) as output:
        output.report("split", **sampling.summarize_splits(split_df))
    return split_df


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly assign the applications to five equal-sized folds, stratified by label."""
    labels_df = load_labels(spark, data_dir)
    return with_expressions(
        labels_df, fold=sampling.fold_number_expr(labels_df, seed=seed)
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance and the training weights that offset it."""
    return sampling.compute_class_weights(load_labels(spark, data_dir))


def background_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of cleaned applications as background data for model explanations."""
    return clean(sampling.exact_sample(read_table(spark, data_dir, LOANS), size, seed))


def _load_standardized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = load_training_loans(spark, data_dir, NUMERIC_ATTRIBUTES)
    standardized_df = Standardizer.fit(cleaned_df, NUMERIC_ATTRIBUTES).transform(
        cleaned_df
    )
    return select_columns(
        standardized_df, ID, LABEL, point=double_array(NUMERIC_ATTRIBUTES)
    )


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each default's exact five nearest neighbors among other defaults, using standardized numeric attributes."""
    return nearest_neighbors(
        _load_standardized_points(spark, data_dir).filter(f"{LABEL} = 1")
    )


def approx_minority_neighbors(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Find each default's five approximate nearest neighbors among other defaults, with about 97% recall."""
    defaults_df = _load_standardized_points(spark, data_dir).filter(f"{LABEL} = 1")
    return nearest_neighbors(defaults_df, recall=NEIGHBOR_RECALL, seed=seed)


def oversample_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic defaults until defaults reach 30% of the non-default count, and write the balanced table."""
    points_df = _load_standardized_points(spark, data_dir)
    class_counts = ClassCounts.of(load_labels(spark, data_dir))
    num_synthetic = shortfall(class_counts)
    attribute_exprs = {
        name: f"point[{index}]" for index, name in enumerate(NUMERIC_ATTRIBUTES)
    }
    with publishing(spark, output_dir) as output:
        synthetic_df = output.write(
            "synthetic",
            with_expressions(
                synthetic_defaults(points_df, num_synthetic, seed), **attribute_exprs
            ).drop("point"),
        )
        original_df = select_columns(
            points_df, ID, LABEL, is_synthetic="false", **attribute_exprs
        )
        labeled_synthetic_df = select_columns(
            synthetic_df,
            *attribute_exprs,
            **{ID: "NULL", LABEL: "1"},
            is_synthetic="true",
        )
        output.write("balanced", original_df.unionByName(labeled_synthetic_df))
        output.report(
            "class_counts",
            non_defaults=class_counts.others,
            defaults_before=class_counts.defaults,
            defaults_after=class_counts.defaults + num_synthetic,
        )
    return synthetic_df
