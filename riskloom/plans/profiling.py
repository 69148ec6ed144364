"""Jobs that profile the application table before downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.parsing import finite_or_null
from riskloom.functions.sql import quoted
from riskloom.operators import profiling, summaries
from riskloom.operators.frames import aggregate, collect_as_dicts
from riskloom.operators.quality import later_copies
from riskloom.plans.inputs import cleaned_loans, load_training_loans, load_raw_loans
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.schema import ATTRIBUTES, LABEL, MEASURE_COLUMNS, NUMERIC_ATTRIBUTES
from riskloom.sources.outputs import publishing
from riskloom.sources.tables import DICTIONARY, LOANS, read_table, repartition_for_reuse

# Substrings known to have broken numeric parsing on load.
SUSPECT_FRAGMENTS = ("[5E-1]", "$", "#")


def diagnose_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each raw column except the label and infer its type, with supporting statistics."""
    raw_df = repartition_for_reuse(load_raw_loans(spark, data_dir))
    input_df = raw_df.drop(LABEL)
    numeric_exprs = {
        name: finite_or_null(f"double({quoted(name)})")
        for name, dtype in input_df.dtypes
        if dtype != "string"
    }
    with publishing(spark, output_dir) as output:

        def write_diagnosis() -> DataFrame:
            counts_df = checkpoint(profiling.compute_value_counts(input_df))
            diagnosis_df = output.write_all(
                diagnosis=profiling.infer_column_types(input_df, counts_df),
                value_counts=profiling.rank_low_cardinality_values(counts_df),
            )["diagnosis"]
            type_mapping_df = aggregate(
                diagnosis_df,
                ["verdict"],
                columns="sort_array(collect_list(column_name))",
            )
            output.write("type_mapping", type_mapping_df)
            return diagnosis_df

        return run_concurrently(
            spark,
            write_diagnosis,
            lambda: output.report("shape", **profiling.shape(raw_df)),
            lambda: output.write(
                "unparseable_values", profiling.find_unparseable_values(input_df)
            ),
            lambda: output.write(
                "number_summary", summaries.describe(input_df, numeric_exprs)
            ),
        )[0]


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail numeric parsing in mostly numeric string columns."""
    return profiling.find_unparseable_values(load_raw_loans(spark, data_dir))


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values before and after cleaning."""
    return profiling.count_missing_values(load_raw_loans(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each raw column with at most 20 distinct values."""
    raw_df = load_raw_loans(spark, data_dir)
    candidates_df = raw_df.select(
        *map(quoted, profiling.find_low_cardinality_columns(raw_df))
    )
    return profiling.rank_low_cardinality_values(
        profiling.compute_value_counts(candidates_df)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each cleaned numeric attribute."""
    return summaries.describe(
        load_training_loans(spark, data_dir, NUMERIC_ATTRIBUTES), NUMERIC_ATTRIBUTES
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned measures in one pass, with approximate distinct counts and quartiles."""
    return summaries.approx_describe(cleaned_loans(spark, data_dir), MEASURE_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each cleaned measure."""
    return summaries.histograms(cleaned_loans(spark, data_dir), MEASURE_COLUMNS)


def duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applications, which inflate counts and cause train/test leakage."""
    return later_copies(cleaned_loans(spark, data_dir), ATTRIBUTES)


def check_against_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the table schema with the data dictionary and report each column's completeness."""
    return profiling.match_dictionary(
        read_table(spark, data_dir, LOANS), read_table(spark, data_dir, DICTIONARY)
    )


def detect_yes_no_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect string columns with only yes/no values and write the table with them encoded as 1/0."""
    raw_df = load_raw_loans(spark, data_dir)
    counts_df = profiling.count_yes_no_values(raw_df)
    yes_no_columns = [
        row["column_name"] for row in collect_as_dicts(counts_df) if row["is_yes_no"]
    ]
    with publishing(spark, output_dir) as output:
        output.write(
            "applications", profiling.encode_yes_no_columns(raw_df, yes_no_columns)
        )
    return counts_df


def search_literal_in_columns(
    spark: SparkSession, data_dir: str, fragments: Sequence[str] = SUSPECT_FRAGMENTS
) -> DataFrame:
    """Search all string columns for literal substrings to locate malformed values."""
    return profiling.find_fragments(load_raw_loans(spark, data_dir), fragments)
