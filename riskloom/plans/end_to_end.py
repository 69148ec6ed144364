"""End-to-end pipeline from CSV exports to a saved, recommended model."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import DEFAULT_COSTS
from riskloom.models.examples import Examples
from riskloom.models.learners import DEFAULT_NUM_TREES, Classifier
from riskloom.models.scorer import Scorer
from riskloom.operators.frames import (
    with_expressions,
    get_latest_by_key,
    select_columns,
)
from riskloom.operators.model_input import FeatureEncoder
from riskloom.operators.preparation import BINARY_FEATURES, Preparer
from riskloom.operators.quality import check_report, check_table
from riskloom.operators.sampling import SEED, build_split_expressions
from riskloom.plans.encoding import write_encoded
from riskloom.plans.ingestion import write_ingested
from riskloom.plans.preparation import write_features
from riskloom.plans.selection import write_selection
from riskloom.plans.training import write_evaluated_models
from riskloom.runtime import run_concurrently
from riskloom.schema import APPLICATION_TYPES, ID, LABEL
from riskloom.sources import files
from riskloom.sources.exports import STATUS_OK, list_export_files, read_exports
from riskloom.sources.outputs import (
    Output,
    resolve_output_dir,
    publish_if_absent,
    publishing,
)

# The encoders tolerate nulls, strings and duplicates, but a failure in any of these checks must block training.
_BLOCKING_CHECKS = (
    "row_count",
    "feature_count",
    "non_binary_flags",
    "duplicate_column_names",
    "label_in_features",
)


def _ingest(input_dir: str, output: Output) -> None:
    accepted_df = write_ingested(read_exports(output.spark, input_dir), output).filter(
        f"status = '{STATUS_OK}'"
    )
    output.write(
        "applications",
        get_latest_by_key(accepted_df, [ID], "~line_id").select(*APPLICATION_TYPES),
    )


def _check_and_encode(features_df: DataFrame, seed: int, output: Output) -> None:
    feature_columns = [name for name in features_df.columns if name not in (ID, LABEL)]
    checks, _ = run_concurrently(
        output.spark,
        lambda: check_table(
            features_df,
            feature_columns,
            [name for name in BINARY_FEATURES if name in feature_columns],
        ),
        lambda: write_encoded(
            with_expressions(
                features_df, **build_split_expressions(features_df, seed=seed)
            ),
            output,
            feature_columns,
        ),
    )
    output.write("checks", check_report(output.spark, checks))
    if failed_checks := [
        check.check_name
        for check in checks
        if check.check_name in _BLOCKING_CHECKS and not check.passed
    ]:
        raise ValueError(
            f"the feature table fails the checks {', '.join(failed_checks)}"
        )


def _publish_recommendation(stages: dict[str, Output], output: Output) -> None:
    best_model_df = stages["models"].read("comparison").filter("is_recommended")
    preparation_report = stages["features"].read_json("preparation")
    summary_df = select_columns(
        best_model_df,
        rejected_lines=f"{stages['ingestion'].read_json('ingestion')['rejected']}L",
        applications=f"{preparation_report['rows']}L",
        defaults=f"{preparation_report['defaults']}L",
        kept_features=str(stages["selection"].read_json("selection")["kept"]),
        test_rows="test_rows",
        test_defaults="test_defaults",
        best_model="model_name",
        auc_roc="auc_roc",
        optimal_threshold="optimal_threshold",
        missed="missed_optimal",
        false_alarms="false_alarms_optimal",
        net_savings="net_savings",
        annual_savings=f"{DEFAULT_COSTS.periods_per_year} * net_savings",
    )
    encoder, classifier, _ = run_concurrently(
        output.spark,
        lambda: FeatureEncoder.load(stages["encoding"]),
        lambda: Classifier.load(
            stages["models"].section(f"models/{best_model_df.first()['model_name']}")
        ),
        lambda: output.write("executive_summary", summary_df),
    )
    Scorer(Preparer.load(stages["features"]), encoder, classifier).save(output)


def raw_to_recommendation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Ingest, prepare, select, encode, train and recommend, resuming after the last completed stage.

    Each stage publishes its tables before the next reads them. Stage outputs are keyed by the input
    files' fingerprint and the parameters, so a restart reuses them unless the input has changed. The
    recommended model is published in `<output_dir>/recommendation`, ready for `score_new_applications`.
    """
    root_dir = resolve_output_dir(spark, output_dir)
    run_dir = f"{root_dir}/stages/{files.compute_fingerprint(spark, list_export_files(spark, data_dir))}-seed{seed}-trees{trees}"
    stages = {}

    def run_stage(name: str, write_fn: Callable[[Output], Any]) -> None:
        stages[name] = publish_if_absent(spark, f"{run_dir}/{name}", write_fn)

    def load_examples() -> Examples:
        return Examples.of(
            stages["encoding"].read("encoded"),
            FeatureEncoder.load(stages["encoding"]).names,
            seed,
        )

    run_stage("ingestion", lambda output: _ingest(data_dir, output))
    run_stage(
        "features",
        lambda output: write_features(stages["ingestion"].read("applications"), output),
    )
    run_stage(
        "selection",
        lambda output: write_selection(stages["features"].read("features"), output),
    )
    run_stage(
        "encoding",
        lambda output: _check_and_encode(
            stages["selection"].read("features"), seed, output
        ),
    )
    run_stage(
        "models",
        lambda output: write_evaluated_models(load_examples(), output, trees=trees),
    )
    with publishing(spark, f"{root_dir}/recommendation") as output:
        _publish_recommendation(stages, output)
    return output.read("executive_summary")
