"""Jobs that score new applications with saved models and explain the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quoted
from riskloom.models import shapley
from riskloom.models.examples import Examples
from riskloom.models.learners import DEFAULT_NUM_TREES, load_tree_ensemble
from riskloom.models.scorecard import Scorecard
from riskloom.models.scorer import Scorer
from riskloom.models.trees import LEAF, TreeModels, rank_features_by_gain
from riskloom.models.validation import stored_scores
from riskloom.operators import curves
from riskloom.operators.association import correlations
from riskloom.operators.comparison import compute_drift
from riskloom.operators.frames import (
    aggregate,
    collect_as_dicts,
    with_expressions,
    melt,
    select_columns,
)
from riskloom.operators.model_input import encode_sides
from riskloom.operators.preparation import Preparer
from riskloom.operators.sampling import SEED, build_split_expressions
from riskloom.plans.evaluation import MODEL_KEYS
from riskloom.plans.inputs import (
    cleaned_loans,
    cleaned_new,
    load_loan_examples,
    load_training_loans,
)
from riskloom.plans.training import fit_boosted_candidate
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.schema import ATTRIBUTES, CATEGORICAL_COLUMNS, ID, NUMERIC_ATTRIBUTES
from riskloom.sources.outputs import (
    Output,
    resolve_output_dir,
    get_published,
    publishing,
)
from riskloom.sources.tables import (
    NEW_APPLICATIONS,
    SCORECARD_TERMS,
    TREE_NODES,
    read_table,
    repartition_for_reuse,
)

NUM_TOP_FEATURES = 15


def _load_model_table(
    spark: SparkSession, data_dir: str, model_dir: str | None, table: str
) -> DataFrame:
    return read_table(
        spark, get_published(spark, model_dir).folder if model_dir else data_dir, table
    )


def score_with_linear_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score new applications with the linear scorecard from `model_dir` if given, otherwise from `data_dir`."""
    scorecard = Scorecard.load(
        _load_model_table(spark, data_dir, model_dir, SCORECARD_TERMS)
    )
    return scorecard.score(cleaned_new(spark, data_dir), [ID])


def explain_linear_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank scorecard terms by their contribution on new applications, relative to the historical mean."""
    scorecard = Scorecard.load(
        _load_model_table(spark, data_dir, model_dir, SCORECARD_TERMS)
    )
    return scorecard.explain(
        cleaned_new(spark, data_dir), background=cleaned_loans(spark, data_dir)
    )


def population_drift_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure drift between historical and new applications for every attribute and the scorecard margin."""
    scorecard = Scorecard.load(
        _load_model_table(spark, data_dir, model_dir, SCORECARD_TERMS)
    )
    historical_df, new_df = (
        scorecard.score(load(spark, data_dir), ATTRIBUTES)
        for load in (cleaned_loans, cleaned_new)
    )
    return compute_drift(
        historical_df, new_df, (*NUMERIC_ATTRIBUTES, "margin"), CATEGORICAL_COLUMNS
    )


def score_with_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new applications with each saved tree model."""
    return TreeModels.load(read_table(spark, data_dir, TREE_NODES)).score(
        cleaned_new(spark, data_dir)
    )


def explain_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each new application's margin under each saved tree model."""
    return shapley.compute_shap_values(
        TreeModels.load(read_table(spark, data_dir, TREE_NODES)),
        cleaned_new(spark, data_dir),
    )


def write_inspection(
    nodes_df: DataFrame, rows: DataFrame, features: Sequence[str], output: Output
) -> DataFrame:
    """Write feature importances and top-feature correlations for the models in `nodes_df`, evaluated on `rows`."""
    used_features = {
        row["feature"]
        for row in collect_as_dicts(nodes_df.select("feature").distinct())
    } - {LEAF}
    output.report(
        "model_features",
        used=len(used_features),
        absent_from_input=sorted(used_features.difference(features)),
    )

    gains_df = checkpoint(rank_features_by_gain(nodes_df, features))
    top_features_df = gains_df.filter(f"gain_rank <= {NUM_TOP_FEATURES}")

    def write_importances() -> DataFrame:
        shap_df = shapley.compute_shap_values(TreeModels.load(nodes_df, features), rows)
        mean_abs_shap_df = aggregate(
            shap_df,
            MODEL_KEYS,
            **{name: f"avg(abs({quoted(name)}))" for name in features},
        )
        importances_df = melt(
            mean_abs_shap_df, features, keep=MODEL_KEYS, value="mean_abs_contribution"
        )
        return output.write(
            "drivers", gains_df.join(importances_df, [*MODEL_KEYS, "feature"], "left")
        )

    def write_correlations() -> None:
        pairs_df = correlations(rows, features).join(
            select_columns(top_features_df, *MODEL_KEYS, feature_1="feature"),
            "feature_1",
        )
        top_pairs_df = pairs_df.join(
            select_columns(top_features_df, *MODEL_KEYS, feature_2="feature"),
            [*MODEL_KEYS, "feature_2"],
        )
        output.write_all(
            leading_features=top_features_df, leading_correlations=top_pairs_df
        )

    return run_concurrently(output.spark, write_importances, write_correlations)[0]


def inspect_saved_tree_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report feature importance for the saved tree models, by split gain and mean absolute SHAP value."""
    with publishing(spark, output_dir) as output:
        nodes_df = read_table(spark, data_dir, TREE_NODES)
        return write_inspection(
            nodes_df,
            repartition_for_reuse(cleaned_new(spark, data_dir)),
            NUMERIC_ATTRIBUTES,
            output,
        )


def inspect_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Report gain and SHAP importance of the encoded features for boosted models on the test set.

    Uses the models that `tune_boosted_models` published to `model_dir`, which must come from the same
    data and seed. If `model_dir` is not given, trains the boosted candidate instead.
    """
    examples = load_loan_examples(spark, data_dir, seed)
    test_df = select_columns(
        examples.test,
        ID,
        **{name: f"point[{i}]" for i, name in enumerate(examples.columns)},
    )
    with publishing(spark, output_dir) as output:
        if model_dir:
            nodes_df = _load_model_table(spark, data_dir, model_dir, TREE_NODES)
        else:
            fit_boosted_candidate(examples, trees).save(output)
            nodes_df = load_tree_ensemble(output).node_table(
                spark, "boosted", examples.columns
            )
            nodes_df = output.write(f"{TREE_NODES}.parquet", nodes_df)
        return write_inspection(nodes_df, test_df, examples.columns, output)


def train_scorer(
    cleaned_df: DataFrame, seed: int = SEED, trees: int = DEFAULT_NUM_TREES
) -> Scorer:
    """Fit imputation values, encoders and the boosted candidate, then pick the minimum-cost threshold on the test set."""
    preparer, split_exprs = run_concurrently(
        cleaned_df.sparkSession,
        lambda: Preparer.fit(cleaned_df),
        lambda: build_split_expressions(cleaned_df, seed=seed),
    )
    encoded_df, encoder = encode_sides(
        with_expressions(preparer.transform(cleaned_df), **split_exprs)
    )
    examples = Examples.of(encoded_df, encoder.names, seed)
    classifier = fit_boosted_candidate(examples, trees)
    scores_df = stored_scores(classifier, examples.test, model_name="boosted")
    min_cost_row = curves.evaluate_strategies(
        curves.compute_threshold_curve(scores_df, MODEL_KEYS), MODEL_KEYS, ["cheapest"]
    ).first()
    return Scorer(
        preparer, encoder, classifier.noting(threshold=min_cost_row["threshold"])
    )


def score_new_applications(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new applications using only the model artifacts published in `model_dir`."""
    scores_df = Scorer.load(get_published(spark, model_dir)).score(
        read_table(spark, data_dir, NEW_APPLICATIONS)
    )
    with publishing(spark, output_dir) as output:
        return output.write("scores", scores_df)


def train_save_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Train and publish a complete scorer, then reload it to score the new applications."""
    output_root = resolve_output_dir(spark, output_dir)
    with publishing(spark, f"{output_root}/scorer") as output:
        train_scorer(load_training_loans(spark, data_dir), seed, trees).save(output)
    return score_new_applications(
        spark, data_dir, f"{output_root}/scorer", f"{output_root}/scores"
    )
