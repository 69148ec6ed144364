"""Jobs that train loan default models, evaluate them on held-out applications and save them."""

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import (
    CLASSIFICATION_METRICS,
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    MisclassificationCosts,
)
from riskloom.functions.sql import double_array, literal, map_values
from riskloom.models.calibration import CalibratedClassifier
from riskloom.models.examples import Examples, union_synthetic_rows
from riskloom.models.importance import importance_table
from riskloom.models.learners import (
    DEFAULT_NUM_TREES,
    Boosting,
    Classifier,
    Logistic,
    load_tree_ensemble,
    with_num_trees,
)
from riskloom.models.scorecard import INTERCEPT
from riskloom.models.validation import (
    cross_validate,
    fit_and_test,
    fold_summary,
    learning_curve,
    stored_scores,
)
from riskloom.models.voting import VotingModel
from riskloom.operators import curves
from riskloom.operators.frames import (
    aggregate,
    collect_as_dicts,
    with_expressions,
    melt,
    select_columns,
    create_small_dataframe,
    union_all,
)
from riskloom.operators.oversampling import shortfall, synthetic_defaults
from riskloom.operators.running import report_rank_expr
from riskloom.operators.sampling import SEED, ClassCounts, fold_number_expr
from riskloom.operators.scaling import Standardizer
from riskloom.plans.evaluation import (
    MODEL_KEYS,
    rank_models_by_savings,
    compute_curve_points,
)
from riskloom.plans.inputs import (
    divided_loans,
    load_loan_examples,
    load_training_loans,
    load_labels,
)
from riskloom.runtime import checkpoint, run_concurrently, run_per_key, stored
from riskloom.schema import ID, LABEL, NUMERIC_ATTRIBUTES
from riskloom.sources.outputs import Output, publishing
from riskloom.sources.tables import SCORECARD_TERMS

SMALL_TREE_LEAVES = 31
MAX_TREES = 500
EARLY_STOPPING_ROUNDS = 50

# The three candidates for the main training job. All use class weights to offset the class imbalance.
BOOSTED_MODELS = {
    "boosted": Boosting(),
    "boosted_small": Boosting(most_leaves=SMALL_TREE_LEAVES),
}
CANDIDATE_MODELS = {**BOOSTED_MODELS, "logistic": Logistic()}
BASELINE_MODELS = {
    "boosted": Boosting(default_weight=20),
    "boosted_small": Boosting(
        most_leaves=SMALL_TREE_LEAVES, row_share=1.0, feature_share=1.0
    ),
    "logistic": Logistic(),
}
ON_OVERSAMPLED = {
    name: replace(learner, default_weight=1) for name, learner in BOOSTED_MODELS.items()
}
DEEP_BOOSTED_MODEL = Boosting(trees=MAX_TREES, depth=8, learning_rate=0.03)

_TEST_SIZES = {"test_rows": "applications", "test_defaults": "defaults"}
_TEST_METRICS = (
    *_TEST_SIZES,
    "tp",
    "fp",
    "fn",
    "tn",
    *CLASSIFICATION_METRICS,
    "auc_roc",
    "auc_pr",
)


def _save_models(
    models: Mapping[str, Classifier | CalibratedClassifier], output: Output
) -> None:
    run_per_key(
        output.spark, models, lambda name: models[name].save(output.section(name))
    )


def _with_training_metadata(
    results_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    def metadata_expr(key: str) -> str:
        return map_values(
            "model_name",
            {name: classifier.notes[key] for name, classifier in classifiers.items()},
        )

    train_sizes = {
        f"train_{key}": f"bigint({metadata_expr(key)})" for key in ("rows", "defaults")
    }
    return with_expressions(
        results_df,
        **train_sizes,
        **_TEST_SIZES,
        training_seconds=metadata_expr("seconds"),
    )


def _write_results(
    classifiers: Mapping[str, Classifier],
    scores: DataFrame,
    output: Output,
    strategies=("standard",),
) -> DataFrame:
    """Save the models, write the evaluation report for their test scores and return the report."""

    def write_report() -> DataFrame:
        results_df = curves.evaluate_strategies(
            curves.compute_threshold_curve(scores, MODEL_KEYS), MODEL_KEYS, strategies
        )
        return output.write("results", _with_training_metadata(results_df, classifiers))

    return run_concurrently(
        output.spark,
        write_report,
        lambda: _save_models(classifiers, output.section("models")),
    )[0]


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-balanced, L2-regularized logistic regression on the numeric attributes and return its coefficients.

    The model is saved with its imputation and scaling parameters, in the scorecard format that the scoring jobs load.
    """
    cleaned_df = load_training_loans(spark, data_dir, NUMERIC_ATTRIBUTES)
    class_counts = ClassCounts.of(load_labels(spark, data_dir))
    terms = []
    metadata = {"iterations": 0, "converged": False}
    if class_counts.has_both:
        standardizer = Standardizer.fit(cleaned_df, NUMERIC_ATTRIBUTES)
        train_df = select_columns(
            standardizer.transform(cleaned_df),
            LABEL,
            point=double_array(NUMERIC_ATTRIBUTES),
        )
        # The tolerance applies to the loss, which is flat at its minimum, so coefficients converge to half as many digits.
        classifier = Logistic(tolerance=1e-11).fit(train_df, counts=class_counts)
        weights = zip(
            NUMERIC_ATTRIBUTES, classifier.model.coefficients.toArray().tolist()
        )
        terms = [(name, *standardizer.scales[name], weight) for name, weight in weights]
        terms = [(INTERCEPT, 0.0, 0.0, 1.0, classifier.model.intercept), *terms]
        metadata = classifier.notes
    schema = "term_name string, fill_value double, centre double, spread double, weight double"
    with publishing(spark, output_dir) as output:
        output.report("fit", **metadata)
        scorecard_df = output.write(
            f"{SCORECARD_TERMS}.parquet", create_small_dataframe(spark, terms, schema)
        )
    return select_columns(scorecard_df, term="term_name", coefficient="weight")


def fit_boosted_candidate(
    examples: Examples, trees: int = DEFAULT_NUM_TREES
) -> Classifier:
    """Fit the class-weighted boosted model on the full training set and record its feature columns and names."""
    classifier = replace(BOOSTED_MODELS["boosted"], trees=trees).fit(
        examples.train, examples.seed
    )
    return classifier.noting(features=dict(zip(examples.columns, examples.names)))


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Train the class-weighted boosted model and return the probability of default for every application."""
    examples = load_loan_examples(spark, data_dir, seed)
    classifier = fit_boosted_candidate(examples, trees)
    predictions_df = classifier.score(examples.table)
    scores_df = select_columns(
        predictions_df,
        ID,
        "split",
        LABEL,
        "score",
        is_flagged=f"score >= {DEFAULT_THRESHOLD}D",
    )
    with publishing(spark, output_dir) as output:
        return run_concurrently(
            spark,
            lambda: output.write("scores", scores_df),
            lambda: output.write("importances", importance_table(classifier, examples)),
            lambda: classifier.save(output),
        )[0]


def train_full_length_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = MAX_TREES,
) -> DataFrame:
    """Train both boosted candidates on the full training set (500 trees by default) and return their learning curves.

    The curves track loss and test AUC after each tree. Use the point where they plateau to set `trees` in other jobs.
    """
    examples = load_loan_examples(spark, data_dir, seed)
    with publishing(spark, output_dir) as output:

        def fit_with_learning_curve(name: str) -> tuple[float, DataFrame]:
            classifier = replace(BOOSTED_MODELS[name], trees=trees).fit(
                examples.train, seed
            )
            classifier.save(output.section(f"models/{name}"))
            curve_df = learning_curve(
                load_tree_ensemble(output.section(f"models/{name}")), examples
            )
            train_sizes = {
                f"train_{key}": f"{classifier.notes[key]}L"
                for key in ("rows", "defaults")
            }
            annotated_df = with_expressions(
                curve_df, model_name=literal(name), **train_sizes
            )
            return classifier.notes["seconds"], annotated_df.select(
                *MODEL_KEYS, "tree_no", *train_sizes, *curve_df.columns[1:]
            )

        training_seconds, curve_dfs = zip(
            *run_per_key(spark, BOOSTED_MODELS, fit_with_learning_curve).values()
        )
        output.report("training_seconds", **dict(zip(BOOSTED_MODELS, training_seconds)))
        return output.write("trace", union_all(curve_dfs))


def write_baselines(
    examples: Examples, output: Output, trees: int = DEFAULT_NUM_TREES
) -> DataFrame:
    """Fit and save the three baseline models, and return the saved evaluation report for their test scores."""
    results_df = _write_results(
        *fit_and_test(examples, with_num_trees(BASELINE_MODELS, trees)), output
    )
    output.report(
        "missed_default_loss",
        **dict(results_df.select(*MODEL_KEYS, "default_loss").collect()),
    )
    return results_df


def train_baseline_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Train a logistic and two boosted models with class weights, and compare them on the test set."""
    examples = load_loan_examples(spark, data_dir, seed)
    with publishing(spark, output_dir) as output:
        return write_baselines(examples, output, trees).select(
            *MODEL_KEYS, *_TEST_METRICS
        )


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Estimate each candidate's performance and stability with stratified 5-fold cross-validation on the training set."""
    fold_metrics_df = cross_validate(
        load_loan_examples(spark, data_dir, seed),
        with_num_trees(CANDIDATE_MODELS, trees),
    )
    with publishing(spark, output_dir) as output:
        summary_df = output.write("cross_validation", fold_summary(fold_metrics_df))
    results_df = with_expressions(
        fold_metrics_df.join(summary_df, MODEL_KEYS),
        fold_rows="applications",
        fold_defaults="defaults",
    )
    return results_df.select(
        *MODEL_KEYS,
        "fold",
        "fold_rows",
        "fold_defaults",
        "tp",
        "fp",
        *CLASSIFICATION_METRICS,
        "auc_roc",
        "auc_mean",
        "auc_std",
    )


def _calibrate_and_score(
    examples: Examples, rows: DataFrame, output: Output, trees: int
) -> DataFrame:
    """Fit and save the calibrated candidates, and return their `calibrated_score` for `rows`."""
    models = CalibratedClassifier.fit_all(
        examples, with_num_trees(CANDIDATE_MODELS, trees)
    )

    def score_and_save(name: str) -> DataFrame:
        model = models[name]
        return run_concurrently(
            output.spark,
            lambda: checkpoint(
                with_expressions(
                    model.score(rows.select(ID, "point")), model_name=literal(name)
                )
            ),
            lambda: model.save(output.section(f"calibrated_models/{name}")),
        )[0]

    return union_all(
        run_per_key(output.spark, CANDIDATE_MODELS, score_and_save).values()
    )


def _write_calibration_reports(test_scores_df: DataFrame, output: Output) -> DataFrame:
    """Write calibration curves and AUC for `raw_score` and `calibrated_score`, and return the AUC by model."""
    keys = [*MODEL_KEYS, "stage"]
    unpivot_expr = (
        "stack(2, 'before', raw_score, 'after', calibrated_score) AS (stage, score)"
    )
    scores_df = test_scores_df.selectExpr(*MODEL_KEYS, LABEL, unpivot_expr)
    auc_df = aggregate(
        curves.compute_threshold_curve(scores_df, keys),
        keys,
        auc=curves.RANKING_METRICS["auc_roc"],
    )
    pivoted_df = (
        auc_df.groupBy(*MODEL_KEYS).pivot("stage", ["before", "after"]).max("auc")
    )
    comparison_df = select_columns(
        pivoted_df,
        *MODEL_KEYS,
        raw_auc="before",
        calibrated_auc="after",
        difference="after - before",
    )
    return output.write_all(
        calibration=comparison_df,
        reliability=curves.compute_calibration_curve(scores_df, keys),
    )["calibration"]


def calibrate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Calibrate the candidates' probabilities of default, which class weighting inflates."""
    examples = load_loan_examples(spark, data_dir, seed)

    def compute_raw_scores(name: str) -> DataFrame:
        predictions_df = (
            with_num_trees(CANDIDATE_MODELS, trees)[name]
            .fit(examples.train, seed)
            .score(examples.table)
        )
        return checkpoint(
            select_columns(
                predictions_df,
                ID,
                "split",
                LABEL,
                raw_score="score",
                model_name=literal(name),
            )
        )

    with publishing(spark, output_dir) as output:
        raw_df, calibrated_df = run_concurrently(
            spark,
            lambda: union_all(
                run_per_key(spark, CANDIDATE_MODELS, compute_raw_scores).values()
            ),
            lambda: _calibrate_and_score(examples, examples.table, output, trees),
        )
        scores_df = output.write(
            "scores", raw_df.join(calibrated_df, [*MODEL_KEYS, ID])
        )
        _write_calibration_reports(scores_df.filter("split = 'test'"), output)
    return scores_df


def _build_model_comparison(
    results_df: DataFrame, cv_summary_df: DataFrame, calibration: DataFrame
) -> DataFrame:
    """Return one row per model with its metrics at both the standard and the minimum-cost threshold."""

    def strategy_agg_exprs(strategy: str, **metrics: str) -> dict[str, str]:
        return {
            alias: f"max({metric}) FILTER (WHERE strategy = '{strategy}')"
            for alias, metric in metrics.items()
        }

    per_model_columns = (
        *_TEST_SIZES,
        "cv_auc_mean",
        "cv_auc_std",
        "auc_roc",
        "auc_pr",
        "calibrated_auc",
    )
    cv_auc_df = select_columns(
        cv_summary_df, *MODEL_KEYS, cv_auc_mean="auc_mean", cv_auc_std="auc_std"
    )
    comparison_df = aggregate(
        results_df.join(cv_auc_df, MODEL_KEYS).join(calibration, MODEL_KEYS),
        [*MODEL_KEYS, *per_model_columns],
        **strategy_agg_exprs(
            "standard",
            missed_standard="fn",
            false_alarms_standard="fp",
            cost_standard="total_cost",
        ),
        **strategy_agg_exprs(
            "cheapest",
            optimal_threshold="threshold",
            missed_optimal="fn",
            false_alarms_optimal="fp",
        ),
        **strategy_agg_exprs(
            "cheapest",
            cost_optimal="total_cost",
            net_savings="net_savings",
            roi_pct="roi_pct",
        ),
    )
    return with_expressions(
        comparison_df,
        is_recommended=f"{report_rank_expr('net_savings DESC, model_name')} = 1",
    )


def write_evaluated_models(
    examples: Examples,
    output: Output,
    costs: MisclassificationCosts = DEFAULT_COSTS,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Cross-validate, fit, calibrate and explain the candidates; save them with all reports and return the comparison."""
    spark = output.spark
    candidates = with_num_trees(CANDIDATE_MODELS, trees)
    (classifiers, scores_df), calibrated_df, cv_summary_df = run_concurrently(
        spark,
        lambda: fit_and_test(examples, candidates),
        lambda: _calibrate_and_score(examples, examples.test, output, trees),
        lambda: output.write(
            "cross_validation", fold_summary(cross_validate(examples, candidates))
        ),
    )
    curve_df = curves.compute_threshold_curve(scores_df, MODEL_KEYS)
    metrics_df = _with_training_metadata(
        curves.evaluate_strategies(
            curve_df, MODEL_KEYS, ["standard", "cheapest"], costs
        ),
        classifiers,
    )
    joined_scores_df = scores_df.withColumnRenamed("score", "raw_score").join(
        calibrated_df, [*MODEL_KEYS, ID]
    )

    def compute_importances(name: str) -> DataFrame:
        return with_expressions(
            importance_table(classifiers[name], examples), model_name=literal(name)
        )

    results_df, calibration_df, *_ = run_concurrently(
        spark,
        lambda: output.write("results", metrics_df),
        lambda: _write_calibration_reports(joined_scores_df, output),
        lambda: output.write("roc_points", compute_curve_points(curve_df)),
        lambda: output.write(
            "importances", union_all(map(compute_importances, classifiers))
        ),
    )
    min_cost_df = results_df.filter("strategy = 'cheapest'")
    classifiers_with_thresholds = {
        name: classifiers[name].noting(threshold=threshold)
        for name, threshold in min_cost_df.select(*MODEL_KEYS, "threshold").collect()
    }
    return run_concurrently(
        spark,
        lambda: output.write(
            "comparison",
            _build_model_comparison(results_df, cv_summary_df, calibration_df),
        ),
        lambda: output.write(
            "thresholds",
            results_df.select(*MODEL_KEYS, "strategy", "threshold", "total_cost"),
        ),
        lambda: output.write(
            "executive_summary",
            rank_models_by_savings(min_cost_df).filter("savings_rank = 1"),
        ),
        lambda: _save_models(classifiers_with_thresholds, output.section("models")),
    )[0]


def train_and_evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    costs: MisclassificationCosts = DEFAULT_COSTS,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Cross-validate, fit, calibrate and explain three models, tune their thresholds for cost and recommend one model."""
    examples = load_loan_examples(spark, data_dir, seed)
    with publishing(spark, output_dir) as output:
        return write_evaluated_models(examples, output, costs, trees)


def train_balanced_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Train two unweighted boosted models after oversampling the defaults to 30% of the non-defaults."""
    examples = load_loan_examples(spark, data_dir, seed)
    original_counts = examples.counts["train"]
    num_synthetic = shortfall(original_counts)
    train_df = union_synthetic_rows(
        examples.train,
        synthetic_defaults(examples.train, num_synthetic, seed),
        original_counts.rows + num_synthetic,
    )
    with publishing(spark, output_dir) as output:
        output.report(
            "class_balance",
            before=asdict(original_counts),
            after=asdict(ClassCounts.of(train_df)),
        )
        results_df = _write_results(
            *fit_and_test(examples, with_num_trees(ON_OVERSAMPLED, trees), train_df),
            output,
        )
    return results_df.select(
        *MODEL_KEYS, "train_rows", "train_defaults", *_TEST_METRICS
    )


def split_train_validation(
    examples: Examples, num_folds: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Split the training set for early stopping, holding out one of `num_folds` stratified folds for validation."""
    fold_expr = fold_number_expr(examples.train, num_folds, examples.seed, "watched")
    return examples.train.filter(f"{fold_expr} > 1"), examples.train.filter(
        f"{fold_expr} = 1"
    )


def train_tuned_with_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = MAX_TREES,
    patience: int = EARLY_STOPPING_ROUNDS,
    watch_one_in: int = 10,
) -> DataFrame:
    """Train a deeper boosted model with oversampling and early stopping, and evaluate four threshold strategies.

    This is the only job that holds out training rows as a validation set, and the only one that uses early stopping.
    """
    examples = load_loan_examples(spark, data_dir, seed)
    train_df, validation_df = split_train_validation(examples, watch_one_in)
    # Oversample only from the training split so that no validation data leaks into the model.
    original_counts = ClassCounts.of(train_df)
    num_synthetic = shortfall(original_counts)
    oversampled_df = union_synthetic_rows(
        train_df,
        synthetic_defaults(train_df, num_synthetic, seed),
        original_counts.rows + num_synthetic,
    )
    classifier = replace(DEEP_BOOSTED_MODEL, trees=trees).fit_while_gaining(
        oversampled_df, validation_df, patience, seed
    )
    scores_df = stored_scores(classifier, examples.test, model_name="boosted_deep")
    with publishing(spark, output_dir) as output:
        strategies = ("recall_70", "best_f1", "precision_30", "standard")
        results_df = _write_results(
            {"boosted_deep": classifier}, scores_df, output, strategies
        )
        result_rows = collect_as_dicts(results_df)
        output.report(
            "thresholds", **{row["strategy"]: row["threshold"] for row in result_rows}
        )
        best_by_metric = {
            metric: min(result_rows, key=lambda row: (-row[metric], row["strategy"]))
            for metric in ("recall", "f1")
        }
        output.report(
            "best_strategies",
            **{metric: row["strategy"] for metric, row in best_by_metric.items()},
        )
    threshold_columns = ("threshold", "tp", "fp", "fn", *CLASSIFICATION_METRICS)
    annotated_df = with_expressions(
        results_df, trees_used=str(classifier.notes["trees"])
    )
    return annotated_df.select(
        "strategy",
        *_TEST_SIZES,
        "trees_used",
        *threshold_columns,
        "auc_roc",
        "average_precision",
    )


def train_voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Score every application with a soft-voting ensemble of three boosted models, one handling categoricals natively."""
    split_df = stored(divided_loans(spark, data_dir, seed))
    model = VotingModel.fit(
        split_df, with_num_trees(BOOSTED_MODELS, trees), Boosting(trees=trees), seed
    )
    with publishing(spark, output_dir) as output:
        scores_df, _ = run_concurrently(
            spark,
            lambda: output.write(
                "scores", model.score(split_df, (ID, "split", LABEL), fold="fold")
            ),
            lambda: model.save(output.section("model")),
        )
        score_columns = model.score_columns | {"vote": "score"}
        test_scores_df = melt(
            scores_df.filter("split = 'test'"),
            score_columns,
            [LABEL],
            name="model_name",
            value="score",
        )
        results_df = curves.evaluate_strategies(
            curves.compute_threshold_curve(test_scores_df, MODEL_KEYS),
            MODEL_KEYS,
            ["standard", "cheapest"],
        )
        output.write(
            "results",
            results_df.select(
                *MODEL_KEYS, "auc_roc", "auc_pr", "strategy", "threshold", "net_savings"
            ),
        )
    return scores_df
