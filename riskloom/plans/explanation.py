"""Jobs that compute per-application SHAP values for a boosted model trained by this package."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import PREDICTION_EXPRS
from riskloom.functions.sql import balanced_sum, literal
from riskloom.models import shapley
from riskloom.models.examples import Examples, assemble_features
from riskloom.models.learners import DEFAULT_NUM_TREES, load_tree_ensemble
from riskloom.models.trees import TreeModels
from riskloom.operators.frames import aggregate, with_expressions, select_columns
from riskloom.operators.model_input import MODEL_FEATURES
from riskloom.operators.running import report_rank_expr
from riskloom.operators.sampling import SEED
from riskloom.plans.encoding import write_encoded
from riskloom.plans.inputs import divided_loans, load_encoded_splits
from riskloom.plans.scoring import NUM_TOP_FEATURES
from riskloom.plans.training import fit_boosted_candidate
from riskloom.runtime import stored
from riskloom.schema import ID, require_columns
from riskloom.sources.outputs import resolve_output_dir, get_published, publishing


def explain_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose a saved boosted model's margin into exact SHAP values for every stored encoded row.

    `data_dir` contains the `encoded` table and `model_dir` contains the output of `fit_boosted_trees`. The result has
    one column per feature, with categorical features summed over their dummies; these and `base_value` sum to `margin`.
    Also writes the test split's values and contributions per encoded feature, and the top features by importance.
    """
    model_output = get_published(spark, model_dir)
    feature_names = model_output.read_json("notes")["features"]
    name_by_alias = {f"x{i}": name for i, name in enumerate(feature_names.values())}
    trees = TreeModels.load(
        load_tree_ensemble(model_output).node_table(
            spark, "boosted", list(name_by_alias)
        ),
        list(name_by_alias),
    )
    assembled_df = select_columns(
        require_columns(load_encoded_splits(spark, data_dir), feature_names),
        ID,
        "split",
        point=assemble_features(feature_names),
    )
    features_df = with_expressions(
        assembled_df, **{alias: f"point[{i}]" for i, alias in enumerate(name_by_alias)}
    )
    shap_df = stored(
        shapley.compute_shap_values(trees, features_df, keep=["split", "point"])
    )

    aliases_by_feature = {feature: [] for feature in MODEL_FEATURES}
    for alias, name in name_by_alias.items():
        aliases_by_feature.setdefault(name.partition("=")[0], []).append(alias)
    sum_exprs = {
        feature: balanced_sum(aliases)
        for feature, aliases in aliases_by_feature.items()
    }
    explanations_df = select_columns(
        shap_df,
        ID,
        "split",
        score=PREDICTION_EXPRS["score"],
        margin="margin",
        base_value="base_value",
        **sum_exprs,
    )

    stack_args = ", ".join(
        f"{literal(name)}, point[{i}], {alias}"
        for i, (alias, name) in enumerate(name_by_alias.items())
    )
    unpivot_expr = (
        f"stack({len(name_by_alias)}, {stack_args}) AS (feature, value, contribution)"
    )
    with publishing(spark, output_dir) as output:
        tables = output.write_all(
            explanations=explanations_df,
            test_contributions=shap_df.filter("split = 'test'").selectExpr(
                ID, unpivot_expr
            ),
        )
        importance_df = aggregate(
            tables["test_contributions"],
            ["feature"],
            mean_abs_contribution="avg(abs(contribution))",
        )
        ranked_df = with_expressions(
            importance_df,
            importance_rank=report_rank_expr("mean_abs_contribution DESC, feature"),
        )
        output.write(
            "leading_features",
            ranked_df.filter(f"importance_rank <= {NUM_TOP_FEATURES}"),
        )
    return tables["explanations"]


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Train, save and reload the boosted candidate model, then explain the score of every historical application."""
    root_dir = resolve_output_dir(spark, output_dir)
    with publishing(spark, f"{root_dir}/encoding") as output:
        encoded_df, encoder = write_encoded(
            divided_loans(spark, data_dir, seed), output
        )
    with publishing(spark, f"{root_dir}/model") as output:
        fit_boosted_candidate(Examples.of(encoded_df, encoder.names, seed), trees).save(
            output
        )
    return explain_saved_model(
        spark, f"{root_dir}/encoding", f"{root_dir}/model", f"{root_dir}/explanation"
    )
