"""The two default prediction models: logistic regression and gradient-boosted trees.

Learners take a DataFrame with the label and a `point` column holding the features as an array of doubles.
They train on all input rows and record the row counts in the model metadata.
"""

import time
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field, replace
from itertools import batched, islice
from typing import Any

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.models.bins import Cohort
from riskloom.models.caching import max_concurrent_fits, room_to_cache
from riskloom.models.ensembles import TreeEnsemble
from riskloom.models.examples import project_features
from riskloom.models.histograms import Variant, grow_trees
from riskloom.models.traces import auc_by_tree
from riskloom.operators.sampling import SEED, ClassCounts
from riskloom.runtime import run_per_key, new_scratch_path, get_shared_dir
from riskloom.schema import LABEL
from riskloom.sources.outputs import Output

# Number of trees in a boosted model unless a job overrides it. It never depends on the data.
DEFAULT_NUM_TREES = 100
# At or above this row count, a pass over binned blocks saves enough time to offset Python task startup.
BINNED_FROM_ROWS = 50_000


@dataclass(frozen=True)
class Classifier:
    """A fitted model with training metadata in `notes`. After early stopping, scoring uses only the `kept` trees."""

    model: LogisticRegressionModel | GBTClassificationModel | TreeEnsemble
    notes: dict[str, Any] = field(default_factory=dict)
    kept: TreeEnsemble | None = None

    def noting(self, **notes: Any) -> "Classifier":
        """Return a copy with additional metadata, which is saved with the model."""
        return replace(self, notes=self.notes | notes)

    def score(self, rows: DataFrame) -> DataFrame:
        """Append the probability of default as `score`."""
        if isinstance(trees := self.kept or self.model, TreeEnsemble):
            return trees.score(rows)
        predictions_df = self.model.transform(
            rows.withColumn("features", array_to_vector("point"))
        )
        return predictions_df.select(
            *rows.columns, vector_to_array("probability")[1].alias("score")
        )

    def save(self, output: Output) -> None:
        if isinstance(self.model, TreeEnsemble):
            self.model.save(output.spark, output.path("model"))
        else:
            self.model.save(output.path("model"))
        output.write_json("notes", {"kind": type(self.model).__name__, **self.notes})

    @classmethod
    def load(cls, output: Output) -> "Classifier":
        notes = output.read_json("notes")
        model_type = notes.pop("kind")
        if model_type == TreeEnsemble.__name__:
            return cls(load_tree_ensemble(output), notes)
        if model_type == LogisticRegressionModel.__name__:
            return cls(LogisticRegressionModel.load(output.path("model")), notes)
        model = GBTClassificationModel.load(output.path("model"))
        return cls(
            model,
            notes,
            load_tree_ensemble(output) if notes["trees"] < model.getNumTrees else None,
        )


def load_tree_ensemble(output: Output) -> TreeEnsemble:
    """Load the trees that a saved boosted `Classifier` uses for scoring."""
    notes = output.read_json("notes")
    loader = (
        TreeEnsemble.load
        if notes["kind"] == TreeEnsemble.__name__
        else TreeEnsemble.read
    )
    return loader(output.spark, output.path("model")).first(notes["trees"])


def _validate_class_counts(counts: ClassCounts) -> ClassCounts:
    if not counts.has_both:
        raise ValueError("a model needs both defaults and non-defaults to learn from")
    return counts


def _with_class_weights(
    train: DataFrame, default_weight: float, non_default_weight: float
) -> DataFrame:
    weight = F.expr(
        f"IF({LABEL} = 1, {literal(float(default_weight))}, {literal(float(non_default_weight))})"
    )
    return train.select(
        LABEL, array_to_vector("point").alias("features"), weight.alias("weight")
    )


def _fit_separately(
    learner: "Learner", train: DataFrame, conditions: Sequence[str], seed: int
) -> list[Classifier]:
    classifiers = run_per_key(
        train.sparkSession,
        conditions,
        lambda condition: learner.fit(train.filter(condition), seed),
    )
    return [classifiers[condition] for condition in conditions]


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression: minimises total weighted log loss plus half the sum of squared coefficients.

    With `balanced`, both classes have the same total weight. The intercept is not penalised.
    """

    balanced: bool = True
    most_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(
        self, train: DataFrame, seed: int = SEED, counts: ClassCounts | None = None
    ) -> Classifier:
        """Fit the model. Training is deterministic, so `seed` is unused. Precomputed class `counts` save a scan."""
        counts = _validate_class_counts(counts or ClassCounts.of(train))
        weights = [
            counts.rows / (2 * size) if self.balanced else 1
            for size in (counts.defaults, counts.others)
        ]
        estimator = LogisticRegression(
            labelCol=LABEL,
            weightCol="weight",
            # Spark ML averages the losses, and the weights sum to the row count.
            regParam=1 / counts.rows,
            standardization=False,
            maxIter=self.most_iterations,
            tol=self.tolerance,
        )
        with room_to_cache(train, counts.rows, feature_bytes=8):
            start_time = time.monotonic()
            model = estimator.fit(_with_class_weights(train, *weights))
        iterations = model.summary.totalIterations
        notes = {
            **asdict(counts),
            "iterations": iterations,
            "converged": iterations < self.most_iterations,
        }
        return Classifier(model, notes | {"seconds": time.monotonic() - start_time})

    def fit_each(
        self, train: DataFrame, conditions: Sequence[str], seed: int = SEED
    ) -> list[Classifier]:
        """Fit one model per SQL condition on the matching rows."""
        return _fit_separately(self, train, conditions, seed)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting with log loss: each tree fits the residuals of the preceding trees.

    Small datasets use `GBTClassifier`. Large ones are fitted on binned blocks with the same binning, sampling and
    split rules, so the trees differ only where rounding decides in Spark ML: on tied splits or pure nodes.

    Each tree samples a `row_share` fraction of the rows, and each split a `feature_share` fraction of the features.
    Spark ML gives the first tree full weight and scales the rest by `learning_rate`. `default_weight` is the class
    weight of defaults; None uses the ratio of non-defaults to defaults.

    Spark ML cannot limit the leaf count, so `most_leaves` is enforced by requiring every leaf to hold more than
    1 / (most_leaves + 1) of the total weight.
    """

    trees: int = DEFAULT_NUM_TREES
    depth: int = 6
    most_leaves: int | None = None
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    default_weight: float | None = None
    leaf_rows: int = 50

    @property
    def leaf_share(self) -> float:
        """The minimum fraction of the total weight per leaf."""
        return 1.001 / (self.most_leaves + 1) if self.most_leaves else 0.0

    @property
    def binning(self) -> tuple[float | None, float]:
        """The settings that determine binning and row sampling. Models with equal values can share binned blocks."""
        return self.default_weight, self.row_share

    def weight_of_defaults(self, counts: ClassCounts) -> float:
        """Return the class weight of defaults for a training set with the given class counts."""
        return self.default_weight or counts.others / counts.defaults

    def fit(self, train: DataFrame, seed: int = SEED) -> Classifier:
        """Fit all trees. Sampling depends on the seed and on each row's position within its partition."""
        (classifier,) = self._grown_to([self.trees], train, seed)
        return classifier

    def fit_each(
        self, train: DataFrame, conditions: Sequence[str], seed: int = SEED
    ) -> list[Classifier]:
        """Fit one model per SQL condition, equivalent to calling `fit` on the matching stored rows."""
        return _fit_variants([Variant(self)], train, conditions, seed)[0]

    def _grown_to(
        self, tree_counts: Sequence[int], train: DataFrame, seed: int
    ) -> Iterator[Classifier]:
        """Yield the model at increasing tree counts. Binned training is incremental; Spark ML refits from scratch."""
        cohort = Cohort.of(train)
        counts = _validate_class_counts(cohort.counts)
        if counts.rows >= BINNED_FROM_ROWS:
            with closing(
                _fit_binned_staged(tree_counts, [Variant(self)], train, [cohort], seed)
            ) as stages:
                yield from (classifier for [[classifier]] in stages)
            return
        get_shared_dir(train.sparkSession)
        with room_to_cache(train, counts.rows, feature_bytes=4):
            start_time = time.monotonic()
            weighted_df = _with_class_weights(train, self.weight_of_defaults(counts), 1)
            for num_trees in tree_counts:
                model = self._estimator(seed).setMaxIter(num_trees).fit(weighted_df)
                yield Classifier(
                    model,
                    {
                        **asdict(counts),
                        "trees": num_trees,
                        "seconds": time.monotonic() - start_time,
                    },
                )

    def _estimator(self, seed: int) -> GBTClassifier:
        return GBTClassifier(
            labelCol=LABEL,
            weightCol="weight",
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                str(self.feature_share) if self.feature_share < 1 else "all"
            ),
            minInstancesPerNode=self.leaf_rows,
            minWeightFractionPerNode=self.leaf_share,
            seed=seed,
        )

    def fit_while_gaining(
        self,
        train: DataFrame,
        validation_df: DataFrame,
        patience: int,
        seed: int = SEED,
    ) -> Classifier:
        """Fit with early stopping, keeping the best iteration once validation PR AUC stalls for `patience` trees.

        The tree count triples at each stage until the stopping criterion is met or it reaches `trees`.
        """
        start_time = time.monotonic()
        tree_counts = [min(4 * patience, self.trees)]
        while 0 < tree_counts[-1] < self.trees:
            tree_counts.append(min(3 * tree_counts[-1], self.trees))
        with closing(self._grown_to(tree_counts, train, seed)) as stages:
            for num_trees, classifier in zip(tree_counts, stages):
                scratch = Output(
                    train.sparkSession, new_scratch_path(train.sparkSession)
                )
                classifier.save(scratch)
                ensemble = load_tree_ensemble(scratch)
                auc_rows = sorted(
                    auc_by_tree(ensemble, validation_df).fillna(0).collect()
                )
                best_iteration = _find_best_iteration(
                    [row.auc_pr for row in auc_rows], patience
                )
                if num_trees - best_iteration >= patience:
                    break
        best_model = replace(
            classifier,
            kept=ensemble.first(best_iteration) if best_iteration < num_trees else None,
        )
        return best_model.noting(
            trees=best_iteration, seconds=time.monotonic() - start_time
        )


def _fit_binned_staged(
    tree_counts: Sequence[int],
    variants: Sequence[Variant],
    train: DataFrame,
    cohorts: Sequence[Cohort],
    seed: int,
) -> Iterator[list[list[Classifier]]]:
    """Yield models indexed by variant and cohort at increasing tree counts, capped at each variant's `trees`."""
    # Training periodically truncates its lineage, but only if a checkpoint directory is set.
    get_shared_dir(train.sparkSession)
    with (
        room_to_cache(
            train,
            sum(cohort.counts.rows for cohort in cohorts),
            feature_bytes=1,
            models=len(variants),
        ),
        closing(grow_trees(variants, train, cohorts, seed)) as step_iterator,
    ):
        start_time, steps = time.monotonic(), []

        def build_model(cohort: int, variant: int) -> Classifier:
            trees = [
                step[cohort, variant]
                for step in steps[: variants[variant].settings.trees]
            ]
            notes = {"trees": len(trees), "seconds": time.monotonic() - start_time}
            return Classifier(
                TreeEnsemble(np.stack(trees)), asdict(cohorts[cohort].counts) | notes
            )

        for num_trees in tree_counts:
            steps += islice(step_iterator, num_trees - len(steps))
            yield [
                [build_model(cohort, variant) for cohort in range(len(cohorts))]
                for variant in range(len(variants))
            ]


def _fit_variants(
    variants: Sequence[Variant], train: DataFrame, conditions: Sequence[str], seed: int
) -> list[list[Classifier]]:
    """Fit and return models indexed by variant and SQL condition.

    Binned fits share passes over the data, batching as many conditions as fit in the cache.
    Each model records the elapsed time of its whole batch.
    """
    spark = train.sparkSession
    cohort_by_condition = run_per_key(
        spark, conditions, lambda condition: Cohort.of(train, condition)
    )
    row_counts = [
        _validate_class_counts(cohort.counts).rows
        for cohort in cohort_by_condition.values()
    ]

    def fit_variant(i: int) -> list[Classifier]:
        return _fit_separately(
            variants[i].settings,
            project_features(train, variants[i].features),
            conditions,
            seed,
        )

    if min(row_counts) < BINNED_FROM_ROWS:
        return list(run_per_key(spark, range(len(variants)), fit_variant).values())
    max_trees, classifiers = max(variant.settings.trees for variant in variants), [
        [] for _ in variants
    ]
    batch_size = max_concurrent_fits(
        train, max(row_counts), feature_bytes=1, models=len(variants)
    )
    for cohorts in batched(map(cohort_by_condition.get, conditions), batch_size):
        (batch_classifiers,) = _fit_binned_staged(
            [max_trees], variants, train, cohorts, seed
        )
        classifiers = [
            existing + new for existing, new in zip(classifiers, batch_classifiers)
        ]
    return classifiers


def _find_best_iteration(auc_scores: Sequence[float], patience: int) -> int:
    best_iteration = 1
    for tree_no, auc in enumerate(auc_scores, 1):
        if tree_no - best_iteration > patience:
            break
        if auc > auc_scores[best_iteration - 1]:
            best_iteration = tree_no
    return best_iteration


Learner = Logistic | Boosting


def fit_learners(
    learners: Mapping[str, Learner],
    train: DataFrame,
    conditions: Sequence[str],
    seed: int = SEED,
    features: Mapping[str, Sequence[int]] | None = None,
) -> dict[str, list[Classifier]]:
    """Return the `fit_each` result for every learner. Learners listed in `features` use only those indices of `point`.

    Boosted models with the same `binning` share blocks and passes, regardless of features, depth and tree count.
    """
    groups = defaultdict(list)
    for name, learner in learners.items():
        groups[learner.binning if isinstance(learner, Boosting) else name].append(name)

    def fit_group(group: tuple[str, ...]) -> list[list[Classifier]]:
        feature_indices = [(features or {}).get(name) for name in group]
        if not isinstance(learners[group[0]], Boosting):
            return [
                learners[group[0]].fit_each(
                    project_features(train, feature_indices[0]), conditions, seed
                )
            ]
        return _fit_variants(
            [
                Variant(learners[name], indices)
                for name, indices in zip(group, feature_indices)
            ],
            train,
            conditions,
            seed,
        )

    results = run_per_key(train.sparkSession, map(tuple, groups.values()), fit_group)
    models_by_name = {
        name: models
        for group, result in results.items()
        for name, models in zip(group, result)
    }
    return {name: models_by_name[name] for name in learners}


def with_num_trees(learners: Mapping[str, Learner], trees: int) -> dict[str, Learner]:
    """Return the learners with the tree count of each boosted learner set to `trees`."""
    return {
        name: (
            replace(learner, trees=trees) if isinstance(learner, Boosting) else learner
        )
        for name, learner in learners.items()
    }
