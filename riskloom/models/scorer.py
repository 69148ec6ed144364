"""The end-to-end scoring pipeline from raw application to decision, saved and loaded as a unit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal
from riskloom.models.examples import assemble_features
from riskloom.models.learners import Classifier
from riskloom.operators.cleaning import clean
from riskloom.operators.frames import select_columns
from riskloom.operators.model_input import FeatureEncoder
from riskloom.operators.preparation import Preparer
from riskloom.runtime import run_concurrently
from riskloom.schema import ATTRIBUTES, ID, require_columns
from riskloom.sources.outputs import Output


@dataclass(frozen=True)
class Scorer:
    """Imputation values, feature encoders and a classifier whose `notes` hold the decision `threshold`."""

    preparer: Preparer
    encoder: FeatureEncoder
    classifier: Classifier

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Return (application_id, score, threshold, is_flagged). Each row is scored independently."""
        cleaned_df = clean(
            require_columns(raw_df, (ID, *ATTRIBUTES)).select(ID, *ATTRIBUTES)
        )
        encoded_df = self.encoder.transform(self.preparer.transform(cleaned_df))
        scored_df = self.classifier.score(
            select_columns(encoded_df, ID, point=assemble_features(self.encoder.names))
        )
        threshold = literal(self.classifier.notes["threshold"])
        return select_columns(
            scored_df,
            ID,
            "score",
            threshold=threshold,
            is_flagged=f"score >= {threshold}",
        )

    def save(self, output: Output) -> None:
        self.preparer.save(output)
        run_concurrently(
            output.spark,
            lambda: self.encoder.save(output),
            lambda: self.classifier.save(output),
        )

    @classmethod
    def load(cls, output: Output) -> "Scorer":
        stages = run_concurrently(
            output.spark,
            lambda: FeatureEncoder.load(output),
            lambda: Classifier.load(output),
        )
        return cls(Preparer.load(output), *stages)
