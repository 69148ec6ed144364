"""Streaming jobs that prepare features for and score applications from the feed."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import PREDICTION_EXPRS
from riskloom.models.scorecard import Scorecard
from riskloom.operators.cleaning import clean
from riskloom.operators.frames import aggregate, with_expressions
from riskloom.operators.preparation import Preparer
from riskloom.plans.inputs import load_training_loans
from riskloom.schema import FEED_TYPES, ID
from riskloom.sources.outputs import resolve_output_dir, publish_if_absent
from riskloom.sources.tables import FEED, SCORECARD_TERMS, read_stream, read_table
from riskloom.streaming.delivery import (
    FILES_PER_BATCH,
    run_available_now,
    upsert_aggregate,
    deduplicate_stream,
)


def stream_prepare_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the 56 prepared features of each message, using imputation values fitted once on historical applications."""
    root = resolve_output_dir(spark, output_dir)
    preparer_output = publish_if_absent(
        spark,
        f"{root}/fill_values",
        lambda output: Preparer.fit(load_training_loans(spark, data_dir)).save(output),
    )
    messages = read_stream(spark, data_dir, FEED, FEED_TYPES, files_per_batch).drop(
        "received_at"
    )
    features = Preparer.load(preparer_output).transform(
        clean(deduplicate_stream(messages, ["message_id"]))
    )
    run_available_now(
        spark,
        features.writeStream.format("parquet").option("path", f"{root}/features"),
        root,
    )
    return spark.read.schema(features.schema).parquet(f"{root}/features")


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the scorecard score of each application's latest message by event time, regardless of arrival order."""
    scorecard = Scorecard.load(read_table(spark, data_dir, SCORECARD_TERMS))
    messages = clean(read_stream(spark, data_dir, FEED, FEED_TYPES, files_per_batch))
    # Score first, so that only four columns are shuffled and kept in state instead of full application rows.
    margins = scorecard.score(messages, [ID, "message_id", "sent_at"]).drop(
        *PREDICTION_EXPRS
    )
    latest = aggregate(
        deduplicate_stream(margins, ["message_id"]),
        [ID],
        last="max(struct(sent_at, message_id, margin))",
        messages="count(*)",
    )
    scores = with_expressions(
        latest.select(ID, "last.message_id", "last.sent_at", "messages", "last.margin"),
        **PREDICTION_EXPRS,
    )
    return upsert_aggregate(scores, [ID], resolve_output_dir(spark, output_dir))
