"""Monthly monitoring of application data quality and production models. Late rows update earlier months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import (
    DEFAULT_COSTS,
    DEFAULT_THRESHOLD,
    MisclassificationCosts,
    confusion_counts,
)
from riskloom.functions.parsing import is_decimal, is_finite
from riskloom.functions.sql import value_or_null, percent, utc_month
from riskloom.operators.cleaning import clean
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    melt,
    aggregate_per_feature,
    select_columns,
)
from riskloom.plans.inputs import cleaned_loans, load_labels
from riskloom.schema import (
    FEED_TYPES,
    ID,
    LABEL,
    MEASURE_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    SCORE_LOG_TYPES,
)
from riskloom.sources.outputs import Output, resolve_output_dir, publish_if_absent
from riskloom.sources.tables import FEED, SCORE_LOG, read_stream
from riskloom.streaming.delivery import (
    FILES_PER_BATCH,
    upsert_aggregate,
    deduplicate_stream,
)


def _parse_measures(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each measure into a struct of its cleaned `number` and an `is_unreadable` flag for unparseable input."""
    unparseable_exprs = {
        f"_unreadable_{name}": f"{name} IS NOT NULL AND NOT {(is_decimal if name in NUMERIC_TEXT_COLUMNS else is_finite)(name)}"
        for name in MEASURE_COLUMNS
    }
    struct_exprs = {
        name: f"named_struct('number', {name}, 'is_unreadable', _unreadable_{name})"
        for name in MEASURE_COLUMNS
    }
    return select_columns(
        clean(with_expressions(df, **unparseable_exprs)), *keep, **struct_exprs
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor each measure in the feed for missing values, unparseable values and drift from the historical baseline."""
    root = resolve_output_dir(spark, output_dir)

    def write_baseline(output: Output) -> None:
        baseline = aggregate_per_feature(
            cleaned_loans(spark, data_dir),
            {name: f"named_struct('number', {name})" for name in MEASURE_COLUMNS},
            baseline_missing_pct=percent("count_if(value.number IS NULL)", "count(*)"),
            baseline_mean="avg(value.number)",
        )
        output.write("baseline", baseline)

    messages = with_expressions(
        read_stream(spark, data_dir, FEED, FEED_TYPES, files_per_batch),
        sent_month=utc_month("sent_at"),
    )
    measures = deduplicate_stream(
        _parse_measures(messages, ["message_id", "sent_month"]), ["message_id"]
    )
    keys = ["sent_month", "feature"]
    monthly = aggregate(
        melt(measures, MEASURE_COLUMNS, keep=["sent_month"]),
        keys,
        messages="count(*)",
        missing="count_if(value.number IS NULL)",
        unreadable="count_if(value.is_unreadable)",
        missing_pct=percent("count_if(value.number IS NULL)", "count(*)"),
        mean_value="avg(value.number)",
    )
    with_baseline = monthly.join(
        publish_if_absent(spark, f"{root}/baseline", write_baseline).read("baseline"),
        "feature",
    )
    return upsert_aggregate(
        with_baseline.select(*monthly.columns, "baseline_missing_pct", "baseline_mean"),
        keys,
        root,
    )


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Track each model's monthly confusion counts, cost and mean score, using the labels available when scores arrive."""
    score_log = read_stream(
        spark, data_dir, SCORE_LOG, SCORE_LOG_TYPES, files_per_batch
    )
    scores = select_columns(
        score_log,
        ID,
        "model_name",
        scored_month=utc_month("scored_at"),
        score=value_or_null("score >= 0 AND score <= 1", "score"),
    )
    evaluation_filter = f"FILTER (WHERE score IS NOT NULL AND {LABEL} IS NOT NULL)"
    keys = ["model_name", "scored_month"]
    count_exprs = {
        "invalid": "count_if(score IS NULL)",
        "unlabelled": f"count_if(score IS NOT NULL AND {LABEL} IS NULL)",
        **confusion_counts(f"score >= {DEFAULT_THRESHOLD}D"),
    }
    mean_exprs = {
        "mean_score": f"avg(score) {evaluation_filter}",
        "default_rate": f"avg({LABEL}) {evaluation_filter}",
    }
    labelled = deduplicate_stream(scores, [ID, "model_name"]).join(
        load_labels(spark, data_dir), ID, "left"
    )
    monthly = with_expressions(
        aggregate(labelled, keys, **count_exprs, **mean_exprs),
        total_cost=costs.figures()["total_cost"],
    )
    return upsert_aggregate(
        monthly.select(*keys, *count_exprs, "total_cost", *mean_exprs),
        keys,
        resolve_output_dir(spark, output_dir),
    )
