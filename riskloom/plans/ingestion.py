"""Jobs that ingest applications from CSV exports and from the change feed of submissions and corrections."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import clean
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    get_latest_by_key,
    select_columns,
)
from riskloom.plans.inputs import cleaned_new
from riskloom.runtime import run_concurrently
from riskloom.schema import APPLICATION_TYPES, ATTRIBUTES, ID, LABEL
from riskloom.sources.exports import STATUS_OK, parse_lines, read_exports
from riskloom.sources.outputs import (
    Output,
    resolve_output_dir,
    publish_if_absent,
    get_published,
    publishing,
)
from riskloom.sources.tables import FEED, LOANS, read_table

_OPEN_APPLICATIONS = "open_applications"


def write_ingested(lines: DataFrame, output: Output) -> DataFrame:
    """Write the parsed lines, accepted applications, quarantined lines and a report, and return the parsed lines."""
    parsed_df = with_expressions(
        parse_lines(lines), line_text=f"IF(status = '{STATUS_OK}', NULL, line_text)"
    )
    stored_df = output.write("parsed_lines", parsed_df)
    accepted_df = stored_df.filter(f"status = '{STATUS_OK}'").select(*APPLICATION_TYPES)
    rejected_df = stored_df.filter(f"status != '{STATUS_OK}'").select(
        "file_name", "line_no", "line_text", "status"
    )
    counts, _ = run_concurrently(
        output.spark,
        aggregate(stored_df, ["status", LABEL], lines="count(*)").collect,
        lambda: output.write_all(
            **{f"{LOANS}.parquet": accepted_df}, quarantine=rejected_df
        ),
    )
    accepted_by_label = {
        label: line_count for status, label, line_count in counts if status == STATUS_OK
    }
    rejected_by_status = {
        status: line_count for status, _, line_count in counts if status != STATUS_OK
    }
    output.report(
        "ingestion",
        accepted=sum(accepted_by_label.values()),
        defaults=accepted_by_label.get(1, 0),
        non_defaults=accepted_by_label.get(0, 0),
        rejected=sum(rejected_by_status.values()),
        rejected_by_status=rejected_by_status,
    )
    return stored_df


def ingest_application_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into the raw application table and quarantine lines that fail validation.

    Returns every line's status, with the 40 typed values of accepted lines.
    """
    with publishing(spark, output_dir) as output:
        return write_ingested(read_exports(spark, data_dir), output).drop(
            "line_no", "line_text"
        )


def upsert_messages(messages: DataFrame, table_dir: str) -> DataFrame:
    """Upsert the latest message for each application into the open applications table and republish it.

    The table tracks each row's source message, so the merge is idempotent and messages can be
    applied in batches in any order.
    """
    spark = messages.sparkSession
    record_expr = f"struct(sent_at, message_id, {', '.join(ATTRIBUTES)})"
    existing_df = select_columns(
        get_published(spark, table_dir).read(_OPEN_APPLICATIONS),
        ID,
        "merge_action",
        held=record_expr,
    )
    incoming_df = select_columns(
        clean(get_latest_by_key(messages, [ID], "sent_at", "message_id")),
        ID,
        sent=record_expr,
    )
    is_newer_expr = "held.message_id IS NULL OR (sent.sent_at, sent.message_id) > (held.sent_at, held.message_id)"
    merged_df = select_columns(
        existing_df.join(incoming_df, ID, "full"),
        ID,
        merge_action="""CASE WHEN held IS NULL THEN 'inserted'
                             WHEN sent IS NOT NULL AND merge_action = 'kept' THEN 'updated'
                             ELSE merge_action END""",
        winner=f"IF(sent IS NOT NULL AND ({is_newer_expr}), sent, held)",
    )
    with publishing(spark, table_dir) as output:
        stored_df = output.write(
            _OPEN_APPLICATIONS, merged_df.select(ID, "merge_action", "winner.*")
        )
        action_counts = dict(stored_df.groupBy("merge_action").count().collect())
        output.report(
            "merge", **dict.fromkeys(("inserted", "updated", "kept"), 0) | action_counts
        )
    return stored_df.drop("sent_at")


def create_table_if_not_exists(cleaned_df: DataFrame, table_dir: str) -> None:
    """Initialize the open applications table from cleaned applications if it does not already exist."""
    initial_df = with_expressions(
        cleaned_df,
        merge_action="'kept'",
        sent_at="timestamp(NULL)",
        message_id="bigint(NULL)",
    )
    publish_if_absent(
        cleaned_df.sparkSession,
        table_dir,
        lambda output: output.write(_OPEN_APPLICATIONS, initial_df),
    )


def upsert_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's submissions and corrections into the cleaned open applications table."""
    table_dir = resolve_output_dir(spark, output_dir)
    create_table_if_not_exists(cleaned_new(spark, data_dir), table_dir)
    return upsert_messages(read_table(spark, data_dir, FEED), table_dir)
