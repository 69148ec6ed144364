"""Jobs can be rerun, interrupted and run incrementally without losing or duplicating data."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import end_to_end, ingestion, ingestion_sql, scoring
from riskloom.plans.inputs import cleaned_new
from riskloom.sources.outputs import find_published, get_published, publishing
from riskloom.sources.tables import FEED, SCORE_LOG, read_table
from riskloom.streaming import (
    applications,
    applications_sql,
    delivery,
    monitors,
    monitors_sql,
)
from tests.support import assert_same_rows, run_sql


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_) -> None:
    raise SimulatedCrash


def test_publishing_is_atomic(spark, tmp_path):
    output_dir = str(tmp_path / "with space")

    def publish(num_rows: int, before_commit=lambda: None) -> None:
        with publishing(spark, output_dir) as output:
            output.write("rows", spark.range(num_rows))
            before_commit()

    assert find_published(spark, output_dir) is None
    publish(3)
    with pytest.raises(SimulatedCrash):
        publish(5, before_commit=stop)
    assert get_published(spark, output_dir).read("rows").count() == 3
    publish(2)
    assert get_published(spark, output_dir).read("rows").count() == 2


def test_feed_upsert_is_incremental_and_idempotent(spark, awkward_tables, tmp_path):
    feed_df = read_table(spark, awkward_tables, FEED)
    expected = run_sql(ingestion_sql.MERGED_APPLICATIONS, awkward_tables)
    ingestion.create_table_if_not_exists(
        cleaned_new(spark, awkward_tables), str(tmp_path)
    )
    ingestion.upsert_messages(feed_df.where("hash(message_id) > 0"), str(tmp_path))
    assert_same_rows(
        ingestion.upsert_messages(
            feed_df.where("hash(message_id) <= 0"), str(tmp_path)
        ).toArrow(),
        expected,
    )
    assert_same_rows(
        ingestion.upsert_applications(spark, awkward_tables, str(tmp_path)).toArrow(),
        expected,
    )


def simulate_file_arrivals(source_dir: str, table: str, data_dir: Path):
    """Set up a data directory where `table` arrives shuffled in three files; return a function that writes one by index."""
    for source_path in Path(source_dir).glob("*.parquet"):
        if source_path.stem != table:
            (data_dir / source_path.name).symlink_to(source_path)
    (data_dir / f"{table}.parquet").mkdir()
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    chunks = np.array_split(np.random.default_rng(8).permutation(len(rows)), 3)
    return lambda i: pq.write_table(
        rows.take(chunks[i]), data_dir / f"{table}.parquet" / f"{i}.parquet"
    )


@pytest.mark.parametrize(
    "job, table, definition",
    [
        (applications.stream_prepare_features, FEED, applications_sql.MESSAGE_FEATURES),
        (monitors.stream_quality_monitor, FEED, monitors_sql.MONTHLY_QUALITY),
        (monitors.stream_model_monitor, SCORE_LOG, monitors_sql.MONTHLY_MODEL_FIGURES),
    ],
    ids=["features", "quality", "models"],
)
def test_streams_resume_from_checkpoint(
    spark, awkward_tables, tmp_path, job, table, definition
):
    add_file = simulate_file_arrivals(awkward_tables, table, tmp_path)
    add_file(0)
    job(spark, str(tmp_path), str(tmp_path / "output"))
    add_file(1)
    add_file(2)
    resumed_df = job(spark, str(tmp_path), str(tmp_path / "output"))
    assert_same_rows(resumed_df.toArrow(), run_sql(definition, awkward_tables))


def test_batch_replay_and_compaction_preserve_results(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def run():
        return applications.stream_score_applications(
            spark, str(tmp_path), str(tmp_path / "output"), files_per_batch=1
        )

    def crash_after_second_batch(table, changes, batch_no):
        original_apply(table, changes, batch_no)
        if batch_no == 1:
            stop()

    original_apply = delivery.UpsertTable.apply
    add_file = simulate_file_arrivals(awkward_tables, FEED, tmp_path)
    assert run().count() == 0
    for file_index in range(3):
        add_file(file_index)
    monkeypatch.setattr(delivery, "_MOST_PARTS", 2)
    with monkeypatch.context() as crash_patch, pytest.raises(StreamingQueryException):
        crash_patch.setattr(delivery.UpsertTable, "apply", crash_after_second_batch)
        run()
    assert_same_rows(
        run().toArrow(), run_sql(applications_sql.CURRENT_SCORES, awkward_tables)
    )


def test_pipeline_resumes_after_last_completed_stage(
    spark, small_tables, tmp_path, monkeypatch
):
    def run(run_name: str):
        return end_to_end.raw_to_recommendation(
            spark, small_tables, str(tmp_path / run_name), trees=3
        ).toArrow()

    with monkeypatch.context() as crash_patch, pytest.raises(SimulatedCrash):
        crash_patch.setattr(end_to_end, "check_report", stop)
        run("resumed")
    with monkeypatch.context() as resume_patch:
        for stage in ("write_ingested", "write_features", "write_selection"):
            resume_patch.setattr(end_to_end, stage, stop)
        resumed = run("resumed")
    assert_same_rows(resumed, run("unbroken"))

    (summary,) = resumed.to_pylist()
    lines = (
        run_sql(ingestion_sql.PARSED_EXPORT_LINES, small_tables)
        .to_pandas()
        .sort_values("line_id")
    )
    valid_lines = lines[lines["status"] == "ok"].drop_duplicates("application_id")
    assert summary["rejected_lines"] == (lines["status"] != "ok").sum()
    assert (summary["applications"], summary["defaults"]) == (
        len(valid_lines),
        valid_lines["is_default"].sum(),
    )
    true_positives = summary["test_defaults"] - summary["missed"]
    assert summary["annual_savings"] == 12 * (
        315_000 * true_positives - 1_000 * summary["false_alarms"]
    )

    scores = scoring.score_new_applications(
        spark, small_tables, str(tmp_path / "resumed" / "recommendation")
    ).toPandas()
    assert len(scores) == 250 and set(scores["threshold"]) == {
        summary["optimal_threshold"]
    }
