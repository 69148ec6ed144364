"""Tests for job outputs and the command-line interface."""

import pandas as pd
import pytest

from riskloom import cli
from riskloom.plans import ingestion, profiling
from riskloom.schema import APPLICATION_TYPES
from riskloom.sources.outputs import get_published, publishing
from riskloom.sources.tables import LOANS, read_table
from tests.support import assert_same_rows, to_pandas_by_id


def test_only_yes_no_columns_are_converted(spark, awkward_tables, tmp_path):
    profiling.detect_yes_no_columns(spark, awkward_tables, str(tmp_path))
    raw = to_pandas_by_id(read_table(spark, awkward_tables, LOANS))
    flags = raw["client_contact_work_tag"].str.lower().map({"yes": 1, "no": 0})
    # An all-null column also counts as yes/no because it contains no other values.
    expected = raw.assign(client_contact_work_tag=flags, accompany_client=float("nan"))
    pd.testing.assert_frame_equal(
        to_pandas_by_id(get_published(spark, str(tmp_path)).read("applications")),
        expected,
    )


def test_csv_export_and_ingestion_round_trip(spark, small_tables, tmp_path):
    original_df = read_table(spark, small_tables, LOANS).selectExpr(
        *(
            f"IF(string({name}) IN ('', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'None', 'null'), NULL, {name}) AS {name}"
            for name in APPLICATION_TYPES
        )
    )
    with publishing(spark, str(tmp_path / "source")) as output:
        output.write("loans", original_df.repartition(2))
    export_dir = tmp_path / "csv files"
    cli.main(["export", str(tmp_path / "source"), "loans", str(export_dir)])
    # Add a malformed CSV file whose third line has too few fields.
    (export_dir / "broken.csv").write_text("header\n\n1,2,3\n")

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    ingestion.ingest_application_csv(
        session, str(export_dir), str(tmp_path / "ingested")
    )
    output = get_published(spark, str(tmp_path / "ingested"))
    assert_same_rows(
        read_table(spark, output.folder, LOANS).toArrow(), original_df.toArrow()
    )
    assert [row[1:] for row in output.read("quarantine").collect()] == [
        (3, "1,2,3", "bad_shape")
    ]
    assert output.read_json("ingestion")["rejected_by_status"] == {"bad_shape": 1}


def test_cli_lists_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    cli.main(["list"])
    assert "prepare_features " in capsys.readouterr().out

    dir_args = ["--data-dir", small_tables, "--output-dir", str(tmp_path)]
    cli.main(["run", "class_balance_weights", *dir_args])
    assert get_published(spark, str(tmp_path)).read("result").count() == 2

    with pytest.raises(SystemExit):
        cli.main(["run", "score_new_applications", *dir_args])
    assert "model_dir" in capsys.readouterr().err
