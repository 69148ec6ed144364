"""Spark session and test data fixtures. TEST_DATA_DIR is the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest
from pyspark.sql import SparkSession

from riskloom.operators.lookup import BROADCAST_BYTES_SETTING
from riskloom.operators.neighbors import CELL_POINTS_SETTING
from riskloom.operators.running import WINDOW_ROWS_SETTING
from riskloom.runtime import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(cores=os.cpu_count())
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that treats every table as large, so small inputs exercise the large-scale query plans."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(WINDOW_ROWS_SETTING, "0")
    session.conf.set(CELL_POINTS_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    from tests.awkward import write_edge_case_tables

    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_tables, target_dir)
    return str(target_dir)
