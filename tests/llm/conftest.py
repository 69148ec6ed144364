"""Spark session fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from riskloom.llm.blocks import BLOCK_BYTES_SETTING
from riskloom.llm.decontamination import INDEX_SHINGLES_SETTING
from riskloom.llm.jaccard import TILE_BYTES_SETTING
from riskloom.llm.nearest import BLOCK_VALUES_SETTING


@pytest.fixture(scope="session")
def in_small_pieces(spark) -> SparkSession:
    """Return a session with low size limits, so small inputs span many blocks, tiles and indexes."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "60000")
    session.conf.set(TILE_BYTES_SETTING, "20000")
    session.conf.set(INDEX_SHINGLES_SETTING, "300")
    session.conf.set(BLOCK_VALUES_SETTING, "1500")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
