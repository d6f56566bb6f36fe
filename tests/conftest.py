"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyfold.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tallyfold.operators.skew import HOT_KEY_ROWS_SETTING
from tallyfold.session import build_session, session_settings
from tallyfold.sources.tables import ACTIVITY_REPORTS
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has historical DST gaps at midnight, which expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("tallyfold tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, roughly ten thousand rows each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small multi-file tables with edge-case values, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in awkward.make_tables()}
    )


@pytest.fixture(scope="session")
def busy_feed_dir(spark, tmp_path_factory):
    """Write 100,000 synthetic reports from 5,000 users in arbitrary order."""
    folder = str(tmp_path_factory.mktemp("busy"))
    senders = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "pmod(hash(id), 5000) AS n"
    )
    senders.selectExpr(
        "id AS report_id",
        "hex(hash(n % 50)) AS city_id",
        "hex(hash(n % 500, 1)) AS school_id",
        "hex(hash(n, 2)) AS user_id",
        "string(pmod(xxhash64(id), 200)) AS cnt",
    ).write.parquet(ACTIVITY_REPORTS.path(folder))
    return folder


@pytest.fixture
def like_a_cluster(spark):
    """Force large-scale code paths on small data: hot keys, many partitions, splits and batches."""
    settings = {
        HOT_KEY_ROWS_SETTING: 4,
        MAX_BROADCAST_BYTES_SETTING: 0,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.files.maxPartitionBytes": 4096,
    }
    with session_settings(spark, settings):
        yield
