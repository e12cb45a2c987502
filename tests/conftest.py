"""Shared fixtures for Spark sessions and input table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rucklens.session import build_session
from rucklens.toolkit.ordered import HOT_GROUP_SETTING
from tests.support import awkward

pytest.register_assert_rewrite("tests.support.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task, so failed tasks are retried as they would be on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """A session that forces large-scale query plans on small tables, in a non-UTC time zone.

    Automatic broadcast joins and partition coalescing are disabled, and tiny groups count as hot.
    """
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Path to the provided tables, at a scale factor with every kind of data quality issue."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)
