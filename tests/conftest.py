from __future__ import annotations

import pytest

from starloom.session import build_session
from starloom.sources.database import Database
from starloom.sources.scratch import ScratchDir
from tests import odd_rows
from tests.support import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The tests run many small, distinct plans, so full JIT compilation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Listing a few dozen local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def many_partitions(configure):
    """Spread small tables across many shuffle partitions to simulate large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write small raw tables containing every kind of edge-case row."""
    return write_raw_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty raw tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
