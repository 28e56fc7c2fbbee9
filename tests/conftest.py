"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from closebook.session import build_session
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "4g",
            # Tests run many short jobs on small data, so favour JVM startup time over throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables."
    )


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples_root):
    return os.path.join(samples_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_input_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
