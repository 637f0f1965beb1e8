"""Shared Spark session and data fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables."""

import os

import pytest

from lexmill.plans.lookups import BROADCAST_SETTING, HOT_KEY_SETTING
from lexmill.session import build_session
from tests.edge_cases import write_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables that are large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Tables with over 10,000 questions, used for model quality assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    """The smallest sample tables, extended with rows covering the edge cases the schemas allow."""
    output_dir = tmp_path_factory.mktemp("edge")
    write_edge_cases(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Force large-table query plans: disable broadcasts and partition coalescing, and lower the hot-key threshold."""
    settings = {
        BROADCAST_SETTING: "-1",
        HOT_KEY_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
