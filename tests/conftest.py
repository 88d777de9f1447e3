"""Fixtures shared by all tests."""

import os

import pytest

from reportflow.runtime.session import build_session, temporary_settings
from reportflow.sources.tables import SCHEMAS
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["sample", "awkward", "awkward-large", "empty"])
def data_dir(request):
    """Run a test on sample tables, edge-case tables (with both small- and large-data plans) and empty tables."""
    dataset, _, plan_mode = request.param.partition("-")
    if plan_mode:
        request.getfixturevalue("large_plans")
    return request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture
def large_plans(spark):
    """Disable auto-broadcast so that every size check selects the large-data query plan."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test once with small-data query plans and once with large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("large_plans")
