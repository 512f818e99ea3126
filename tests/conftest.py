from __future__ import annotations

import os
from contextlib import chdir

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.plans import record_plans
from tests.support.tables import InputTables
from yieldframe import get_session
from yieldframe.queries import get_all_queries

EDGE_CASE_SAMPLE = "awkward"


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{EDGE_CASE_SAMPLE},sf0.01",
        help=f"folders of TEST_DATA_DIR to run every query on; '{EDGE_CASE_SAMPLE}' is built by the tests",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a setting for the session",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The suite runs hundreds of short queries that finish before the JVM's C2 JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        **dict(
            setting.split("=", 1) for setting in request.config.getoption("spark_conf")
        ),
    }
    # Start Spark from a temp directory so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = get_session(cores=4, config=config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> InputTables:
    """Small synthetic tables of edge-case rows."""
    data_dir = tmp_path_factory.mktemp(EDGE_CASE_SAMPLE)
    write_edge_case_tables(data_dir)
    return InputTables(spark, str(data_dir))


@pytest.fixture(scope="session")
def sample(spark) -> InputTables:
    """The medium-sized (sf0.01) sample tables."""
    return InputTables(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def tables(request, spark) -> InputTables:
    """Input tables, parametrized over the datasets listed in ``--tables``."""
    if request.param == EDGE_CASE_SAMPLE:
        input_tables = request.getfixturevalue(EDGE_CASE_SAMPLE)
    else:
        input_tables = InputTables(spark, get_sample_dir(request.param))
    dependent_tests = [
        item for item in request.session.items if "tables" in item.fixturenames
    ]
    if (
        sum(item.callspec.params["tables"] == request.param for item in dependent_tests)
        > len(get_all_queries()) / 2
    ):
        input_tables.run_all_queries()
    return input_tables


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Record the query plan of every DataFrame a test materializes or collects, with auto-broadcast disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield record_plans(spark, monkeypatch)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
