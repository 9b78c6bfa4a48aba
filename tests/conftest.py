import os

import pytest

from pointshoal.plans.sizing import BROADCAST_ROWS_CONF, TASK_ROWS_CONF
from pointshoal.session import get_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to test the queries on",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that dates don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def stored_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_rows()
    )


@pytest.fixture(params=["stored_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def limits(spark):
    """Yield a function that lowers the row thresholds so that small inputs trigger the large-scale query plans."""

    def set_limits(task_rows, broadcast_rows=100_000):
        spark.conf.set(TASK_ROWS_CONF, task_rows)
        spark.conf.set(BROADCAST_ROWS_CONF, broadcast_rows)

    yield set_limits
    spark.conf.unset(TASK_ROWS_CONF)
    spark.conf.unset(BROADCAST_ROWS_CONF)
