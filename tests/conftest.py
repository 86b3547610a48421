import os

import pytest

from halfstar.session import get_spark_session
from tests.odd_data import make_edge_case_tables
from tests.support import write_tables


def pytest_configure(config):
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # On small tables, formatting query plans and zeroing memory pages take a significant share of the runtime.
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
    }
    session = get_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so that joins use the same strategy as on large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
