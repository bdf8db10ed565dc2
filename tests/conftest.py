import os

import pytest

from beatbook.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession whose JVM and session time zones observe DST, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=America/Denver -Dderby.system.home={base_dir}",
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("beatbook tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in builders.make_edge_case_tables()},
    )


@pytest.fixture
def data(tmp_path):
    """Return a function that writes the given tables to this test's data directory and returns its path."""
    return lambda **tables: builders.write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
