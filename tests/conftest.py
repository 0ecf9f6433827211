import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.dataset import Dataset
from wakeline.session import build_session
from wakeline.sources.catalog import Namespace
from wakeline.sources.lake import Lake


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="handmade,sf0.001",
        help="data folders for the job tests: 'handmade', 'empty' or names below TEST_DATA_DIR, joined by commas",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("--data").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # A half-hour offset with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def handmade(tmp_path_factory):
    """A small dataset of edge-case rows."""
    return Dataset(odd_tables.write(tmp_path_factory.mktemp("handmade")))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    if request.param == "handmade":
        return request.getfixturevalue("handmade")
    if request.param == "empty":
        return Dataset(odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True))
    return Dataset(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def out(tmp_path):
    """The output directory for the job under test."""
    return str(tmp_path / "out")


@pytest.fixture
def lake(spark, out):
    return Lake(spark, f"{out}/lake")


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, tmp_path.name, str(tmp_path / "tables"))
