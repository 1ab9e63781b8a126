import os

import pytest

from askhouse.session import start_session
from askhouse.sources.staging import StagingArea
from askhouse.warehouse import Warehouse
from tests.odd_site import write_edge_case_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "askhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_site():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_site():
    """Return the path of the smallest sample whose dump meets a load's minimum size thresholds."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-site")
    write_edge_case_site(folder)
    return str(folder)


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
