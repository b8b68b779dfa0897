import os
from pathlib import Path

import pytest

from shoprelay.session import build_session
from shoprelay.storage.folders import Folder
from tests.awkward import build_edge_case_shop
from tests.shops import ShopRows


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving, which must not affect results.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return build_edge_case_shop(tmp_path_factory.mktemp("awkward"), seed=1).write()


@pytest.fixture
def shop(tmp_path):
    return ShopRows(tmp_path / "shop")


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "folder"))
