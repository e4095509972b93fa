import os
from pathlib import Path

import pytest

from cargomix.session import build_session
from cargomix.settings import BoostingSettings, ForestSettings, ModelSettings
from cargomix.sources.folders import Folder

pytest.register_assert_rewrite("tests.tables")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder below TEST_DATA_DIR to query"
    )
    parser.addoption(
        "--full-size", action="store_true", help="train the default numbers of trees"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("cargomix-tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def models(request) -> ModelSettings:
    """Use small ensembles by default, since each boosting round runs several Spark jobs."""
    if request.config.getoption("--full-size"):
        return ModelSettings()
    return ModelSettings(BoostingSettings(trees=4), ForestSettings(trees=10))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
