import os

import pytest

from retail_star.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (set TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "retail_star_tests", {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work / "checkpoints"),
        "spark.local.dir": str(work / "local"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
