import os

import pytest

from pricegap.session import build_session
from pricegap.sources.warehouse import Warehouse


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a session in a daylight saving time zone, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def source(tmp_path):
    """Create an empty source directory."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return source_dir


@pytest.fixture
def warehouse(spark, source, tmp_path):
    return Warehouse(spark, str(tmp_path / "target"), str(source))
