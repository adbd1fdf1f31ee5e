import json
import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.journal import LOGGER
from kerbside.session import CHECKPOINT_SETTING, build_session
from kerbside.warehouse import Warehouse
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    session = build_session("kerbside-tests", "local[4]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder containing the sample tables at three scale factors: sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


class LogCapture(logging.Handler):
    """Capture job logs. Call the instance with an event name to get the matching records."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[str] = []

    def emit(self, record: logging.LogRecord) -> None:
        self.lines.append(record.getMessage())

    def __call__(self, event: str) -> list[dict]:
        return [
            record for record in map(json.loads, self.lines) if record["event"] == event
        ]


@pytest.fixture
def logged() -> Iterator[LogCapture]:
    handler = LogCapture()
    LOGGER.addHandler(handler)
    yield handler
    LOGGER.removeHandler(handler)


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_setting(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
