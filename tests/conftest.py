import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from hooplake.operators.skew import MAX_GROUP_ROWS_KEY
from hooplake.session import build_session
from tests import odd_league, samples


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return samples.write_inputs(
        tmp_path_factory.mktemp("odd"), **odd_league.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one session config value."""

    @contextmanager
    def override_conf(key: str, value):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)

    return override_conf


@pytest.fixture
def tiny_tasks(setting):
    """Lower the skew threshold so that groups of more than seven rows are too large for one task."""
    with setting(MAX_GROUP_ROWS_KEY, 7):
        yield
