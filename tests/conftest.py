import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gaugeflow.session import build_local_session

pytest.register_assert_rewrite("tests.tables")

# On tables this small, run time is dominated by task startup and code compilation rather than execution.
SMALL_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_local_session(os.cpu_count(), settings=SMALL_TABLE_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables by triggering hot-key handling and disabling broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("gaugeflow.rowsPerTask", "9")
    session.conf.set("gaugeflow.maxBroadcastRows", "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
