from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from metrogauge import Warehouse, build_session
from metrogauge.session import (
    BROADCAST_ROWS_CONF,
    ROWS_PER_TASK_CONF,
    temporary_settings,
)
from tests.odd_data import generate_fuzz_tables, write_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew and broadcast thresholds so that small inputs exercise the large-scale code paths."""
    limits = {
        ROWS_PER_TASK_CONF: 5,
        BROADCAST_ROWS_CONF: 5,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, limits):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_fuzz_tables(seed=1))
