"""Spark session setup, shared scratch space and library configuration."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF = "spark.metrogauge.rowsPerTask"
BROADCAST_ROWS_CONF = "spark.metrogauge.broadcastRows"
BROADCAST_BYTES_CONF = "spark.metrogauge.broadcastBytes"
SPLIT_BYTES_CONF = "spark.metrogauge.splitBytes"
TABLE_BUCKETS_CONF = "spark.metrogauge.tableBuckets"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One analysis run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("metrogauge").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key or group may be split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "50000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold, in rows, for tables that scale with the input."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes, for tables that scale with the input."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the input split size, in bytes, for reading landed files."""
    return int(spark.conf.get(SPLIT_BYTES_CONF, str(8 << 20)))


def table_buckets(spark: SparkSession) -> int:
    """Return the bucket count per partition for new tables. The default scales with the shuffle partition count."""
    return int(
        spark.conf.get(TABLE_BUCKETS_CONF, None)
        or max(shuffle_partitions(spark) // 64, 1)
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. Only local mode defaults to a temp directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="metrogauge-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
