"""Helpers for reading feeds as streams and writing streams to tables.

Source rows can arrive years late and must still be counted, so no job uses a watermark and state is never evicted.
Most jobs keep one state entry per output key; the corrections job also keeps each row's ID. State is therefore
stored in RocksDB on the executors' disks. Each micro-batch replaces the rows for the keys it changed. These writes
are idempotent, so the tables stay correct when a batch is replayed after a failure.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from metrogauge.session import create_empty_df, temporary_settings
from metrogauge.sources.dataset import PERIOD_NAMES, SCHEMAS

# Defaults that the session config can override. With changelog checkpointing, a batch uploads only its state changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a given checkpoint location and trigger.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it processes all
    available data and stops. Restarting with the same ``checkpoint`` resumes where it left off.

    Each state partition adds a task and a file to every batch, and the partition count is fixed on the first
    run. It defaults to the cluster's core count; set ``state_partitions`` if the cluster is expected to grow.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch's new and updated rows to ``write_batch``."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Adaptive query execution is disabled in a stateful stream's session, so every state partition
            # would write to every table partition. The union moves the batch to the caller's session.
            write_batch(create_empty_df(spark, batch_df.schema).union(batch_df))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        state_store_conf = {
            key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONF.items()
        }
        with temporary_settings(
            spark, {**state_store_conf, "spark.sql.shuffle.partitions": num_partitions}
        ):
            return writer.option("checkpointLocation", str(self.checkpoint)).start()

    def repeat(
        self, spark: SparkSession, callback: Callable[[], object]
    ) -> StreamingQuery:
        """Run ``callback`` once per interval, or just once if no interval is set. It must read its own input."""
        rate_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        return self.start(rate_df, lambda _: callback())


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the dataset schema for ``table``."""
    return (
        _create_stream_reader(spark, SCHEMAS[table], files_per_batch)
        .parquet(str(folder))
        .withColumnsRenamed(PERIOD_NAMES)
    )
