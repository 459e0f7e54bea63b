"""Streaming ingestion of wage files into the lake and of permit corrections into ``latest_permits``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from metrogauge.functions.columns import columns
from metrogauge.operators.panel import METRO_MONTH_KEY
from metrogauge.plans.lake import load_files, load_new_files
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import materialize
from metrogauge.sources.wage_files import wage_manifest
from metrogauge.streaming.runner import StreamRunner


def ingest_wage_files(
    warehouse: Warehouse, files: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Load each incoming file into ``wage_lake``, and record rejected files in ``wage_problems``.

    Files whose partition already exists are skipped, so replaying a batch is idempotent.
    """
    return runner.start(files, lambda batch_df: _load_batch(warehouse, batch_df))


def ingest_wage_folder(
    warehouse: Warehouse, folder: str, files_per_batch: int | None, runner: StreamRunner
) -> StreamingQuery:
    """Ingest a landing folder as ``ingest_wage_files`` does. Files must be complete before they are moved into it.

    Spark's file source would list the folder on the driver for every batch and skip empty files. Instead, each batch
    discovers new files on the executors and tracks progress in ``seen_wage_files``.
    """
    return runner.repeat(
        warehouse.spark, lambda: load_new_files(warehouse, folder, files_per_batch)
    )


def _load_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    # Micro-batches don't support column pruning, so materialize the names to avoid re-reading the file contents.
    file_names_df = materialize(batch_df.select("file_name"))
    load_files(warehouse, batch_df, wage_manifest(file_names_df), names=file_names_df)


def get_latest_corrections(staged: DataFrame) -> DataFrame:
    """Return the latest staged correction and the number of distinct ``corrections`` for each metro and month."""
    latest_expr = "max(struct(staged_at, stage_id, area, total_permits)) AS latest"
    return (
        staged.dropDuplicates(["stage_id"])
        .groupBy(*METRO_MONTH_KEY)
        .agg(*columns(latest_expr, "count(*) AS corrections"))
        .select(*METRO_MONTH_KEY, "latest.*", "corrections")
    )


def track_corrections(
    warehouse: Warehouse, staged: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update ``latest_permits``. An older correction that arrives late only increments the count."""
    return runner.start(
        get_latest_corrections(staged), warehouse.latest_permits.replace_keys
    )
