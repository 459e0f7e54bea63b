"""CSV sink with per-file headers and completion markers for output folders.

Spark's CSV writer uses one header for the whole job. Here each task streams its sorted lines to hidden temporary files
and renames each one on completion. File names and contents are deterministic, so task retries are idempotent.
"""

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.operators.checks import DataError, require_empty
from metrogauge.session import register_module_by_value
from metrogauge.sources.filesystem import Folder
from metrogauge.sources.landing import file_system, list_folder

register_module_by_value(__name__)

_STARTED, _FINISHED = "_STARTED", "_FINISHED"
_BUFFER_BYTES = 1 << 18


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[Folder]:
    """Create a new output folder, and write its completion marker only if the block succeeds."""
    target = Folder(spark, folder)
    if target.exists():
        raise DataError(f"The folder {target.path} already exists.")
    target.create_text(_STARTED, "")
    yield target
    target.create_text(_FINISHED, "")


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``DataError`` if ``folder`` or any subfolder has an in-progress or aborted ``new_output`` write."""
    files = list_folder(spark, folder, recursive=True).selectExpr(
        r"regexp_replace(folder || '/' || file_name, r'/[^/]*\z', '') AS output",
        "substring_index(file_name, '/', -1) AS marker",
    )
    outputs = files.filter(F.col("marker").isin(_STARTED, _FINISHED)).groupBy("output")
    unfinished = outputs.agg(
        F.bool_or(F.col("marker") == _FINISHED).alias("is_finished")
    ).filter("NOT is_finished")
    require_empty(unfinished.select("output"), "folders whose writing was not finished")


def write_csv_files(lines: DataFrame, target: Folder) -> int:
    """Write one file per ``file_name`` under ``target``: the ``header``, then each ``line`` ordered by ``position``.

    Returns the number of files written. Each file is written by a single task, so the caller must limit file sizes.
    """
    root = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, path), file_count = file_system(root), 0
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (file_name, header), file_rows in itertools.groupby(rows, itemgetter(0, 1)):
            parent = f"{path}/{file_name}".rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
                for line in itertools.chain([header], map(itemgetter(2), file_rows)):
                    stream.write(line + b"\n")
            fs.move(temp_path, f"{path}/{file_name}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    sorted_df = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "position"
    )
    counts = sorted_df.selectExpr(
        "file_name", "binary(header)", "binary(line)"
    ).mapInArrow(write_partition, "files bigint")
    return counts.selectExpr("coalesce(sum(files), 0)").first()[0]
