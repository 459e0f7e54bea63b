"""Helpers for processing Arrow string batches in chunks to limit Python memory usage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already configures a limit.

    Each batch is copied several times, off-heap and in Python, where Spark does not manage memory. The
    setting is read at execution time, so it must remain set.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2 << 20))


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return consecutive slices, each under ``chunk_bytes`` excluding its last string. ``texts`` must have no nulls."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // chunk_bytes, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def iter_strings(texts: pa.Array) -> Iterator[str]:
    for chunk_slice in iter_chunk_slices(texts):
        yield from texts[chunk_slice].to_pylist()


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
