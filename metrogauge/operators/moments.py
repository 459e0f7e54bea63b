"""Distributed summation of arrays computed per partition, such as a model's normal equations."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partition sums are first aggregated into this many groups, so that no single task receives all of them.
_TREE_FAN_IN = 256


def sum_arrays(
    df: DataFrame,
    batch_func: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_func(batch)`` over all batches of ``df``. Each task emits only a partial sum of size ``shape``."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(
            (batch_func(batch) for batch in batches if len(batch)), np.zeros(shape)
        )
        yield pd.DataFrame({"total": [total.ravel()]})

    result = tree_sum(df.mapInPandas(sum_partition, "total array<double>")).collect()
    return result[0].total.toArray().reshape(shape) if result else np.zeros(shape)


def tree_sum(df: DataFrame) -> DataFrame:
    """Sum the ``total`` arrays into one vector using tree aggregation. Empty input returns no rows."""
    sum_expr = Summarizer.sum(F.col("total")).alias("total")
    vectors_df = df.select(
        (F.spark_partition_id() % _TREE_FAN_IN).alias("part"),
        array_to_vector("total").alias("total"),
    )
    return (
        vectors_df.groupBy("part")
        .agg(sum_expr)
        .groupBy(F.expr(f"part DIV {_TREE_FAN_IN}"))
        .agg(sum_expr)
    )
