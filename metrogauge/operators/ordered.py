"""Window functions over groups of any size.

A standard window sorts each group in a single task. ``scan`` instead splits a large group into contiguous
slices and applies the window within each slice. A second window over one summary row per slice computes
the values to carry across slice boundaries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metrogauge.functions.columns import Expression, column
from metrogauge.operators.skew import find_hot_keys, with_shard_counts
from metrogauge.session import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three steps so that it can be evaluated across slice boundaries."""

    value: Column
    # Applies the function to a value over an ordered window.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice into the value carried to other slices, given the value and the sort key.
    summary: Callable[[Column, Column], Column]
    # Combines the result within the slice with the value carried from other slices.
    merge: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Expression) -> SlicedWindowFunction:
    """Build a one-row lag of ``value``, which must not be null. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        column(value), lambda col, window: F.lag(col).over(window), F.max_by, F.coalesce
    )


def next_value(value: Expression) -> SlicedWindowFunction:
    """Build a one-row lead of ``value``, which must not be null. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        column(value),
        lambda col, window: F.lead(col).over(window),
        F.min_by,
        F.coalesce,
    )


def sum_before(value: Expression) -> SlicedWindowFunction:
    """Build a running sum of ``value`` over all preceding rows. The first row gets 0."""
    return SlicedWindowFunction(
        column(value),
        lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows_window(window)), F.lit(0)
        ),
        lambda col, _: F.sum(col),
        operator.add,
    )


def max_before(value: Expression) -> SlicedWindowFunction:
    """Build a running maximum of ``value`` over all preceding rows. The first row gets null."""
    return SlicedWindowFunction(
        column(value),
        lambda col, window: F.max(col).over(_preceding_rows_window(window)),
        lambda col, _: F.max(col),
        F.greatest,
    )


def scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carries: Mapping[str, SlicedWindowFunction],
    slice_by: Expression | None = None,
) -> DataFrame:
    """Add a column per window function in ``carries``, partitioned by ``group`` and sorted by ascending ``order``.

    The order of tied rows is undefined. Pass ``slice_by`` if an expression is known to be non-decreasing in
    ``order`` and to produce small slices, such as a line number divided by a block size. Otherwise the groups
    are counted first, so ``rows`` should be cheap to read twice. Only groups too large for one task are then
    sliced, using a range partitioning that is checkpointed to keep it stable.
    """
    if slice_by is not None:
        return _scan_slices(
            rows.withColumn("_slice", column(slice_by)), group, order, carries
        )
    hot_keys = find_hot_keys(rows, group)
    if hot_keys is None:
        return scan_whole(rows, group, order, carries)

    small_groups, large_groups = rows.limit(0), rows
    if group:
        with_shards = with_shard_counts(rows, hot_keys)
        small_groups, large_groups = (
            with_shards.filter(predicate).drop("_shards")
            for predicate in ("_shards = 1", "_shards > 1")
        )
    # Materialize a tie-breaker so that rows with equal sort keys can be split across slices.
    large_groups = materialize(
        large_groups.withColumn("_tie", F.monotonically_increasing_id())
    )
    sliced = materialize(
        large_groups.repartitionByRange(*group, *order, "_tie").withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    sliced_result = _scan_slices(sliced, group, [*order, "_tie"], carries).drop("_tie")
    return scan_whole(small_groups, group, order, carries).unionByName(sliced_result)


def scan_whole(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carries: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Apply window functions like ``scan``, skipping the count. Each group must fit in one task."""
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: func.over(func.value, window) for name, func in carries.items()}
    )


def _scan_slices(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carries: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    # Null struct fields compare as equal, so a struct key makes the join below null-safe.
    rows = rows.withColumn("_part", F.struct(*group, "_slice")).drop("_slice")
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    summaries = rows.groupBy("_part").agg(
        *[
            func.summary(func.value, sort_key).alias(name)
            for name, func in carries.items()
        ]
    )
    summary_window = Window.partitionBy(*[f"_part.{name}" for name in group]).orderBy(
        "_part._slice"
    )
    carry_cols = [
        func.over(F.col(name), summary_window).alias(name)
        for name, func in carries.items()
    ]
    carry_values = summaries.select("_part", F.struct(*carry_cols).alias("_inherited"))

    slice_window = Window.partitionBy("_part").orderBy(*order)
    result_cols = {
        name: func.merge(
            func.over(func.value, slice_window), F.col(f"_inherited.{name}")
        )
        for name, func in carries.items()
    }
    return (
        rows.join(carry_values, "_part", "left")
        .withColumns(result_cols)
        .drop("_part", "_inherited")
    )
