"""Checks for duplicate keys and for codes missing from the metro list."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns
from metrogauge.operators.keyed import first_per_key, anti_join

_PERIOD_KEY = ["source", "code", "year", "period"]


def _union_sources(sources: Mapping[str, DataFrame], *column_names: str) -> DataFrame:
    tagged_dfs = [
        df.select(F.lit(source).alias("source"), *column_names)
        for source, df in sources.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate period keys within each of the named panel ``sources``.

    If ``distinct_values`` exceeds 1, the duplicates conflict and results depend on which row is kept.
    """
    combined_df = _union_sources(sources, "code", "year", "period", "total")
    value_counts = combined_df.groupBy(*_PERIOD_KEY, "total").agg(
        F.expr("count(*) AS copies")
    )
    key_counts = value_counts.groupBy(*_PERIOD_KEY).agg(
        *columns("sum(copies) AS row_count", "count(total) AS distinct_values")
    )
    return key_counts.filter("row_count > 1")


def unlisted_codes(sources: Mapping[str, DataFrame], metros: DataFrame) -> DataFrame:
    """Return the period count, year range and total for each code in ``sources`` that is missing from ``metros``."""
    combined_df = _union_sources(sources, "code", "year", "period", "row_no", "total")
    agg_exprs = columns(
        "count(*) AS periods",
        "min(year) AS first_year",
        "max(year) AS last_year",
        "coalesce(sum(total), 0) AS total",
    )
    code_stats = (
        first_per_key(combined_df, _PERIOD_KEY, ["row_no"], ["total"])
        .groupBy("source", "code")
        .agg(*agg_exprs)
    )
    return anti_join(code_stats, metros, ["code"])
