"""Deduplicate and upsert rows by key.

Deduplication uses aggregations rather than window functions. Partial aggregation reduces each task's rows
before the shuffle, so a key with millions of duplicates does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] | None,
) -> DataFrame:
    if value_cols is None:
        value_cols = [name for name in df.columns if name not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    return df.groupBy(*keys).agg(
        *[
            F.expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
            for name in value_cols
        ]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``value_cols`` (by default all non-key columns) from the first row per key, preserving nulls.

    Rows with the same key that tie on ``order_by`` are assumed to be duplicates.
    """
    return _pick_per_key("min_by", df, keys, order_by, value_cols)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key. See ``first_per_key`` for null and tie handling."""
    return _pick_per_key("max_by", df, keys, order_by, value_cols)


def anti_join(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``exclude_df``."""
    return df.join(exclude_df.select(*keys).distinct(), list(keys), "left_anti").select(
        *df.columns
    )


def upsert_rows(
    existing_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop existing rows that match a staged key, then append all staged rows, including duplicates."""
    return anti_join(existing_df, staged_df, keys).unionByName(staged_df)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*keys).agg(F.expr("count(*) AS row_count")).filter("row_count > 1")
    )
