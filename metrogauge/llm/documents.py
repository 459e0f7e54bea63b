"""Unique row keys for document tables with arbitrary schemas.

Operators compute results on compact summaries and join them back to the documents, so they need a unique,
deterministic join key. An id column alone is not enough if it can contain nulls or duplicates.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.key_screen import KeyScreen
from metrogauge.operators.keyed import find_duplicate_keys
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.operators.skew import is_broadcastable
from metrogauge.session import materialize


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def with_row_key(docs: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ``key`` of ``id`` and ``copy``, nesting the input in a ``row`` struct to avoid name collisions.

    Keys sort by id, nulls last. ``copy`` is a zero-based index over rows with the same id, ordered by content
    hash. If a count over the id column finds no duplicates, the documents are not shuffled.
    """
    df = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.struct("*").alias("row")
    )
    if find_duplicate_keys(df, ["id"]).isEmpty():
        df = df.withColumn("copy", F.expr("0L"))
    else:
        df = df.withColumn("content", F.expr("sha2(to_json(row), 256)"))
        df = scan(df, ["id"], ["content"], {"copy": sum_before("1")})
    return df.selectExpr("struct(isnull(id) AS unknown, id, copy) AS key", "row")


def join_on_key(
    keyed_df: DataFrame, lookup_df: DataFrame, how: Literal["left", "left_anti"]
) -> DataFrame:
    """Join ``with_row_key`` output to a lookup table with unique keys, shuffling as few documents as possible.

    A small lookup table is broadcast. Otherwise, only rows that match a Bloom filter of its keys are shuffled. All
    rows are shuffled only if no useful filter fits the broadcast limit. Every strategy returns the same result.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return keyed_df.join(F.broadcast(lookup_df), "key", how)
    if (bloom_filter := KeyScreen.of(lookup_df)) is None:
        return keyed_df.join(lookup_df.hint("merge"), "key", how)
    candidates, unmatched = bloom_filter.split(keyed_df)
    return candidates.join(lookup_df.hint("merge"), "key", how).unionByName(
        unmatched, allowMissingColumns=True
    )


def drop_by_key(keyed_df: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``with_row_key`` output against ``keys_to_drop`` and restore the original columns."""
    return join_on_key(keyed_df, keys_to_drop.select("key"), "left_anti").select(
        "row.*"
    )
