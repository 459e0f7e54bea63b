"""Exact deduplication with skew-resistant salted aggregation, using native Spark expressions.

Duplicates are aggregated in three stages: within each task, across tasks that share a salt, and across salts.
Every stage groups by both the full content and its digest, so a hash collision never merges different texts. A text
with a billion duplicates produces at most one shuffle row per task, and one row per salt in the final stage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.documents import with_row_key, text_or_empty, drop_by_key
from metrogauge.operators.keyed import find_duplicate_keys
from metrogauge.operators.skew import find_hot_keys_from_counts, sharded_join
from metrogauge.session import materialize

TextFunction = Callable[[Column], Column]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces, which is much faster."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: TextFunction = collapse_whitespace,
    digest: TextFunction = sha256,
    salts: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its group's retained id), ``group_size``, ``kept`` and ``digest``.

    Texts are duplicates if their full content is identical after ``normalise``; null is treated as empty. The smallest
    id in each group is retained, with nulls last. Repeated rows are all counted and returned, and exactly one row per
    group is marked ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = with_row_key(docs.select(id_col, text_col), id_col)
    return _assign_duplicate_groups(
        keyed_df, text_col, normalise, digest, salts
    ).selectExpr(
        "key.id AS doc_id",
        "winner.id AS keep_id",
        "group_size",
        "key = winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: TextFunction = collapse_whitespace,
    salts: int = 64,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all columns unchanged."""
    keyed_df = with_row_key(docs, id_col)
    return drop_by_key(
        keyed_df,
        _assign_duplicate_groups(keyed_df, text_col, normalise, sha256, salts).filter(
            "key <> winner"
        ),
    )


def _assign_duplicate_groups(
    keyed_df: DataFrame,
    text_col: str,
    normalise: TextFunction,
    digest: TextFunction,
    salts: int,
) -> DataFrame:
    """Return each ``key`` with its ``digest`` and its group's ``winner`` (the retained key) and ``group_size``."""
    content_df = keyed_df.select(
        "key", normalise(text_or_empty(F.col("row")[text_col])).alias("content")
    )
    content_df = content_df.withColumn("digest", digest(F.col("content")))
    groups = materialize(_aggregate_by_content(content_df, salts).drop("content"))
    hot_keys = find_hot_keys_from_counts(
        groups.groupBy("digest").agg(F.expr("sum(group_size) AS members")),
        ["digest"],
        "members",
    )

    # Without hash collisions, the digest is a sufficient join key, which avoids shuffling the text again.
    # Every row has a group, but an inner join would add a null filter and compute each digest twice.
    if find_duplicate_keys(groups, ["digest"]).isEmpty():
        return sharded_join(
            content_df.drop("content"), groups, ["digest"], ["key"], hot_keys, "left"
        )
    groups = groups.join(content_df.selectExpr("key AS winner", "content"), "winner")
    return sharded_join(
        content_df, groups, ["digest", "content"], ["key"], hot_keys, "left"
    ).drop("content")


def _aggregate_by_content(content_df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with its ``digest``, ``winner`` and ``group_size``."""
    # Salt by partition id so that the partial aggregation fully deduplicates each partition before the shuffle.
    salted_df = content_df.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = salted_df.groupBy("digest", "salt", "content").agg(
        F.expr("min(key) AS winner"), F.expr("count(*) AS group_size")
    )
    return partial_groups.groupBy("digest", "content").agg(
        F.expr("min(winner) AS winner"), F.expr("sum(group_size) AS group_size")
    )
