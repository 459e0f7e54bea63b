"""Builders for small document DataFrames. All text is synthetic test data."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "copy",
    "digest",
    "content",
    "size",
    "start",
    "rank",
    "verdict",
    "copies",
    "a.b",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS],
        F.expr("map(1, 2) AS winner")
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
