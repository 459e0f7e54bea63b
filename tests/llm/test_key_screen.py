from collections import Counter

import pytest

from metrogauge.llm.documents import join_on_key, with_row_key
from metrogauge.llm.key_screen import KeyScreen
from metrogauge.session import (
    BROADCAST_BYTES_CONF,
    BROADCAST_ROWS_CONF,
    temporary_settings,
)

LIMITS_BY_JOIN_STRATEGY = {
    "broadcast": {},
    "screened": {BROADCAST_ROWS_CONF: 1},
    "shuffled": {BROADCAST_ROWS_CONF: 1, BROADCAST_BYTES_CONF: 1},
}


def make_keyed_df(spark, num_rows):
    return with_row_key(spark.range(num_rows), "id")


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = make_keyed_df(spark, 50_000)
    candidates, non_matches = KeyScreen.of(df.filter("key.id % 5 = 0")).split(df)
    candidates, non_matches = (
        [row.id for row in split_df.select("key.id").collect()]
        for split_df in (candidates, non_matches)
    )
    assert sorted(candidates + non_matches) == list(range(50_000))
    assert set(candidates) >= set(range(0, 50_000, 5))
    assert len(candidates) < 10_000 + 400


def test_filter_size_stays_within_broadcast_limit(spark):
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: 8192}):
        key_filter = KeyScreen.of(make_keyed_df(spark, 20_000))
        assert key_filter.bitmaps.selectExpr("sum(length(bitmap))").first()[0] == 8192
        assert KeyScreen.of(make_keyed_df(spark, 30_000)) is None


def test_empty_filter_matches_no_rows(spark):
    candidates_df, non_matches_df = KeyScreen.of(make_keyed_df(spark, 0)).split(
        make_keyed_df(spark, 10)
    )
    assert (candidates_df.count(), non_matches_df.count()) == (0, 10)


def test_false_positives_do_not_drop_rows_from_anti_join(spark):
    df = make_keyed_df(spark, 20_000)
    with temporary_settings(spark, {BROADCAST_BYTES_CONF: 4096}):
        unmatched_df = join_on_key(
            df, df.filter("key.id % 2 = 0").select("key"), "left_anti"
        )
        assert sorted(
            row.id for row in unmatched_df.select("key.id").collect()
        ) == list(range(1, 20_000, 2))


@pytest.mark.parametrize(
    "limits", LIMITS_BY_JOIN_STRATEGY.values(), ids=LIMITS_BY_JOIN_STRATEGY
)
def test_join_strategies_handle_null_ids_duplicate_ids_and_column_name_collisions(
    spark, limits
):
    ids = [None, None, 1, 1, 1, 2, 3]
    df = with_row_key(
        spark.createDataFrame(
            [(i, "x", 7) for i in ids], "id long, bitmap string, block int"
        ),
        "id",
    )
    duplicates_df = df.filter("key.copy > 0").selectExpr("key", "key.copy AS mark")
    with temporary_settings(spark, limits):
        left_join_rows = (
            join_on_key(df, duplicates_df, "left").select("row.id", "mark").collect()
        )
        anti_join_rows = (
            join_on_key(df, duplicates_df, "left_anti").select("row.*").collect()
        )
    expected = [
        (None, None),
        (None, 1),
        (1, None),
        (1, 1),
        (1, 2),
        (2, None),
        (3, None),
    ]
    assert Counter(map(tuple, left_join_rows)) == Counter(expected)
    assert Counter(map(tuple, anti_join_rows)) == Counter(
        (i, "x", 7) for i in (None, 1, 2, 3)
    )
