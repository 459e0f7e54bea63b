"""Test that ingesting and replacing rows avoid unnecessary shuffles without losing data."""

import itertools

import pytest
from pyspark.sql import functions as F

from metrogauge.operators.skew import (
    anti_join_by_bitmask,
    repartition_balanced,
    apply_bloom_filter,
)
from metrogauge.plans.backfill import ingest_new_rows
from metrogauge.session import (
    BROADCAST_ROWS_CONF,
    ROWS_PER_TASK_CONF,
    temporary_settings,
)
from metrogauge.sources.table import Table
from tests.builders import make_df, permit_row, table, wage_row
from tests.support import rows_of

WAGE_ROWS = [
    wage_row(code, 2020, 1, n, row_no=n) for code in range(200) for n in range(20)
]
PERMIT_ROWS = [permit_row(code, 2020, 1, 1) for code in range(4000)]


@pytest.fixture
def shuffled_by(spark, request):
    """Return a function that counts the shuffle records a step writes with auto-broadcast disabled."""

    def count_shuffle_records(step):
        context = spark.sparkContext
        job_group = request.node.nodeid
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with temporary_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
            ):
                step()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        status_store = context._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
        return sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )

    return count_shuffle_records


def land_test_rows(warehouse, wage_rows=(), permit_rows=()):
    spark = warehouse.spark
    return ingest_new_rows(
        warehouse,
        table(spark, "wage_rows", wage_rows),
        table(spark, "permit_rows", permit_rows),
    )


def test_initial_load_is_shuffled_once(warehouse, shuffled_by):
    assert (
        0
        < shuffled_by(lambda: land_test_rows(warehouse, WAGE_ROWS + WAGE_ROWS[:50]))
        < 1.1 * len(WAGE_ROWS)
    )
    assert rows_of(warehouse.wage_lake.read()) == [row[:-1] for row in WAGE_ROWS]


def test_late_row_does_not_shuffle_existing_rows_from_same_file(warehouse, shuffled_by):
    land_test_rows(warehouse, permit_rows=PERMIT_ROWS[1:])
    assert (
        0
        < shuffled_by(lambda: land_test_rows(warehouse, permit_rows=PERMIT_ROWS[:2]))
        < 100
    )
    assert rows_of(warehouse.permit_cache.read(), "cbsa") == [
        (code,) for code in range(4000)
    ]


def test_redelivered_rows_with_narrower_key_types_are_deduplicated(spark, warehouse):
    land_test_rows(warehouse, WAGE_ROWS[:40])
    int_casts = {
        name: F.col(name).cast("int")
        for name in ("cbsa_code", "year", "quarter", "row_no")
    }
    redelivered_df = table(spark, "wage_rows", WAGE_ROWS[:41]).withColumns(int_casts)
    assert ingest_new_rows(
        warehouse, redelivered_df, table(spark, "permit_rows", [])
    ) == (1, 0)


def test_replacing_many_periods_shuffles_existing_rows_once(
    spark, tmp_path, shuffled_by
):
    keys = ["code", "year", "month"]
    target = Table(
        spark,
        str(tmp_path),
        "code bigint, year bigint, month bigint, v bigint",
        keys,
        ["year"],
    )
    df = spark.range(6000).selectExpr(
        "id DIV 120 AS code", "id DIV 12 % 10 AS year", "id % 12 AS month", "0 AS v"
    )
    target.append(df)
    with temporary_settings(spark, {BROADCAST_ROWS_CONF: 100}):
        assert (
            0
            < shuffled_by(
                lambda: target.replace_keys(
                    df.filter("code < 9").withColumn("v", F.lit(1))
                )
            )
            < 9000
        )
    assert rows_of(target.read()) == rows_of(df, *keys, "int(code < 9)")


def test_repartition_balanced_spreads_rows_evenly_and_colocates_duplicates(spark):
    df = spark.range(4000).selectExpr(
        "id", "IF(id < 3000, 7, nullif(id % 3, 0)) AS kind"
    )
    with temporary_settings(spark, {ROWS_PER_TASK_CONF: 5}):
        balanced_df = repartition_balanced(df.union(df), ["kind"], ["id"]).distinct()
    assert rows_of(balanced_df, "id", "kind") == rows_of(df)
    sizes = [
        size for (size,) in rows_of(balanced_df.groupBy("_slice").count(), "count")
    ]
    assert len(sizes) == 8 and max(sizes) < 600


@pytest.mark.parametrize(("words", "most"), [(0, 5000), (3, 5000), (1000, 110)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    hashes_df = spark.range(0, 5000, 50).select(F.xxhash64("id"))
    with temporary_settings(spark, {BROADCAST_ROWS_CONF: words}):
        candidate_ids = [
            n
            for (n,) in rows_of(
                apply_bloom_filter(spark.range(5000), F.xxhash64("id"), hashes_df)
            )
        ]
    assert set(range(0, 5000, 50)) <= set(candidate_ids)
    assert len(candidate_ids) == len(set(candidate_ids)) <= most


@pytest.mark.parametrize("periods", [1, 63, 64, 511])
def test_bitmask_anti_join_matches_left_anti_join(spark, periods):
    keys = list(itertools.product([None, 1, 2, 3], [None, *range(periods)]))
    df = make_df(spark, "code bigint, period bigint", 2 * [*keys, (4, 0), (1, 999)])
    exclude_df = make_df(
        spark, "code bigint, period bigint", keys[: 2 * periods + 2] + keys[::3]
    )
    assert rows_of(anti_join_by_bitmask(df, exclude_df, "code")) == rows_of(
        df.join(exclude_df, df.columns, "left_anti")
    )


def test_bitmask_anti_join_returns_none_for_too_many_periods_or_keys(spark):
    keys_df = spark.range(513).selectExpr("id AS many", "0 AS one")
    assert anti_join_by_bitmask(keys_df, keys_df, "one") is None
    with temporary_settings(spark, {BROADCAST_ROWS_CONF: 512}):
        assert anti_join_by_bitmask(keys_df, keys_df, "many") is None
