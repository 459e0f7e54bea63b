from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from metrogauge import DataError
from metrogauge.operators.checks import with_row_assertion
from metrogauge.session import (
    BROADCAST_ROWS_CONF,
    TABLE_BUCKETS_CONF,
    temporary_settings,
)
from metrogauge.sources.table import Table
from tests.builders import make_df
from tests.support import find_orphaned_partitions, crash_at, rows_of

SCHEMA = "code bigint, year bigint, v string"
EXISTING_ROWS = [(1, 2014, "a"), (2, 2014, "b"), (9, 2016, "z")]
NEW_ROWS = [(1, 2014, "c"), (1, 2014, "d"), (3, 2015, None)]


@pytest.fixture
def empty(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, ["code", "year"], ["year"])


@pytest.fixture
def stored(spark, empty):
    empty.append(make_df(spark, SCHEMA, EXISTING_ROWS))
    return empty


def test_read_missing_table_returns_empty_df_with_schema(empty):
    assert empty.read().dtypes == [
        ("code", "bigint"),
        ("year", "bigint"),
        ("v", "string"),
    ]
    assert empty.read().count() == 0
    assert not Path(empty.path).exists()


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_replace_keys_preserves_source_duplicates_and_unmatched_keys(
    spark, stored, broadcast_rows
):
    for _ in range(2):
        with temporary_settings(spark, {BROADCAST_ROWS_CONF: broadcast_rows}):
            stored.replace_keys(make_df(spark, SCHEMA, NEW_ROWS))
        assert rows_of(stored.read()) == sorted(NEW_ROWS + EXISTING_ROWS[1:])


@pytest.mark.parametrize(
    "change", [Table.upsert, Table.replace_keys, Table.remove_keys]
)
def test_single_key_change_rewrites_only_one_bucket(spark, empty, change):
    with temporary_settings(spark, {TABLE_BUCKETS_CONF: 4}):
        empty.upsert(
            spark.range(80).selectExpr(
                "id % 40 AS code", "2020 + id DIV 40 AS year", "'' AS v"
            )
        )
    before = set(empty.snapshot().folders)
    change(empty, make_df(spark, "code int, year int, v string", [(15, 2020, "new")]))
    after = set(empty.snapshot().folders)
    assert (len(before), len(before - after), len(after - before)) == (8, 1, 1)
    expected = [
        (code, "new" * (code == 15))
        for code in range(40)
        if code != 15 or change is not Table.remove_keys
    ]
    assert rows_of(empty.read().filter("year = 2020"), "code", "v") == expected


def test_upsert_supports_null_partition_value(spark, empty):
    for value in "ab":
        empty.upsert(make_df(spark, SCHEMA, [(1, None, value)]))
    assert rows_of(empty.read()) == [(1, None, "b")]


def test_upsert_deduplicates_existing_rows_in_all_partitions(spark, stored):
    stored.append(
        make_df(spark, SCHEMA, [(1, 2014, "y"), (2, 2014, "z"), (9, 2016, "z")])
    )
    stored.upsert(make_df(spark, SCHEMA, [(2, 2014, None)]))
    assert rows_of(stored.read()) == [(1, 2014, "y"), (2, 2014, None), (9, 2016, "z")]


def test_failed_upsert_does_not_evolve_schema(spark, stored):
    snapshot_before = stored.snapshot()
    updates_df = spark.range(9).selectExpr("id AS code", "2014 AS year", "0.5D AS w")
    with pytest.raises(SparkRuntimeException):
        stored.upsert(with_row_assertion(updates_df, "code < 8", "'stop'"))
    assert stored.snapshot() == snapshot_before


def test_replace_keys_preserves_unaffected_partitions_and_earlier_reads(spark, stored):
    before_df = stored.read()
    stored.replace_keys(make_df(spark, SCHEMA, NEW_ROWS))
    shared_files = set(before_df.inputFiles()) & set(stored.read().inputFiles())
    assert [Path(path).parents[1].name for path in shared_files] == ["year=2016"]
    assert find_orphaned_partitions(stored) == ["year=2014/bucket=0"]
    assert rows_of(before_df) == EXISTING_ROWS


def test_read_prunes_partitions(stored):
    assert [
        Path(path).parents[1].name
        for path in stored.read(year=[2016, 2017]).inputFiles()
    ] == ["year=2016"]
    assert rows_of(stored.read(year=[])) == []


def test_keys_can_be_removed_without_replacement(spark, stored):
    stored.replace_keys(
        make_df(spark, SCHEMA, []),
        also_remove=make_df(spark, SCHEMA, EXISTING_ROWS[1:]),
    )
    assert rows_of(stored.read()) == EXISTING_ROWS[:1]


def test_upsert_keeps_latest_row_and_matches_columns_by_name(spark, stored):
    updates_df = make_df(
        spark,
        "n int, year int, code int, w double",
        [(2, 2014, 1, 0.5), (1, 2014, 1, 9.0)],
    )
    stored.upsert(updates_df, sequence="n")
    assert stored.read().dtypes == [
        ("code", "bigint"),
        ("year", "bigint"),
        ("v", "string"),
        ("w", "double"),
    ]
    assert rows_of(stored.read()) == [
        (1, 2014, None, 0.5),
        (2, 2014, "b", None),
        (9, 2016, "z", None),
    ]


def test_upsert_evolves_schema_on_empty_batch(spark, stored):
    stored.upsert(make_df(spark, "code int, year int, w double", []))
    assert rows_of(stored.read()) == [(*row, None) for row in EXISTING_ROWS]


def test_writes_reject_missing_required_columns(spark, empty):
    with pytest.raises(DataError, match="year"):
        empty.upsert(make_df(spark, "code bigint", [(1,)]))
    with pytest.raises(DataError, match="'v'"):
        empty.append(make_df(spark, "code bigint, year bigint", [(1, 2)]))


def test_files_are_sorted_by_key(spark, empty):
    empty.append(
        spark.range(200).selectExpr(
            "pmod(id * 77, 200) AS code", "2020 AS year", "'' AS v"
        )
    )
    (path,) = Path(empty.path).rglob("*.parquet")
    assert pq.ParquetFile(path).read()["code"].to_pylist() == list(range(200))


def test_empty_batch_does_not_create_new_version(spark, stored):
    stored.replace_keys(make_df(spark, SCHEMA, []))
    stored.create_if_absent()
    assert stored.snapshot().version == 1


def test_failed_job_leaves_table_unchanged(spark, stored):
    updates_df = spark.range(100).selectExpr("id AS code", "2014 AS year", "'new' AS v")
    with pytest.raises(SparkRuntimeException):
        stored.replace_keys(with_row_assertion(updates_df, "code < 99", "'stop'"))
    assert rows_of(stored.read()) == EXISTING_ROWS


def test_read_ignores_uncommitted_files_after_crash(spark, stored):
    with crash_at(stored), pytest.raises(InterruptedError):
        stored.replace_keys(make_df(spark, SCHEMA, NEW_ROWS))
    assert rows_of(stored.read()) == EXISTING_ROWS
    assert find_orphaned_partitions(stored) == [
        "year=2014/bucket=0",
        "year=2015/bucket=0",
    ]


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, stored, monkeypatch):
    stale_snapshot = stored.snapshot()
    stored.append(make_df(spark, SCHEMA, NEW_ROWS))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(Table, "snapshot", lambda _: stale_snapshot)
        stored.overwrite(make_df(spark, SCHEMA, []))
    assert stored.read().count() == 6
