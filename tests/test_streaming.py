"""Test the streaming jobs with late, duplicate and out-of-order data, restarting after each input batch."""

import os
import uuid
from datetime import date, datetime
from math import inf

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metrogauge import Study
from metrogauge.plans.lake import get_file_statuses
from metrogauge.session import temporary_settings
from metrogauge.sources.folders import read_wage_folder
from metrogauge.streaming import ingest, mart, monitors
from metrogauge.streaming.runner import StreamRunner, read_feed
from tests.builders import (
    DEFAULT_TIMESTAMP,
    metros,
    permit_row,
    staged_row,
    wage_csv,
    wage_row,
    write_files,
)
from tests.odd_data import to_arrow_table
from tests.support import crash_at, rows_of


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(tmp_path / "progress", state_partitions=2)


@pytest.fixture
def deliver(spark, warehouse, runner, tmp_path):
    """Return a function that writes rows to the named feeds and runs a job until all available data is processed."""

    def write_and_run(job, *args, **feeds):
        for name, rows in feeds.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(name, rows), tmp_path / name / f"{uuid.uuid4()}.parquet"
            )
        streams = [read_feed(spark, name, tmp_path / name) for name in feeds]
        job(warehouse, *args, *streams, runner).awaitTermination()

    return write_and_run


def test_landed_files_are_ingested_exactly_once(spark, warehouse, runner, tmp_path):
    def ingest_files(texts):
        ingest.ingest_wage_folder(
            warehouse, write_files(tmp_path / "landing", texts), None, runner
        ).awaitTermination()

    with crash_at(warehouse.wage_lake, after_commit=True), pytest.raises(
        StreamingQueryException
    ):
        ingest_files({"C1001_2020_1.csv": wage_csv(1, 2), "C1001_2020_2.csv": "<html>"})
    ingest_files({"C1001_2020_3.csv": wage_csv(3), "notes.txt": "hello"})
    assert rows_of(warehouse.wage_lake.read(), "quarter", "total_qtrly_wages") == [
        (1, 1),
        (1, 2),
        (3, 3),
    ]
    rejected_files = rows_of(warehouse.wage_problems.read())
    assert rejected_files == [
        ("C1001_2020_2.csv", "missing_columns"),
        ("notes.txt", "bad_name"),
    ]
    landed_df = read_wage_folder(
        spark, write_files(tmp_path / "landing", {"C1001_2020_4.csv": wage_csv(4)})
    )
    statuses = [
        status
        for _, status in rows_of(
            get_file_statuses(warehouse, landed_df), "file_name", "status"
        )
    ]
    assert statuses == ["written", "failed", "written", "pending", "ignored"]


def test_wage_file_feed_replay_is_idempotent(warehouse, deliver):
    with crash_at(warehouse.wage_lake, after_commit=True), pytest.raises(
        StreamingQueryException
    ):
        deliver(
            ingest.ingest_wage_files,
            wage_files=[("C1001_2020_1.csv", DEFAULT_TIMESTAMP, wage_csv(1, 2))],
        )
    deliver(
        ingest.ingest_wage_files,
        wage_files=[("C1001_2020_3.csv", DEFAULT_TIMESTAMP, wage_csv(3))],
    )
    assert rows_of(warehouse.wage_lake.read(), "quarter", "total_qtrly_wages") == [
        (1, 1),
        (1, 2),
        (3, 3),
    ]


def test_empty_landed_file_is_marked_failed(spark, warehouse, runner, tmp_path):
    folder = write_files(tmp_path / "landing", {"C1001_2020_1.csv": ""})
    ingest.ingest_wage_folder(warehouse, folder, None, runner).awaitTermination()
    assert rows_of(warehouse.wage_problems.read()) == [("C1001_2020_1.csv", "empty")]
    assert rows_of(
        get_file_statuses(warehouse, read_wage_folder(spark, folder)), "status"
    ) == [("failed",)]


def test_state_store_uses_rocksdb_and_upsert_does_not_rewrite_other_years(
    warehouse, runner, deliver
):
    deliver(ingest.track_corrections, staged_permits=[staged_row(1, 1, 2020, 1, 5)])
    initial_files = set(warehouse.latest_permits.read().inputFiles())
    deliver(ingest.track_corrections, staged_permits=[staged_row(2, 2, 2021, 1, 5)])
    assert initial_files < set(warehouse.latest_permits.read().inputFiles())
    assert list(runner.checkpoint.rglob("*.changelog"))


def test_file_with_old_modification_time_is_processed(spark, runner, tmp_path):
    processed_rows = []
    for name, mtime in (("new.csv", 2e9), ("old.csv", 1e9)):
        folder = write_files(tmp_path / "landing", {})
        pq.write_table(
            to_arrow_table("wage_files", [(name, DEFAULT_TIMESTAMP, "text")]),
            f"{folder}/{name}.parquet",
        )
        os.utime(f"{folder}/{name}.parquet", (mtime, mtime))
        files_df = read_feed(spark, "wage_files", folder).drop("landed_at")
        runner.start(
            files_df, lambda batch_df: processed_rows.extend(rows_of(batch_df))
        ).awaitTermination()
    assert processed_rows == [("new.csv", "text"), ("old.csv", "text")]


def test_late_and_duplicate_corrections_do_not_overwrite_or_double_count(
    warehouse, deliver
):
    newer_row = staged_row(1, 1, 2020, 1, None, at=datetime(2022, 1, 1))
    older_row = staged_row(2, 1, 2020, 1, 5, at=datetime(2021, 1, 1))
    with crash_at(warehouse.latest_permits, after_commit=True), pytest.raises(
        StreamingQueryException
    ):
        deliver(ingest.track_corrections, staged_permits=[newer_row])
    deliver(ingest.track_corrections, staged_permits=[older_row, newer_row])
    assert rows_of(
        warehouse.latest_permits.read(), "stage_id", "total_permits", "corrections"
    ) == [(1, None, 2)]


def test_late_row_with_lower_row_number_updates_its_year_and_next_year(
    spark, warehouse, deliver
):
    def read_metrics():
        return rows_of(
            warehouse.live_metrics.read(),
            "code",
            "year",
            "total_wages",
            "zoning_pressure",
        )

    study = Study(metros(spark, 1, 2), [2030, 2031])
    no_data_rows = [(2, 2030, 0, None), (2, 2031, 0, None)]
    wage_rows = [
        wage_row(1, 2030, 1, 100, row_no=5),
        wage_row(1, 2031, 1, 200),
        wage_row(9, 2031, 1, 1),
    ]
    deliver(
        mart.maintain_annual_metrics,
        study,
        wage_rows=wage_rows,
        permit_rows=[permit_row(1, 2030, 1, 10)],
    )
    assert read_metrics() == [(1, 2030, 100, None), (1, 2031, 200, inf), *no_data_rows]
    wage_rows += [
        wage_row(1, 2030, 1, 50, row_no=2),
        wage_row(1, 2031, 1, 999, row_no=7),
    ]
    deliver(
        mart.maintain_annual_metrics,
        study,
        wage_rows=wage_rows,
        permit_rows=[permit_row(1, 2031, 12, 20)],
    )
    assert read_metrics() == [(1, 2030, 50, None), (1, 2031, 200, 2), *no_data_rows]


def test_quarter_is_ready_once_all_inputs_arrive(warehouse, deliver):
    early = datetime(2020, 5, 1)
    wages_at = datetime(2020, 9, 1)
    late = datetime(2024, 1, 1)
    permit_rows = [permit_row(1, 2020, month, None, at=early) for month in (1, 2, 2, 4)]
    deliver(
        monitors.announce_ready_quarters,
        wage_rows=[wage_row(1, 2020, 1, 5, at=wages_at)],
        permit_rows=permit_rows,
    )
    assert warehouse.ready_quarters.read().count() == 0
    deliver(
        monitors.announce_ready_quarters,
        wage_rows=[],
        permit_rows=[permit_row(1, 2020, 3, 1, at=late)],
    )
    assert rows_of(warehouse.ready_quarters.read()) == [
        (1, 2020, 1, wages_at, late, late, "permits")
    ]
    deliver(
        monitors.announce_ready_quarters,
        wage_rows=[],
        permit_rows=[permit_row(1, 2020, 3, 1, 9, at=early)],
    )
    assert rows_of(warehouse.ready_quarters.read()) == [
        (1, 2020, 1, wages_at, early, wages_at, "wages")
    ]


def test_arrival_counts_are_independent_of_session_time_zone(spark, warehouse, deliver):
    on_time = datetime(2020, 9, 30, 23, 59)
    late = datetime(2020, 10, 4, 23, 59)
    rows = [
        wage_row(1, 2020, 1, 5, row_no, at=on_time) for row_no in (-1, 0, 63, 64, 127)
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        deliver(monitors.monitor_arrivals, wage_rows=rows)
        deliver(
            monitors.monitor_arrivals,
            wage_rows=[*rows[:2], wage_row(2, 2020, 1, 5, at=late)],
        )
    assert rows_of(warehouse.weekly_arrivals.read()) == [
        (date(2020, 9, 28), 8, 6, 2, 1)
    ]


def test_late_rows_trigger_and_retract_alerts(warehouse, deliver):
    history = [permit_row(1, 2019, month, 100) for month in range(7, 13)]
    deliver(
        monitors.alert_on_permit_drops,
        permit_rows=[*history[1:], permit_row(1, 2020, 2, 49)],
    )
    assert warehouse.permit_alerts.read().count() == 0
    deliver(monitors.alert_on_permit_drops, permit_rows=history[:1])
    assert rows_of(warehouse.permit_alerts.read()) == [(1, 2020, 2, 49, 6, 100)]
    deliver(
        monitors.alert_on_permit_drops,
        permit_rows=[permit_row(1, 2020, 2, 50, row_no=0)],
    )
    assert warehouse.permit_alerts.read().count() == 0
