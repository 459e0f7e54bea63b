"""Streaming monitors for data completeness, arrival metrics and sharp drops in permits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrogauge.functions.columns import columns
from metrogauge.functions.periods import QUARTER_OF_MONTH, QUARTER_SERIAL
from metrogauge.metrics.permits import select_area_totals
from metrogauge.operators.panel import compute_yearly_totals
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import materialize
from metrogauge.sources.wage_files import FILE_KEY, TOTAL_LEVEL
from metrogauge.streaming.runner import StreamRunner

# A wage file is late if it arrives at least this many calendar quarters after the quarter it covers.
LATE_AFTER_QUARTERS = 3

# A month below half its trailing 12-month mean raises an alert only if its history meets these minimums.
ALERT_MIN_MONTHS = 6
ALERT_MIN_MEAN = 10


def ready_quarters(wage_rows: DataFrame, permit_rows: DataFrame) -> DataFrame:
    """Return the metro quarters that have a wage total and all three permit months, and when each became complete.

    A stream-stream join would keep every row from both sides in state indefinitely. This aggregation keeps only four
    timestamps per quarter.
    """
    wages_df = wage_rows.filter(f"agglvl_code = {TOTAL_LEVEL}").selectExpr(
        "cbsa_code AS code", "year", "quarter", "0L AS part", "fetched_at"
    )
    permits_df = permit_rows.filter(
        "cbsa IS NOT NULL AND month BETWEEN 1 AND 12"
    ).selectExpr("cbsa", "year", QUARTER_OF_MONTH, "(month - 1) % 3 + 1", "fetched_at")
    arrival_cols = ["wages_at", "first_at", "second_at", "third_at"]
    aggs = columns(
        *[
            f"min(IF(part = {i}, fetched_at, NULL)) AS {name}"
            for i, name in enumerate(arrival_cols)
        ]
    )
    return (
        wages_df.union(permits_df)
        .groupBy("code", "year", "quarter")
        .agg(*aggs)
        .dropna(subset=arrival_cols)
        .selectExpr(
            "code",
            "year",
            "quarter",
            "wages_at",
            f"greatest({', '.join(arrival_cols[1:])}) AS permits_at",
        )
        .selectExpr("*", "greatest(wages_at, permits_at) AS ready_at")
        .selectExpr("*", "IF(permits_at > wages_at, 'permits', 'wages') AS waited_for")
    )


def announce_ready_quarters(
    warehouse: Warehouse,
    wage_rows: DataFrame,
    permit_rows: DataFrame,
    runner: StreamRunner,
) -> StreamingQuery:
    """Incrementally update the ``ready_quarters`` table."""
    return runner.start(
        ready_quarters(wage_rows, permit_rows), warehouse.ready_quarters.replace_keys
    )


def aggregate_weekly_deliveries(wage_rows: DataFrame) -> DataFrame:
    """Count delivered rows and build a bitmap of row numbers for each week, file and ``block`` of 64 row numbers.

    Rows with the same file and row number are duplicates, so the bitmaps give an exact distinct count with
    1/64 of the state needed to track each row.
    """
    df = wage_rows.selectExpr("*", "date(fetched_at) AS day").selectExpr(
        "*", "trunc(day, 'week') AS week_start", "shiftright(row_no, 6) AS block"
    )
    aggs = columns(
        "count(*) AS delivered_rows",
        "bit_or(shiftleft(1L, int(row_no & 63))) AS rows_seen",
        f"bool_or(year(day) * 4 + quarter(day) - {QUARTER_SERIAL} >= {LATE_AFTER_QUARTERS}) AS is_late",
    )
    blocks_df = df.groupBy("week_start", *FILE_KEY, "block").agg(*aggs)
    return blocks_df.selectExpr("bigint(year(week_start)) AS arrival_year", "*")


def roll_up_weekly_counts(deliveries_df: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_weekly_deliveries`` to one row per week."""
    file_aggs = columns(
        "sum(delivered_rows) AS delivered_rows",
        "sum(bit_count(rows_seen)) AS distinct_rows",
        "bool_or(is_late) AS is_late",
    )
    week_aggs = columns(
        "sum(delivered_rows) AS delivered_rows",
        "sum(distinct_rows) AS distinct_rows",
        "count(*) AS files",
        "count_if(is_late) AS late_files",
    )
    return (
        deliveries_df.groupBy("week_start", *FILE_KEY)
        .agg(*file_aggs)
        .groupBy("week_start")
        .agg(*week_aggs)
    )


def monitor_arrivals(
    warehouse: Warehouse, wage_rows: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update ``wage_deliveries`` and its rollup, ``weekly_arrivals``."""

    def write_batch(batch_df: DataFrame) -> None:
        written_df = warehouse.wage_deliveries.replace_keys(batch_df)
        # Safe to broadcast: one row per calendar week, regardless of batch size.
        weeks_df = F.broadcast(
            written_df.select("arrival_year", "week_start").distinct()
        )
        deliveries_df = warehouse.wage_deliveries.read().join(
            weeks_df, weeks_df.columns, "left_semi"
        )
        warehouse.weekly_arrivals.replace_keys(roll_up_weekly_counts(deliveries_df))

    return runner.start(aggregate_weekly_deliveries(wage_rows), write_batch)


def build_two_year_windows(permit_rows: DataFrame) -> DataFrame:
    """Build an array of 24 monthly ``totals`` per ``cbsa`` and ``year``, covering the previous and current year.

    Each row belongs to two windows, so a year's alerts can be computed from its own window alone.
    """
    monthly_df = select_area_totals(permit_rows).filter("period BETWEEN 1 AND 12")
    exploded_df = monthly_df.selectExpr(
        "*", "explode(array(0, 1)) AS ahead"
    ).selectExpr(
        "code AS cbsa",
        "year + ahead AS year",
        "period + 12 * (1 - ahead) AS period",
        "row_no",
        "total",
    )
    return compute_yearly_totals(
        exploded_df, range(1, 25), ["cbsa", "year"]
    ).selectExpr("cbsa", "year", "periods.total AS totals")


def detect_permit_drops(windows_df: DataFrame) -> DataFrame:
    """Return the months from ``build_two_year_windows`` whose permits are below half the trailing 12-month mean."""
    history = [f"totals[position + {offset}]" for offset in range(12)]
    history_sum = " + ".join(f"coalesce({total}, 0)" for total in history)
    history_months = " + ".join(f"bigint({total} IS NOT NULL)" for total in history)
    return (
        windows_df.selectExpr(
            "*", "posexplode(slice(totals, 13, 12)) AS (position, total_permits)"
        )
        # The generator blocks predicate pushdown, so the two long sums are not inlined into every filter.
        .selectExpr(
            "*",
            f"stack(1, {history_months}, {history_sum}) AS (history_months, history_sum)",
        )
        .selectExpr(
            "cbsa",
            "year",
            "position + 1L AS month",
            "total_permits",
            "history_months",
            "try_divide(history_sum, history_months) AS history_mean",
        )
        .filter(
            f"history_months >= {ALERT_MIN_MONTHS} AND history_mean >= {ALERT_MIN_MEAN}"
        )
        .filter("total_permits < history_mean / 2")
    )


def alert_on_permit_drops(
    warehouse: Warehouse, permit_rows: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally update ``permit_alerts``. A late-arriving row can raise or retract an alert."""

    def write_batch(batch_df: DataFrame) -> None:
        windows_df = materialize(batch_df)
        warehouse.permit_alerts.replace_keys(
            detect_permit_drops(windows_df), also_remove=windows_df
        )

    return runner.start(build_two_year_windows(permit_rows), write_batch)
