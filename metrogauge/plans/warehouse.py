"""Warehouse table definitions and the setup job."""

import logging
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from metrogauge.metrics.metros import deduplicate_metros
from metrogauge.operators.checks import log_findings
from metrogauge.operators.panel import METRO_YEAR_KEY
from metrogauge.session import scratch_folder
from metrogauge.sources.metro_list import parse_metro_list, get_rejected_lines
from metrogauge.sources.table import Table
from metrogauge.sources.wage_columns import with_widest_types
from metrogauge.sources.wage_files import FILE_KEY, TYPED_COLUMNS

logger = logging.getLogger(__name__)

_METRO_YEAR_DDL = "area string, code bigint, year bigint"
_FILE_KEY_DDL = "cbsa_code bigint, year bigint, quarter bigint"

DIM_METRO_SCHEMA = "line_no bigint, code bigint, area string, title string"
WAGE_MANIFEST_SCHEMA = f"file_name string, area_id string, {_FILE_KEY_DDL}"
WAGE_LAKE_SCHEMA = f"{_FILE_KEY_DDL}, row_no bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in TYPED_COLUMNS.items()
)
SEEN_WAGE_FILES_SCHEMA = (
    "file_name string, file_bytes bigint, modified bigint, in_lake boolean"
)
WAGE_PROBLEMS_SCHEMA = "file_name string, problem string"
PERMIT_CACHE_SCHEMA = """
    year bigint, month bigint, source string, file_path string, row_no bigint, csa bigint, cbsa bigint,
    metro_name string, total_units bigint, units_1 bigint, units_2 bigint, units_3_4 bigint,
    units_5_plus bigint, structures_5_plus bigint, coverage_pct double"""
PERMIT_PROBLEMS_SCHEMA = "file_path string, line_no bigint, problem string"
ANNUAL_WAGES_SCHEMA = f"{_METRO_YEAR_DDL}, total_wages bigint, real_total_wages double, change_real_wage double"
WAGE_STORE_SCHEMA = f"{ANNUAL_WAGES_SCHEMA}, compared_year bigint, quarters array<bigint>, price_factor double"
PERMIT_STORE_SCHEMA = f"{_METRO_YEAR_DDL}, total_permits double, change_permit double, compared_year bigint"
ANNUAL_METRICS_SCHEMA = f"""
    {ANNUAL_WAGES_SCHEMA}, total_permits double, change_permit double, wage_index double, permit_index double,
    zoning_pressure double"""
CUMULATIVE_METRICS_SCHEMA = f"""
    {_METRO_YEAR_DDL}, real_total_wages double, total_permits double, base_wage double, base_permits double,
    cumul_wage_index double, cumul_permit_index double, structural_gap double, base_year bigint"""
WAGES_METRICS_SCHEMA = f"{_METRO_YEAR_DDL}, quarter bigint, total_wages bigint"
PERMITS_METRICS_SCHEMA = f"{_METRO_YEAR_DDL}, quarter bigint, month bigint, total_permits bigint, batch_no bigint"
STALE_YEARS_SCHEMA = "code bigint, year bigint, cause string"
PERMIT_CORRECTIONS_SCHEMA = "code bigint, year bigint, month bigint, total_permits bigint, batch_no bigint, stage_id bigint"
CHECKED_METRICS_SCHEMA = (
    "metric string, code bigint, year bigint, published_value double"
)
QUARANTINE_SCHEMA = (
    "metric string, code bigint, year bigint, raw_value double, reason string"
)
REQUEST_RESULTS_SCHEMA = f"""
    request_id bigint, {_METRO_YEAR_DDL}, base_year bigint, real_total_wages double, total_permits double,
    zoning_pressure double, structural_gap double"""
ABSENT_SOURCES_SCHEMA = "source string, code bigint, year bigint, period bigint"
LATEST_PERMITS_SCHEMA = """
    code bigint, year bigint, month bigint, area string, total_permits bigint, stage_id bigint,
    staged_at timestamp_ntz, corrections bigint"""
READY_QUARTERS_SCHEMA = """
    code bigint, year bigint, quarter bigint, wages_at timestamp_ntz, permits_at timestamp_ntz,
    ready_at timestamp_ntz, waited_for string"""
WAGE_DELIVERIES_SCHEMA = f"""
    arrival_year bigint, week_start date, {_FILE_KEY_DDL}, block bigint, delivered_rows bigint,
    rows_seen bigint, is_late boolean"""
WEEKLY_ARRIVALS_SCHEMA = "week_start date, delivered_rows bigint, distinct_rows bigint, files bigint, late_files bigint"
PERMIT_ALERTS_SCHEMA = """
    cbsa bigint, year bigint, month bigint, total_permits bigint, history_months bigint, history_mean double"""


class Warehouse:
    """All tables under one ``root`` directory. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables: dict[str, Table] = {}

        self.dim_metro = self._table("dim_metro", DIM_METRO_SCHEMA, ["code"])

        # Ingested sources. The lake is partitioned by quarter and sorted by metro within each partition: partitioning
        # by metro too would create millions of small files. Its schema evolves to add a column for each new header.
        self.wage_manifest = self._table(
            "wage_manifest", WAGE_MANIFEST_SCHEMA, FILE_KEY
        )
        self.wage_lake = self._table(
            "wage_lake", WAGE_LAKE_SCHEMA, FILE_KEY, ["year", "quarter"], ["row_no"]
        )
        self.wage_problems = self._table(
            "wage_problems", WAGE_PROBLEMS_SCHEMA, ["file_name"]
        )
        self.seen_wage_files = self._table(
            "seen_wage_files", SEEN_WAGE_FILES_SCHEMA, ["file_name"]
        )
        self.permit_cache = self._table(
            "permit_cache",
            PERMIT_CACHE_SCHEMA,
            ["year", "month"],
            ["year"],
            ["cbsa", "row_no"],
        )
        self.permit_problems = self._table(
            "permit_problems", PERMIT_PROBLEMS_SCHEMA, ["file_path"]
        )

        # Derived stores, so later runs need not reread the sources. Each row records the year its growth is computed
        # against, and wage rows also record the quarters and prices used.
        self.annual_wages = self._yearly("annual_wages", WAGE_STORE_SCHEMA)
        self.annual_permits = self._yearly("annual_permits", PERMIT_STORE_SCHEMA)

        # Years invalidated by a change, and corrections that persist across rebuilds.
        self.stale_wages = self._table(
            "stale_wages", STALE_YEARS_SCHEMA, [*METRO_YEAR_KEY, "cause"]
        )
        self.stale_permits = self._table(
            "stale_permits", STALE_YEARS_SCHEMA, [*METRO_YEAR_KEY, "cause"]
        )
        self.permit_corrections = self._yearly(
            "permit_corrections", PERMIT_CORRECTIONS_SCHEMA, "month"
        )

        # Published results.
        self.annual_metrics = self._yearly("annual_metrics", ANNUAL_METRICS_SCHEMA)
        self.cumulative_metrics = self._yearly(
            "cumulative_metrics", CUMULATIVE_METRICS_SCHEMA
        )
        self.wages_metrics = self._yearly(
            "wages_metrics", WAGES_METRICS_SCHEMA, "quarter"
        )
        self.permits_metrics = self._yearly(
            "permits_metrics", PERMITS_METRICS_SCHEMA, "quarter", "month"
        )

        # Results published only after validation, and the validation failures.
        self.checked_metrics = self._table(
            "checked_metrics",
            CHECKED_METRICS_SCHEMA,
            [*METRO_YEAR_KEY, "metric"],
            ["year"],
        )
        self.quarantine = self._table(
            "quarantine", QUARANTINE_SCHEMA, [*METRO_YEAR_KEY, "metric"], ["year"]
        )
        self.request_results = self._table(
            "request_results",
            REQUEST_RESULTS_SCHEMA,
            ["request_id"],
            [],
            METRO_YEAR_KEY,
        )
        self.absent_sources = self._table(
            "absent_sources",
            ABSENT_SOURCES_SCHEMA,
            ["source", *METRO_YEAR_KEY, "period"],
        )

        # Results of the streaming jobs.
        self.live_metrics = self._yearly("live_metrics", ANNUAL_METRICS_SCHEMA)
        self.latest_permits = self._yearly(
            "latest_permits", LATEST_PERMITS_SCHEMA, "month"
        )
        self.ready_quarters = self._yearly(
            "ready_quarters", READY_QUARTERS_SCHEMA, "quarter"
        )
        delivery_key = ["arrival_year", "week_start", *FILE_KEY, "block"]
        self.wage_deliveries = self._table(
            "wage_deliveries", WAGE_DELIVERIES_SCHEMA, delivery_key, ["arrival_year"]
        )
        self.weekly_arrivals = self._table(
            "weekly_arrivals", WEEKLY_ARRIVALS_SCHEMA, ["week_start"]
        )
        self.permit_alerts = self._table(
            "permit_alerts", PERMIT_ALERTS_SCHEMA, ["cbsa", "year"], ["year"]
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch storage."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def archive(self) -> Self:
        """Return the archive warehouse, which has the same tables for metros removed from the metro list."""
        return type(self)(self.spark, f"{self.root}/archive")

    def _table(self, name: str, schema: str, *layout: list[str]) -> Table:
        self.tables[name] = Table(self.spark, f"{self.root}/{name}", schema, *layout)
        return self.tables[name]

    def _yearly(self, name: str, schema: str, *period_columns: str) -> Table:
        return self._table(name, schema, [*METRO_YEAR_KEY, *period_columns], ["year"])

    def metros(self) -> DataFrame:
        """Return the metro dimension deduplicated by code, as required by ``Study``."""
        return deduplicate_metros(self.dim_metro.read())

    def result_tables(self) -> tuple[Table, ...]:
        return (
            self.annual_metrics,
            self.cumulative_metrics,
            self.wages_metrics,
            self.permits_metrics,
        )

    def create_result_tables(self) -> None:
        for table in self.result_tables():
            table.create_if_absent()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name, table in self.tables.items():
            with_widest_types(table.read()).createOrReplaceTempView(name)


def build_warehouse(warehouse: Warehouse, metro_list_lines: DataFrame) -> int:
    """Overwrite the metro dimension, create any missing result tables, and return the number of rows loaded."""
    log_findings(
        get_rejected_lines(metro_list_lines),
        "lines of the metro list that cannot be loaded",
    )
    warehouse.dim_metro.overwrite(parse_metro_list(metro_list_lines))
    row_count = warehouse.dim_metro.read().count()
    logger.info("The metro dimension has %d rows.", row_count)
    warehouse.create_result_tables()
    return row_count
