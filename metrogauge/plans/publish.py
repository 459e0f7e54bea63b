"""Publish the two marts and the two detail tables, and build reports across them."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns
from metrogauge.metrics import marts
from metrogauge.metrics.study import Series
from metrogauge.operators.panel import METRO_YEAR_KEY
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently
from metrogauge.sources.table import Table


@dataclass(frozen=True)
class PublishBatch:
    """Rows for each of the four published tables."""

    annual_metrics: DataFrame
    cumulative_metrics: DataFrame
    wages_metrics: DataFrame
    permits_metrics: DataFrame


def as_published(monthly_permits: DataFrame) -> DataFrame:
    """Convert monthly permits to the ``permits_metrics`` schema. Batch 0 marks uncorrected source values."""
    rows = monthly_permits.drop("found")
    return (
        rows
        if "batch_no" in rows.columns
        else rows.withColumn("batch_no", F.expr("0L"))
    )


def build_gap_rows(
    annual_wages: DataFrame, annual_permits: DataFrame, base_year: int
) -> DataFrame:
    """Rows of ``cumulative_metrics``. Each names its base year, as studies with different bases share the table."""
    return marts.cumulative_metrics(annual_wages, annual_permits, base_year).withColumn(
        "base_year", F.lit(base_year)
    )


def build_batch(wages: Series, permits: Series, base_year: int) -> PublishBatch:
    return PublishBatch(
        marts.annual_metrics(wages.annual, permits.annual),
        build_gap_rows(wages.annual, permits.annual, base_year),
        wages.detail,
        as_published(permits.detail),
    )


def publish(warehouse: Warehouse, batch: PublishBatch) -> dict[str, int]:
    """Upsert the batch into the published tables and return the number of rows written per table.

    Each table is written atomically, and a table with no rows in the batch is left unchanged. The four writes are
    independent, so a failure may leave the tables inconsistent; publishing again brings them back in sync.
    """

    def write_table(table: Table, rows: DataFrame) -> int:
        return table.replace_keys(rows).count()

    warehouse.create_result_tables()
    tasks = {
        name: partial(write_table, warehouse.tables[name], rows)
        for name, rows in vars(batch).items()
    }
    return dict(zip(tasks, run_concurrently(warehouse.spark, *tasks.values())))


def build_published_overview(warehouse: Warehouse) -> DataFrame:
    """Return totals, pressure and gap per metro and year from the published marts."""
    gaps = warehouse.cumulative_metrics.read().select(*METRO_YEAR_KEY, "structural_gap")
    measures = [
        "total_wages",
        "real_total_wages",
        "total_permits",
        "zoning_pressure",
        "structural_gap",
    ]
    return (
        warehouse.annual_metrics.read()
        .join(gaps, METRO_YEAR_KEY, "left")
        .select("area", *METRO_YEAR_KEY, *measures)
    )


def build_overview_with_rebuild_status(warehouse: Warehouse) -> DataFrame:
    """Return the published overview, flagging per metro which series were built from source and so have detail rows."""
    rows = build_published_overview(warehouse).drop("area")
    measures = rows.drop(*METRO_YEAR_KEY).columns
    detail_tables = {
        "wages_rebuilt": warehouse.wages_metrics,
        "permits_rebuilt": warehouse.permits_metrics,
    }
    for flag, table in detail_tables.items():
        rows = rows.join(
            table.read().selectExpr("code", f"true AS {flag}").distinct(),
            "code",
            "left",
        )
    return rows.select(*METRO_YEAR_KEY, *detail_tables, *measures).fillna(False)


def build_settings_overview(warehouse: Warehouse) -> DataFrame:
    """Return the published overview with the number of ``wage_quarters`` and the ``price_factor`` used per year."""
    settings = warehouse.annual_wages.read().selectExpr(
        *METRO_YEAR_KEY, "bigint(size(quarters)) AS wage_quarters", "price_factor"
    )
    return settings.join(
        build_published_overview(warehouse).drop("area"), METRO_YEAR_KEY, "right"
    )


def build_backfill_report(
    warehouse: Warehouse, before: DataFrame, stale_years: DataFrame
) -> DataFrame:
    """Compare the published overview with one from ``before`` a backfill, including why each year was stale."""
    ratios = "zoning_pressure", "structural_gap"
    measures = [f"{prefix}{name}" for name in ratios for prefix in ("old_", "")]
    old = before.selectExpr(
        *METRO_YEAR_KEY, *[f"{name} AS old_{name}" for name in ratios]
    )
    rows = (
        build_published_overview(warehouse)
        .join(old, METRO_YEAR_KEY, "left")
        .join(stale_years, METRO_YEAR_KEY, "left")
    )
    return rows.selectExpr(
        *METRO_YEAR_KEY,
        "cause AS outdated_by",
        "total_wages",
        "total_permits",
        *measures,
    )


def stack_published_measures(warehouse: Warehouse) -> DataFrame:
    """Union each published table's main ``measure`` in long format. ``period`` is the quarter or month, else 0."""

    def select_measure(name: str, period: str, measure: str) -> DataFrame:
        exprs = (
            f"'{name}' AS table_name",
            "area",
            *METRO_YEAR_KEY,
            f"{period} AS period",
            f"double({measure}) AS measure",
        )
        return warehouse.tables[name].read().selectExpr(*exprs)

    return (
        select_measure("annual_metrics", "0L", "zoning_pressure")
        .union(select_measure("cumulative_metrics", "0L", "structural_gap"))
        .union(select_measure("wages_metrics", "quarter", "total_wages"))
        .union(select_measure("permits_metrics", "month", "total_permits"))
    )


def audit_published_tables(warehouse: Warehouse) -> DataFrame:
    """Count each published table's rows per metro and year to expose missing or duplicate rows.

    The wage and permit totals are summed from the detail tables.
    """
    dfs = [
        warehouse.annual_metrics.read().selectExpr(
            *METRO_YEAR_KEY, "1 AS in_annual", "zoning_pressure"
        ),
        warehouse.cumulative_metrics.read().selectExpr(
            *METRO_YEAR_KEY, "1 AS in_cumulative", "structural_gap"
        ),
        warehouse.wages_metrics.read().select(
            *METRO_YEAR_KEY, "quarter", "total_wages"
        ),
        warehouse.permits_metrics.read().select(
            *METRO_YEAR_KEY, "month", "total_permits"
        ),
    ]
    aggs = columns(
        "count(in_annual) AS annual_rows",
        "count(in_cumulative) AS cumulative_rows",
        "count(quarter) AS quarter_rows",
        "count(month) AS month_rows",
        "coalesce(sum(total_wages), 0) AS total_wages",
        "coalesce(sum(total_permits), 0) AS total_permits",
        "max(zoning_pressure) AS zoning_pressure",
        "max(structural_gap) AS structural_gap",
    )
    rows = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return rows.groupBy(*METRO_YEAR_KEY).agg(*aggs)
