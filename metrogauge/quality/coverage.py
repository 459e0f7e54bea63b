"""Data coverage audits. Annual totals treat missing periods as 0, so data gaps look like sharp declines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import MONTHS, QUARTERS
from metrogauge.functions.columns import columns
from metrogauge.functions.periods import MONTH_SERIAL, YEAR_MONTH
from metrogauge.functions.windows import BY_MONTH, BY_YEAR
from metrogauge.metrics.marts import compute_study_metrics
from metrogauge.metrics.permits import select_area_totals, find_missing_months
from metrogauge.metrics.requests import get_requested_metros
from metrogauge.metrics.wages import select_metro_totals


def find_permit_gaps(monthly_permits: DataFrame) -> DataFrame:
    """Return the months with no permit row, each with the start and length of its gap."""
    # Gaps and islands: the month serial minus the row number is constant across consecutive months.
    gap_id = f"{MONTH_SERIAL} - row_number() {BY_MONTH} AS gap"
    missing_months = find_missing_months(monthly_permits)
    return missing_months.selectExpr("*", gap_id).selectExpr(
        *missing_months.columns,
        f"min({YEAR_MONTH}) OVER (PARTITION BY code, gap) AS gap_start",
        "count(*) OVER (PARTITION BY code, gap) AS gap_months",
    )


def zero_permit_years(annual_wages: DataFrame, permit_panel: DataFrame) -> DataFrame:
    """Return the years in which permits fell to zero, with a ``cause`` distinguishing data gaps from reported zeros."""
    permits = permit_panel.selectExpr(
        "code", "year", "double(total) AS total_permits", "reported AS months_reported"
    )
    mart = compute_study_metrics(annual_wages, permits).selectExpr(
        "*", f"lag(total_permits) {BY_YEAR} AS previous_permits"
    )
    cause = "CASE months_reported WHEN 0 THEN 'no_data' WHEN 12 THEN 'reported_zero' ELSE 'partial' END AS cause"
    return mart.filter("permit_index = 0").selectExpr(
        "area",
        "code",
        "year",
        "previous_permits",
        "wage_index",
        "zoning_pressure",
        "months_reported",
        cause,
    )


def _summarize_year_coverage(df: DataFrame, year: int, period_count: int) -> DataFrame:
    """Return each code's reported period count, summed total and duplicated period count for ``year``."""
    period_totals = (
        df.filter(f"year = {year:d} AND period BETWEEN 1 AND {period_count}")
        .groupBy("code", "period")
        .agg(
            *columns(
                "min_by(total, row_no) AS total",
                "min(row_no) < max(row_no) AS is_repeated",
            )
        )
    )
    return period_totals.groupBy("code").agg(
        *columns("count(total)", "sum(total)", "count_if(is_repeated)")
    )


def base_year_audit(
    metros: DataFrame, wage_rows: DataFrame, permit_rows: DataFrame, base_year: int
) -> DataFrame:
    """Audit the data quality of each metro's base year, whose totals are the denominators of later structural gaps."""
    wages = _summarize_year_coverage(
        select_metro_totals(wage_rows), base_year, len(QUARTERS)
    )
    permits = _summarize_year_coverage(
        select_area_totals(permit_rows), base_year, len(MONTHS)
    )
    status = f"""CASE WHEN base_wages <= 0 OR base_permits <= 0 THEN 'zero'
                      WHEN wage_quarters < {len(QUARTERS)} OR permit_months < {len(MONTHS)} THEN 'partial'
                      WHEN repeated_quarters + repeated_months > 0 THEN 'repeated'
                      ELSE 'ok' END AS status"""
    return (
        metros.select("code")
        .join(
            wages.toDF("code", "wage_quarters", "base_wages", "repeated_quarters"),
            "code",
            "left",
        )
        .join(
            permits.toDF("code", "permit_months", "base_permits", "repeated_months"),
            "code",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "code",
            "wage_quarters",
            "permit_months",
            "base_wages",
            "base_permits",
            "repeated_quarters",
            "repeated_months",
            status,
        )
    )


def request_coverage(
    requests: DataFrame, metros: DataFrame, wage_rows: DataFrame, permit_rows: DataFrame
) -> DataFrame:
    """For each request, count the metro-year keys that have wage rows, permit rows and both."""
    available_years = (
        select_metro_totals(wage_rows)
        .selectExpr("code", "year AS wage_year")
        .unionByName(
            select_area_totals(permit_rows).selectExpr("code", "year AS permit_year"),
            allowMissingColumns=True,
        )
        .distinct()
        .groupBy("code")
        .agg(
            *columns(
                "collect_list(wage_year) AS wage_years",
                "collect_list(permit_year) AS permit_years",
            )
        )
    )
    aggs = columns(
        "sum(size(years)) AS expected_keys",
        "sum(array_size(array_intersect(years, wage_years))) AS wage_keys",
        "sum(array_size(array_intersect(years, permit_years))) AS permit_keys",
        "sum(array_size(array_intersect(years, array_intersect(wage_years, permit_years)))) AS both_keys",
    )
    metro_coverage = metros.select("code").join(available_years, "code", "left")
    key_counts = (
        get_requested_metros(requests, metro_coverage).groupBy("request_id").agg(*aggs)
    )
    all_requests = (
        requests.select("request_id").join(key_counts, "request_id", "left").fillna(0)
    )
    return all_requests.withColumn("covered", F.expr("both_keys = expected_keys"))
