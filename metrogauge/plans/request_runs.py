"""Run all analyst requests in one job with strict validation: requests with missing source data are not published."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import MONTHS, QUARTERS
from metrogauge.functions.columns import bigint_array, columns, is_in_integers
from metrogauge.functions.prices import PriceIndex
from metrogauge.metrics.requests import (
    clean_requests,
    request_metrics,
    get_requested_keys,
    get_requested_metros,
)
from metrogauge.metrics.wages import select_metro_totals
from metrogauge.operators.checks import log_findings
from metrogauge.operators.keyed import anti_join
from metrogauge.plans.permit_cache import get_cached_months
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize

logger = logging.getLogger(__name__)


def run_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    metros: DataFrame,
    wage_rows: DataFrame,
    permit_rows: DataFrame,
    prices: PriceIndex,
) -> DataFrame:
    """Publish requests with complete source data to ``request_results``, and return a summary of every request.

    A request is rejected if any of its metros has a quarter without a wage total row, or if any of its months has
    no permit row for any area. The missing quarters and months are written to ``absent_sources``.
    """
    quarters = (
        select_metro_totals(wage_rows)
        .filter(is_in_integers("period", QUARTERS))
        .select("code", "year", "period")
    )
    quarters, months = run_concurrently(
        warehouse.spark,
        lambda: materialize(quarters.distinct()),
        lambda: get_cached_months(
            permit_rows.filter("cbsa IS NOT NULL AND month BETWEEN 1 AND 12")
        ),
    )
    statuses = materialize(_validate_requests(requests, metros, quarters, months))

    def write_missing_sources() -> None:
        warehouse.absent_sources.overwrite(
            _find_missing_sources(
                get_requested_keys(requests, metros), quarters, months
            )
        )
        log_findings(
            warehouse.absent_sources.read(),
            "wage quarters and permit months that requests need in vain",
        )

    def write_results() -> DataFrame:
        valid_requests = requests.join(
            statuses.filter("status = 'published'"), "request_id", "left_semi"
        )
        results = request_metrics(
            valid_requests, metros, wage_rows, permit_rows, prices
        )
        return warehouse.request_results.replace_keys(results, also_remove=statuses)

    _, published = run_concurrently(
        warehouse.spark, write_missing_sources, write_results
    )
    aggs = columns(
        "count(*) AS published_rows",
        "sum(real_total_wages) AS real_total_wages",
        "sum(total_permits) AS total_permits",
    )
    return statuses.join(
        published.groupBy("request_id").agg(*aggs), "request_id", "left"
    ).fillna(0, "published_rows")


def _validate_requests(
    requests: DataFrame, metros: DataFrame, quarters: DataFrame, months: list[int]
) -> DataFrame:
    """Return each request's ``status``, size and counts of periods missing from ``quarters`` and ``months``."""
    quarters_by_year = F.expr(
        "map_from_entries(collect_list(struct(year, count))) AS quarters"
    )
    coverage = (
        quarters.groupBy("code", "year").count().groupBy("code").agg(quarters_by_year)
    )
    months_by_year = ", ".join(
        f"{year}L, {count}" for year, count in Counter(m // 100 for m in months).items()
    )

    def count_missing(count_map: str, periods_per_year: int) -> str:
        return f"aggregate(years, 0L, (n, year) -> n + {periods_per_year} - coalesce(try_element_at({count_map}, year), 0))"

    wages = get_requested_metros(
        requests, metros.select("code").join(coverage, "code", "left")
    ).groupBy("request_id")
    wages = wages.agg(
        *columns(
            "count(*) AS metro_count",
            f"sum({count_missing('quarters', 4)}) AS missing_wage_quarters",
        )
    )
    missing_months = count_missing(
        f"CAST(map({months_by_year}) AS MAP<BIGINT, INT>)", 12
    )
    count_columns = {
        "year_count": F.expr("bigint(size(years))"),
        "missing_permit_months": F.expr(f"IF(metro_count = 0, 0, {missing_months})"),
    }
    status = """CASE WHEN metro_count = 0 OR year_count = 0 THEN 'empty'
                     WHEN missing_wage_quarters > 0 THEN 'no_wages'
                     WHEN missing_permit_months > 0 THEN 'no_permits'
                     ELSE 'published' END AS status"""
    return (
        clean_requests(requests)
        .join(wages, "request_id", "left")
        .fillna(0, ["metro_count", "missing_wage_quarters"])
        .withColumns(count_columns)
        .selectExpr(
            "request_id",
            status,
            "metro_count",
            "year_count",
            "missing_wage_quarters",
            "missing_permit_months",
        )
    )


def _find_missing_sources(
    keys: DataFrame, quarters: DataFrame, months: list[int]
) -> DataFrame:
    required_quarters = keys.select(
        "code", "year", F.explode(bigint_array(QUARTERS)).alias("period")
    )
    wages = anti_join(
        required_quarters, quarters, required_quarters.columns
    ).selectExpr("'wage' AS source", "*")
    required_months = (
        keys.select("year")
        .distinct()
        .withColumn("period", F.explode(bigint_array(MONTHS)))
    )
    return wages.union(
        required_months.filter(
            ~is_in_integers("year * 100 + period", months)
        ).selectExpr("'permit'", "NULL", "*")
    )
