"""Process a batch of analyst requests in a single job.

Each request has a ``request_id``, ``requested_at``, and the raw arrays ``code_list`` and ``year_list``.
Popular metros appear in a large share of requests, so every join on code is salted to handle the skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import MONTHS, QUARTERS
from metrogauge.functions.arithmetic import percent_change
from metrogauge.functions.prices import PriceIndex
from metrogauge.metrics.marts import structural_gap, with_pressure
from metrogauge.metrics.permits import select_area_totals
from metrogauge.metrics.wages import select_metro_totals
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.operators.panel import compute_yearly_totals
from metrogauge.operators.skew import lookup_join, salted_join
from metrogauge.session import materialize


def clean_requests(requests: DataFrame) -> DataFrame:
    """Sort, deduplicate and drop nulls from the raw arrays to get ``codes`` and ``years``. Null arrays become empty."""
    array_exprs = [
        f"sort_array(array_except(coalesce({source_col}, array()), array(bigint(NULL)))) AS {output_col}"
        for output_col, source_col in (("codes", "code_list"), ("years", "year_list"))
    ]
    return requests.selectExpr("request_id", "requested_at", *array_exprs)


def explode_requested_codes(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``code``, including unknown codes, with the request's ``years``."""
    return clean_requests(requests).selectExpr(
        "request_id", "requested_at", "years", "explode(codes) AS code"
    )


def get_requested_metros(requests: DataFrame, metros: DataFrame) -> DataFrame:
    """Inner join the output of ``explode_requested_codes`` to ``metros``, keeping all metro columns."""
    return salted_join(
        explode_requested_codes(requests), metros, ["code"], ["request_id"]
    )


def get_requested_keys(requests: DataFrame, metros: DataFrame) -> DataFrame:
    """Return the distinct requested (``code``, ``year``) pairs for known metros, each with its ``first_request``."""
    pairs = explode_requested_codes(requests).selectExpr(
        "request_id", "requested_at", "code", "explode(years) AS year"
    )
    first_request = F.expr(
        "min(struct(requested_at, request_id)).request_id AS first_request"
    )
    return (
        pairs.groupBy("code", "year")
        .agg(first_request)
        .join(metros.select("code"), "code", "left_semi")
    )


def build_request_listings(requests: DataFrame, metros: DataFrame) -> DataFrame:
    """Number each request's metros in display order: by area, then title with nulls last, then code."""
    matched = lookup_join(
        explode_requested_codes(requests), metros, ["code"], ["request_id"]
    )
    listings = materialize(
        matched.selectExpr(
            "request_id", "code", "area", "title", "title IS NULL AS untitled"
        )
    )
    numbered = scan(
        listings,
        ["request_id"],
        ["area", "untitled", "title", "code"],
        {"ahead": sum_before("1")},
    )
    return numbered.selectExpr(
        "request_id", "code", "area", "title", "ahead + 1 AS list_no"
    )


def _collect_totals_by_year(totals: DataFrame, output_col: str) -> DataFrame:
    map_expr = (
        f"map_from_entries(collect_list(struct(year, double(total)))) AS {output_col}"
    )
    return totals.groupBy("code").agg(F.expr(map_expr))


def request_metrics(
    requests: DataFrame,
    metros: DataFrame,
    wage_rows: DataFrame,
    permit_rows: DataFrame,
    prices: PriceIndex,
) -> DataFrame:
    """Compute zoning pressure and structural gap independently for each request.

    Pressure compares each year with the previous requested year, and the base year is the second earliest. Each
    source is aggregated once into a year-to-total map per metro, which all requests use for lookups.
    """
    wages = compute_yearly_totals(select_metro_totals(wage_rows), QUARTERS).withColumn(
        "total", prices.restate("total")
    )
    permits = compute_yearly_totals(select_area_totals(permit_rows), MONTHS)
    metro_totals = (
        metros.select("code", "area")
        .join(_collect_totals_by_year(wages, "wages"), "code", "left")
        .join(_collect_totals_by_year(permits, "permits"), "code", "left")
    )
    request_years = (
        get_requested_metros(requests, metro_totals)
        .selectExpr("*", "posexplode(years) AS (position, year)")
        .selectExpr(
            "*",
            "get(years, position - 1) AS previous_year",
            "get(years, 1) AS base_year",
        )
    )

    def lookup_total(map_col: str, year_col: str) -> str:
        return f"IF({year_col} <= year, coalesce(try_element_at({map_col}, {year_col}), 0D), NULL)"

    totals = request_years.selectExpr(
        "*",
        f"{lookup_total('wages', 'year')} AS real_total_wages",
        f"{lookup_total('wages', 'previous_year')} AS previous_wages",
        f"{lookup_total('wages', 'base_year')} AS base_wage",
        f"{lookup_total('permits', 'year')} AS total_permits",
        f"{lookup_total('permits', 'previous_year')} AS previous_permits",
        f"{lookup_total('permits', 'base_year')} AS base_permits",
    )
    measures = {
        "change_real_wage": percent_change("real_total_wages", "previous_wages"),
        "change_permit": percent_change("total_permits", "previous_permits"),
        "structural_gap": structural_gap(
            "real_total_wages", "base_wage", "total_permits", "base_permits"
        ),
    }
    return with_pressure(totals.withColumns(measures)).select(
        "request_id",
        "area",
        "code",
        "year",
        "base_year",
        "real_total_wages",
        "total_permits",
        "zoning_pressure",
        "structural_gap",
    )
