"""Yearly volume statistics for loaded data. A sudden year-over-year change suggests a bad source delivery."""

from pyspark.sql import DataFrame

from metrogauge.functions.columns import columns


def source_inventory(
    metros: DataFrame, wage_rows: DataFrame, permit_rows: DataFrame
) -> DataFrame:
    """Return row, area and area-period counts and the latest fetch time per source and year.

    Rows without an area code are excluded. ``listed_areas`` counts the areas present in ``metros``.
    An area period is one quarter or month for one area.
    """
    wages = wage_rows.selectExpr(
        "'wages' AS source",
        "year",
        "cbsa_code AS code",
        "quarter AS period",
        "fetched_at",
    )
    permits = permit_rows.filter("cbsa IS NOT NULL").selectExpr(
        "'permits'", "year", "cbsa", "month", "fetched_at"
    )
    area_aggs = columns(
        "count(*) AS row_count",
        "count(DISTINCT period) AS periods",
        "max(fetched_at) AS fetched_at",
    )
    year_aggs = columns(
        "sum(row_count) AS row_count",
        "count(*) AS areas",
        "count(is_listed) AS listed_areas",
        "sum(periods) AS area_periods",
        "max(fetched_at) AS last_fetched_at",
    )
    return (
        wages.union(permits)
        .groupBy("source", "year", "code")
        .agg(*area_aggs)
        .join(metros.selectExpr("code", "true AS is_listed"), "code", "left")
        .groupBy("source", "year")
        .agg(*year_aggs)
    )
