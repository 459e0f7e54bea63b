"""Reconciliation of source totals against their reported breakdowns."""

from pyspark.sql import DataFrame

from metrogauge.functions.columns import columns
from metrogauge.metrics.permits import AREA_MONTH_KEY, SIZE_CLASSES
from metrogauge.operators.keyed import first_per_key
from metrogauge.sources.wage_files import (
    FILE_KEY,
    IS_SUPPRESSED,
    OWNERSHIP_LEVEL,
    SECTOR_LEVEL,
    SERIES_KEY,
    TOTAL_LEVEL,
)


def reconcile_wage_totals(wage_rows: DataFrame) -> DataFrame:
    """Compare each quarterly metro total with its ownership and sector sums, and assign a ``status``."""
    is_breakdown = f"""agglvl_code IN ({OWNERSHIP_LEVEL}, {SECTOR_LEVEL})
                  AND own_code IS NOT NULL AND industry_code IS NOT NULL"""
    # Rows that are neither totals nor breakdowns deduplicate to one row, so their quarter stays in the result.
    normalized_df = wage_rows.selectExpr("*", f"{is_breakdown} AS is_part").selectExpr(
        *FILE_KEY,
        f"IF(is_part OR agglvl_code = {TOTAL_LEVEL}, agglvl_code, NULL) AS agglvl_code",
        "IF(is_part, own_code, NULL) AS own_code",
        "IF(is_part, industry_code, NULL) AS industry_code",
        "row_no",
        "total_qtrly_wages AS wages",
        f"{IS_SUPPRESSED} AS is_withheld",
    )
    deduped_df = first_per_key(
        normalized_df, [*FILE_KEY, *SERIES_KEY], ["row_no"], ["wages", "is_withheld"]
    )
    agg_exprs = columns(
        f"sum(wages) FILTER (WHERE agglvl_code = {TOTAL_LEVEL}) AS total_wages",
        f"coalesce(sum(wages) FILTER (WHERE agglvl_code = {OWNERSHIP_LEVEL}), 0) AS ownership_wages",
        f"coalesce(sum(wages) FILTER (WHERE agglvl_code = {SECTOR_LEVEL}), 0) AS sector_wages",
        f"count_if(agglvl_code = {SECTOR_LEVEL} AND is_withheld) AS withheld_sectors",
    )
    status_expr = """CASE WHEN total_wages IS NULL THEN 'no_total'
                     WHEN ownership_wages <> total_wages THEN 'ownership_mismatch'
                     WHEN sector_wages = total_wages THEN 'ok'
                     WHEN sector_wages < total_wages AND withheld_sectors > 0 THEN 'withheld'
                     ELSE 'sector_mismatch' END AS status"""
    return deduped_df.groupBy(*FILE_KEY).agg(*agg_exprs).selectExpr("*", status_expr)


def reconcile_permit_sizes(permit_rows: DataFrame) -> DataFrame:
    """Return the months whose total, after deduplication, differs from the sum of the four building size classes.

    The sum is most likely the correct value. Months with a null size class cannot be validated and are skipped.
    """
    totals_df = permit_rows.filter("cbsa IS NOT NULL").selectExpr(
        *AREA_MONTH_KEY,
        "row_no",
        "total_units AS total_permits",
        f"{' + '.join(SIZE_CLASSES)} AS sum_of_sizes",
    )
    monthly_df = first_per_key(
        totals_df, AREA_MONTH_KEY, ["row_no"], ["total_permits", "sum_of_sizes"]
    )
    problem_expr = """CASE WHEN total_permits IS NULL THEN 'no_total'
                      WHEN total_permits = 10 * sum_of_sizes THEN 'extra_zero'
                      ELSE 'mismatch' END AS problem"""
    return monthly_df.filter(
        "sum_of_sizes IS NOT NULL AND NOT total_permits <=> sum_of_sizes"
    ).selectExpr("*", problem_expr)


def reconcile_year_to_date(sheet_rows: DataFrame) -> DataFrame:
    """Compare each month's reported year-to-date total with the running sum of monthly totals.

    The ``unexplained`` difference represents late-reported permits that are not included in any monthly total.
    """
    total_cols = ["total", "total_year_to_date"]
    monthly_df = first_per_key(
        sheet_rows.filter("cbsa IS NOT NULL"),
        AREA_MONTH_KEY,
        ["file_path", "row_no"],
        total_cols,
    )
    ytd_window = (
        "OVER (PARTITION BY cbsa, year ORDER BY month ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = monthly_df.selectExpr(
        "*",
        f"coalesce(sum(total) {ytd_window}, 0) AS running_total",
        f"count(total) {ytd_window} = month AS complete",
    )
    return running_totals.selectExpr(
        "*", "IF(complete, total_year_to_date - running_total, NULL) AS unexplained"
    )
