"""Monthly and annual permitted housing units per metro.

Permit rows may come from the permit cache or from a dataset.
"""

from pyspark.sql import DataFrame

from metrogauge.functions.periods import QUARTER_OF_MONTH, quarters_to_months
from metrogauge.metrics.study import Series, Study
from metrogauge.operators.checks import log_findings, require_columns
from metrogauge.operators.panel import build_metro_panel, with_growth
from metrogauge.session import materialize

AREA_MONTH_KEY = ["cbsa", "year", "month"]
SIZE_CLASSES = ["units_1", "units_2", "units_3_4", "units_5_plus"]


def select_area_totals(permit_rows: DataFrame) -> DataFrame:
    """Map permit rows to the panel source schema, dropping blank rows and footnotes, which have no area code."""
    require_columns(
        permit_rows,
        [*AREA_MONTH_KEY, "row_no", "metro_name", "total_units"],
        "permit rows",
    )
    return permit_rows.filter("cbsa IS NOT NULL").selectExpr(
        "cbsa AS code", "year", "month AS period", "row_no", "total_units AS total"
    )


def build_permit_panel(study: Study, permit_rows: DataFrame) -> DataFrame:
    return build_metro_panel(
        study.metros,
        select_area_totals(permit_rows),
        study.years,
        quarters_to_months(study.quarters),
    )


def monthly_permits(panel: DataFrame) -> DataFrame:
    """Explode the panel to one row per metro and month. Months with no source row have a null total, not 0."""
    monthly = panel.selectExpr(
        "area", "code", "year", "inline(periods) AS (month, total_permits, found)"
    )
    return monthly.selectExpr(
        "area",
        "code",
        "year",
        f"{QUARTER_OF_MONTH} AS quarter",
        "month",
        "total_permits",
        "found",
    )


def find_missing_months(monthly: DataFrame) -> DataFrame:
    return monthly.filter("NOT found").select("area", "code", "year", "month")


def with_permit_growth(annual: DataFrame) -> DataFrame:
    return with_growth(annual, "total_permits", "change_permit")


def annual_permits(panel: DataFrame) -> DataFrame:
    """Return permitted units and their percent growth per metro and year. Missing months count as 0."""
    return with_permit_growth(
        panel.selectExpr("area", "code", "year", "double(total) AS total_permits")
    )


def build_permits(study: Study, permit_rows: DataFrame) -> Series:
    """Build the monthly and annual permit series in a single pass over the rows, and log any missing months."""
    panel = materialize(build_permit_panel(study, permit_rows))
    monthly = monthly_permits(panel)
    log_findings(find_missing_months(monthly), "months without a permit row")
    return Series(monthly, annual_permits(panel))
