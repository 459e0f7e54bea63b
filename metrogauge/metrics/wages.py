"""Quarterly and annual total wages per metro.

Wage rows may come from the data lake, from ``read_wage_files`` or from a dataset.
"""

from pyspark.sql import DataFrame

from metrogauge.functions.arithmetic import percent_change
from metrogauge.functions.periods import validate_quarters
from metrogauge.functions.prices import PriceIndex
from metrogauge.metrics.study import Series, Study
from metrogauge.operators.checks import log_findings, require_columns, require_empty
from metrogauge.operators.ordered import previous, scan
from metrogauge.operators.panel import build_metro_panel, with_growth
from metrogauge.session import materialize
from metrogauge.sources.wage_files import FILE_KEY, REQUIRED_COLUMNS, TOTAL_LEVEL

_CODES_PER_SLICE = 10_000


def select_metro_totals(wage_rows: DataFrame) -> DataFrame:
    """Filter to metro-level wage totals and project them to the panel input schema."""
    require_columns(wage_rows, [*FILE_KEY, "row_no", *REQUIRED_COLUMNS], "wage rows")
    return wage_rows.filter(f"agglvl_code = {TOTAL_LEVEL}").selectExpr(
        "cbsa_code AS code",
        "year",
        "quarter AS period",
        "row_no",
        "total_qtrly_wages AS total",
    )


def wage_panel(study: Study, wage_rows: DataFrame) -> DataFrame:
    return build_metro_panel(
        study.metros,
        select_metro_totals(wage_rows),
        study.years,
        validate_quarters(study.quarters),
    )


def quarterly_wages(panel_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per metro and quarter. Missing totals are null, or raise ``DataError`` if ``strict``."""
    quarterly_df = panel_df.selectExpr(
        "area", "code", "year", "inline(periods) AS (quarter, total_wages, found)"
    )
    if strict:
        require_empty(
            find_missing_quarters(quarterly_df), "quarters without a wage total"
        )
    return quarterly_df


def find_missing_quarters(quarterly_df: DataFrame) -> DataFrame:
    return quarterly_df.filter("NOT found").select("code", "year", "quarter")


def with_wage_growth(annual: DataFrame) -> DataFrame:
    return with_growth(annual, "real_total_wages", "change_real_wage")


def annual_wages(panel_df: DataFrame, prices: PriceIndex) -> DataFrame:
    """Return nominal wages, real wages and real growth (%) per metro and year. Missing quarters count as 0."""
    return with_real_wages(
        panel_df.selectExpr("area", "code", "year", "total AS total_wages"), prices
    )


def with_real_wages(nominal_df: DataFrame, prices: PriceIndex) -> DataFrame:
    return with_wage_growth(
        nominal_df.withColumn("real_total_wages", prices.restate("total_wages"))
    )


def build_wages(study: Study, wage_rows: DataFrame) -> Series:
    """Build quarterly and annual wages in a single pass over the input, logging quarters with no total."""
    panel_df = materialize(wage_panel(study, wage_rows))
    quarterly_df = quarterly_wages(panel_df, study.strict)
    log_findings(find_missing_quarters(quarterly_df), "quarters without a wage total")
    return Series(quarterly_df, annual_wages(panel_df, study.prices))


def compare_growth_by_name(annual: DataFrame) -> DataFrame:
    """Compare growth keyed by code with growth keyed by area name, to reconcile results computed by name.

    When keyed by name, a metro's first year is compared with the last year of a metro that has the same name
    and a lower code. ``spilled_from`` holds that code on the affected rows.
    """
    lag_spec = {"before": previous("struct(code, real_total_wages)")}
    lagged_df = scan(
        materialize(annual),
        ["area"],
        ["code", "year"],
        lag_spec,
        f"code DIV {_CODES_PER_SLICE}",
    )
    lagged_df = lagged_df.withColumn(
        "change_by_name", percent_change("real_total_wages", "before.real_total_wages")
    )
    return lagged_df.selectExpr(
        "area",
        "code",
        "year",
        "real_total_wages",
        "change_real_wage AS change_by_code",
        "change_by_name",
        "nullif(before.code, code) AS spilled_from",
    )
