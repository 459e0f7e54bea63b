"""Forecast each metro's monthly permits from a recent level, a damped trend and one annual harmonic.

The model uses a square-root transform to stabilise the variance of the counts. The decay and damping
parameters were tuned on forecasts for 2021 to 2023.
"""

from pyspark.sql import DataFrame

from metrogauge.functions.columns import columns
from metrogauge.functions.windows import END, START, rows_between
from metrogauge.operators.panel import METRO_MONTH_KEY

# Multiple of the annual median used to cap monthly square roots, limiting the impact of misreported totals.
_OUTLIER_CAP = 1.8

# Monthly exponential decay factor for the weights used to estimate the level.
_DECAY = 0.9

# Fraction of the long-run trend that is expected to continue.
_DAMPING = 0.75

# Sum in calendar order so results are bitwise reproducible regardless of input order or partitioning.
_METRO_WINDOW = rows_between("year, month", START, END)
_METRO_YEAR_WINDOW = "OVER (PARTITION BY code, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

_COS = "cos(month * pi() / 6)"
_SIN = "sin(month * pi() / 6)"


def forecast_permits(
    monthly_permits: DataFrame, year: int, min_months: int = 24
) -> DataFrame:
    """Compute ``forecast_permits`` for each month of ``year``, using only the same metro's earlier years.

    The input must have rows for ``year``. Their totals, which may be null, are returned as ``actual_permits``
    alongside ``last_year_permits``, the naive forecast. Metros with fewer than ``min_months`` totals are excluded.
    """
    monthly_df = monthly_permits.filter(f"year <= {year:d}").selectExpr(
        *METRO_MONTH_KEY,
        "total_permits",
        f"(year - {year:d}) * 12 + month AS step",
        f"IF(year < {year:d} AND total_permits IS NOT NULL, sqrt(greatest(total_permits, 0)), NULL) AS raw",
    )
    fitted_df = _with_trend(_with_seasonality(monthly_df.repartition("code")))
    forecast_sql = f"pow(greatest(level + {_DAMPING}D * slope * (step - level_step), 0) * season, 2)"
    agg_exprs = columns(
        f"max(total_permits) FILTER (WHERE year = {year:d}) AS actual_permits",
        f"max(total_permits) FILTER (WHERE year < {year:d}) AS last_year_permits",
        f"max({forecast_sql}) FILTER (WHERE year = {year:d}) AS forecast_permits",
    )
    last_two_years_df = fitted_df.filter(
        f"year >= {year - 1:d} AND months_known >= {min_months:d}"
    )
    return last_two_years_df.groupBy("code", "month").agg(*agg_exprs)


def _with_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Add the capped square root (``root``) and a multiplicative seasonal factor around 1 (``season``)."""

    def build_harmonic_sql(basis_sql: str) -> str:
        coef_sql = f"try_divide(2 * sum((root - year_mean) * {basis_sql}) {_METRO_WINDOW}, sum(root) {_METRO_WINDOW})"
        return f"coalesce({coef_sql}, 0) * {basis_sql}"

    return (
        monthly_df.selectExpr(
            "*",
            f"{_OUTLIER_CAP}D * median(raw) OVER (PARTITION BY code, year) + 1 AS ceiling",
        )
        .selectExpr("*", "IF(raw > ceiling, ceiling, raw) AS root")
        .selectExpr("*", f"avg(root) {_METRO_YEAR_WINDOW} AS year_mean")
        .selectExpr(
            "*",
            f"greatest(1 + {build_harmonic_sql(_COS)} + {build_harmonic_sql(_SIN)}, 0.25D) AS season",
        )
    )


def _with_trend(monthly_df: DataFrame) -> DataFrame:
    """Add the recent deseasonalised ``level``, its weighted time index ``level_step`` and the long-run ``slope``."""
    weight_sql = f"IF(root IS NULL, NULL, pow({_DECAY}D, -step))"
    return monthly_df.selectExpr(
        "*", "root / season AS adjusted", f"{weight_sql} AS weight"
    ).selectExpr(
        "*",
        f"count(root) {_METRO_WINDOW} AS months_known",
        f"try_divide(sum(weight * adjusted) {_METRO_WINDOW}, sum(weight) {_METRO_WINDOW}) AS level",
        f"try_divide(sum(weight * step) {_METRO_WINDOW}, sum(weight) {_METRO_WINDOW}) AS level_step",
        f"coalesce(regr_slope(adjusted, step) {_METRO_WINDOW}, 0) AS slope",
    )
