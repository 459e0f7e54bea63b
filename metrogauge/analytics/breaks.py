"""Change point detection for persistent level shifts in each metro's monthly permits."""

import math

from pyspark.sql import DataFrame

from metrogauge.functions.periods import MONTH_SERIAL
from metrogauge.functions.windows import BY_MONTH, PER_METRO, rows_between
from metrogauge.operators.panel import METRO_MONTH_KEY

# Median absolute difference between two independent standard normal samples.
_MEDIAN_STEP = 0.954

# Floor on the noise estimate, so that tiny changes in an otherwise constant series aren't significant.
_MIN_NOISE = 0.02

# A month is a spike if it is above or below both neighbours by more than this multiple of the noise.
_SPIKE_THRESHOLD = 3

# Minimum margin between the two yearly means after a break and the two before it, as a fraction of the shift.
_PERSISTENCE = 0.5

# Minimum number of reported months on each side of a break.
_MIN_MONTHS = 18


def _rows(start: int, end: int) -> str:
    return rows_between("year, month", start, end)


def _denoise_log_levels(monthly_permits: DataFrame) -> DataFrame:
    """Return the log ``level`` and long-run ``trend`` of each reported month, and each metro's ``noise``.

    The level is detrended, seasonally adjusted and despiked. All estimates use medians to be robust to breaks.
    """
    slope_expr = (
        f"(raw - lag(raw, 12) {BY_MONTH}) / (serial - lag(serial, 12) {BY_MONTH})"
    )
    noise_expr = f"greatest(median(abs(adjusted - before)) {PER_METRO} / {_MEDIAN_STEP}, {_MIN_NOISE})"
    rolling_median_expr = (
        "greatest(least(before, after), least(greatest(before, after), adjusted))"
    )
    return (
        monthly_permits.filter("total_permits >= 0")
        .selectExpr(
            *METRO_MONTH_KEY,
            f"{MONTH_SERIAL} AS serial",
            "ln(1 + total_permits) AS raw",
        )
        .selectExpr("*", f"{slope_expr} AS pace")
        .selectExpr("*", f"serial * coalesce(median(pace) {PER_METRO}, 0) AS trend")
        .selectExpr(
            "*",
            "raw - trend - median(raw - trend) OVER (PARTITION BY code, year) AS swing",
        )
        .selectExpr(
            "*",
            "raw - trend - median(swing) OVER (PARTITION BY code, month) AS adjusted",
        )
        .selectExpr(
            "*",
            f"lag(adjusted) {BY_MONTH} AS before",
            f"lead(adjusted) {BY_MONTH} AS after",
        )
        .selectExpr("*", f"{noise_expr} AS noise", f"{rolling_median_expr} AS middle")
        .selectExpr(
            "*",
            f"IF(abs(adjusted - middle) > {_SPIKE_THRESHOLD} * noise, middle, adjusted) AS level",
        )
        .select(*METRO_MONTH_KEY, "trend", "noise", "level")
    )


def detect_regime_breaks(
    monthly_permits: DataFrame, min_factor: float = 1.35, min_score: float = 5.0
) -> DataFrame:
    """Return the first month of each level shift, with the typical monthly permits before and after.

    The 24 reported months starting at each month are compared with the preceding 24; missing months are skipped,
    not zero-filled. A break must deviate from the metro's long-run trend by at least a factor of ``min_factor``
    and ``min_score`` standard errors, have the highest score within a year in either direction, and persist
    across both years on each side, which excludes temporary dips that recover within a year.
    """
    window_stats_df = _denoise_log_levels(monthly_permits).selectExpr(
        "*",
        f"avg(level) {_rows(-24, -1)} AS old",
        f"avg(level) {_rows(0, 23)} AS new",
        f"count(*) {_rows(-24, -1)} AS old_months",
        f"count(*) {_rows(0, 23)} AS new_months",
        f"array(avg(level) {_rows(-24, -13)}, avg(level) {_rows(-12, -1)}) AS old_years",
        f"array(avg(level) {_rows(0, 11)}, avg(level) {_rows(12, 23)}) AS new_years",
    )
    up_margin = "array_min(new_years) - array_max(old_years)"
    down_margin = "array_min(old_years) - array_max(new_years)"
    return (
        window_stats_df.selectExpr(
            "*",
            "abs(new - old) / (noise * sqrt(try_divide(1, old_months) + 1 / new_months)) AS score",
        )
        .selectExpr(
            "*",
            f"max(score) {_rows(-12, -1)} AS best_earlier",
            f"max(score) {_rows(1, 12)} AS best_later",
        )
        .filter(
            f"least(old_months, new_months) >= {_MIN_MONTHS} AND score > best_earlier AND score >= best_later"
        )
        .filter(
            f"score >= {min_score:f} AND abs(new - old) >= {math.log(min_factor):f}"
        )
        .filter(
            f"IF(new > old, {up_margin}, {down_margin}) >= {_PERSISTENCE} * abs(new - old)"
        )
        .selectExpr(
            *METRO_MONTH_KEY,
            "IF(new > old, 'up', 'down') AS direction",
            "greatest(expm1(old + trend), 0) AS level_before",
            "greatest(expm1(new + trend), 0) AS level_after",
            "score",
        )
    )
