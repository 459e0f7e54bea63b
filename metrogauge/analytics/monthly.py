"""Rolling totals, seasonal adjustment and outlier detection for each metro's monthly permits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import sorted_median
from metrogauge.functions.periods import MONTH_SERIAL
from metrogauge.functions.windows import PER_METRO, START, range_between
from metrogauge.operators.panel import METRO_MONTH_KEY


def _select_with_month_serial(monthly_permits: DataFrame) -> DataFrame:
    return monthly_permits.selectExpr(
        *METRO_MONTH_KEY, "total_permits", f"{MONTH_SERIAL} AS serial"
    )


def _month_range_window(start: float, end: float) -> str:
    return range_between("serial", start, end)


def compute_rolling_totals(monthly_permits: DataFrame) -> DataFrame:
    """Compute trailing 12-month permit totals and their ratios to the prior year and the running peak.

    A total is null unless all 12 months were reported.
    """
    return (
        _select_with_month_serial(monthly_permits)
        .selectExpr(
            "*",
            f"count(total_permits) {_month_range_window(-11, 0)} AS months_reported",
            f"sum(total_permits) {_month_range_window(-11, 0)} AS reported_permits",
        )
        .selectExpr(
            "*", "IF(months_reported = 12, reported_permits, NULL) AS trailing_permits"
        )
        .selectExpr(
            "*",
            f"max(trailing_permits) {_month_range_window(START, 0)} AS peak_permits",
            f"max(trailing_permits) {_month_range_window(-12, -12)} AS year_ago",
        )
        .selectExpr(
            *METRO_MONTH_KEY,
            "months_reported",
            "trailing_permits",
            "peak_permits",
            "IF(year_ago > 0, trailing_permits / year_ago, NULL) AS yearly_index",
            "IF(peak_permits > 0, trailing_permits / peak_permits, NULL) AS share_of_peak",
        )
    )


def compute_seasonal_adjustment(monthly_permits: DataFrame) -> DataFrame:
    """Seasonally adjust permits using classical multiplicative decomposition.

    ``trend`` is a centred 12-month moving average, and each calendar month has its own seasonal factor.
    """
    # Adding the 13-month and 11-month sums gives the two endpoints half the weight of the other months.
    moving_avg_expr = f"(sum(total_permits) {_month_range_window(-6, 6)} + sum(total_permits) {_month_range_window(-5, 5)}) / 24"
    trend_expr = f"IF(count(total_permits) {_month_range_window(-6, 6)} = 13, {moving_avg_expr}, NULL)"
    ratio_expr = "IF(trend > 0, total_permits / trend, NULL)"
    mean_ratio_expr = f"IF(count_if(month_ratio IS NULL) {PER_METRO} = 0, avg(month_ratio) {PER_METRO}, NULL)"
    return (
        _select_with_month_serial(monthly_permits)
        .selectExpr(*METRO_MONTH_KEY, "total_permits", f"{trend_expr} AS trend")
        .selectExpr(
            "*", f"avg({ratio_expr}) OVER (PARTITION BY code, month) AS month_ratio"
        )
        .selectExpr("*", f"{mean_ratio_expr} AS typical")
        .selectExpr(
            "*", "IF(typical > 0, month_ratio / typical, NULL) AS seasonal_factor"
        )
        .selectExpr(
            "*",
            "IF(seasonal_factor > 0, total_permits / seasonal_factor, NULL) AS adjusted_permits",
        )
        .drop("month_ratio", "typical")
    )


def detect_outlier_months(
    monthly_permits: DataFrame, half_window: int = 6, threshold: float = 6.0
) -> DataFrame:
    """Return months more than ``threshold`` median absolute deviations (MAD) from their neighbours' median.

    Neighbours are the ``half_window`` months on each side, and at least ``half_window`` of them must be reported.
    The MAD is floored at one housing unit so that small fluctuations in a flat series aren't flagged.
    """
    preceding, following = (
        f"collect_list(total_permits) {_month_range_window(*bounds)}"
        for bounds in ((-half_window, -1), (1, half_window))
    )
    deviations_expr = "sort_array(transform(neighbours, units -> abs(units - neighbour_median))) AS deviations"
    score_expr = "(total_permits - neighbour_median) / greatest(neighbour_mad, 1)"
    # Use explode instead of a filter on the score, which would re-sort the neighbours for every reference.
    outlier_expr = f"explode(IF(abs({score_expr}) > {threshold:f}, array({score_expr}), NULL)) AS score"
    return (
        _select_with_month_serial(monthly_permits)
        .filter("total_permits IS NOT NULL")
        .selectExpr("*", f"concat({preceding}, {following}) AS neighbours")
        .filter(f"size(neighbours) >= {half_window:d}")
        .withColumn("neighbours", F.sort_array("neighbours"))
        .withColumn("neighbour_median", sorted_median("neighbours"))
        .selectExpr("*", deviations_expr)
        .withColumn("neighbour_mad", sorted_median("deviations"))
        .selectExpr(
            *METRO_MONTH_KEY,
            "total_permits",
            "neighbour_median",
            "neighbour_mad",
            outlier_expr,
        )
    )
