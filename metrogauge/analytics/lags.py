"""Lagged correlation between wage growth and permit growth."""

from pyspark.sql import DataFrame

from metrogauge.functions.columns import columns
from metrogauge.functions.windows import BY_QUARTER


def compute_lag_correlations(
    quarterly_pressure: DataFrame, max_lag: int = 8, min_pairs: int = 8
) -> DataFrame:
    """Compute the correlation and regression slope of later permit growth on wage growth per metro and lag.

    Lags are in quarters, and the input must have a row for every quarter in its range. Both statistics are null
    if there are fewer than ``min_pairs`` pairs or either series is constant.
    """
    lead_exprs = ", ".join(
        f"lead(permit_index, {lag}) {BY_QUARTER}" for lag in range(max_lag + 1)
    )
    pairs_df = (
        quarterly_pressure.selectExpr(
            "code", "wage_index", f"array({lead_exprs}) AS later"
        )
        .selectExpr("code", "wage_index", "posexplode(later) AS (lag, permit_index)")
        .selectExpr(
            "code",
            "bigint(lag) AS lag_quarters",
            "IF(permit_index IS NULL, NULL, wage_index) AS x",
            "IF(wage_index IS NULL, NULL, permit_index) AS y",
        )
    )
    agg_exprs = columns(
        "count(x) AS pairs",
        f"count(x) >= {min_pairs:d} AND min(x) < max(x) AND min(y) < max(y) AS is_defined",
        "covar_pop(x, y) AS xy",
        "var_pop(x) AS xx",
        "var_pop(y) AS yy",
    )
    return (
        pairs_df.groupBy("code", "lag_quarters")
        .agg(*agg_exprs)
        .selectExpr(
            "code",
            "lag_quarters",
            "pairs",
            "IF(is_defined, try_divide(xy, sqrt(xx * yy)), NULL) AS correlation",
            "IF(is_defined, try_divide(xy, xx), NULL) AS slope",
        )
    )
