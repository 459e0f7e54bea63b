"""Decompose real wages into trend and cycle components with the Hodrick-Prescott filter."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.periods import QUARTER_SERIAL
from metrogauge.functions.prices import PriceIndex
from metrogauge.operators.panel import collect_vectors
from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of metros whose linear systems are held in memory and solved in one batch.
_METROS_PER_SOLVE = 512


def decompose_trend_cycle(
    quarterly_wages: DataFrame,
    prices: PriceIndex,
    smoothing: float = 1600.0,
    min_quarters: int = 8,
) -> DataFrame:
    """Fit a trend to each metro's log wages and return trend wages and the ratio of real wages to that trend.

    The trend also covers quarters with missing wages. The input must have a row for every quarter in its date
    range. Metros with fewer than ``min_quarters`` quarters of positive wages are excluded.
    """

    @F.pandas_udf("array<double>")
    def apply_hp_filter(series: pd.Series) -> pd.Series:
        values = np.stack(series.tolist()).astype(float)
        chunks = np.array_split(values, 1 + len(values) // _METROS_PER_SOLVE)
        return pd.Series(
            [trend for chunk in chunks for trend in _fit_trends(chunk, smoothing)]
        )

    real_wages_df = quarterly_wages.withColumn(
        "real_wages", prices.restate("total_wages")
    )
    # ln() returns null for non-positive values.
    log_df = real_wages_df.selectExpr("*", "ln(real_wages) AS level")
    return (
        collect_vectors(
            log_df, QUARTER_SERIAL, "year", "quarter", "real_wages", "level"
        )
        .where(f"size(array_compact(level)) >= {min_quarters:d}")
        .withColumn("trend", apply_hp_filter("level"))
        .selectExpr(
            "code", "inline(arrays_zip(year, quarter, real_wages, level, trend))"
        )
        .selectExpr(
            "* EXCEPT (level, trend)",
            "exp(trend) AS trend_wages",
            "exp(level - trend) AS cycle_ratio",
        )
    )


def _fit_trends(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Fit a trend to each row by minimising squared error on its non-NaN values plus a curvature penalty."""
    is_observed = ~np.isnan(values)
    means = np.nanmean(values, axis=1, keepdims=True)
    identity = np.eye(values.shape[1])
    second_diff = np.diff(identity, 2, axis=0)
    systems = (
        is_observed[:, :, None] * identity + smoothing * second_diff.T @ second_diff
    )
    return (
        means
        + np.linalg.solve(
            systems, np.where(is_observed, values - means, 0)[:, :, None]
        )[:, :, 0]
    )
