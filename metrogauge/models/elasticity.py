"""Elasticity of permits to real wages, from a log-log regression with metro and period fixed effects.

Demeaning within each metro removes its fixed effect, leaving one coefficient per quarter and one for wages.
The small normal equations are aggregated in a single pass, and their solution is exact even for unbalanced panels.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.periods import QUARTER_SERIAL
from metrogauge.operators.moments import sum_arrays
from metrogauge.operators.panel import collect_vectors
from metrogauge.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Wages are treated as collinear with the fixed effects if less than this fraction of their variance remains.
_VARIANCE_TOLERANCE = 1e-11

_RESULT_SCHEMA = "lag_quarters bigint, observations bigint, metro_count bigint, elasticity double, residual_rms double"


def estimate_supply_elasticity(
    quarterly_pressure: DataFrame, max_lag: int = 4
) -> DataFrame:
    """Fit one regression for each lag, in quarters, between wages and permits.

    The input must have a row for every metro and quarter in its date range.
    """
    # ln() returns null for non-positive values.
    log_df = quarterly_pressure.selectExpr(
        "*", "ln(real_wages) AS wages", "ln(total_permits) AS permits"
    )
    vectors_df = materialize(
        collect_vectors(log_df, QUARTER_SERIAL, "wages", "permits")
    )
    size_row = vectors_df.select(F.size("wages")).first()
    num_vars = (size_row[0] if size_row else 1) + 2
    lags = range(max_lag + 1)
    sums = sum_arrays(
        vectors_df,
        partial(_build_lagged_equations, lags=lags),
        (len(lags), num_vars + 1, num_vars),
    )
    return vectors_df.sparkSession.createDataFrame(
        [(lag, *_solve_normal_equations(sums[lag])) for lag in lags], _RESULT_SCHEMA
    )


def _build_lagged_equations(batch: pd.DataFrame, lags: range) -> np.ndarray:
    wages, permits = (
        np.stack(batch[name].tolist()).astype(float) for name in ("wages", "permits")
    )
    num_quarters = wages.shape[1]
    wages_by_lag = [
        np.pad(wages, ((0, 0), (lag, 0)), constant_values=np.nan)[:, :num_quarters]
        for lag in lags
    ]
    return np.stack(
        [
            _build_normal_equations(lagged_wages, permits)
            for lagged_wages in wages_by_lag
        ]
    )


def _build_normal_equations(wages: np.ndarray, permits: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the quarter dummies, wages and permits, each demeaned within its metro.

    An extra row holds the observation and metro counts.
    """
    is_observed = ~np.isnan(wages + permits)
    obs_counts = np.maximum(is_observed.sum(axis=1, keepdims=True), 1)
    values = np.where(is_observed, np.stack([wages, permits]), 0)
    demeaned = (values - values.sum(axis=2, keepdims=True) / obs_counts) * is_observed
    quarter_sums = demeaned.sum(axis=1)
    flattened = demeaned.reshape(2, -1)
    dummy_block = (
        np.diag(is_observed.sum(axis=0)) - (is_observed / obs_counts).T @ is_observed
    )
    counts_row = np.pad(
        [is_observed.sum(), is_observed.any(axis=1).sum()], (0, len(dummy_block))
    )
    return np.vstack(
        [
            np.block(
                [[dummy_block, quarter_sums.T], [quarter_sums, flattened @ flattened.T]]
            ),
            counts_row,
        ]
    )


def _solve_normal_equations(
    sums: np.ndarray,
) -> tuple[int, int, float | None, float | None]:
    gram, (num_obs, num_metros) = sums[:-1], (round(count) for count in sums[-1, :2])
    dummy_block = gram[:-2, :-2]
    cross_block = gram[:-2, -2:]
    value_block = gram[-2:, -2:]
    (xx, xy), (_, yy) = (
        value_block
        - cross_block.T @ np.linalg.lstsq(dummy_block, cross_block, rcond=1e-11)[0]
    )
    if xx <= _VARIANCE_TOLERANCE * max(
        value_block[0, 0], _VARIANCE_TOLERANCE * num_obs
    ):
        return num_obs, num_metros, None, None
    return (
        num_obs,
        num_metros,
        float(xy / xx),
        float(np.sqrt(max(yy - xy * xy / xx, 0) / num_obs)),
    )
