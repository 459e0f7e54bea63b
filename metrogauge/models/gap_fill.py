"""Impute missing monthly permits as the product of a metro factor and a month factor.

This is a Poisson model for an incomplete contingency table: over the observed cells, the fitted values match
the metro and month marginal totals. Given the month factors, each metro factor depends only on its own row, so
only the month factors are optimised, using Newton's method with one pass over the metros per iteration.
"""

import logging
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.periods import MONTH_SERIAL
from metrogauge.operators.checks import DataError
from metrogauge.operators.moments import sum_arrays
from metrogauge.operators.panel import collect_vectors
from metrogauge.session import materialize, register_module_by_value

logger = logging.getLogger(__name__)
register_module_by_value(__name__)

_TOLERANCE = 1e-11

# The fit converges well within this limit if a finite solution exists. Otherwise it would iterate indefinitely.
_MAX_STEPS = 40

# Maximum change in a log factor per iteration, which keeps early steps from overshooting.
_MAX_STEP_SIZE = 2.0


def fill_gaps(monthly_permits: DataFrame) -> DataFrame:
    """Return each month's ``fitted_permits`` and ``filled_permits`` (the observed total, or else the fitted value).

    Both are null if the metro or the month was never observed. If no finite solution exists, the closest fit is
    returned with a warning. Raises ``DataError`` if a solution exists but the fit does not converge.
    """
    units_df = monthly_permits.selectExpr(
        "*", "double(IF(total_permits >= 0, total_permits, NULL)) AS units"
    )
    vectors_df = materialize(
        collect_vectors(units_df, MONTH_SERIAL, "year", "month", "units")
    )
    size_row = vectors_df.select(F.size("units")).first()
    factors = (
        _fit_month_factors(vectors_df.select("units"), size_row[0]) if size_row else []
    )
    factors_sql = ", ".join(
        "NULL" if np.isnan(factor) else f"{float(factor)!r}D" for factor in factors
    )

    def sum_observed_sql(field: str) -> str:
        return f"aggregate(cells, 0D, (so_far, cell) -> so_far + IF(cell.units IS NULL, 0, cell.{field}))"

    metro_factor_sql = f"coalesce(try_divide({sum_observed_sql('units')}, {sum_observed_sql('factor')}), 0 * array_max(cells.units))"
    return (
        vectors_df.selectExpr(
            "*", f"CAST(array({factors_sql}) AS ARRAY<DOUBLE>) AS factor"
        )
        .selectExpr("code", "arrays_zip(year, month, units, factor) AS cells")
        .selectExpr("*", f"{metro_factor_sql} AS size")
        .selectExpr("code", "size", "inline_outer(cells)")
        .selectExpr(
            "code",
            "year",
            "month",
            "units IS NOT NULL AS observed",
            "size * factor AS fitted_permits",
            "coalesce(units, size * factor) AS filled_permits",
        )
    )


def _fit_month_factors(metros: DataFrame, months: int) -> np.ndarray:
    """Fit one factor per month. It is 0 if the observed total is 0, and NaN if the month was never observed."""
    factors = np.ones(months)
    for iteration in range(_MAX_STEPS):
        sums = sum_arrays(
            metros, partial(_compute_margins, factors=factors), (3 + months, months)
        )
        (metro_counts, observed_totals, fitted_totals), overlap = sums[:3], sums[3:]
        if iteration == 0:
            factors = np.divide(
                observed_totals,
                fitted_totals,
                out=np.zeros(months),
                where=observed_totals > 0,
            )
            continue
        is_active = observed_totals > 0
        residuals = np.log(observed_totals[is_active] / fitted_totals[is_active])
        if np.abs(residuals).max(initial=0) < _TOLERANCE:
            break
        jacobian = (
            np.eye(is_active.sum())
            - overlap[np.ix_(is_active, is_active)] / fitted_totals[is_active, None]
        )
        step = np.linalg.lstsq(jacobian, residuals, rcond=1e-12)[0]
        factors[is_active] *= np.exp(step / max(1, np.abs(step).max() / _MAX_STEP_SIZE))
    else:
        if _has_finite_solution(metros, months):
            raise DataError(
                f"The gap fill has a solution but did not reach it in {_MAX_STEPS} steps."
            )
        logger.warning(
            "The observed months are too sparse to determine all fitted permits."
        )
    return np.where(metro_counts > 0, factors, np.nan)


def _has_finite_solution(metros: DataFrame, months: int) -> bool:
    """Return whether finite factors can match the marginal totals.

    Month A has an edge to month B if some metro has permits in A and is observed in B. Permits can be spread over
    every observed cell without changing the margins if and only if reachability in this graph is symmetric.
    """
    reachable = sum_arrays(metros, _compute_month_adjacency, (months, months)) > 0
    is_active = reachable.diagonal()
    reachable = reachable[np.ix_(is_active, is_active)]
    for _ in range(months.bit_length()):
        reachable = reachable @ reachable
    return np.array_equal(reachable, reachable.T)


def _compute_month_adjacency(batch: pd.DataFrame) -> np.ndarray:
    units = np.stack(batch["units"].tolist()).astype(float)
    return (units > 0).T.astype(float) @ ~np.isnan(units)


def _compute_margins(batch: pd.DataFrame, factors: np.ndarray) -> np.ndarray:
    """Return each month's observed metro count, observed and fitted totals, and overlap with other months."""
    units = np.stack(batch["units"].tolist()).astype(float)
    is_observed = ~np.isnan(units)
    exposure = (is_observed @ factors)[:, None]
    shares = np.divide(
        is_observed * factors, exposure, out=np.zeros(units.shape), where=exposure > 0
    )
    fitted = shares * np.nansum(units, axis=1, keepdims=True)
    return np.vstack(
        [
            is_observed.sum(axis=0),
            np.nansum(units, axis=0),
            fitted.sum(axis=0),
            fitted.T @ shares,
        ]
    )
