"""Bootstrap confidence intervals for the structural gap, based on the variability of monthly permits."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import is_finite_positive
from metrogauge.functions.columns import columns
from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

_METROS_PER_CHUNK = 1024


def bootstrap_gap_intervals(
    cumulative_metrics: DataFrame,
    monthly_permits: DataFrame,
    base_year: int,
    year: int,
    confidence: float = 0.9,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile interval for each metro's gap in ``year`` by resampling the months of both years.

    Wages are held fixed. Metros need a finite gap and positive permits in all 24 months. All metros share the
    same random draws, so each interval depends only on that metro's data.
    """

    @F.pandas_udf("low double, high double")
    def compute_bounds(
        base_permits: pd.Series, current_permits: pd.Series
    ) -> pd.DataFrame:
        draws = np.random.default_rng(seed).multinomial(
            12, np.full(12, 1 / 12), size=(2, num_resamples)
        )
        totals = np.stack(
            [np.stack(base_permits.tolist()), np.stack(current_permits.tolist())]
        ).astype(float)
        chunks = np.array_split(
            totals, 1 + len(current_permits) // _METROS_PER_CHUNK, axis=1
        )
        bounds = np.concatenate(
            [_compute_relative_intervals(chunk, draws, confidence) for chunk in chunks]
        )
        return pd.DataFrame(bounds, columns=["low", "high"])

    agg_exprs = columns(
        f"sort_array(collect_list(IF(year = {base_year:d}, total_permits, NULL))) AS base_months",
        f"sort_array(collect_list(IF(year = {year:d}, total_permits, NULL))) AS months",
    )
    permits_df = (
        monthly_permits.where(
            f"year IN ({base_year:d}, {year:d}) AND total_permits > 0"
        )
        .groupBy("code")
        .agg(*agg_exprs)
        .where("size(base_months) = 12 AND size(months) = 12")
    )
    return (
        cumulative_metrics.where(f"year = {year:d}")
        .where(is_finite_positive("structural_gap"))
        .join(permits_df, "code")
        .withColumn("ends", compute_bounds("base_months", "months"))
        .selectExpr(
            "code",
            "structural_gap",
            "structural_gap * ends.low AS gap_low",
            "structural_gap * ends.high AS gap_high",
        )
    )


def _compute_relative_intervals(
    totals: np.ndarray, draws: np.ndarray, confidence: float
) -> np.ndarray:
    """Return each metro's lower and upper bounds as multiples of its observed gap.

    ``totals`` has shape (year, metro, month). ``draws`` holds sample counts with shape (year, resample, month).
    """
    base, current = (totals / totals.sum(axis=2, keepdims=True)) @ draws.transpose(
        0, 2, 1
    ).astype(float)
    tail_prob = (1 - confidence) / 2
    return np.quantile(
        base / current, [tail_prob, 1 - tail_prob], axis=1, method="inverted_cdf"
    ).T
