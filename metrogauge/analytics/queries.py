"""Analytics queries that run on a full dataset for the default years."""

from pyspark.sql import DataFrame, SparkSession

from metrogauge.analytics import (
    breaks,
    industries,
    lags,
    monthly,
    pressure,
    profiles,
    regions,
    supply,
)
from metrogauge.defaults import YEARS
from metrogauge.metrics import queries as metrics
from metrogauge.metrics.marts import join_annual_totals
from metrogauge.metrics.permits import annual_permits
from metrogauge.sources.dataset import Dataset


def pressure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all metros by zoning pressure within each year, with the year-over-year rank change."""
    return pressure.rank_by_pressure(metrics.annual_metrics(spark, data_dir))


def pressure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive years in which a metro's demand outpaced its supply."""
    return pressure.pressure_streaks(
        metrics.annual_metrics(spark, data_dir), final_year=YEARS[-1]
    )


def gap_base_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each structural gap to the choice of base year."""
    return pressure.compute_base_year_sensitivity(
        join_annual_totals(*metrics.build_annual_series(Dataset(spark, data_dir)))
    )


def state_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zoning pressure at the state and national levels."""
    dataset = Dataset(spark, data_dir)
    return regions.state_pressure(
        join_annual_totals(*metrics.build_annual_series(dataset)), dataset["metros"]
    )


def combined_area_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metro's structural gap with that of the other metros in its combined statistical area."""
    memberships_df = regions.get_latest_combined_areas(
        Dataset(spark, data_dir)["permit_rows"]
    )
    return regions.compute_combined_area_gaps(
        metrics.cumulative_metrics(spark, data_dir), memberships_df
    )


def _compute_series_growth(dataset: Dataset) -> DataFrame:
    return industries.compute_series_growth(dataset["wage_rows"], dataset.prices())


def industry_annual_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual real wages and growth for every ownership and industry series."""
    return _compute_series_growth(Dataset(spark, data_dir)).drop("previous_wages")


def industry_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sectors and top three industries by real wage gain per metro and year."""
    return industries.get_growth_leaders(
        _compute_series_growth(Dataset(spark, data_dir))
    )


def wage_shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each metro's real wage growth into national, industry-mix and local factors."""
    return industries.compute_shift_share(
        _compute_series_growth(Dataset(spark, data_dir))
    )


def permits_per_new_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare permitted housing units with employment and job growth to cross-check wage-based pressure."""
    dataset = Dataset(spark, data_dir)
    return supply.compute_permits_per_job(
        annual_permits(metrics.permit_panel(dataset)), dataset["wage_rows"]
    )


def permit_structure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metro's permitted housing units by building size with the mix across all metros."""
    dataset = Dataset(spark, data_dir)
    return supply.compute_structure_mix(dataset["metros"], dataset["permit_rows"])


def rolling_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metro's trailing 12-month permits, year-over-year change and share of the running peak."""
    return monthly.compute_rolling_totals(metrics.monthly_permits(spark, data_dir))


def permit_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted monthly permits for each metro."""
    return monthly.compute_seasonal_adjustment(metrics.monthly_permits(spark, data_dir))


def permit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly permit totals that are outliers relative to the surrounding months."""
    return monthly.detect_outlier_months(metrics.monthly_permits(spark, data_dir))


def wage_permit_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each metro's permit growth with its real wage growth at lags of up to two years."""
    return lags.compute_lag_correlations(metrics.quarterly_pressure(spark, data_dir))


def permit_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts in each metro's monthly permits."""
    return breaks.detect_regime_breaks(metrics.monthly_permits(spark, data_dir))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly pay quantiles across all metros and industries by year, aggregation level and ownership."""
    return profiles.compute_pay_quantiles(Dataset(spark, data_dir)["wage_rows"])


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct metro, industry and series counts in the wage rows, per year and overall."""
    return profiles.estimate_series_counts(Dataset(spark, data_dir)["wage_rows"])
