"""Queries that fit each model to a full dataset. Predictive models hold out the final years for testing."""

from pyspark.sql import DataFrame, SparkSession

from metrogauge.defaults import BASE_YEAR, YEARS
from metrogauge.metrics import queries as metrics
from metrogauge.models import (
    bootstrap,
    classifier,
    clusters,
    elasticity,
    forecast,
    gap_fill,
    peers,
    trend_cycle,
    withheld,
)
from metrogauge.sources.dataset import Dataset

LAST_YEAR = YEARS[-1]


def permit_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly permits so that gaps are not mistaken for zeros."""
    return gap_fill.fill_gaps(metrics.monthly_permits(spark, data_dir))


def panel_supply_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of permits to real wages across all metros, at lags of up to a year."""
    return elasticity.estimate_supply_elasticity(
        metrics.quarterly_pressure(spark, data_dir)
    )


def wage_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each metro's real quarterly wages into trend and cycle components."""
    return trend_cycle.decompose_trend_cycle(
        metrics.quarterly_wages(spark, data_dir), Dataset(spark, data_dir).prices()
    )


def peer_metros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each metro's five closest peers by private-sector industry mix."""
    dataset = Dataset(spark, data_dir)
    return peers.peer_metros(dataset["metros"], dataset["wage_rows"], LAST_YEAR)


def gap_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% confidence interval for each metro's structural gap in the final year."""
    cumulative_df = metrics.cumulative_metrics(spark, data_dir)
    monthly_df = metrics.monthly_permits(spark, data_dir)
    return bootstrap.bootstrap_gap_intervals(
        cumulative_df, monthly_df, BASE_YEAR, LAST_YEAR
    )


def permit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each metro's monthly permits for the final year from the preceding years."""
    return forecast.forecast_permits(
        metrics.monthly_permits(spark, data_dir), LAST_YEAR
    )


def pressure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the year-ahead probability that demand outpaces supply for each of the final two years."""
    return classifier.predict_tightness_probabilities(
        metrics.annual_metrics(spark, data_dir), LAST_YEAR - 2
    )


def metro_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group metros into four clusters by real wage and permit growth since the base year."""
    years_after_base = [year for year in YEARS if year > BASE_YEAR]
    return clusters.cluster_paths(
        clusters.build_growth_paths(
            metrics.cumulative_metrics(spark, data_dir), years_after_base
        )
    )


def suppressed_wage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate suppressed sector and industry wages, plus the final year's disclosed wages as a holdout test."""
    return withheld.estimate_withheld(
        Dataset(spark, data_dir)["wage_rows"], test_year=LAST_YEAR
    )
