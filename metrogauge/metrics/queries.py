"""Queries that build the series, marts and chart tables for a full dataset over the default years."""

from pyspark.sql import DataFrame, SparkSession

from metrogauge.defaults import YEARS
from metrogauge.metrics import charts, marts, metros, permits, requests, wages
from metrogauge.metrics.study import Study
from metrogauge.sources.dataset import Dataset


def build_default_study(dataset: Dataset) -> Study:
    """Build a study of all metros in the dataset, using the dataset's price index."""
    return Study(dataset["metros"], prices=dataset.prices())


def build_wage_panel(dataset: Dataset) -> DataFrame:
    return wages.wage_panel(Study(dataset["metros"]), dataset["wage_rows"])


def permit_panel(dataset: Dataset) -> DataFrame:
    return permits.build_permit_panel(Study(dataset["metros"]), dataset["permit_rows"])


def build_annual_series(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Build annual wages and annual permits, the two inputs to each mart."""
    return wages.annual_wages(
        build_wage_panel(dataset), dataset.prices()
    ), permits.annual_permits(permit_panel(dataset))


def quarterly_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total wages per metro and quarter, or null where the wage files have no total."""
    return wages.quarterly_wages(build_wage_panel(Dataset(spark, data_dir)))


def annual_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominal wages, real wages and real wage growth per metro and year."""
    dataset = Dataset(spark, data_dir)
    return wages.build_wages(build_default_study(dataset), dataset["wage_rows"]).annual


def monthly_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permitted units per metro and month, or null where the permit files have no row."""
    return permits.monthly_permits(permit_panel(Dataset(spark, data_dir)))


def annual_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permitted units and their growth per metro and year."""
    dataset = Dataset(spark, data_dir)
    return permits.build_permits(
        Study(dataset["metros"]), dataset["permit_rows"]
    ).annual


def annual_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zoning pressure per metro and year: real wage growth relative to permit growth."""
    return marts.compute_study_metrics(*build_annual_series(Dataset(spark, data_dir)))


def cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the structural gap per metro and year: wage growth relative to permit growth since the base year."""
    return marts.cumulative_metrics(*build_annual_series(Dataset(spark, data_dir)))


def quarterly_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year zoning pressure per metro and quarter."""
    prices = Dataset(spark, data_dir).prices()
    return marts.quarterly_pressure(
        quarterly_wages(spark, data_dir), monthly_permits(spark, data_dir), prices
    )


def like_for_like_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zoning pressure per metro and year, without the distortion caused by missing quarters and months."""
    dataset = Dataset(spark, data_dir)
    return marts.like_for_like_pressure(
        build_wage_panel(dataset), permit_panel(dataset), dataset.prices()
    )


def wage_growth_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare real wage growth by code and by area name to show where duplicate names distort the result."""
    dataset = Dataset(spark, data_dir)
    return wages.compare_growth_by_name(
        wages.annual_wages(build_wage_panel(dataset), dataset.prices())
    )


def metros_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metros matching each request's codes, in display order."""
    dataset = Dataset(spark, data_dir)
    return requests.build_request_listings(dataset["run_requests"], dataset["metros"])


def metros_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight metros per state title. The limit keeps charts readable."""
    return metros.first_metros_by_state(Dataset(spark, data_dir)["metros"])


def _compute_request_metrics(dataset: Dataset) -> DataFrame:
    return requests.request_metrics(
        dataset["run_requests"],
        dataset["metros"],
        dataset["wage_rows"],
        dataset["permit_rows"],
        dataset.prices(),
    )


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zoning pressure and structural gap for each request, using its metros, years and base year."""
    return _compute_request_metrics(Dataset(spark, data_dir)).drop("area")


def request_chart_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's pressure and gap chart tables, with one row per year and one cell per requested metro."""
    return charts.build_request_charts(
        _compute_request_metrics(Dataset(spark, data_dir)),
        metros_by_code(spark, data_dir),
    )


def pressure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot zoning pressure to one row per metro and one column per year."""
    return charts.pressure_matrix(annual_metrics(spark, data_dir), YEARS[1:])


def gap_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the structural gap to one row per metro and one column per year."""
    return charts.gap_matrix(cumulative_metrics(spark, data_dir), YEARS[1:])


def pressure_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the annual mart, ordered by area and year."""
    return charts.pressure_preview(annual_metrics(spark, data_dir))
