"""Entry points for running data quality audits on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from metrogauge.defaults import BASE_YEAR
from metrogauge.metrics.permits import select_area_totals
from metrogauge.metrics.queries import monthly_permits, permit_panel, build_wage_panel
from metrogauge.metrics.wages import annual_wages, select_metro_totals
from metrogauge.operators.keyed import upsert_rows
from metrogauge.plans.corrections import PUBLISHED_KEY, get_latest_batch_rows
from metrogauge.plans.publish import as_published
from metrogauge.quality import coverage, files, inventory, keys, reconciliation
from metrogauge.session import materialize
from metrogauge.sources.dataset import Dataset
from metrogauge.sources.permit_sheets import detect_sheet_headers, parse_sheet_rows


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wage files and permit sheets that are missing a required column."""
    dataset = Dataset(spark, data_dir)
    return files.missing_columns(dataset["wage_files"], dataset["permit_sheet_rows"])


def csv_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in the metro list and wage files that have an unexpected number of commas."""
    dataset = Dataset(spark, data_dir)
    return files.find_malformed_lines(
        dataset["metro_list_lines"], dataset["wage_files"]
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate period keys in the wage totals, the permit files and the corrected monthly permit table."""
    dataset = Dataset(spark, data_dir)
    uncorrected = as_published(monthly_permits(spark, data_dir))
    published = upsert_rows(
        uncorrected, get_latest_batch_rows(dataset["staged_permits"]), PUBLISHED_KEY
    )
    return keys.duplicate_keys(
        {
            "wage_totals": select_metro_totals(dataset["wage_rows"]),
            "permit_rows": select_area_totals(dataset["permit_rows"]),
            "published": published.selectExpr(
                "code", "year", "month AS period", "total_permits AS total"
            ),
        }
    )


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source areas missing from the metro list, with the totals this excludes from the analysis."""
    dataset = Dataset(spark, data_dir)
    sources = {
        "wages": select_metro_totals(dataset["wage_rows"]),
        "permits": select_area_totals(dataset["permit_rows"]),
    }
    return keys.unlisted_codes(sources, dataset["metros"])


def base_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each metro's base year for zero, missing and duplicate values."""
    dataset = Dataset(spark, data_dir)
    return coverage.base_year_audit(
        dataset["metros"], dataset["wage_rows"], dataset["permit_rows"], BASE_YEAR
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the wage and permit data cover all metros and years in each request."""
    dataset = Dataset(spark, data_dir)
    return coverage.request_coverage(
        dataset["run_requests"],
        dataset["metros"],
        dataset["wage_rows"],
        dataset["permit_rows"],
    )


def missing_permit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which a metro has no permit row, with the length of each gap."""
    return coverage.find_permit_gaps(monthly_permits(spark, data_dir))


def zero_permit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which permits fell to zero and pressure became infinite, with the cause of each."""
    dataset = Dataset(spark, data_dir)
    return coverage.zero_permit_years(
        annual_wages(build_wage_panel(dataset), dataset.prices()), permit_panel(dataset)
    )


def wage_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each quarterly metro wage total against its ownership and sector breakdowns."""
    return reconciliation.reconcile_wage_totals(Dataset(spark, data_dir)["wage_rows"])


def permit_size_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly permit totals that do not match their breakdown by building size."""
    return reconciliation.reconcile_permit_sizes(
        Dataset(spark, data_dir)["permit_rows"]
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, areas and periods per source and year."""
    dataset = Dataset(spark, data_dir)
    return inventory.source_inventory(
        dataset["metros"], dataset["wage_rows"], dataset["permit_rows"]
    )


def sheet_ytd_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits that are in the sheets' year-to-date totals but missing from the monthly totals."""
    cells = Dataset(spark, data_dir)["permit_sheet_rows"]
    return reconciliation.reconcile_year_to_date(
        parse_sheet_rows(cells, materialize(detect_sheet_headers(cells)))
    )
