"""Queries that read and convert a dataset's raw files."""

from pyspark.sql import DataFrame, SparkSession

from metrogauge.operators.checks import log_findings
from metrogauge.session import scratch_folder
from metrogauge.sources import permit_csv, permit_reports, permit_sheets, wage_files
from metrogauge.sources.dataset import Dataset


def manifest_sample(
    spark: SparkSession, data_dir: str, year: int = 2019, size: int = 10
) -> DataFrame:
    """Return a sample of one year's wage file manifest to spot-check file name parsing."""
    manifest = wage_files.wage_manifest(Dataset(spark, data_dir)["wage_files"])
    return manifest.filter(f"year = {year:d}").orderBy("file_name").limit(size)


def wage_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed wage CSVs into one typed DataFrame, logging files that produce no rows."""
    read_result = wage_files.read_wage_files(
        Dataset(spark, data_dir)["wage_files"], keep_others=False
    )
    log_findings(read_result.problems, "wage files that cannot be read")
    return read_result.rows


def permit_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cached monthly permit CSVs into one DataFrame, preserving all columns and logging invalid files."""
    return permit_csv.scan_permit_files(Dataset(spark, data_dir)["permit_files"])


def fixed_width_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permit report records with banners and footers removed and wrapped lines merged."""
    return permit_reports.split_report_records(
        Dataset(spark, data_dir)["permit_report_lines"]
    )


def fixed_width_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed permit report records, each with its first failed check."""
    return permit_reports.get_rejected_records(fixed_width_records(spark, data_dir))


def sheet_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header row number and cleaned column names of each permit sheet."""
    return permit_sheets.explode_sheet_columns(
        permit_sheets.detect_sheet_headers(
            Dataset(spark, data_dir)["permit_sheet_rows"]
        )
    )


def convert_permit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the permit reports to monthly CSVs and read back the written rows."""
    lines = Dataset(spark, data_dir)["permit_report_lines"]
    return permit_csv.convert_reports(lines, scratch_folder(spark, "permit-reports"))


def convert_permit_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the permit sheets to monthly CSVs and read back the codes, names and totals."""
    sheet_rows = Dataset(spark, data_dir)["permit_sheet_rows"]
    rows = permit_csv.convert_sheets(sheet_rows, scratch_folder(spark, "permit-sheets"))
    return rows.select(
        "file_path",
        "row_no",
        "year",
        "month",
        "csa",
        "cbsa",
        "name",
        "total",
        "total_year_to_date",
    )
