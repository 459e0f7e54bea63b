"""Expressions for building and parsing BLS wage and Census permit file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions.columns import Expression, column, columns

# Base URLs for the wage and permit files.
WAGE_URL = "https://data.bls.gov/cew/data/api/"
PERMIT_URL = "https://www.census.gov/construction/bps/"

# First month of each permit file format: text reports, MSA spreadsheets, CBSA spreadsheets.
FIRST_REPORT_MONTH = 200901
FIRST_SHEET_MONTH = 201911
FIRST_CBSA_SHEET_MONTH = 202401

# Name patterns for downloaded files, e.g. C4266_2019_1.csv, tb3u201501.txt and cbsamonthly_202401.xls.
_WAGE_FILE = r"\AC([0-9]{4}|[1-9][0-9]{4,8})_[0-9]{4}_[1-4]\.csv\z"
_PERMIT_REPORT = r"\Atb3u[0-9]{4}(0[1-9]|1[0-2])\.txt\z"
_PERMIT_SHEET = r"\Acbsamonthly_[0-9]{4}(0[1-9]|1[0-2])\.xls\z"

# Extract the reporting period from the end of the file name.
WAGE_FILE_YEAR = "try_cast(substring(file_name, -10, 4) AS BIGINT)"
WAGE_FILE_QUARTER = "try_cast(substring(file_name, -5, 1) AS BIGINT)"
PERMIT_FILE_MONTH = "try_cast(substring(file_path, -10, 6) AS BIGINT)"


def is_wage_file() -> Column:
    return F.col("file_name").rlike(_WAGE_FILE)


def is_permit_report() -> Column:
    return F.substring_index("file_path", "/", -1).rlike(_PERMIT_REPORT)


def is_permit_sheet() -> Column:
    return F.substring_index("file_path", "/", -1).rlike(_PERMIT_SHEET)


def permit_file_period() -> dict[str, Column]:
    """Return ``year`` and ``month`` columns parsed from the path of a permit report or spreadsheet."""
    return {
        "year": F.expr(f"{PERMIT_FILE_MONTH} DIV 100"),
        "month": F.expr(f"{PERMIT_FILE_MONTH} % 100"),
    }


def area_id(code_col: str = "code") -> Column:
    """Convert a metro code to a BLS area ID, which drops the last digit, e.g. 42660 to ``C4266``."""
    return F.format_string("C%04d", F.expr(f"{code_col} DIV 10"))


def metro_code(area_col: str = "area_id") -> Column:
    """Convert a BLS area ID to a metro code (the inverse of ``area_id``). Metro codes end in zero."""
    return F.expr(f"try_cast(substring({area_col}, 2) AS BIGINT) * 10")


def wage_file_name(area: Expression, year: Expression, quarter: Expression) -> Column:
    return F.format_string("%s_%s_%s.csv", *columns(area, year, quarter))


def wage_remote_path(area: Expression, year: Expression, quarter: Expression) -> Column:
    """Return the path of a wage file relative to ``WAGE_URL``."""
    return F.format_string("%s/%s/area/%s.csv", *columns(year, quarter, area))


def permit_format(year_month: Expression) -> Column:
    return F.when(column(year_month) < FIRST_SHEET_MONTH, "txt").otherwise("xls")


def permit_local_file_name(year_month: Expression) -> Column:
    """Return the local name of a monthly permit file. MSA and CBSA spreadsheets use the same pattern."""
    month = column(year_month)
    report_name = F.format_string("tb3u%d.txt", month)
    return F.when(month < FIRST_SHEET_MONTH, report_name).otherwise(
        F.format_string("cbsamonthly_%d.xls", month)
    )


def permit_remote_path(year_month: Expression) -> Column:
    """Return the path of a monthly permit file relative to ``PERMIT_URL``."""
    month = column(year_month)
    return (
        F.when(month < FIRST_SHEET_MONTH, F.format_string("txt/tb3u%d.txt", month))
        .when(
            month < FIRST_CBSA_SHEET_MONTH,
            F.format_string("xls/msamonthly_%d.xls", month),
        )
        .otherwise(F.format_string("xls/cbsamonthly_%d.xls", month))
    )


def permit_csv_name(year: Expression, month: Expression) -> Column:
    return F.format_string("CBSA_%d_%02d.csv", *columns(year, month))
