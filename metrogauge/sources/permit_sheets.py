"""Parse monthly permit spreadsheets from a DataFrame of ``file_path``, ``row_no`` and ``cells``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.file_names import is_permit_sheet, permit_file_period
from metrogauge.functions.text import empty_to_null, strip, whole_number
from metrogauge.operators.keyed import first_per_key
from metrogauge.operators.skew import lookup_join
from metrogauge.sources.headers import (
    build_field_exprs,
    missing_header_columns,
    positions,
)

REQUIRED_COLUMNS = ("CBSA", "Name", "Total")

# Zero-based header row to use when a sheet has no CSA or CBSA label.
FALLBACK_HEADER_ROW = 6

# Sheets list each metric twice: the monthly value, then the year-to-date value.
DUPLICATE_COLUMN_SUFFIX = "_year_to_date"

# Maps the publisher's header names to the library's column names.
COLUMN_NAMES = {
    "CSA": "csa",
    "CBSA": "cbsa",
    "Name": "name",
    "Total": "total",
    "1 Unit": "units_1",
    "2 Units": "units_2",
    "3 and 4 Units": "units_3_4",
    "5 Units or More": "units_5_plus",
    "Num of Structures With 5 Units or More": "structures_5_plus",
    "Monthly Coverage Percent*": "coverage_pct",
    "Total_year_to_date": "total_year_to_date",
}


def detect_sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return ``header_row``, ``by_label`` and the column ``names`` for each sheet that has a header.

    The header is the first row with a CSA or CBSA cell. Blank names become ``nan``, and duplicates of a
    name ``X`` become ``X_year_to_date``, ``X_year_to_date_2`` and so on.
    """
    # Match against the concatenated row first so that most rows skip the per-cell regex.
    has_code_label = r"""concat_ws('', cells) RLIKE '(?i)CB?SA'
                      AND exists(cells, cell -> cell RLIKE r'(?i)\A\s*+CB?SA\s*+\z') IS TRUE"""
    candidates = sheet_rows.selectExpr(
        "file_path", "row_no AS header_row", f"{has_code_label} AS by_label", "cells"
    )
    candidates = candidates.filter(f"by_label OR header_row = {FALLBACK_HEADER_ROW}")
    headers = first_per_key(candidates, ["file_path"], ["NOT by_label", "header_row"])

    def clean_header_cell(cell: Column) -> Column:
        return F.when(~cell.rlike(r"\A\s*+(?i:nan)?\s*+\z"), strip(cell)).otherwise(
            "nan"
        )

    prior_counts_expr = "transform(titles, (title, i) -> i - size(array_remove(slice(titles, 1, i), title)))"
    suffix_expr = f"CASE uses WHEN 0 THEN '' WHEN 1 THEN '{DUPLICATE_COLUMN_SUFFIX}' ELSE '{DUPLICATE_COLUMN_SUFFIX}_' || uses END"
    names_expr = f"zip_with(titles, {prior_counts_expr}, (title, uses) -> title || {suffix_expr}) AS names"
    cleaned_headers = headers.withColumn(
        "titles", F.transform("cells", clean_header_cell)
    )
    return cleaned_headers.selectExpr("file_path", "header_row", "by_label", names_expr)


def explode_sheet_columns(headers: DataFrame) -> DataFrame:
    """Explode the output of ``detect_sheet_headers`` into one row per column, numbered from 1."""
    exploded_headers = headers.selectExpr(
        "*", "posexplode(names) AS (position, column_name)"
    )
    return exploded_headers.selectExpr(
        "file_path", "position + 1L AS col_no", "header_row", "by_label", "column_name"
    )


def find_missing_sheet_columns(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``missing_column`` for each required column missing from a sheet."""
    sheets = (
        sheet_rows.select("file_path").distinct().join(headers, "file_path", "left")
    )
    return sheets.select(
        "file_path",
        F.explode(missing_header_columns("names", REQUIRED_COLUMNS)).alias(
            "missing_column"
        ),
    )


def filter_valid_headers(headers: DataFrame) -> DataFrame:
    """Keep the headers of sheets with a valid file name and all required columns, adding ``year`` and ``month``."""
    has_required_columns = (
        F.size(missing_header_columns("names", REQUIRED_COLUMNS)) == 0
    )
    return headers.filter(is_permit_sheet() & has_required_columns).withColumns(
        permit_file_period()
    )


def get_rows_below_header(
    sheet_rows: DataFrame, headers: DataFrame, layout: Column
) -> DataFrame:
    """Return the rows below each valid header, adding ``layout``, an expression over the sheet's ``names``."""
    layouts = filter_valid_headers(headers).select(
        "file_path", "header_row", "year", "month", layout
    )
    return lookup_join(sheet_rows, layouts, ["file_path"], ["row_no"]).filter(
        "row_no > header_row"
    )


def cast_cells(cells_column: str) -> list[Column]:
    """Build typed columns for ``COLUMN_NAMES`` using each row's ``positions``. Invalid numbers become null."""

    def cast_cell(name: str, cell_expr: str) -> Column:
        if name == "name":
            return empty_to_null(cell_expr)
        if name == "coverage_pct":
            return F.expr(f"nanvl(try_cast(nullif({cell_expr}, '') AS DOUBLE), NULL)")
        return whole_number(cell_expr, allow_padding=True)

    return [
        cast_cell(name, cell_expr).alias(name)
        for name, cell_expr in build_field_exprs(
            COLUMN_NAMES.values(), cells_column
        ).items()
    ]


def parse_sheet_rows(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse all rows below each valid sheet's header into typed rows, including blank rows and footnotes.

    ``headers`` is read twice, so materialize the output of ``detect_sheet_headers`` before passing it in.
    """
    rows = get_rows_below_header(
        sheet_rows, headers, positions("names", COLUMN_NAMES).alias("positions")
    )
    return rows.select("file_path", "row_no", "year", "month", *cast_cells("cells"))
