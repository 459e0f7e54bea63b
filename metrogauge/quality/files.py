"""Data quality checks on raw files, intended to run before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.text import count_comma_separated_fields, split_lines
from metrogauge.sources.headers import RECORDS_PER_BLOCK, split_and_distribute_blocks
from metrogauge.sources.metro_list import METRO_LIST_FIELD_COUNT
from metrogauge.sources.permit_sheets import (
    find_missing_sheet_columns,
    detect_sheet_headers,
)
from metrogauge.sources.wage_files import find_missing_wage_columns


def missing_columns(wage_files: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Return one row for each required column missing from a wage file or permit sheet."""
    wages = find_missing_wage_columns(wage_files).selectExpr(
        "'wage' AS source", "file_name", "missing_column"
    )
    sheets = find_missing_sheet_columns(sheet_cells, detect_sheet_headers(sheet_cells))
    return wages.union(sheets.selectExpr("'sheet'", "file_path", "missing_column"))


def find_malformed_lines(
    metro_list_lines: DataFrame, wage_files: DataFrame, list_name: str = "metros.csv"
) -> DataFrame:
    """Return the non-empty lines with an unexpected number of comma-separated fields.

    Quoting is deliberately ignored, to catch lines that would break a naive parser. Each wage file is
    validated against its own header. ``wage_files`` must contain ``file_name`` and the full ``csv_text``; for a folder,
    derive these from ``read_csv_texts``.
    """
    metro_lines = metro_list_lines.withColumn("file_name", F.lit(list_name)).selectExpr(
        "'metro_list' AS source",
        "file_name",
        "line_no",
        "line_text AS raw_line",
        f"{METRO_LIST_FIELD_COUNT}L AS expected_columns",
    )
    wage_lines = (
        split_and_distribute_blocks(wage_files, ["file_name"], _split_line_blocks)
        .selectExpr(
            "file_name",
            "expected_columns",
            "skipped",
            "posexplode_outer(block) AS (position, raw_line)",
        )
        .selectExpr(
            "'wage'",
            "file_name",
            "1L + skipped + position",
            "raw_line",
            "expected_columns",
        )
    )
    return (
        metro_lines.union(wage_lines)
        .withColumn("inferred_columns", count_comma_separated_fields("raw_line"))
        .filter("raw_line <> '' AND NOT inferred_columns <=> expected_columns")
        .select(
            "source",
            "file_name",
            "line_no",
            "raw_line",
            "inferred_columns",
            "expected_columns",
        )
    )


def _split_line_blocks(files: DataFrame) -> DataFrame:
    block_size = RECORDS_PER_BLOCK
    blocks_expr = f"""inline(transform(
        sequence(0, size(lines) - 1, {block_size}), skipped -> struct(skipped, slice(lines, skipped + 1, {block_size}))
    )) AS (skipped, block)"""
    return (
        files.select("file_name", split_lines("csv_text").alias("lines"))
        .withColumn(
            "expected_columns",
            count_comma_separated_fields("get(array_remove(lines, ''), 0)"),
        )
        .selectExpr("file_name", "expected_columns", blocks_expr)
    )
