"""Parse the manually maintained metro list, a CSV of code, area and title."""

from pyspark.sql import DataFrame

from metrogauge.functions.text import csv_fields

METRO_LIST_FIELD_COUNT = 3


def _validate_lines(lines: DataFrame) -> DataFrame:
    header_line_no = lines.selectExpr("min(line_no)").scalar()
    problem_expr = rf"""CASE WHEN size(fields) <> {METRO_LIST_FIELD_COUNT} THEN 'field_count'
                        WHEN NOT trim(fields[0]) RLIKE r'\A[0-9]{{1,18}}\z' THEN 'bad_code' END AS problem"""
    data_lines = lines.filter(lines["line_no"] > header_line_no)
    return data_lines.withColumn("fields", csv_fields("line_text")).selectExpr(
        "*", problem_expr
    )


def parse_metro_list(lines: DataFrame) -> DataFrame:
    """Parse valid lines after the header into ``line_no``, ``code``, ``area`` and ``title``, keeping duplicates."""
    return (
        _validate_lines(lines)
        .filter("problem IS NULL")
        .selectExpr(
            "line_no",
            "try_cast(trim(fields[0]) AS BIGINT) AS code",
            "nullif(get(fields, 1), '') AS area",
            "nullif(get(fields, 2), '') AS title",
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_metro_list``, with the reason in ``problem``."""
    return (
        _validate_lines(lines)
        .filter("problem IS NOT NULL")
        .select("line_no", "line_text", "problem")
    )
