"""Parse fixed-width monthly permit reports from a DataFrame of ``file_path``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.file_names import is_permit_report, permit_file_period
from metrogauge.functions.text import strip
from metrogauge.operators.ordered import next_value, max_before, scan
from metrogauge.session import rows_per_task

# Report layout: banner length, code field width and 1-based field positions.
BANNER_LINES = 11
CODE_WIDTH = 9
NAME_START = 11
DATA_START = 50

# A record's integer fields, in order. They are followed by the percentage of offices that reported.
COUNT_COLUMNS = (
    "total",
    "units_1",
    "units_2",
    "units_3_4",
    "units_5_plus",
    "structures_5_plus",
)

_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_HAS_TWO_CODES = r"code_text RLIKE r'\A\S++\s++\S++\z'"
_HAS_SEVEN_TOKENS = r"data_text RLIKE r'\A(?:\S++\s++){6}\S++\z'"
_HAS_SEVEN_NUMBERS = (
    rf"data_text RLIKE r'\A(?:{_DECIMAL_PATTERN}\s++){{6}}{_DECIMAL_PATTERN}\z'"
)
_IS_VALID = rf"({_HAS_TWO_CODES} AND data_text RLIKE r'\A(?:[0-9]{{1,18}}+\s++){{6}}{_DECIMAL_PATTERN}\z')"


def _is_record_start(line_expr: str) -> str:
    return f"left({line_expr}, 1) BETWEEN '0' AND '9'"


def split_report_records(lines: DataFrame) -> DataFrame:
    """Split reports into records of ``code_text``, ``name`` and ``data_text``, keyed by their first line.

    Only lines between the banner and the first footnote are parsed. A record whose name overflows its field has
    no numbers on its first line and continues on the next. If the next line starts another record instead,
    ``data_text`` is empty; if the report ends there, the record is dropped.
    """
    body_lines = lines.filter(
        rf"line_no > {BANNER_LINES} AND line_text RLIKE r'\S'"
    ).selectExpr(
        "file_path",
        "line_no",
        "line_text",
        r"line_text RLIKE r'\A\s*+\*' AS is_footnote",
    )
    window_columns = {
        "next_line": next_value("line_text"),
        "after_footnote": max_before("is_footnote"),
    }
    slice_expr = f"line_no DIV {rows_per_task(lines.sparkSession)}"
    record_starts = (
        scan(
            body_lines, ["file_path"], ["line_no"], window_columns, slice_by=slice_expr
        )
        .filter(f"after_footnote IS NOT TRUE AND {_is_record_start('line_text')}")
        .selectExpr(
            "*", f"substring(line_text, {DATA_START}) RLIKE '[0-9]' AS is_whole"
        )
        .filter(r"is_whole OR NOT next_line RLIKE r'\A\s*+\*'")
        .selectExpr("*", f"IF({_is_record_start('next_line')}, '', next_line) AS rest")
    )
    wrapped_name = F.concat_ws(
        " ",
        strip(f"substring(line_text, {NAME_START})"),
        strip(f"left(rest, {DATA_START - 1})"),
    )
    single_line_name = F.substring("line_text", NAME_START, DATA_START - NAME_START)
    return record_starts.select(
        "file_path",
        "line_no",
        strip(f"left(line_text, {CODE_WIDTH})").alias("code_text"),
        strip(
            F.when(F.col("is_whole"), single_line_name).otherwise(wrapped_name)
        ).alias("name"),
        strip(f"substring(IF(is_whole, line_text, rest), {DATA_START})").alias(
            "data_text"
        ),
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return malformed records from ``split_report_records``, with the first failed check in ``reason``."""
    reason_expr = f"""CASE WHEN NOT {_HAS_TWO_CODES} THEN 'code_tokens'
                      WHEN NOT {_HAS_SEVEN_TOKENS} THEN 'data_tokens'
                      WHEN NOT {_HAS_SEVEN_NUMBERS} THEN 'not_numeric'
                      ELSE 'not_integer' END AS reason"""
    return records.filter(f"NOT {_IS_VALID}").selectExpr("*", reason_expr)


def parse_report_rows(records: DataFrame) -> DataFrame:
    """Parse valid ``split_report_records`` output from correctly named files into typed rows. Codes remain strings."""
    valid_records = records.filter(is_permit_report()).filter(_IS_VALID)
    token_columns = {
        "codes": F.split("code_text", r"\s+"),
        "numbers": F.split("data_text", r"\s+"),
    }
    count_exprs = [
        f"try_cast(get(numbers, {i}) AS BIGINT) AS {name}"
        for i, name in enumerate(COUNT_COLUMNS)
    ]
    return valid_records.withColumns(
        {**permit_file_period(), **token_columns}
    ).selectExpr(
        "file_path",
        "line_no",
        "year",
        "month",
        "get(codes, 0) AS csa",
        "get(codes, 1) AS cbsa",
        "nullif(name, '') AS name",
        *count_exprs,
        f"try_cast(get(numbers, {len(COUNT_COLUMNS)}) AS DOUBLE) AS coverage_pct",
    )
