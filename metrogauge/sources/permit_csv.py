"""Read and write normalised permit CSVs: a header with the publisher's column names, then one line per row.

Output is partitioned into folders like ``year=2015/month=1/``, with two lineage columns recording each row's
source. The reader also accepts standalone files named like ``CBSA_2015_01.csv``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions.file_names import is_permit_report
from metrogauge.functions.text import (
    format_csv_record,
    split_csv_records,
    empty_to_null,
    split_lines,
    whole_number,
)
from metrogauge.operators.checks import with_row_assertion, log_findings
from metrogauge.session import materialize
from metrogauge.sources import permit_sheets
from metrogauge.sources.csv_sink import new_output, require_complete, write_csv_files
from metrogauge.sources.folders import read_csv_texts
from metrogauge.sources.headers import (
    block_rows,
    build_field_exprs,
    missing_header_columns,
    missing_csv_columns,
    positions,
    split_into_record_blocks,
    unmapped_column_positions,
)
from metrogauge.sources.permit_reports import (
    COUNT_COLUMNS,
    get_rejected_records,
    split_report_records,
    parse_report_rows,
)
from metrogauge.sources.permit_sheets import COLUMN_NAMES, REQUIRED_COLUMNS

_FILE_COLUMNS = ["file_path", "year", "month"]
_LINEAGE_COLUMNS = ("source_file", "source_row")

# Matches both partitioned and standalone file paths, capturing the year and month.
_MONTHLY_CSV_PATTERN = (
    r"(?:\A|/)(?:CBSA_|year=)([0-9]{1,4})(?:_|/month=)([0-9]{1,2})(?:/[^/]+)?\.csv\z"
)
_CACHE_FILE_PATTERN = r"(?:\A|/)CBSA_([0-9]{4})_(0[1-9]|1[0-2])\.csv\z"

# Cap the file size, because each file is read back by a single task.
_ROWS_PER_FILE = 50_000

# Use standard quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def convert_reports(lines: DataFrame, folder: str) -> DataFrame:
    """Convert fixed-width reports to CSVs in a new ``folder`` and read them back in the ``parse_report_rows`` schema.

    Malformed records are logged and skipped.
    """
    records = materialize(split_report_records(lines.filter(is_permit_report())))
    log_findings(get_rejected_records(records), "malformed permit records")
    rows = parse_report_rows(records)
    header_by_column = {name: header_name for header_name, name in COLUMN_NAMES.items()}
    header_by_column.update(zip(("file_path", "line_no"), _LINEAGE_COLUMNS))
    output_rows = rows.toDF(
        *[header_by_column.get(name, name) for name in rows.columns]
    )
    writer = output_rows.hint("rebalance", "year", "month").write.partitionBy(
        "year", "month"
    )
    with new_output(lines.sparkSession, folder) as target:
        writer.options(
            **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(target.path, "append")
    reader = lines.sparkSession.read.schema(output_rows.schema).options(
        **_CSV_OPTIONS, multiLine=True
    )
    return reader.csv(str(folder)).selectExpr(
        *[f"`{header_by_column.get(name, name)}` AS {name}" for name in rows.columns]
    )


def convert_sheets(sheet_rows: DataFrame, folder: str) -> DataFrame:
    """Convert sheets to CSVs in a new ``folder``, preserving all columns, and read them back.

    Sheets missing a required column are logged and skipped. Each remaining sheet keeps its own header.
    """
    headers = materialize(permit_sheets.detect_sheet_headers(sheet_rows))
    log_findings(
        permit_sheets.find_missing_sheet_columns(sheet_rows, headers),
        "required columns missing from permit sheets",
    )
    header_line = format_csv_record(F.concat(F.lit(list(_LINEAGE_COLUMNS)), "names"))
    layout = F.struct(
        header_line.alias("titles"), F.size("names").alias("width")
    ).alias("layout")
    rows = permit_sheets.get_rows_below_header(sheet_rows, headers, layout)
    resized_cells_expr = (
        "slice(cells || array_repeat('', layout.width), 1, layout.width)"
    )
    file_name_expr = f"format_string('year=%d/month=%d/part-%s-%d.csv', year, month, md5(file_path), row_no DIV {_ROWS_PER_FILE})"
    lines = rows.select(
        F.expr(file_name_expr).alias("file_name"),
        F.col("layout.titles").alias("header"),
        F.col("row_no").alias("position"),
        format_csv_record(
            f"array(file_path, string(row_no)) || {resized_cells_expr}"
        ).alias("line"),
    )
    with new_output(sheet_rows.sparkSession, folder) as target:
        write_csv_files(lines, target)
    return _read_by_column_name(sheet_rows.sparkSession, folder)


def read_permit_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Read normalised CSVs into the ``parse_sheet_rows`` schema, resolving columns by name.

    Extra columns are kept as strings in the parallel arrays ``other_names`` and ``other_cells``. ``file_path`` and
    ``row_no`` come from the lineage columns, falling back to the row's location in the CSV. Reading a file that lacks
    a required column fails the job, and the output of an interrupted conversion is rejected immediately.
    """
    require_complete(spark, folder)
    return _read_by_column_name(spark, folder)


def _read_by_column_name(spark: SparkSession, folder: str) -> DataFrame:
    blocks = with_row_assertion(
        split_into_record_blocks(
            _filter_dated_files(read_csv_texts(spark, folder), _MONTHLY_CSV_PATTERN),
            _FILE_COLUMNS,
            split_csv_records("csv_text"),
        ),
        _has_required_columns(),
        f"file_path || ' lacks one of the columns {', '.join(REQUIRED_COLUMNS)}'",
    )
    header_names = [*COLUMN_NAMES, *_LINEAGE_COLUMNS]
    field_exprs = build_field_exprs(header_names)
    return _rows_with_column_positions(blocks, header_names).select(
        F.expr(f"coalesce({field_exprs['source_file']}, file_path) AS file_path"),
        F.coalesce(whole_number(field_exprs["source_row"]), "row_no").alias("row_no"),
        "year",
        "month",
        *permit_sheets.cast_cells("fields"),
        "other_names",
        "other_cells",
    )


def scan_permit_files(files: DataFrame) -> DataFrame:
    """Read every line of cached files like ``CBSA_2015_01.csv`` as is, allowing headers to differ between files.

    ``files`` has ``file_path`` and ``csv_text``, as returned by ``read_csv_texts``. Codes, name and counts are
    cast without trimming, and all other columns are kept in ``other_names`` and ``other_cells``.
    Files missing a required column are logged and skipped.
    """
    files = _filter_dated_files(files, _CACHE_FILE_PATTERN)
    missing_columns = files.select(
        "file_path",
        F.explode(missing_csv_columns(REQUIRED_COLUMNS)).alias("missing_column"),
    )
    log_findings(missing_columns, "required columns missing from permit files")

    column_by_header = {
        header_name: name
        for header_name, name in COLUMN_NAMES.items()
        if name in ("csa", "cbsa", "name", *COUNT_COLUMNS)
    }
    typed_columns = [
        (empty_to_null if name == "name" else whole_number)(field_expr).alias(name)
        for name, field_expr in build_field_exprs(column_by_header.values()).items()
    ]
    rows = _rows_with_column_positions(
        split_into_record_blocks(files, _FILE_COLUMNS, split_lines("csv_text")).filter(
            _has_required_columns()
        ),
        list(column_by_header),
    )
    return rows.select(
        "file_path",
        "row_no",
        "year",
        "month",
        *typed_columns,
        "other_names",
        "other_cells",
    )


def _filter_dated_files(files: DataFrame, pattern: str) -> DataFrame:
    """Keep files whose path matches ``pattern`` and extract its two capture groups as ``year`` and ``month``."""
    year, month = (
        F.regexp_extract("file_path", pattern, group).try_cast("bigint")
        for group in (1, 2)
    )
    return files.filter(F.col("file_path").rlike(pattern)).withColumns(
        {"year": year, "month": month}
    )


def _has_required_columns() -> Column:
    return F.size(missing_header_columns("header", REQUIRED_COLUMNS)) == 0


def _rows_with_column_positions(
    blocks: DataFrame, header_names: list[str]
) -> DataFrame:
    """Return ``block_rows`` with the ``positions`` of ``header_names`` and the names and values of unmapped columns."""
    # Files converted from text reports by other tools use the singular form of this column name.
    header_expr = "transform(header, title -> IF(title = '2 Unit', '2 Units', title))"
    blocks = blocks.withColumn(
        "positions", positions(header_expr, header_names)
    ).withColumn("others", unmapped_column_positions())
    blocks = blocks.withColumn(
        "other_names", F.expr("transform(others, i -> header[i])")
    )
    rows = block_rows(blocks, *_FILE_COLUMNS, "positions", "others", "other_names")
    return rows.withColumn(
        "other_cells", F.expr("transform(others, i -> nullif(get(fields, i), ''))")
    )
