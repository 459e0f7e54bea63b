"""Readers that load folders of raw files into the same text, line and cell tables that a dataset provides."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions.text import csv_fields, split_csv_records, split_lines
from metrogauge.session import materialize, create_empty_df
from metrogauge.sources.dataset import SCHEMAS
from metrogauge.sources.filesystem import Folder
from metrogauge.sources.landing import list_folder, probe_files
from metrogauge.sources.pieces import read_csv_chunks, read_line_chunks

# Matches the files that Spark's readers also ignore: checksums, markers and incomplete output.
_IS_HIDDEN_FILE = r"file_name RLIKE r'(?:\A|/)(?:\.|_[^=/]*(?:/|\z))'"


def _scan_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(str(folder)).withColumn(
        "file_path", _relative_path(spark, folder)
    )


def list_files(spark: SparkSession, folder: str, *extensions: str) -> DataFrame:
    """Snapshot a recursive listing of the files in ``folder`` with the given extensions, adding ``file_path``."""
    files = list_folder(spark, folder, recursive=True).filter(f"NOT {_IS_HIDDEN_FILE}")
    matching_files = files.filter(
        F.substring_index("file_name", ".", -1).isin(*extensions)
    )
    return materialize(matching_files.withColumn("file_path", F.col("file_name")))


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return a scanned file's path relative to ``folder``. Filters on it prune files before they are opened."""
    depth = len([part for part in Folder(spark, folder).path.split("/") if part])
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def decode_utf8(content: str = "content") -> Column:
    """Decode file content as UTF-8, stripping any byte order mark and replacing invalid bytes instead of failing."""
    without_bom = f"IF(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"
    return F.expr(f"make_valid_utf8(string({without_bom}))")


def read_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path``, ``csv_text`` and ``file_bytes`` for each CSV file in a folder and its subfolders."""
    files = _scan_files(spark, folder, "*.csv")
    return files.select(
        "file_path",
        decode_utf8().alias("csv_text"),
        F.col("length").alias("file_bytes"),
    )


def read_wage_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in ``folder`` non-recursively. Jobs that need the contents read them on the executors."""
    return list_folder(spark, folder).filter(f"NOT {_IS_HIDDEN_FILE}")


def _number_lines(chunks: DataFrame, text: Column, *passthrough_cols: str) -> DataFrame:
    trimmed_text = F.regexp_replace(text, r"\r?\n\z", "")
    lines = chunks.select(
        "*", F.posexplode(split_lines(trimmed_text)).alias("position", "line_text")
    )
    return lines.selectExpr(
        *passthrough_cols, "records_before + position + 1L AS line_no", "line_text"
    )


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Latin-1 permit reports under ``folder`` as ``file_path``, ``line_no`` and ``line_text``."""
    return _read_report_lines(list_files(spark, folder, "txt"))


def _read_report_lines(reports: DataFrame) -> DataFrame:
    return _number_lines(
        read_line_chunks(reports), F.decode("content", "ISO-8859-1"), "file_path"
    )


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the permit workbooks under ``folder`` as ``file_path``, ``row_no`` and ``cells``.

    Spark cannot read workbooks, so the folder must contain a cell-by-cell CSV export of each workbook's first
    sheet with the same base name. ``file_path`` refers to the workbook.
    """
    return _read_sheet_cells(_list_sheet_files(spark, folder))


def _list_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """List workbooks and their CSV exports, using the workbook's ``file_path`` for both."""
    workbook_path = F.regexp_replace("file_name", r"\.csv\z", ".xls")
    files = list_files(spark, folder, "csv", "xls")
    return files.withColumns(
        {"file_path": workbook_path, "is_export": F.col("file_name").endswith(".csv")}
    )


def _read_sheet_cells(sheet_files: DataFrame) -> DataFrame:
    cells = F.transform(
        split_csv_records("make_valid_utf8(string(content))"), csv_fields
    )
    rows = read_csv_chunks(sheet_files.filter("is_export")).select(
        "*", F.posexplode(cells).alias("position", "cells")
    )
    return rows.selectExpr("file_path", "records_before + position AS row_no", "cells")


def _list_workbooks(sheet_files: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``is_exported`` for each workbook present as an original or a CSV export."""
    return sheet_files.groupBy("file_path").agg(
        F.bool_or("is_export").alias("is_exported")
    )


def read_metro_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the metro list, a single CSV file, as ``line_no`` and ``line_text``."""
    file_df = spark.read.format("binaryFile").load(str(path))
    return _number_lines(file_df.withColumn("records_before", F.lit(0)), decode_utf8())


@dataclass(frozen=True)
class RawFiles:
    """The landed wage files, permit reports and permit sheets."""

    wage_files: DataFrame
    report_lines: DataFrame
    sheet_cells: DataFrame
    # Set only when reading from folders: the wage folder path and the two permit file listings.
    wage_folder: str | None = None
    reports: DataFrame | None = None
    workbooks: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        wages: str | None = None,
        reports: str | None = None,
        sheets: str | None = None,
    ) -> Self:
        """Read the given folders, listing the permit folders eagerly. Omitted sources are treated as empty."""
        report_files = list_files(spark, reports, "txt") if reports else None
        sheet_files = _list_sheet_files(spark, sheets) if sheets else None
        return cls(
            (
                read_wage_folder(spark, wages)
                if wages
                else create_empty_df(spark, SCHEMAS["wage_files"])
            ),
            (
                _read_report_lines(report_files)
                if reports
                else create_empty_df(spark, SCHEMAS["permit_report_lines"])
            ),
            (
                _read_sheet_cells(sheet_files)
                if sheets
                else create_empty_df(spark, SCHEMAS["permit_sheet_rows"])
            ),
            wages,
            report_files,
            _list_workbooks(sheet_files) if sheets else None,
        )

    def landed_wage_files(self, requested_files: DataFrame) -> DataFrame:
        """Return a DataFrame with every requested ``file_name`` that exists. In a folder, only those are probed."""
        return (
            materialize(probe_files(requested_files, self.wage_folder))
            if self.wage_folder
            else self.wage_files
        )

    def permit_paths(self) -> tuple[DataFrame, DataFrame]:
        """Return DataFrames with each landed report's and workbook's ``file_path``. For folders, no file is opened."""
        return (
            self.report_lines if self.reports is None else self.reports,
            self.sheet_cells if self.workbooks is None else self.workbooks,
        )
