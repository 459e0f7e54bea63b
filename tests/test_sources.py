"""Test reading raw files from folders. All files, including the malformed ones, are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from metrogauge import DataError, Dataset
from metrogauge.operators.checks import with_row_assertion
from metrogauge.session import ROWS_PER_TASK_CONF, temporary_settings
from metrogauge.sources import (
    folders,
    metro_list,
    permit_csv,
    permit_reports,
    permit_sheets,
    wage_files,
)
from tests import builders
from tests.builders import write_files
from tests.support import get_dataset_path, rows_of

REPORT_TEXT = "banner\n" * 11 + """\
999 10010 Alder, TX                              30 20 2 3 5 1 100

122 10020 Birch Harbor-Cedar Point-Dogwood Heights-Elm,
  GA-SC                                          400 300 0 0 100 4 97.5
  stray line                                     1 1 0 0 0 0 100
999 10030 Cañada, NM                             7 7 0 0 0 0 88
999 10040 Dangling,
999 10050 Short, OH                              5 5 0 0 0 100
999 10060 Comma, OH                              1,200 5 0 0 0 0 100
999 10070 Fraction, OH                           5.5 5 0 0 0 0 100
10080     One Code, OH                           5 5 0 0 0 0 100
999 10090 Three-
  Line-
  Name, WA                                       9 9 0 0 0 0 100
999 10010 Alder, TX                              99 99 0 0 0 0 100
999 10100 Never Emitted,
  * footnote
999 10110 After Footer, TX                       1 1 0 0 0 0 100
"""

SHEET_CSV = """\
"Permits
by metro",,,,,,,

CSA, CBSA ,Name,Total,,Total,NaN,Total
,,,,,,,
999,10010.0," Alder, TX",30,,300,,3000
Footnote,,,,,,,
"""


def read_csv_headers(folder):
    return {
        tuple(next(csv.reader(path.read_text().splitlines())))
        for path in Path(folder).rglob("*.csv")
    }


def test_wage_files_are_parsed_with_per_file_headers(spark, tmp_path):
    texts = {
        "C1001_2015_1.csv": 'note,agglvl_code,total_qtrly_wages\ndetail,41,7\n"total, first",40,5000000000\n',
        "C1001_2015_2.csv": "\ufefftotal_qtrly_wages,agglvl_code\r\n\r\n12.0,40\r\nn/a",
        "C1001_2015_3.csv": "",
        "C1001_2015_4.csv": "AGGLVL_CODE,total_qtrly_wages\n40,1",
        "C1002_2015_1.csv": "\nagglvl_code,total_qtrly_wages\r\n\n",
        "C1001_2015_1 (1)+.csv": builders.wage_csv(1),
        "year=2015/C1003_2015_1.csv": builders.wage_csv(1),
    }
    files_df = folders.read_wage_folder(
        spark, write_files(tmp_path / "landing zone", texts)
    )
    assert wage_files.wage_manifest(files_df).count() == 5
    columns = (
        "cbsa_code",
        "quarter",
        "row_no",
        "agglvl_code",
        "total_qtrly_wages",
        "map_values(other_columns)",
    )
    result = wage_files.read_wage_files(files_df)
    assert rows_of(result.rows, *columns) == [
        (10010, 1, 1, 41, 7, ["detail"]),
        (10010, 1, 2, 40, 5_000_000_000, ["total, first"]),
        (10010, 2, 1, 40, 12, []),
        (10010, 2, 2, None, None, []),
    ]
    assert rows_of(wage_files.find_misnamed_files(files_df).union(result.problems)) == [
        ("C1001_2015_1 (1)+.csv", "bad_name"),
        ("C1001_2015_3.csv", "empty"),
        ("C1001_2015_4.csv", "missing_columns"),
        ("C1002_2015_1.csv", "header_only"),
    ]
    assert rows_of(
        wage_files.find_missing_wage_columns(files_df),
        "right(file_name, 5)",
        "missing_column",
    ) == [
        ("3.csv", "agglvl_code"),
        ("3.csv", "total_qtrly_wages"),
        ("4.csv", "agglvl_code"),
    ]


@pytest.mark.parametrize("rows", [1999, 2000, 2001, 6500, 21_000])
def test_large_wage_file_preserves_rows_and_row_numbers(spark, rows):
    files_df = builders.wage_files(
        spark, {"C1001_2015_1.csv": builders.wage_csv(*range(1, rows + 1))}
    )
    wages_df = wage_files.read_wage_files(files_df).rows
    assert rows_of(wages_df, "row_no", "total_qtrly_wages") == [
        (n, n) for n in range(1, rows + 1)
    ]


@pytest.mark.parametrize("lines_per_task", [1, 2, 1000])
def test_report_records_are_independent_of_split_size(spark, tmp_path, lines_per_task):
    lines_df = folders.read_report_folder(
        spark, write_files(tmp_path, {"v1/tb3u201501.txt": REPORT_TEXT}, "latin-1")
    )
    with temporary_settings(spark, {ROWS_PER_TASK_CONF: lines_per_task}):
        records_df = permit_reports.split_report_records(lines_df)
    assert rows_of(
        permit_reports.parse_report_rows(records_df),
        "line_no",
        "cbsa",
        "name",
        "total",
        "coverage_pct",
    ) == [
        (12, "10010", "Alder, TX", 30, 100),
        (14, "10020", "Birch Harbor-Cedar Point-Dogwood Heights-Elm, GA-SC", 400, 97.5),
        (17, "10030", "Cañada, NM", 7, 88),
        (26, "10010", "Alder, TX", 99, 100),
    ]
    assert rows_of(
        permit_reports.get_rejected_records(records_df), "right(code_text, 5)", "reason"
    ) == [
        ("10040", "data_tokens"),
        ("10050", "data_tokens"),
        ("10060", "not_numeric"),
        ("10070", "not_integer"),
        ("10080", "code_tokens"),
        ("10090", "data_tokens"),
    ]


def test_sheet_header_is_detected_and_duplicate_columns_are_renamed(spark, tmp_path):
    cells_df = folders.read_sheet_folder(
        spark, write_files(tmp_path, {"cbsamonthly_202401.csv": SHEET_CSV})
    )
    headers_df = permit_sheets.detect_sheet_headers(cells_df)
    renamed = ["nan", "Total_year_to_date", "nan_year_to_date", "Total_year_to_date_2"]
    assert rows_of(headers_df) == [
        ("cbsamonthly_202401.xls", 2, True, ["CSA", "CBSA", "Name", "Total", *renamed])
    ]
    assert rows_of(
        permit_sheets.parse_sheet_rows(cells_df, headers_df),
        "row_no",
        "cbsa",
        "total",
        "total_year_to_date",
    ) == [
        (3, None, None, None),
        (4, 10010, 30, 300),
        (5, None, None, None),
    ]


def test_csvs_with_different_schemas_are_read_by_column_name(spark, tmp_path, caplog):
    output_dir = tmp_path / "csv"
    write_files(
        output_dir,
        {
            "CBSA_2016_02.csv": 'Total,2 Unit,Name,CBSA\n8,2,"Elm, GA",10020\n',
            "notes.csv": "ignored",
        },
    )
    reports_dir = write_files(
        tmp_path / "reports", {"tb3u201501.txt": REPORT_TEXT}, "latin-1"
    )
    sheets = {
        "cbsamonthly_202401.csv": SHEET_CSV,
        "cbsamonthly_202402.csv": SHEET_CSV.replace("CBSA", "cbsa"),
    }
    raw = folders.RawFiles.read(
        spark, reports=reports_dir, sheets=write_files(tmp_path / "sheets", sheets)
    )
    permit_csv.convert_reports(raw.report_lines, output_dir / "reports")
    permit_csv.convert_sheets(raw.sheet_cells, output_dir / "sheets")

    assert "Found 6 malformed permit records" in caplog.text
    assert "cbsamonthly_202402.xls" in caplog.text
    (sheet_header,) = read_csv_headers(output_dir / "sheets" / "year=2024" / "month=1")
    assert {"nan_year_to_date", "Total_year_to_date_2"} < set(sheet_header)
    assert len(read_csv_headers(output_dir)) == 4
    permits_df = permit_csv.read_permit_csvs(spark, output_dir).where(
        "total IN (7, 8, 30)"
    )
    assert rows_of(
        permits_df,
        "year",
        "month",
        "file_path",
        "row_no",
        "cbsa",
        "name",
        "total",
        "units_2",
    ) == [
        (2015, 1, "tb3u201501.txt", 12, 10010, "Alder, TX", 30, 2),
        (2015, 1, "tb3u201501.txt", 17, 10030, "Cañada, NM", 7, 0),
        (2016, 2, "CBSA_2016_02.csv", 1, 10020, "Elm, GA", 8, 2),
        (2024, 1, "cbsamonthly_202401.xls", 4, 10010, " Alder, TX", 30, None),
    ]


def test_convert_sheets_preserves_per_sheet_headers_and_columns(spark, tmp_path):
    sheets = {"cbsamonthly_202401.csv": "CBSA,Name,Total,1 Unit,1 Unit\n1,Elm,3,2,20\n"}
    sheets["cbsamonthly_202402.csv"] = (
        'Type,Total,Name,CBSA\n"a ""b""",4,Elm,1,beyond\n'
    )
    cells_df = folders.read_sheet_folder(
        spark, write_files(tmp_path / "sheets", sheets)
    )
    permits_df = permit_csv.convert_sheets(cells_df, tmp_path / "csv")
    assert {header[2:] for header in read_csv_headers(tmp_path / "csv")} == {
        ("CBSA", "Name", "Total", "1 Unit", "1 Unit_year_to_date"),
        ("Type", "Total", "Name", "CBSA"),
    }
    assert rows_of(
        permits_df, "month", "total", "units_1", "other_names", "other_cells"
    ) == [
        (1, 3, 2, ["1 Unit_year_to_date"], ["20"]),
        (2, 4, None, ["Type"], ['a "b"']),
    ]


def test_large_sheet_is_written_as_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(permit_csv, "_ROWS_PER_FILE", 10)
    text = builders.sheet_text(dict.fromkeys(range(35), 1))
    sheets_dir = write_files(tmp_path / "sheets", {"cbsamonthly_202401.csv": text})
    permits_df = permit_csv.convert_sheets(
        folders.read_sheet_folder(spark, sheets_dir), tmp_path / "csv"
    )
    assert rows_of(permits_df, "row_no", "cbsa") == [(n + 3, n) for n in range(35)]
    assert [
        path.suffix for path in (tmp_path / "csv" / "year=2024" / "month=1").iterdir()
    ] == [".csv"] * 4
    assert len(read_csv_headers(tmp_path / "csv")) == 1


@pytest.mark.parametrize("stops_in_a_task", [True, False])
def test_interrupted_conversion_is_not_read_as_complete(
    spark, tmp_path, monkeypatch, stops_in_a_task
):
    def write_then_fail(lines_df, target, original_write=permit_csv.write_csv_files):
        original_write(lines_df.where("file_name LIKE '%month=1%'"), target)
        original_write(
            with_row_assertion(lines_df, f"NOT {stops_in_a_task}", "'stop'"), target
        )
        raise InterruptedError

    sheets_dir = write_files(
        tmp_path / "sheets", {f"cbsamonthly_20240{n}.csv": SHEET_CSV for n in (1, 2)}
    )
    cells_df = folders.read_sheet_folder(spark, sheets_dir)
    output_dir = tmp_path / "csv"
    permit_csv.convert_sheets(cells_df, output_dir / "whole")
    monkeypatch.setattr(permit_csv, "write_csv_files", write_then_fail)
    with pytest.raises(SparkRuntimeException if stops_in_a_task else InterruptedError):
        permit_csv.convert_sheets(cells_df, output_dir / "stopped")

    assert list((output_dir / "stopped").rglob("*.csv"))
    for folder in (output_dir, output_dir / "stopped"):
        with pytest.raises(DataError, match="not finished.*stopped"):
            permit_csv.read_permit_csvs(spark, folder)
    assert permit_csv.read_permit_csvs(spark, output_dir / "whole").count() == 6
    with pytest.raises(DataError, match="already exists"):
        permit_csv.convert_sheets(cells_df, output_dir / "whole")


def test_cache_folder_scan_reads_values_as_is_and_skips_invalid_files(
    spark, tmp_path, caplog
):
    texts = {
        "v1/CBSA_2016_02.csv": "Total,2 Unit,2 Units,Name,CBSA\r\n8.0,2,3, Elm, 1\r\n\r\n,,,"
    }
    texts |= {
        "CBSA_2016_03.csv": "CBSA,Name\n1,x",
        "CBSA_2016_13.csv": "CBSA,Name,Total\n1,x,1",
    }
    permits_df = permit_csv.scan_permit_files(
        folders.read_csv_texts(spark, write_files(tmp_path, texts))
    )
    assert rows_of(
        permits_df,
        "row_no",
        "cbsa",
        "name",
        "total",
        "units_2",
        "other_names",
        "other_cells",
    ) == [
        (1, None, " Elm", 8, 2, ["2 Units"], ["3"]),
        (2, None, None, None, None, ["2 Units"], [None]),
    ]
    assert "CBSA_2016_03.csv" in caplog.text


def test_csv_missing_total_column_fails_job(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="CBSA_2016_02.csv lacks"):
        permit_csv.read_permit_csvs(
            spark, write_files(tmp_path, {"CBSA_2016_02.csv": "CBSA,Name\n1,x"})
        ).collect()


def test_metro_list_lines_are_parsed_or_rejected_with_reason(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "list.csv": 'Code,Area,Title\r\n 10010 ,"Elm, Greater",\r\nC1,Bad,TX\r\n1,Two\r\n'
        },
    )
    lines_df = folders.read_metro_list(spark, tmp_path / "list.csv")
    assert rows_of(metro_list.parse_metro_list(lines_df)) == [
        (2, 10010, "Elm, Greater", None)
    ]
    assert rows_of(metro_list.get_rejected_lines(lines_df), "line_no", "problem") == [
        (3, "bad_code"),
        (4, "field_count"),
    ]


def test_dataset_round_trips_through_raw_files(spark, tmp_path):
    dataset = Dataset(spark, get_dataset_path("sf0.001"))
    tables = folders.RawFiles(
        dataset["wage_files"],
        dataset["permit_report_lines"],
        dataset["permit_sheet_rows"],
    )
    lines_pdf = tables.report_lines.toPandas()
    cells_pdf = tables.sheet_cells.toPandas()
    wages = dict(tables.wage_files.select("file_name", "csv_text").collect())
    reports = {
        path: "\r\n".join(pdf.sort_values("line_no")["line_text"])
        for path, pdf in lines_pdf.groupby("file_path")
    }
    sheets = {}
    for path, pdf in cells_pdf.groupby("file_path"):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(pdf.sort_values("row_no")["cells"])
        sheets[path.replace(".xls", ".csv")] = buffer.getvalue()
    files = folders.RawFiles.read(
        spark,
        write_files(tmp_path / "wages", wages),
        write_files(tmp_path / "reports", reports, "latin-1"),
        write_files(tmp_path / "sheets", sheets),
    )

    def parse_sources(raw):
        yield rows_of(wage_files.read_wage_files(raw.wage_files).rows)
        yield rows_of(
            permit_reports.parse_report_rows(
                permit_reports.split_report_records(raw.report_lines)
            )
        )
        yield rows_of(
            permit_sheets.parse_sheet_rows(
                raw.sheet_cells, permit_sheets.detect_sheet_headers(raw.sheet_cells)
            )
        )

    for from_files, from_tables in zip(parse_sources(files), parse_sources(tables)):
        assert from_files == from_tables != []
