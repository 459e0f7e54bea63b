"""Test reading and loading landed permit files. All files, including the malformed ones, are synthetic."""

import csv
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from metrogauge import RawFiles, Study, Warehouse, analyze_files, load_permits
from metrogauge.functions.text import csv_fields, split_csv_records
from metrogauge.plans.backfill import take_over
from metrogauge.plans.staleness import find_stale_results
from metrogauge.session import SPLIT_BYTES_CONF, temporary_settings
from metrogauge.sources import folders
from tests.builders import (
    metros,
    permit_row,
    report_text,
    sheet_text,
    table,
    wage_row,
    write_files,
)
from tests.support import crash_at, rows_of


def test_late_volume_updates_its_year_and_dependent_years(spark, warehouse, tmp_path):
    def run_analysis(target, years, texts):
        sheets_dir = write_files(tmp_path / "sheets", texts)
        analyze_files(
            target, replace(study, years=years), RawFiles.read(spark, sheets=sheets_dir)
        )

    study = Study(metros(spark, 1, 2), [2030, 2031, 2032], base_year=2031)
    fresh = Warehouse(spark, tmp_path / "fresh")
    keys = [(code, year) for code in (1, 2) for year in study.years]
    for target in (warehouse, fresh):
        take_over(
            target,
            table(spark, "wage_rows", [wage_row(*key, 1, 5) for key in keys]),
            None,
        )
    volumes = {
        f"v{code}/cbsamonthly_{year}01.csv": sheet_text({code: 10})
        for code, year in keys
    }
    late_volume = {
        "v2/cbsamonthly_203101.csv": volumes.pop("v2/cbsamonthly_203101.csv")
    }

    run_analysis(warehouse, study.years, volumes)
    run_analysis(warehouse, [2030, 2031], late_volume)
    assert rows_of(
        warehouse.annual_metrics.read().filter("year = 2031"), "code", "total_permits"
    ) == [(1, 10), (2, 10)]
    assert rows_of(find_stale_results(warehouse)) == [(2, 2032, "previous")]
    for target in (warehouse, fresh):
        run_analysis(target, study.years, {})
    for incremental_table, fresh_table in zip(
        warehouse.result_tables(), fresh.result_tables()
    ):
        assert rows_of(incremental_table.read()) == rows_of(fresh_table.read())


def test_loaded_month_accepts_only_new_and_repaired_volumes_unless_forced(
    spark, warehouse, tmp_path
):
    def load_reports(texts, **options):
        raw = RawFiles.read(
            spark, reports=write_files(tmp_path / "reports", texts, "latin-1")
        )
        return load_permits(warehouse, raw.report_lines, raw.sheet_cells, **options)

    def read_totals():
        return rows_of(warehouse.permit_cache.read(), "month", "cbsa", "total_units")

    take_over(
        warehouse, None, table(spark, "permit_rows", [permit_row(10010, 2015, 2, 9)])
    )
    assert load_reports(
        {
            "v1/tb3u201501.txt": report_text({10010: 1}),
            "v2/tb3u201501.txt": report_text({10020: "n/a"}),
        }
    )
    assert rows_of(warehouse.permit_problems.read(), "file_path") == [
        ("v2/tb3u201501.txt",)
    ]

    revised = {
        f"v{n}/tb3u20150{month}.txt": report_text({10000 + 10 * n: 5})
        for n in (1, 2, 3)
        for month in (1, 2)
    }
    with crash_at(warehouse.permit_cache), pytest.raises(InterruptedError):
        load_reports(revised)
    assert load_reports({}) == [201501]
    assert read_totals() == [(1, 10010, 1), (1, 10020, 5), (1, 10030, 5), (2, 10010, 9)]
    assert warehouse.permit_problems.is_empty()

    assert load_reports(
        {"v4/tb3u201501.txt": report_text({10040: 7})}, force=True, within=[201502]
    ) == [201501, 201502]
    assert [total for *_, total in read_totals()] == [1, 5, 5, 7, 5, 5, 5]


@pytest.mark.parametrize("split_bytes", [1, 7, 40, 1 << 20])
def test_records_and_row_numbers_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "é", "ab", "\ufeff"]
    texts = {
        str(n): "".join(rng.choices(tokens, k=rng.randrange(60))) for n in range(150)
    }
    folder = write_files(
        tmp_path,
        {
            f"{name}.{ext}": text
            for name, text in texts.items()
            for ext in ("csv", "txt")
        },
    )
    with temporary_settings(spark, {SPLIT_BYTES_CONF: split_bytes}):
        cells_df = folders.read_sheet_folder(spark, folder)
        lines_df = folders.read_report_folder(spark, folder)

    records = F.posexplode(F.transform(split_csv_records("csv_text"), csv_fields))
    unsplit_df = folders.read_csv_texts(spark, folder).select(
        F.expr("replace(file_path, 'csv', 'xls')"), records
    )
    assert rows_of(cells_df) == rows_of(unsplit_df)
    assert rows_of(lines_df) == sorted(
        (
            f"{name}.txt",
            line_no,
            line.removesuffix(b"\r\n").removesuffix(b"\n").decode("latin-1"),
        )
        for name, text in texts.items()
        for line_no, line in enumerate(
            io.BytesIO(text.removeprefix("\ufeff").encode()), 1
        )
    )


def test_large_sheet_is_read_in_parallel_when_cell_spans_splits(spark, tmp_path):
    rows = [[str(n), 'two\nlines, "quoted"' * (n % 3)] for n in range(20_000)]
    buffer = io.StringIO()
    rows[7000][1] = "1,looks like a row\n" * 5000
    csv.writer(buffer).writerows(rows)
    with temporary_settings(spark, {SPLIT_BYTES_CONF: 20_000}):
        cells_df = folders.read_sheet_folder(
            spark, write_files(tmp_path, {"cbsamonthly_202401.csv": buffer.getvalue()})
        )
    row_numbers, parsed_rows, partition_ids = zip(
        *rows_of(cells_df, "row_no", "cells", "spark_partition_id()")
    )
    assert (list(row_numbers), list(parsed_rows)) == (list(range(len(rows))), rows)
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 4


def test_path_filter_prunes_non_matching_files(spark, tmp_path):
    texts = {
        f"cbsamonthly_20240{month}.csv": sheet_text({1: month}) for month in (1, 2)
    }
    with temporary_settings(spark, {SPLIT_BYTES_CONF: 10}):
        cells_df = folders.read_sheet_folder(spark, write_files(tmp_path, texts))
    (tmp_path / "cbsamonthly_202401.csv").unlink()
    assert rows_of(
        cells_df.filter("file_path LIKE '%02.xls' AND row_no = 3"), "cells"
    ) == [(["1.0", "Town, TX", "2"],)]
