"""Tests for discovery, parsing and type inference of landed wage files. All files, even corrupt ones, are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from metrogauge import RawFiles, Study, load_lake
from metrogauge.plans import downloads, lake
from metrogauge.session import SPLIT_BYTES_CONF, temporary_settings
from metrogauge.sources import landing
from metrogauge.sources.folders import list_files, read_wage_folder
from metrogauge.sources.table import Table
from metrogauge.sources.wage_columns import build_column_catalogue, with_widest_types
from metrogauge.sources.wage_files import read_wage_files
from tests.builders import metros, table, wage_csv, wage_files, wage_row, write_files
from tests.support import crash_at, rows_of


@pytest.fixture
def reads(tmp_path, monkeypatch):
    """Return a function that lists the first byte of each file opened by a task since the previous call."""
    log_path = tmp_path / "reads.log"
    original_read = landing._header_and_lines

    def read_with_logging(stream, start, end):
        with open(log_path, "ab") as log_file:
            log_file.write(stream.peek(1)[:1] + b"\n")
        return original_read(stream, start, end)

    def drain_log():
        lines = sorted(log_path.read_text().splitlines())
        log_path.write_text("")
        return lines

    log_path.write_text("")
    monkeypatch.setattr(landing, "_header_and_lines", read_with_logging)
    return drain_log


@pytest.mark.parametrize("is_mounted", [True, False])
def test_file_listing_is_complete_and_partitioned_by_prefix(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        filesystem = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            landing,
            "file_system",
            lambda path: (filesystem, path.removeprefix("file:/")),
        )
    sizes = {
        f"C{area}_2020_{quarter}.csv": quarter - 1
        for area in range(1000, 1400, 7)
        for quarter in (1, 2)
    }
    extra_files = {
        "é %41+.csv": "x",
        ".hidden.csv": "",
        "_SUCCESS": "",
        "v1/a.csv": "",
        "_temporary/b.csv": "",
    }
    folder = write_files(
        tmp_path / "a %20 folder",
        {name: "x" * size for name, size in sizes.items()} | extra_files,
    )
    listing = rows_of(
        read_wage_folder(spark, folder),
        "file_name",
        "file_bytes",
        "spark_partition_id()",
    )
    assert [row[:2] for row in listing] == [*sizes.items(), ("é %41+.csv", 1)]
    assert len({partition_id for *_, partition_id in listing}) > 1
    assert len({(name[:4], partition_id) for name, _, partition_id in listing}) == len(
        {name[:4] for name, *_ in listing}
    )
    paths = rows_of(list_files(spark, folder, "csv"), "file_path")
    assert paths == [(name,) for name in (*sizes, "v1/a.csv", "é %41+.csv")]


def test_download_plan_checks_expected_files_without_listing(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_entries", None)
    folder = write_files(
        tmp_path / "wages",
        {"C1001_2020_1.csv": "", "C1001_2020_2.csv/inside": "", "other.csv": ""},
    )
    lake.import_wage_rows(
        warehouse.wage_lake, table(spark, "wage_rows", [wage_row(10010, 2020, 3, 1)])
    )
    missing_df = downloads.find_missing_downloads(
        warehouse, Study(metros(spark, 10010), [2020]), RawFiles.read(spark, folder)
    )
    assert rows_of(missing_df.filter("file_name LIKE 'C%'"), "file_name") == [
        ("C1001_2020_2.csv",),
        ("C1001_2020_4.csv",),
    ]


@pytest.mark.parametrize("split_bytes", [1, 37, 1 << 20])
def test_rows_and_problems_are_independent_of_split_size(
    spark, tmp_path, tiny_tasks, split_bytes
):
    rng = random.Random(split_bytes)
    lines = [
        rng.choice([f'40,{n},"é, 😀"', f"41,{n},{'long' * 30}", "", "\r", "44"])
        for n in range(40)
    ]
    header = "\n\r\nagglvl_code,total_qtrly_wages,note"
    contents = {
        "C1001_2020_1.csv": "".join(
            line + rng.choice(["\n", "\r\n"]) for line in [header, *lines]
        )
        + "48,7",
        "C1001_2020_2.csv": header + "\r\n" * 50,
        "C1001_2020_3.csv": header + "\n" * 90 + "40,1\n",
        "C1001_2020_4.csv": "\r\n" * 50,
        "C1002_2020_1.csv": "<html>\n" * 20,
    }
    with temporary_settings(spark, {SPLIT_BYTES_CONF: split_bytes}):
        split_result = read_wage_files(
            read_wage_folder(spark, write_files(tmp_path, contents))
        )
    unsplit_result = read_wage_files(wage_files(spark, contents))
    assert rows_of(split_result.rows) == rows_of(unsplit_result.rows)
    assert rows_of(split_result.rows.filter("quarter = 3"), "row_no") == [(1,)]
    assert rows_of(split_result.problems) == rows_of(unsplit_result.problems)
    assert [problem for _, problem in rows_of(split_result.problems)] == [
        "header_only",
        "empty",
        "missing_columns",
    ]


@pytest.mark.parametrize("is_landed", [True, False])
def test_large_file_is_read_once_and_parsed_in_parallel(spark, tmp_path, is_landed):
    contents = {"C1001_2020_1.csv": wage_csv(*range(1, 60_001))}
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        for batch in batches:
            scan_count.add(batch.num_rows)
            yield batch

    files_df = (
        read_wage_folder(spark, write_files(tmp_path / "in", contents))
        if is_landed
        else wage_files(spark, contents)
    )
    with temporary_settings(spark, {SPLIT_BYTES_CONF: 20_000}):
        result = read_wage_files(
            files_df.mapInArrow(count_scans, files_df.schema), str(tmp_path / "staging")
        )
    assert rows_of(result.rows, "count(*)", "count_if(row_no = total_qtrly_wages)") == [
        (60_000, 60_000)
    ]
    assert (result.problems.count(), scan_count.value) == (0, 1)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "staging").glob("*.parquet")
        )
        < 20_000
    )


def test_load_reads_new_files_once_and_skips_loaded_files(
    spark, warehouse, tmp_path, reads
):
    def load_files(contents):
        result = load_lake(
            warehouse,
            read_wage_folder(spark, write_files(tmp_path / "wages", contents)),
        )
        return result.written, result.skipped, result.failed, reads()

    assert load_files(
        {"C1001_2020_1.csv": f"a,{wage_csv(1)}", "C1001_2020_2.csv": "b"}
    ) == (1, 0, 1, ["a", "b"])
    # Corrupt the Parquet files so that scanning the lake for the first quarter would fail the job.
    for path in Path(warehouse.wage_lake.path).rglob("*.parquet"):
        path.write_bytes(b"damaged")
    assert load_files({"C1001_2020_3.csv": f"c,{wage_csv(3)}"}) == (1, 1, 1, ["b", "c"])


def test_incremental_load_processes_only_new_and_modified_files(
    warehouse, tmp_path, reads
):
    def load_incrementally(contents, files_per_load=None):
        return (
            lake.load_new_files(
                warehouse, write_files(tmp_path / "wages", contents), files_per_load
            ),
            reads(),
        )

    assert load_incrementally(
        {"C1001_2020_1.csv": f"a,{wage_csv(1)}", "C1001_2020_2.csv": "b", "x": "x"}, 2
    ) == (3, ["a", "b"])
    snapshots = list(map(Table.snapshot, warehouse.tables.values()))
    assert load_incrementally({}) == (0, [])
    assert list(map(Table.snapshot, warehouse.tables.values())) == snapshots

    os.utime(tmp_path / "wages" / "C1001_2020_1.csv", (0, 0))
    assert load_incrementally({"C1001_2020_2.csv": f"c,{wage_csv(2)}"}) == (2, ["c"])
    assert rows_of(warehouse.wage_lake.read(), "quarter") == [(1,), (2,)]
    assert rows_of(warehouse.wage_problems.read()) == [("x", "bad_name")]


@pytest.mark.parametrize("victim", ["wage_lake", "wage_problems"])
def test_corrected_file_is_loaded_on_retry_after_crash(warehouse, tmp_path, victim):
    folder = write_files(tmp_path / "wages", {"C1001_2020_1.csv": "<html>"})
    lake.load_new_files(warehouse, folder)
    write_files(tmp_path / "wages", {"C1001_2020_1.csv": wage_csv(7)})
    with crash_at(warehouse.tables[victim]), pytest.raises(InterruptedError):
        lake.load_new_files(warehouse, folder)
    lake.load_new_files(warehouse, folder)
    assert rows_of(warehouse.wage_lake.read(), "total_qtrly_wages") == [(7,)]
    assert warehouse.wage_problems.is_empty()


def test_source_column_types_are_inferred_and_widened_by_later_loads(
    spark, warehouse, capsys
):
    def load_file(file_name, header, *lines):
        csv_text = "\n".join(
            [
                f"agglvl_code,total_qtrly_wages,{header}",
                *(f"40,n/a,{line}" for line in lines),
            ]
        )
        load_lake(
            warehouse,
            wage_files(spark, {file_name: csv_text, "C9999_2020_1.csv": "unloaded\n1"}),
        )

    def get_catalogue_rows():
        return rows_of(
            build_column_catalogue(warehouse.wage_lake.read()).filter(
                "column_name NOT RLIKE '_[a-z]{4}'"
            )
        )

    load_file(
        "C1001_2020_1.csv",
        "year,Year,,year,a.b `c`,none",
        "1999.0, x,skipped,second,1.5,",
        "-7,é,,,2",
        "-7",
    )
    assert get_catalogue_rows() == [
        ("Year", 2020, "string", 2, 2, None, None, " x", "é"),
        ("a.b `c`", 2020, "double", 2, 2, 1.5, 2, None, None),
        ("none", 2020, "string", 0, 0, None, None, None, None),
        ("year", 2020, "bigint", 3, 2, -7, 1999, None, None),
    ]
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        warehouse.wage_lake.read().filter(F.col("src_year_2") == 1999).select(
            "src_a_b_c"
        ).explain()
    assert re.search(
        r"EqualTo\(src_year_2,1999\).*struct<src_a_b_c:double,src_year_2:bigint>",
        capsys.readouterr().out,
    )

    load_file("C1001_2021_1.csv", "none,year,a.b `c`", "5,soon,3")
    assert [row for row in get_catalogue_rows() if row[0] != "Year" and row[3]] == [
        ("a.b `c`", 2020, "double", 2, 2, 1.5, 2, None, None),
        ("a.b `c`", 2021, "double", 1, 1, 3, 3, None, None),
        ("none", 2021, "bigint", 1, 1, 5, 5, None, None),
        ("year", 2020, "string", 3, 2, None, None, "-7", "1999"),
        ("year", 2021, "string", 1, 1, None, None, "soon", "soon"),
    ]
    assert rows_of(with_widest_types(warehouse.wage_lake.read()), "src_year_2")[
        -2:
    ] == [("1999",), ("soon",)]
