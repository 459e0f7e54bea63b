"""End-to-end CLI tests, from raw files to charts. All input files are synthetic."""

import pyarrow.parquet as pq
import pytest

from metrogauge.cli import main, number_list
from tests.builders import (
    DEFAULT_TIMESTAMP,
    report_text,
    sheet_text,
    staged_row,
    wage_csv,
    wage_row,
    write_files,
)
from tests.odd_data import to_arrow_table
from tests.support import get_dataset_path, rows_of

METRO_LIST = "Code,Area,Title\n10010,Alder,TX\n10020,Birch,OH\n"


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_number_list_parses_values_and_ranges():
    assert number_list("2020,2014-2016,2015") == [2014, 2015, 2016, 2020]
    with pytest.raises(ValueError, match="2020-2014"):
        number_list("2020-2014")


def test_end_to_end_from_raw_files_to_corrected_chart(
    spark, warehouse, tmp_path, capsys
):
    write_files(
        tmp_path,
        {
            "metros.csv": METRO_LIST,
            "prices.csv": "year,cpi\n2019,50\n2020,100\n2024,100\n",
        },
    )
    wage_files = {"C1001_2019_1.csv": wage_csv(100), "C1001_2020_1.csv": wage_csv(600)}
    source_args = ["--wage-folder", write_files(tmp_path / "wages", wage_files)]
    report_files = {"tb3u201901.txt": report_text({10010: 10})}
    source_args += [
        "--report-folder",
        write_files(tmp_path / "reports", report_files, "latin-1"),
    ]
    source_args += [
        "--sheet-folder",
        write_files(
            tmp_path / "sheets", {"cbsamonthly_202001.csv": sheet_text({10010: 20})}
        ),
    ]
    study_args = ["--state", "TX", "--years", "2019-2020"]

    run("build-warehouse", warehouse.root, tmp_path / "metros.csv")
    run(
        "plan-downloads",
        warehouse.root,
        *study_args,
        "--quarters",
        "1-2",
        *source_args,
        "--output",
        tmp_path / "plan",
    )
    planned_urls = pq.read_table(tmp_path / "plan")["url"].to_pylist()
    assert len(planned_urls) == 2 + 22
    assert "https://data.bls.gov/cew/data/api/2019/2/area/C1001.csv" in planned_urls
    assert (
        "https://www.census.gov/construction/bps/xls/msamonthly_202002.xls"
        in planned_urls
    )

    run(
        "analyze",
        warehouse.root,
        *study_args,
        *source_args,
        "--price-index",
        tmp_path / "prices.csv",
    )
    run(
        "sql",
        warehouse.root,
        "SELECT concat('gap ', structural_gap) FROM cumulative_metrics",
    )
    assert "gap 1.0" in capsys.readouterr().out
    run(
        "chart",
        warehouse.root,
        "pressure",
        *study_args,
        "--codes",
        10010,
        "--output",
        tmp_path / "before",
    )
    assert pq.read_table(tmp_path / "before").to_pylist() == [
        {"year": 2020, "Alder, 10010": 1.5}
    ]

    pq.write_table(
        to_arrow_table("staged_permits", [staged_row(1, 10010, 2020, 2, 10)]),
        tmp_path / "staged.parquet",
    )
    run("correct", warehouse.root, tmp_path / "staged.parquet")
    run(
        "chart", warehouse.root, "pressure", *study_args, "--output", tmp_path / "after"
    )
    assert pq.read_table(tmp_path / "after").to_pylist() == [
        {"label": "Alder, 10010", "y2020": 1.0}
    ]
    run("chart", warehouse.root, "gap", "--output", tmp_path / "gap")
    assert pq.read_table(tmp_path / "gap").to_pylist() == [
        {"label": "Alder, 10010", "y2020": 1.0}
    ]
    run("audit", warehouse.root, "--output", tmp_path / "audit")
    assert pq.read_table(tmp_path / "audit").num_rows == 0
    run("outdated", warehouse.root, *study_args)
    assert "|wages |10010|2019|price_factor|" in capsys.readouterr().out
    run("catalogue", warehouse.root, "--output", tmp_path / "columns")
    assert 600 in pq.read_table(tmp_path / "columns")["max_number"].to_pylist()
    run("status", warehouse.root)
    assert "wage_lake: version 1, 2 rows" in capsys.readouterr().out


def test_sources_can_be_loaded_separately(spark, warehouse, tmp_path):
    write_files(tmp_path, {"metros.csv": METRO_LIST})
    sheet_dir = write_files(
        tmp_path / "sheets", {"cbsamonthly_202001.csv": sheet_text({10020: 20})}
    )
    report_dir = write_files(
        tmp_path / "reports", {"tb3u201901.txt": report_text({10020: 10})}, "latin-1"
    )
    run("build-warehouse", warehouse.root, tmp_path / "metros.csv")
    run("convert-permits", tmp_path / "csv", "--sheet-folder", sheet_dir)
    run("take-over", warehouse.root, "--permit-csvs", tmp_path / "csv")
    run("load-permits", warehouse.root, "--report-folder", report_dir)
    run(
        "load-wages",
        warehouse.root,
        "--wage-folder",
        write_files(tmp_path / "none", {}),
    )
    run(
        "load-wages",
        warehouse.root,
        "--wage-folder",
        write_files(tmp_path / "a", {"C1002_2019_1.csv": wage_csv(1)}),
    )
    landing_dir = write_files(tmp_path / "b", {"C1002_2020_1.csv": wage_csv(2)})
    run("stream", warehouse.root, "wage-files", "--wage-folder", landing_dir)
    run("analyze", warehouse.root, "--codes", 10020, "--years", "2019,2020")
    published_rows = rows_of(
        warehouse.annual_metrics.read(), "area", "total_wages", "total_permits"
    )
    assert published_rows == [("Birch", 1, 10), ("Birch", 2, 20)]

    pq.write_table(
        to_arrow_table("wage_rows", [wage_row(10020, 2020, 2, 5)]),
        tmp_path / "wage_rows.parquet",
    )
    pq.write_table(to_arrow_table("permit_rows", []), tmp_path / "permit_rows.parquet")
    run("backfill", warehouse.root, tmp_path)
    assert rows_of(warehouse.stale_wages.read()) == [(10020, 2020, "own")]


def test_reload_publish_checked_run_requests_and_migrate_commands(
    spark, warehouse, tmp_path, capsys
):
    write_files(
        tmp_path,
        {"metros.csv": METRO_LIST, "next.csv": METRO_LIST.replace("Alder", "Aspen")},
    )
    wage_dir = write_files(
        tmp_path / "wages", {f"C100{n}_2020_1.csv": wage_csv(n) for n in (1, 2)}
    )
    run("build-warehouse", warehouse.root, tmp_path / "metros.csv")
    run(
        "reload",
        warehouse.root,
        "--state",
        "OH",
        "--years",
        2020,
        "--months",
        "1-3",
        "--wage-folder",
        wage_dir,
    )
    assert rows_of(warehouse.wage_lake.read(), "cbsa_code") == [(10020,)]
    run("publish-checked", warehouse.root, "--years", "2020-2021")
    assert rows_of(warehouse.quarantine.read(), "reason") == [("incomplete_wages",)] * 4

    pq.write_table(
        to_arrow_table("run_requests", [(1, DEFAULT_TIMESTAMP, [10020], [2020])]),
        tmp_path / "requests.parquet",
    )
    run("run-requests", warehouse.root, tmp_path / "requests.parquet")
    assert "no_wages" in capsys.readouterr().out
    run("migrate", warehouse.root, tmp_path / "next.csv")
    assert rows_of(warehouse.metros(), "area") == [("Aspen",), ("Birch",)]


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    run("list")
    assert "annual_metrics: Zoning pressure" in capsys.readouterr().out
    run(
        "query",
        "annual_metrics",
        get_dataset_path("sf0.001"),
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 66


def test_user_errors_exit_nonzero_with_message(spark, warehouse, capsys):
    assert main(["analyze", warehouse.root]) == 1
    assert "build-warehouse" in capsys.readouterr().err
    assert main(["load-permits", warehouse.root]) == 1
    assert "--report-folder or --sheet-folder" in capsys.readouterr().err
    assert (
        main(
            ["load-wages", warehouse.root, "--wage-folder", f"{warehouse.root}/absent"]
        )
        == 1
    )
    assert "does not exist" in capsys.readouterr().err
