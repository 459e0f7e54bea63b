"""Tests for warehouse maintenance as source files, corrections and metro lists change. All files are synthetic."""

from dataclasses import replace

import pytest

from metrogauge import (
    DataError,
    PriceIndex,
    RawFiles,
    Study,
    analyze,
    analyze_files,
    build_warehouse,
    load_lake,
)
from metrogauge.plans import downloads, gate, migration
from metrogauge.plans.corrections import correct_warehouse
from metrogauge.plans.reload import reload_scope
from metrogauge.plans.request_runs import run_requests
from metrogauge.session import temporary_settings
from tests.builders import (
    DEFAULT_TIMESTAMP,
    metros,
    permit_row,
    sheet_text,
    staged_row,
    table,
    wage_csv,
    wage_row,
    write_files,
)
from tests.support import crash_at, rows_of


@pytest.fixture
def study(spark):
    return Study(metros(spark, 10010, 10020), [2030, 2031], [1], base_year=2031)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes wage files by (area id, year) and January sheets by year, then returns all landed files."""

    def write_raw_files(wages, permits):
        wage_csvs = {
            f"{area}_{year}_1.csv": wage_csv(total)
            for (area, year), total in wages.items()
        }
        sheets = {
            f"cbsamonthly_{year}01.csv": sheet_text({10010: n, 10020: n})
            for year, n in permits.items()
        }
        wage_folder = write_files(tmp_path / "wages", wage_csvs)
        return RawFiles.read(
            spark, wage_folder, sheets=write_files(tmp_path / "sheets", sheets)
        )

    return write_raw_files


def sources(spark, codes, years, wage_total=10, permit_total=1):
    wages = [
        wage_row(code, year, quarter, wage_total)
        for code in codes
        for year in years
        for quarter in range(1, 5)
    ]
    permits = [
        permit_row(code, year, m, permit_total)
        for code in codes
        for year in years
        for m in range(1, 13)
    ]
    return table(spark, "wage_rows", wages), table(spark, "permit_rows", permits)


def get_table_versions(warehouse):
    return {
        name: stored_table.snapshot().version
        for name, stored_table in warehouse.tables.items()
    }


def test_rebuilds_only_changed_metros_and_preserves_corrections(
    spark, warehouse, study, land
):
    def run_and_count_detail_rows(raw_files):
        row_counts = analyze_files(warehouse, study, raw_files)
        return row_counts["wages_metrics"], row_counts["permits_metrics"]

    assert run_and_count_detail_rows(
        land({("C1001", 2030): 5, ("C1002", 2030): 6}, {2030: 10})
    ) == (4, 48)
    correct_warehouse(
        warehouse,
        table(spark, "staged_permits", [staged_row(1, 10010, 2030, 1, 20, batch_no=3)]),
    )
    assert run_and_count_detail_rows(land({}, {})) == (0, 0)

    # Crash after the new files are committed to the lake and the cache, but before wages are rebuilt.
    with crash_at(warehouse.wage_lake, after_commit=True), pytest.raises(
        InterruptedError
    ):
        run_and_count_detail_rows(land({("C1002", 2031): 7}, {2031: 30}))
    assert run_and_count_detail_rows(land({}, {})) == (2, 48)
    assert rows_of(
        warehouse.annual_metrics.read(), "code", "year", "total_wages", "total_permits"
    ) == [
        (10010, 2030, 5, 20),
        (10010, 2031, 0, 30),
        (10020, 2030, 6, 10),
        (10020, 2031, 7, 30),
    ]
    assert rows_of(
        warehouse.permits_metrics.read().filter("batch_no > 0"),
        "total_permits",
        "batch_no",
    ) == [(20, 3)]
    assert warehouse.stale_wages.is_empty()
    assert warehouse.stale_permits.is_empty()


def test_keep_stored_preserves_existing_years_when_files_differ(
    spark, warehouse, study, land
):
    single_metro_study = replace(study, metros=metros(spark, 10010))
    analyze(warehouse, single_metro_study, *sources(spark, [10010], study.years))
    analyze_files(
        warehouse,
        study,
        land({("C1001", 2030): 5, ("C1002", 2030): 6}, {2030: 8}),
        keep_stored=True,
    )
    totals = rows_of(
        warehouse.annual_metrics.read().filter("year = 2030"),
        "code",
        "total_wages",
        "total_permits",
    )
    assert totals == [(10010, 10, 12), (10020, 6, 8)]
    assert rows_of(
        warehouse.wages_metrics.read().filter("year = 2030"), "total_wages"
    ) == [(6,), (10,)]
    assert rows_of(warehouse.stale_wages.read()) == [
        (10010, 2030, "own"),
        (10010, 2031, "previous"),
    ]


def test_corrections_preserve_published_base_year_of_each_gap(spark, warehouse):
    source_dfs = sources(spark, [1], range(2030, 2035))
    analyze(
        warehouse,
        Study(metros(spark, 1), [2030, 2031, 2032], base_year=2031),
        *source_dfs,
    )
    analyze(
        warehouse, Study(metros(spark, 1), [2033, 2034], base_year=2033), *source_dfs
    )
    correct_warehouse(
        warehouse, table(spark, "staged_permits", [staged_row(1, 1, 2031, 1, 13)])
    )
    assert rows_of(
        warehouse.cumulative_metrics.read(),
        "year",
        "base_year",
        "base_permits",
        "structural_gap",
    ) == [
        (2031, 2031, 24, 1),
        (2032, 2031, 24, 2),
        (2033, 2033, 12, 1),
        (2034, 2033, 12, 1),
    ]


def test_strict_run_publishes_nothing_when_permit_files_are_missing(
    warehouse, study, land
):
    raw_files = land(
        {(area, year): 1 for area in ("C1001", "C1002") for year in study.years},
        {2030: 1},
    )
    with pytest.raises(
        DataError, match="23 months without a permit file, such as 203002"
    ):
        analyze_files(warehouse, replace(study, strict=True), raw_files)
    assert not any(
        version
        for name, version in get_table_versions(warehouse).items()
        if name.endswith("metrics")
    )


def test_workbook_without_csv_export_is_reported_and_not_redownloaded(
    spark, warehouse, study, land, tmp_path
):
    write_files(tmp_path / "sheets", {"cbsamonthly_203002.xls": "not a real workbook"})
    raw_files = land({("C1001", 2030): 1}, {2030: 1})
    # Under this limit, opening any file would fail the job.
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1}):
        missing = rows_of(
            downloads.find_missing_downloads(
                warehouse, replace(study, years=[2030]), raw_files
            ),
            "file_name",
        )
    assert missing == [
        ("C1002_2030_1.csv",),
        *((f"cbsamonthly_2030{month:02}.xls",) for month in range(3, 13)),
    ]
    analyze_files(warehouse, study, raw_files)
    assert rows_of(warehouse.permit_problems.read()) == [
        ("cbsamonthly_203002.xls", None, "workbook has no CSV export")
    ]


def test_forced_reload_overwrites_only_requested_scope(spark, warehouse, study, land):
    def land_all_files(total):
        wages = {
            (area, year): total for area in ("C1001", "C1002") for year in study.years
        }
        return land(wages, dict.fromkeys(study.years, total))

    first_metro_df = metros(spark, 10010)
    assert reload_scope(
        warehouse, land_all_files(1), study.metros, study.years
    ).months == [203001, 203101]
    reloaded = reload_scope(
        warehouse, land_all_files(2), first_metro_df, [2031], months=[1]
    )
    assert (rows_of(reloaded.quarters), reloaded.months) == (
        [(10010, 2031, 1)],
        [203101],
    )
    load_lake(
        warehouse,
        land_all_files(3).wage_files,
        force=True,
        within=Study(first_metro_df, [2030]),
    )
    lake_rows = rows_of(
        warehouse.wage_lake.read(), "cbsa_code", "year", "total_qtrly_wages"
    )
    assert lake_rows == [
        (10010, 2030, 3),
        (10010, 2031, 2),
        (10020, 2030, 1),
        (10020, 2031, 1),
    ]
    assert rows_of(warehouse.permit_cache.read(), "year", "total_units") == [
        (2030, 1),
        (2030, 1),
        (2031, 2),
        (2031, 2),
    ]


def test_corrected_value_is_released_from_quarantine(spark, warehouse, caplog):
    study = Study(metros(spark, 1), [2030, 2031, 2032], base_year=2031)
    wages_df, permits_df = sources(spark, [1], study.years)
    assert (
        gate.publish_checked(
            warehouse, study, wages_df, permits_df.filter("year > 2030 OR month > 1")
        )
        == 3
    )
    assert rows_of(
        gate.build_quality_overview(warehouse).drop("code", "raw_value")
    ) == [
        ("gap", 2031, 1, None),
        ("gap", 2032, 1, None),
        ("pressure", 2031, None, "incomplete_permits"),
        ("pressure", 2032, 1, None),
    ]
    assert "Quarantined 1 values for incomplete_permits" in caplog.text
    assert gate.publish_checked(warehouse, study, wages_df, permits_df) == 4
    assert warehouse.quarantine.is_empty()


def test_rejected_request_publishes_nothing_and_does_not_affect_others(
    spark, warehouse
):
    wages_df, permits_df = sources(spark, [1], [2030, 2031])
    scopes = [([1], [2030]), ([1, 2], [2030]), ([1], [2030, 2031]), ([99], [2031])]
    requests_df = table(
        spark,
        "run_requests",
        [(n, DEFAULT_TIMESTAMP, *scope) for n, scope in enumerate(scopes)],
    )
    permits_df = permits_df.filter("year = 2030 OR month < 12")
    assert rows_of(
        run_requests(
            warehouse,
            requests_df,
            metros(spark, 1, 2),
            wages_df,
            permits_df,
            PriceIndex(),
        )
    ) == [
        (0, "published", 1, 1, 0, 0, 1, 40, 12),
        (1, "no_wages", 2, 1, 4, 0, 0, None, None),
        (2, "no_permits", 1, 2, 0, 1, 0, None, None),
        (3, "empty", 0, 1, 0, 0, 0, None, None),
    ]
    assert rows_of(warehouse.request_results.read(), "request_id") == [(0,)]
    expected_missing = [
        ("permit", None, 2031, 12),
        *(("wage", 2, 2030, quarter) for quarter in range(1, 5)),
    ]
    assert rows_of(warehouse.absent_sources.read()) == expected_missing


def test_migration_resumes_after_crash_and_is_idempotent(spark, warehouse, caplog):
    def make_metro_list(*lines):
        return table(
            spark, "metro_list_lines", list(enumerate(["Code,Area,Title", *lines]))
        )

    source_dfs = sources(spark, range(1, 6), [2030])
    build_warehouse(warehouse, make_metro_list("1,Elm,TX", "2,Ash,TX", "3,Oak,TX"))
    study = Study(warehouse.metros(), [2030], base_year=2030)
    analyze(warehouse, study, *source_dfs)
    new_list_df = make_metro_list("1,Great Elm,TX", "2,,OH", "4,Fir,TX", "5,,TX")
    with crash_at(warehouse.annual_metrics), pytest.raises(InterruptedError):
        migration.migrate(warehouse, new_list_df, study, *source_dfs)
    report_df = migration.build_migration_report(
        warehouse, migration.migrate(warehouse, new_list_df, study, *source_dfs)
    )
    assert rows_of(
        report_df, "code", "action", "area", "total_permits", "structural_gap"
    ) == [
        (1, "renamed", "Great Elm", 12, 1),
        (2, "kept", "Ash", 12, 1),
        (3, "archived", "Oak", 12, 1),
        (4, "added", "Fir", 12, 1),
    ]
    assert rows_of(warehouse.metros()) == [
        (1, "Great Elm", "TX"),
        (2, "Ash", "TX"),
        (4, "Fir", "TX"),
    ]
    assert "Found 2 changes that are refused" in caplog.text

    versions_before = get_table_versions(warehouse), get_table_versions(
        warehouse.archive()
    )
    assert migration.migrate(warehouse, new_list_df, study, *source_dfs).count() == 0
    assert (
        get_table_versions(warehouse),
        get_table_versions(warehouse.archive()),
    ) == versions_before
