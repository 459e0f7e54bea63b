"""Tests for batch job writes, incremental loads, crash recovery and corrections."""

import itertools
from dataclasses import replace

import pytest

from metrogauge import (
    DataError,
    RawFiles,
    Study,
    Warehouse,
    analyze,
    build_warehouse,
    load_lake,
    load_permits,
)
from metrogauge.metrics.permits import build_permits
from metrogauge.metrics.wages import build_wages
from metrogauge.plans import corrections, downloads, lake, permit_cache
from metrogauge.plans.publish import (
    build_batch,
    audit_published_tables,
    publish,
    stack_published_measures,
)
from metrogauge.plans.refresh import PERMITS, WAGES, refresh
from metrogauge.sources import landing, pieces
from tests import builders
from tests.builders import (
    metros,
    permit_row,
    staged_row,
    table,
    wage_csv,
    wage_row,
    write_files,
)
from tests.support import find_orphaned_partitions, crash_at, rows_of

PUBLISHED_TABLES = [
    "annual_metrics",
    "cumulative_metrics",
    "wages_metrics",
    "permits_metrics",
]
YEARS = range(2030, 2034)


@pytest.fixture
def study(spark):
    return Study(metros(spark, 1, 2), YEARS, base_year=2031)


@pytest.fixture
def sources(spark):
    """Return wage and permit DataFrames in which wages double and monthly permits increase by ten each year."""
    keys = list(itertools.product([1, 2], YEARS))
    wage_rows = [
        wage_row(code, year, q, 2 ** (year - 2030))
        for code, year in keys
        for q in range(1, 5)
    ]
    permit_rows = [
        permit_row(code, year, m, (year - 2029) * 10)
        for code, year in keys
        for m in range(1, 13)
    ]
    return table(spark, "wage_rows", wage_rows), table(
        spark, "permit_rows", permit_rows
    )


def collect_tables(warehouse, table_names=PUBLISHED_TABLES):
    return {name: rows_of(warehouse.tables[name].read()) for name in table_names}


def test_warehouse_rebuild_overwrites_dimension_and_preserves_results(spark, warehouse):
    lines = [(1, "Code,Area,Title"), (2, "1,Elm,TX"), (3, "1,Ash,TX"), (4, "broken")]
    assert build_warehouse(warehouse, table(spark, "metro_list_lines", lines)) == 2
    assert [warehouse.tables[name].snapshot().version for name in PUBLISHED_TABLES] == [
        1
    ] * 4
    warehouse.wages_metrics.append(
        spark.sql("SELECT '' area, 1 code, 2 year, 3 quarter, 4 total_wages")
    )
    assert build_warehouse(warehouse, table(spark, "metro_list_lines", lines)) == 2
    assert rows_of(warehouse.metros()) == [(1, "Elm", "TX")]
    assert warehouse.wages_metrics.read().count() == 1


def test_lake_load_skips_loaded_files_retries_failures_and_supports_force(
    spark, warehouse
):
    def load(file_contents, force=False):
        result = load_lake(warehouse, builders.wage_files(spark, file_contents), force)
        return result.written, result.skipped, result.failed

    def collect_totals():
        return rows_of(warehouse.wage_lake.read(), "quarter", "total_qtrly_wages")

    existing_df = table(
        spark,
        "wage_rows",
        [wage_row(10010, 2020, 1, 1)] * 2 + [wage_row(10010, 2020, 1, 2, row_no=2)],
    )
    for _ in range(2):
        lake.import_wage_rows(warehouse.wage_lake, existing_df)
    file_contents = {
        "C1001_2020_1.csv": wage_csv(10),
        "C1001_2020_2.csv": wage_csv(20),
        "C1001_2020_3.csv": "<html>",
    }
    assert load(file_contents) == (1, 1, 1)
    assert collect_totals() == [(1, 1), (1, 2), (2, 20)]
    assert rows_of(warehouse.wage_problems.read()) == [
        ("C1001_2020_3.csv", "missing_columns")
    ]

    snapshot = warehouse.wage_lake.snapshot()
    assert load(file_contents) == (0, 2, 1)
    assert load({"notes.txt": ""}) == (0, 0, 0)
    assert warehouse.wage_lake.snapshot() == snapshot

    assert load(
        file_contents | {"C1001_2020_2.csv": "", "C1001_2020_3.csv": wage_csv(30)},
        force=True,
    ) == (2, 0, 1)
    assert collect_totals() == [(1, 10), (2, 20), (3, 30)]
    assert rows_of(warehouse.wage_problems.read()) == [("C1001_2020_2.csv", "empty")]


def test_files_for_loaded_periods_are_not_reread(
    spark, warehouse, tmp_path, monkeypatch
):
    def load(period, padding):
        raw = RawFiles.read(
            spark,
            write_files(
                tmp_path / "wages", {f"C1001_2020_{period}.csv": wage_csv(1) + padding}
            ),
            write_files(
                tmp_path / "reports",
                {f"tb3u20150{period}.txt": builders.report_text({10010: 1}) + padding},
            ),
            write_files(
                tmp_path / "sheets",
                {
                    f"cbsamonthly_20200{period}.csv": builders.sheet_text({1: 1})
                    + padding
                },
            ),
        )
        return load_lake(warehouse, raw.wage_files).written, load_permits(
            warehouse, raw.report_lines, raw.sheet_cells
        )

    def fail_on_padded_files(read_fn):
        return lambda stream, *bounds: (
            read_fn(stream, *bounds)
            if stream.raw.size() < 500
            else pytest.fail("opened")
        )

    assert load(1, "\n" * 1000) == (1, [201501, 202001])
    for module, reader_name in (
        (landing, "_header_and_lines"),
        (pieces, "_bytes_between"),
    ):
        monkeypatch.setattr(
            module, reader_name, fail_on_padded_files(getattr(module, reader_name))
        )
    assert load(2, "") == (1, [201502, 202002])


def test_interrupted_lake_load_completes_on_rerun(spark, warehouse):
    files_df = builders.wage_files(
        spark, {"C1001_2020_1.csv": wage_csv(10), "C1001_2020_2.csv": wage_csv(20)}
    )
    with crash_at(warehouse.wage_lake), pytest.raises(InterruptedError):
        load_lake(warehouse, files_df)
    assert find_orphaned_partitions(warehouse.wage_lake)
    assert load_lake(warehouse, files_df).written == 2
    assert rows_of(warehouse.wage_lake.read(), "total_qtrly_wages") == [(10,), (20,)]


def test_permit_load_selects_format_by_month_and_skips_cached_months(
    spark, warehouse, tmp_path
):
    reports = {
        f"tb3u{month}.txt": builders.report_text({10010: 1, 10020: "n/a"})
        for month in (201909, 201910, 201911)
    }
    sheets = {
        f"cbsamonthly_{month}.csv": builders.sheet_text({10010: 2})
        for month in (201910, 201911)
    }
    source_dirs = write_files(tmp_path / "reports", reports, "latin-1"), write_files(
        tmp_path / "sheets", sheets
    )
    raw = RawFiles.read(spark, None, *source_dirs)
    cache = warehouse.permit_cache
    permit_cache.import_permit_rows(
        cache, table(spark, "permit_rows", [permit_row(10030, 2019, 9, 7)])
    )

    def collect_history():
        return rows_of(
            permit_cache.build_permit_history(cache.read()),
            "month",
            "cbsa",
            "source",
            "total_units",
        )

    assert load_permits(warehouse, raw.report_lines, raw.sheet_cells) == [
        201910,
        201911,
    ]
    assert collect_history() == [
        (9, 10030, "cache", 7),
        (10, 10010, "text", 1),
        (11, 10010, "sheet", 2),
    ]
    assert rows_of(warehouse.permit_problems.read()) == [
        ("tb3u201910.txt", 13, "not_numeric")
    ]

    snapshot = cache.snapshot()
    assert load_permits(warehouse, raw.report_lines, raw.sheet_cells) == []
    assert cache.snapshot() == snapshot
    assert load_permits(warehouse, raw.report_lines, raw.sheet_cells, force=True) == [
        201909,
        201910,
        201911,
    ]
    assert collect_history() == [
        (9, 10010, "text", 1),
        (10, 10010, "text", 1),
        (11, 10010, "sheet", 2),
    ]


def test_refresh_rebuilds_only_metros_with_missing_years(
    spark, warehouse, study, sources
):
    target_table = warehouse.annual_wages
    wages_df = sources[0]
    refresh(WAGES, target_table, replace(study, metros=metros(spark, 2)), wages_df)
    refresh(WAGES, target_table, replace(study, years=[2030, 2031, 2032]), wages_df)

    requested_study = replace(study, years=[2032, 2033])
    result = refresh(WAGES, target_table, requested_study, wages_df)
    assert rows_of(result.missing_keys) == [(1, 2033)]
    assert rows_of(result.detail, "code") == [(1,)] * 8
    expected_growth = [(1, 2032, None), (1, 2033, 100), (2, 2032, 100), (2, 2033, 100)]
    assert rows_of(result.annual, "code", "year", "change_real_wage") == expected_growth
    assert target_table.read().count() == 8

    snapshot = target_table.snapshot()
    rerun_result = refresh(WAGES, target_table, requested_study, wages_df)
    assert (
        rerun_result.missing_keys.count(),
        rerun_result.detail.count(),
        target_table.snapshot(),
    ) == (0, 0, snapshot)
    assert rerun_result.detail.dtypes == result.detail.dtypes
    assert rows_of(rerun_result.annual) == rows_of(result.annual)


def test_refresh_can_recompute_growth_over_all_stored_years(warehouse, study, sources):
    target_table = warehouse.annual_permits
    refresh(PERMITS, target_table, replace(study, years=[2030, 2032]), sources[1])
    assert rows_of(target_table.read().filter("code = 1"), "year", "change_permit") == [
        (2030, None),
        (2032, 200),
    ]
    refresh(
        PERMITS,
        target_table,
        replace(study, years=[2031]),
        sources[1],
        recompute_growth=True,
    )
    assert rows_of(target_table.read().filter("code = 1"), "year", "change_permit") == [
        (2030, None),
        (2031, 100),
        (2032, 50),
    ]


def test_publish_upserts_by_key_and_skips_empty_detail(warehouse, study, sources):
    def make_batch(scope):
        return build_batch(
            build_wages(scope, sources[0]),
            build_permits(scope, sources[1]),
            scope.base_year,
        )

    assert list(publish(warehouse, make_batch(study)).values()) == [8, 6, 32, 96]
    second_batch = make_batch(replace(study, years=[2032, 2033], base_year=2033))
    snapshot = warehouse.wages_metrics.snapshot()
    publish(
        warehouse,
        replace(second_batch, wages_metrics=second_batch.wages_metrics.limit(0)),
    )
    assert warehouse.wages_metrics.snapshot() == snapshot
    assert [len(rows) for rows in collect_tables(warehouse).values()] == [8, 6, 32, 96]
    base_wages = rows_of(
        warehouse.cumulative_metrics.read().filter("code = 1"), "year", "base_wage"
    )
    assert base_wages == [(2031, 8), (2032, 8), (2033, 32)]
    assert rows_of(audit_published_tables(warehouse))[-1] == (
        2,
        2033,
        1,
        1,
        4,
        12,
        32,
        480,
        1.5,
        1,
    )
    assert stack_published_measures(warehouse).count() == 8 + 6 + 32 + 96


@pytest.mark.parametrize("victim", ["annual_permits", "wages_metrics"])
def test_interrupted_analysis_completes_on_rerun(
    spark, warehouse, study, sources, victim
):
    baseline_warehouse = Warehouse(spark, f"{warehouse.root}-undisturbed")
    analyze(baseline_warehouse, study, *sources)
    warehouse.create_result_tables()
    with crash_at(warehouse.tables[victim]), pytest.raises(InterruptedError):
        analyze(warehouse, study, *sources)
    assert warehouse.tables[victim].read().count() == 0

    analyze(Warehouse(spark, warehouse.root), study, *sources)
    assert collect_tables(warehouse) == collect_tables(baseline_warehouse)


def test_analysis_reuses_stored_years_unless_rebuild_is_set(warehouse, study, sources):
    analyze(warehouse, study, *sources)
    tables_before = collect_tables(warehouse)
    empty_sources = [df.limit(0) for df in sources]
    assert list(analyze(warehouse, study, *empty_sources).values()) == [8, 6, 0, 0]
    assert collect_tables(warehouse) == tables_before
    analyze(warehouse, study, *empty_sources, rebuild=True)
    assert rows_of(warehouse.annual_metrics.read(), "total_wages") == [(0,)] * 8


def test_duplicate_metro_fails_analysis_before_any_write(
    spark, warehouse, study, sources
):
    with pytest.raises(DataError, match="base-year"):
        analyze(warehouse, replace(study, metros=metros(spark, 1, 1)), *sources)
    assert not any(
        stored_table.snapshot().version for stored_table in warehouse.tables.values()
    )


def test_corrections_match_full_rebuild_from_corrected_rows(
    spark, warehouse, study, sources
):
    staged_rows = [
        staged_row(1, 1, 2031, 1, 500, batch_no=2),
        staged_row(2, 1, 2031, 1, 7),
        staged_row(3, 2, 2033, 5, None),
    ]
    staged_rows += [staged_row(4, 99, 2031, 1, 5), staged_row(5, 1, 2040, 1, 5)]
    analyze(warehouse, study, *sources)
    for _ in range(2):
        corrections.correct_warehouse(
            warehouse, table(spark, "staged_permits", staged_rows)
        )

    rebuilt_warehouse = Warehouse(spark, f"{warehouse.root}-rebuilt")
    overrides_df = table(
        spark,
        "permit_rows",
        [permit_row(1, 2031, 1, 500, 0), permit_row(2, 2033, 5, None, 0)],
    )
    analyze(rebuilt_warehouse, study, sources[0], sources[1].union(overrides_df))
    derived_tables = ["annual_permits", "annual_metrics", "cumulative_metrics"]
    assert collect_tables(warehouse, derived_tables) == collect_tables(
        rebuilt_warehouse, derived_tables
    )
    corrected_df, expected_df = (
        wh.permits_metrics.read().drop("batch_no")
        for wh in (warehouse, rebuilt_warehouse)
    )
    assert rows_of(corrected_df) == rows_of(expected_df)


def test_out_of_order_correction_does_not_overwrite_newer_value(
    spark, warehouse, study, sources
):
    latest_row = staged_row(7, 1, 2031, 1, 61, batch_no=5)
    older_rows = [
        staged_row(8, 1, 2031, 1, 41, 3),
        staged_row(6, 1, 2031, 1, 9, 5),
        staged_row(9, 1, 2031, 2, 0, 3),
    ]
    bulk_warehouse = Warehouse(spark, f"{warehouse.root}-together")
    for target, loads in (
        (warehouse, [[latest_row], older_rows]),
        (bulk_warehouse, [[latest_row, *older_rows]]),
    ):
        analyze(target, study, *sources)
        for staged_rows in loads:
            corrections.correct_warehouse(
                target, table(spark, "staged_permits", staged_rows)
            )
    assert rows_of(
        warehouse.annual_metrics.read().filter("code = 1 AND year = 2031"),
        "total_permits",
    ) == [(261,)]
    assert collect_tables(warehouse) == collect_tables(bulk_warehouse)


def test_bulk_and_incremental_corrections_produce_same_result(
    spark, warehouse, tmp_path
):
    rows = [
        staged_row(n, n % 3, 2030, n % 2 + 1, n, batch_no=n * 7 % 4) for n in range(20)
    ]
    staged_df = table(spark, "staged_permits", rows)
    incremental_warehouse = Warehouse(spark, tmp_path / "other")
    stores = [
        corrections.get_monthly_store(spark, str(tmp_path / name))
        for name in ("together", "singly")
    ]
    corrections.apply_batches(warehouse.permits_metrics, staged_df)
    corrections.merge_corrections(stores[0], staged_df)
    for batch_no in range(4):
        corrections.apply_batches(
            incremental_warehouse.permits_metrics,
            staged_df.filter(f"batch_no = {batch_no}"),
        )
        corrections.merge_corrections(
            stores[1], staged_df.filter(f"batch_no = {batch_no}")
        )
    assert collect_tables(warehouse) == collect_tables(incremental_warehouse)
    assert rows_of(stores[0].read()) == rows_of(stores[1].read())


def test_permit_months_before_2009_are_rejected(spark, sources):
    raw = RawFiles.read(spark)
    with pytest.raises(ValueError, match="not supported"):
        downloads.plan_permit_downloads(
            200812, 200901, sources[1], raw.report_lines, raw.sheet_cells
        )
