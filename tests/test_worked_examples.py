"""Test audit, history, request and analysis queries on small synthetic datasets against hand-calculated results."""

from datetime import datetime
from math import inf

import pytest

from metrogauge.catalog import get_all_queries
from metrogauge.metrics.permits import SIZE_CLASSES
from metrogauge.sources.dataset import SCHEMAS
from tests.builders import DEFAULT_TIMESTAMP, permit_row, staged_row, wage_row
from tests.odd_data import write_dataset
from tests.support import assert_same_rows, rows_of

JAN, FEB, MAR, APR = (datetime(2020, month, 1) for month in range(1, 5))


def make_metro_rows(*codes):
    return [(code, f"Town {code}", "TX") for code in codes]


def make_annual_tables(series_by_code):
    """Build input tables from each metro code's annual (wages, permits) totals, starting in 2014."""
    annual_rows = [
        (code, 2014 + offset, *totals)
        for code, series in series_by_code.items()
        for offset, totals in enumerate(series)
    ]
    return {
        "metros": make_metro_rows(*series_by_code),
        "wage_rows": [
            wage_row(code, year, 1, wages) for code, year, wages, _ in annual_rows
        ],
        "permit_rows": [
            permit_row(code, year, 1, units) for code, year, _, units in annual_rows
        ],
    }


def replace_row_values(table_name, row, **values):
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return tuple((dict(zip(columns, row)) | values).values())


def permit_row_with_sizes(code, month, total, sizes):
    return replace_row_values(
        "permit_rows",
        permit_row(code, 2020, month, total),
        **dict(zip(SIZE_CLASSES, sizes)),
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_dataset(tmp_path / name, tables)
    )


def test_quarterly_pressure(run):
    wages = {
        (2014, 1): 100,
        (2015, 1): 600,
        (2014, 2): 100,
        (2015, 2): 100,
        (2014, 3): 0,
        (2015, 3): 100,
    }
    permits = [
        permit_row(1, year, month, year - 2013)
        for year in (2014, 2015)
        for month in range(1, 10)
    ]
    pressure_df = run(
        "quarterly_pressure",
        metros=make_metro_rows(1),
        price_index=[(2014, 50.0), (2015, 100.0), (2024, 100.0)],
        wage_rows=[wage_row(1, *quarter, total) for quarter, total in wages.items()],
        permit_rows=[row for row in permits if row[:2] != (2014, 5)],
    )
    columns = (
        "quarter",
        "real_wages",
        "total_permits",
        "wage_index",
        "permit_index",
        "zoning_pressure",
    )
    assert rows_of(pressure_df.filter("year = 2015"), *columns) == [
        (1, 600, 6, 3, 2, 1.5),
        (2, 100, 6, 0.5, None, None),
        (3, 100, 6, None, 2, None),
        (4, None, None, None, None, None),
    ]


def test_required_columns(run):
    files = [
        ("C1001_2020_1.csv", DEFAULT_TIMESTAMP, '\n"agglvl_code", total_qtrly_wages'),
        ("C1001_2020_2.csv", DEFAULT_TIMESTAMP, ""),
    ]
    sheets = [("a", 0, [" CBSA", "name", "Total"]), ("b", 0, ["Total", "Name", "CBSA"])]
    assert rows_of(
        run(
            "required_columns",
            wage_files=[*files, ("x", DEFAULT_TIMESTAMP, "")],
            permit_sheet_rows=sheets,
        )
    ) == [
        ("sheet", "a", "Name"),
        ("wage", "C1001_2020_1.csv", "total_qtrly_wages"),
        ("wage", "C1001_2020_2.csv", "agglvl_code"),
        ("wage", "C1001_2020_2.csv", "total_qtrly_wages"),
    ]


def test_csv_shape_audit(run):
    lines = [(1, "Code,Area,Title"), (5, '1,"Elm, Greater",TX'), (6, "")]
    files = [
        ("short", DEFAULT_TIMESTAMP, "\r\na,b\r\n1\r\n\r\n1"),
        ("long", DEFAULT_TIMESTAMP, "a,b\n" * 300_000 + ",,"),
    ]
    assert rows_of(
        run("csv_shape_audit", metro_list_lines=lines, wage_files=files)
    ) == [
        ("metro_list", "metros.csv", 5, '1,"Elm, Greater",TX', 4, 3),
        ("wage", "long", 300_001, ",,", 3, 2),
        ("wage", "short", 3, "1", 1, 2),
        ("wage", "short", 5, "1", 1, 2),
    ]


def test_duplicate_keys(run):
    wages = [wage_row(9, 2030, 1, 5)] * 2 + [wage_row(9, 2030, 2, 5, level=41)] * 2
    permits = [permit_row(1, 2020, 3, None, row_no) for row_no in (1, 2)] + [
        permit_row(None, 2020, 3, 1, 7)
    ] * 2
    staged = [
        staged_row(1, 1, 2020, 4, 7, 1),
        staged_row(2, 1, 2020, 4, 8, 2),
        staged_row(3, 1, 2020, 4, 9, 2),
    ]
    result_df = run(
        "duplicate_keys",
        metros=make_metro_rows(1),
        wage_rows=wages,
        permit_rows=permits,
        staged_permits=staged,
    )
    assert rows_of(result_df) == [
        ("permit_rows", 1, 2020, 3, 2, 0),
        ("published", 1, 2020, 4, 2, 2),
        ("wage_totals", 9, 2030, 1, 2, 1),
    ]


def test_base_year_audit(run):
    wages = [
        wage_row(code, 2015, quarter, 10)
        for code in (1, 2, 3)
        for quarter in range(1, 5)
    ]
    permits = [
        permit_row(code, 2015, month, 1) for code in (1, 2, 3) for month in range(1, 13)
    ]
    wages += [wage_row(1, 2015, 1, 10), wage_row(2, 2015, 1, 99, row_no=2)]
    permits += [permit_row(3, 2015, 5, None, row_no=0)]
    assert rows_of(
        run(
            "base_year_audit",
            metros=make_metro_rows(1, 2, 3, 4),
            wage_rows=wages,
            permit_rows=permits,
        )
    ) == [
        (1, 4, 12, 40, 12, 0, 0, "ok"),
        (2, 4, 12, 40, 12, 1, 0, "repeated"),
        (3, 4, 11, 40, 11, 0, 1, "partial"),
        (4, 0, 0, 0, 0, 0, 0, "zero"),
    ]


def test_panel_coverage(run):
    requests = [
        (1, JAN, [1, 1, 2, 99, None], [2020, 2021, None]),
        (2, JAN, [1], [2020]),
        (3, JAN, None, [2020]),
    ]
    wages = [
        wage_row(1, 2020, 1, None),
        wage_row(1, 2020, 2, 5),
        wage_row(2, 2020, 1, 5, level=41),
    ]
    permits = [permit_row(1, 2020, 1, None), permit_row(2, 2021, 1, 3)]
    result_df = run(
        "panel_coverage",
        run_requests=requests,
        metros=make_metro_rows(1, 2),
        wage_rows=wages,
        permit_rows=permits,
    )
    assert rows_of(result_df) == [
        (1, 4, 1, 2, 1, False),
        (2, 1, 1, 1, 1, True),
        (3, 0, 0, 0, 0, True),
    ]


def test_missing_permit_months(run):
    missing_months = [(2014, 1), (2016, 12), (2017, 1)]
    months = [
        (year, month)
        for year in range(2014, 2025)
        for month in range(1, 13)
        if (year, month) not in missing_months
    ]
    result_df = run(
        "missing_permit_months",
        metros=make_metro_rows(1),
        permit_rows=[permit_row(1, *month, None) for month in months],
    )
    assert rows_of(result_df.drop("area", "code")) == [
        (2014, 1, 201401, 1),
        (2016, 12, 201612, 2),
        (2017, 1, 201612, 2),
    ]


def test_zero_permit_years(run):
    tables = make_annual_tables(
        {1: [(10, 4), (20, 0), (20, 0)], 2: [(10, 6), (0, None)], 3: [(10, 8), (10, 0)]}
    )
    tables["permit_rows"] += [permit_row(3, 2015, month, 0) for month in range(2, 13)]
    assert rows_of(run("zero_permit_years", **tables).drop("area")) == [
        (1, 2015, 4, 2, inf, 1, "partial"),
        (2, 2015, 6, 0, None, 0, "no_data"),
        (3, 2015, 8, 1, inf, 12, "reported_zero"),
    ]


def test_unlisted_codes(run):
    wages = [
        wage_row(1, 2020, 1, 5),
        wage_row(9, 2001, 1, None),
        wage_row(9, 2001, 1, 7, 2),
        wage_row(9, 2030, 1, 4),
    ]
    permits = [permit_row(8, 2020, 1, None), permit_row(None, 2020, 1, 3, 9)]
    result_df = run(
        "unlisted_codes",
        metros=make_metro_rows(1),
        wage_rows=wages,
        permit_rows=permits,
    )
    assert rows_of(result_df) == [
        ("permits", 8, 1, 2020, 2020, 0),
        ("wages", 9, 2, 2001, 2030, 4),
    ]


def test_wage_total_reconciliation(run):
    cases = {
        1: (None, 9, 9, None),
        2: (9, 8, 9, None),
        3: (9, 9, 9, "N"),
        4: (9, 9, 0, "N"),
        5: (9, 9, 0, "n"),
    }
    rows = []
    for code, (total, ownership_total, sector_total, disclosure_code) in cases.items():
        rows += [
            wage_row(code, 2020, 1, total),
            wage_row(code, 2020, 1, ownership_total, 2, 41),
        ]
        rows += [
            wage_row(code, 2020, 1, sector_total, 3, 44, "11", disclosure_code),
            wage_row(code, 2020, 1, 50, 4, 44, "11"),
        ]
    assert rows_of(
        run("wage_total_reconciliation", wage_rows=rows).drop("year", "quarter")
    ) == [
        (1, None, 9, 9, 0, "no_total"),
        (2, 9, 8, 9, 0, "ownership_mismatch"),
        (3, 9, 9, 9, 1, "ok"),
        (4, 9, 9, 0, 1, "withheld"),
        (5, 9, 9, 0, 0, "sector_mismatch"),
    ]


def test_sheet_ytd_reconciliation(run):
    totals_by_month = {
        202001: ("5", "5"),
        202002: ("2", "10"),
        202004: ("1", "11"),
        202101: ("(NA)", "3"),
    }
    sheets = [
        (f"cbsamonthly_{month}.xls", 0, ["CBSA", "Name", "Total", "Total"])
        for month in totals_by_month
    ]
    sheets += [
        (f"cbsamonthly_{month}.xls", 1, ["1", "Elm", *cells])
        for month, cells in totals_by_month.items()
    ]
    assert rows_of(
        run("sheet_ytd_reconciliation", permit_sheet_rows=sheets).drop("cbsa")
    ) == [
        (2020, 1, 5, 5, 5, True, 0),
        (2020, 2, 2, 10, 7, True, 3),
        (2020, 4, 1, 11, 8, False, None),
        (2021, 1, None, 3, 0, False, None),
    ]


def test_permits_as_of_request(run):
    requests = [
        (request_id, requested_at, [1], [2019])
        for request_id, requested_at in enumerate([JAN, FEB, MAR, APR], 1)
    ]
    permits = [
        permit_row(1, 2019, 1, 10, 2, at=FEB),
        permit_row(1, 2019, 1, 30, 1, at=MAR),
    ]
    permits += [permit_row(1, 2019, 2, 5, at=FEB)]
    staged = [
        staged_row(1, 1, 2019, 2, 100, at=APR),
        staged_row(2, 1, 2019, 2, None, at=APR),
    ]
    tables = {
        "metros": make_metro_rows(1),
        "permit_rows": permits,
        "staged_permits": staged,
    }
    result_df = run("permits_as_of_request", run_requests=requests, **tables).drop(
        "code", "year"
    )
    assert rows_of(result_df) == [
        (1, 0, 0, 0),
        (2, 15, 2, 0),
        (3, 35, 2, 0),
        (4, 30, 1, 1),
    ]


def test_request_replay(run):
    requests = [
        (9, JAN, [1, 99], [2020]),
        (2, FEB, [1, 2], [2020, 2021]),
        (3, FEB, [2], [2021]),
        (1, MAR, [1], None),
    ]
    assert rows_of(
        run("request_replay", run_requests=requests, metros=make_metro_rows(1, 2))
    ) == [
        (1, 0, 0, 0, 0, 4),
        (2, 4, 3, 2, 4, 4),
        (3, 1, 0, 0, 0, 4),
        (9, 1, 1, 1, 1, 1),
    ]


def test_request_metrics(run):
    requests = [
        (1, JAN, [1, 1, 99], [2030, 2016, 2014, 2017, None, 2016]),
        (2, JAN, [1], [2015]),
    ]
    result_df = run(
        "request_metrics",
        run_requests=requests,
        **make_annual_tables({1: [(10, 4), (99, 99), (40, 8), (80, 0)]}),
    )
    assert rows_of(result_df.drop("code")) == [
        (1, 2014, 2016, 10, 4, None, None),
        (1, 2016, 2016, 40, 8, 2, 1),
        (1, 2017, 2016, 80, 0, inf, inf),
        (1, 2030, 2016, 0, 0, None, None),
        (2, 2015, None, 99, 99, None, None),
    ]


def test_large_request_has_one_chart_row_per_year(run):
    tables = make_annual_tables(
        {code: [(10, 1), (10 * code, 1)] for code in range(1, 301)}
    )
    charts_df = run(
        "request_chart_matrices",
        run_requests=[(1, JAN, list(range(301)), [2014, 2015])],
        **tables,
    )
    assert rows_of(
        charts_df, "chart", "year", "size(cells)", "labels[1]", "cells[1]"
    ) == [
        ("gap", 2015, 300, "Town 10, 10", 1),
        ("pressure", 2015, 300, "Town 10, 10", 10),
    ]


def test_permit_value_history(run):
    updates = [(1, 9, JAN), (2, 5, JAN), (3, 5, FEB), (5, None, MAR), (4, None, APR)]
    result_df = run(
        "permit_value_history",
        staged_permits=[
            staged_row(seq, 1, 2019, 1, total, at=ts) for seq, total, ts in updates
        ],
    )
    assert rows_of(result_df.drop("code", "year", "month")) == [
        (1, 5, JAN, MAR, False),
        (2, None, MAR, None, True),
    ]


def test_metro_name_history(run):
    names = {1: "Elm", 2: " ELM ", 3: "", 5: "elm", 6: "Ash", 7: "Elm"}
    result_df = run(
        "metro_name_history",
        permit_rows=[
            permit_row(1, 2020, month, 1, name=name) for month, name in names.items()
        ],
    )
    assert rows_of(result_df.drop("cbsa", "csa")) == [
        (1, "elm", 202001, 202005, 3),
        (2, "ash", 202006, 202006, 1),
        (3, "elm", 202007, 202007, 1),
    ]


def test_recoded_metros_are_grouped_and_stitched(run):
    reports = [
        (5, 2014, 1, 4, "Elm"),
        (5, 2015, 1, None, ""),
        (3, 2015, 1, 50, "ELM "),
        (3, 2015, 2, 6, "Ash"),
    ]
    reports += [(7, 2015, 2, 70, "ash"), (9, 2015, 3, 1, "")]
    tables = {
        "metros": make_metro_rows(5),
        "permit_rows": [permit_row(*row, name=name) for *row, name in reports],
    }
    expected_groups = [
        (3, 3, 3, 3, 5),
        (5, 3, 3, 3, 5),
        (7, 3, 3, 3, 5),
        (9, 9, 1, 9, None),
    ]
    assert rows_of(run("metro_identity_groups", **tables)) == expected_groups
    stitched_df = run("stitched_annual_permits", **tables).filter("year <= 2015")
    assert rows_of(stitched_df) == [(5, 2014, 4, 4, 0, None), (5, 2015, 0, 6, 1, 50)]


def test_wage_revisions(run):
    existing_rows = [
        wage_row(10010, 2020, 1, wages, row_no, 44, f"{row_no}")
        for row_no, wages in enumerate([5, None, None, 8])
    ]
    csv_text = "agglvl_code,own_code,industry_code,total_qtrly_wages\n44,5,0,7\n44,5,0,5\n44,5,1,\n44,5,2,3\n44,5,4,1"
    files = [
        (f"C1001_2020_{quarter}.csv", DEFAULT_TIMESTAMP, csv_text) for quarter in (1, 2)
    ]
    assert rows_of(
        run("wage_revisions", wage_rows=existing_rows, wage_files=files),
        "industry_code",
        "change",
        "difference",
    ) == [
        ("0", "revised", 2),
        ("2", "revised", None),
        ("3", "withdrawn", None),
        ("4", "added", None),
    ]


def test_metro_list_changes(run):
    lines = [
        "Code,Area,Title",
        "1,Town 1,TX",
        "1,Later,TX",
        "2,town 2,OH",
        "3,Town 3,",
        "5,New,TX",
    ]
    result_df = run(
        "metro_list_changes",
        metros=make_metro_rows(1, 2, 3, 4),
        metro_list_lines=list(enumerate(lines)),
    )
    assert rows_of(result_df, "code", "change") == [
        (2, "renamed"),
        (3, "retitled"),
        (4, "dropped"),
        (5, "added"),
    ]


def test_pressure_ranking(run):
    tables = make_annual_tables(
        {
            1: [(1, 1), (4, 1), (4, 1)],
            2: [(1, 1), (4, 1), (4, 0)],
            3: [(1, 1), (2, 1), (8, 1)],
        }
    )
    assert rows_of(run("pressure_ranking", **tables)) == [
        (1, 2015, 4, 1, 3, 1, None),
        (1, 2016, 1, 2, 2, 6, -1),
        (2, 2015, 4, 1, 3, 1, None),
        (3, 2015, 2, 3, 3, 7, None),
        (3, 2016, 4, 1, 2, 1, 2),
    ]


def test_pressure_streaks(run):
    series = [(1, 1), (2, 1), (8, 1), (16, 0), *[(16, 1)] * 6, (32, 1)]
    expected = [(1, 2015, 2016, 2, 4, 8, False), (1, 2024, 2024, 1, 2, 2, True)]
    assert rows_of(run("pressure_streaks", **make_annual_tables({1: series}))) == [
        pytest.approx(row) for row in expected
    ]


def test_state_pressure_uses_aggregated_totals(run):
    tables = make_annual_tables(
        {1: [(10, 1), (50, 1)], 2: [(10, 3), (30, 7)], 3: [(20, 4), (0, 0)]}
    )
    tables["metros"] = [(1, "Elm", "PA-NJ"), (2, "Ash", "PA (note)"), (3, "Oak", None)]
    assert rows_of(
        run("state_pressure", **tables).filter("year = 2015").drop("year")
    ) == [
        ("nation", "all", 3, 80, 8, 2),
        ("state", "PA", 2, 80, 8, 2),
        ("state", "unknown", 1, 0, 0, None),
    ]


def test_gap_base_sensitivity(run):
    result_df = run(
        "gap_base_sensitivity",
        **make_annual_tables({1: [(10, 2), (99, 0), (40, 4), (40, 4)]}),
    )
    assert rows_of(result_df) == [
        (1, 2016, 1, 2, 2, 2, 1, 2),
        (1, 2017, 2, 1, 1.5, 2, 1, 2),
    ]


def test_rolling_permits_and_outliers(run):
    totals = [10] * 12 + [130, 0, None, 10]
    rows = [
        permit_row(1, 2014 + offset // 12, offset % 12 + 1, units)
        for offset, units in enumerate(totals)
    ]
    rolling_df = run("rolling_permits", metros=make_metro_rows(1), permit_rows=rows)
    assert rows_of(
        rolling_df.filter("year * 100 + month BETWEEN 201411 AND 201503").drop(
            "code", "yearly_index"
        )
    ) == [
        (2014, 11, 11, None, None, None),
        (2014, 12, 12, 120, 120, 1),
        (2015, 1, 12, 240, 240, 1),
        (2015, 2, 12, 230, 240, 230 / 240),
        (2015, 3, 11, None, 240, None),
    ]
    outliers_df = run("permit_outliers", metros=make_metro_rows(1), permit_rows=rows)
    assert rows_of(outliers_df) == [
        (1, 2015, 1, 130, 10, 0, 120),
        (1, 2015, 2, 0, 10, 0, -10),
    ]


def test_industry_growth(run):
    growth_factors = {"a": 2, "b": 3, "c": 2, "d": 2, "e": 1, "withheld": 9}
    rows = [
        wage_row(
            1,
            year,
            quarter,
            10 * factor ** (year - 2020),
            row_no,
            44,
            industry,
            "N" if factor * quarter == 36 else None,
        )
        for row_no, (industry, factor) in enumerate(growth_factors.items())
        for year in (2020, 2021)
        for quarter in range(1, 5)
    ]
    annual_wages_df = run("industry_annual_wages", wage_rows=rows).filter(
        "year = 2021 AND industry_code IN ('b', 'withheld')"
    )
    assert rows_of(annual_wages_df, "usable_quarters", "total_wages", "wage_index") == [
        (3, 270, None),
        (4, 120, 3),
    ]
    leaders_df = run("industry_growth_leaders", wage_rows=rows).select(
        "gain_rank", "industry_code", "gain_share"
    )
    assert_same_rows(
        leaders_df.collect(), [(1, "b", 0.4), (2, "a", 0.2), (3, "c", 0.2)]
    )


def test_source_inventory(run):
    wages = [wage_row(1, 2020, 1, 5, at=JAN)] * 2 + [wage_row(9, 2020, 2, None, at=FEB)]
    permits = [
        permit_row(1, 2020, 1, 0, at=MAR),
        permit_row(None, 2020, 1, None, 9, at=APR),
    ]
    result_df = run(
        "source_inventory",
        metros=make_metro_rows(1),
        wage_rows=wages,
        permit_rows=permits,
    )
    assert rows_of(result_df) == [
        ("permits", 2020, 1, 1, 1, 1, MAR),
        ("wages", 2020, 3, 2, 1, 2, FEB),
    ]


def test_permit_size_reconciliation(run):
    rows = [
        permit_row_with_sizes(1, month, total, (3, 1, 0, 0))
        for month, total in enumerate([4, 40, None, 0], 1)
    ]
    result_df = run(
        "permit_size_reconciliation",
        permit_rows=[*rows, permit_row_with_sizes(1, 5, 9, (1, None, 0, 0))],
    )
    assert rows_of(result_df, "month", "problem") == [
        (2, "extra_zero"),
        (3, "no_total"),
        (4, "mismatch"),
    ]


def test_permit_structure_mix(run):
    rows = [
        permit_row_with_sizes(1, 1, 99, (3, 1, 0, 0)),
        permit_row_with_sizes(1, 2, 9, (9, None, 0, 0)),
        permit_row_with_sizes(2, 1, 4, (1, 3, 0, 0)),
    ]
    result_df = run(
        "permit_structure_mix",
        metros=make_metro_rows(1, 2),
        permit_rows=[*rows, permit_row_with_sizes(9, 1, 8, (0, 0, 8, 0))],
    )
    assert rows_of(result_df.filter("code = 1").drop("code", "year")) == [
        ("units_1", 3, 0.75, 0.5, 1.5),
        ("units_2", 1, 0.25, 0.5, 0.5),
        ("units_3_4", 0, 0, 0, None),
        ("units_5_plus", 0, 0, 0, None),
    ]


def test_combined_area_gap(run):
    series_by_code = {
        1: [(10, 2), (40, 2)],
        2: [(10, 2), (20, 4)],
        3: [(10, 1), (10, 0)],
        4: [(1, 1), (1, 1)],
    }
    tables = make_annual_tables(
        {code: [(1, 1), *series] for code, series in series_by_code.items()}
    )
    csa_updates = [(1, 2025, 7), (1, 2026, None), (2, 2025, 7), (3, 2025, 8)]
    tables["permit_rows"] += [
        replace_row_values("permit_rows", permit_row(code, year, 1, 0), csa=csa)
        for code, year, csa in csa_updates
    ]
    assert rows_of(
        run("combined_area_gap", **tables).filter("year = 2016").drop("year")
    ) == [
        (1, 7, 2, 4, 2, 1),
        (2, 7, 2, 1, 2, 4),
        (3, 8, 1, inf, inf, None),
    ]


def test_wage_shift_share(run):
    rows = [
        wage_row(code, year, quarter, 10 * factor ** (year - 2020), row_no, 44, sector)
        for row_no, (code, sector, factor) in enumerate(
            [(1, "a", 3), (1, "b", 1), (2, "a", 1), (2, "b", 0)]
        )
        for year in (2020, 2021)
        for quarter in range(1, 5)
    ]
    expected = [(1, 2021, 2, 2, 5 / 3, 0.9, 4 / 3), (2, 2021, 1, 1, 5 / 3, 1.2, 0.5)]
    assert rows_of(run("wage_shift_share", wage_rows=rows)) == [
        pytest.approx(row) for row in expected
    ]


def test_permits_per_new_job(run):
    jobs_by_year = {2014: 100, 2015: 125, 2016: 125, 2017: 0}
    wages = [
        replace_row_values(
            "wage_rows",
            wage_row(1, year, quarter, 1),
            month1_emplvl=jobs,
            month2_emplvl=jobs,
            month3_emplvl=jobs,
        )
        for year, jobs in jobs_by_year.items()
        for quarter in range(1, 5)
    ]
    permits = [permit_row(1, year, 1, 5) for year in jobs_by_year]
    result_df = run(
        "permits_per_new_job",
        metros=make_metro_rows(1),
        wage_rows=wages,
        permit_rows=permits,
    )
    assert rows_of(result_df.filter("year <= 2017").drop("code", "total_permits")) == [
        (2014, 100, None, 50, None),
        (2015, 125, 25, 40, 0.2),
        (2016, 125, 0, 40, None),
        (2017, None, None, None, None),
    ]


def test_permit_seasonal_adjustment(run):
    rows = [
        permit_row(1, year, month, units)
        for year in (2014, 2015)
        for month, units in enumerate([0, 24, *[12] * 10], 1)
    ]
    result_df = run(
        "permit_seasonal_adjustment", metros=make_metro_rows(1), permit_rows=rows
    ).filter("year <= 2015 AND month <= 2")
    assert rows_of(result_df.drop("code")) == [
        (2014, 1, 0, None, 0, None),
        (2014, 2, 24, None, 2, 12),
        (2015, 1, 0, 12, 0, None),
        (2015, 2, 24, 12, 2, 12),
    ]


def test_wage_permit_lag_correlation(run):
    wages = [
        wage_row(1, 2014 + offset, quarter, quarter**offset)
        for offset in range(3)
        for quarter in range(1, 5)
    ]
    permits = [
        permit_row(1, 2014 + offset, month, (2 * ((month + 2) // 3)) ** offset)
        for offset in range(3)
        for month in range(1, 13)
    ]
    result_df = run(
        "wage_permit_lag_correlation",
        metros=make_metro_rows(1),
        wage_rows=wages,
        permit_rows=permits,
    )
    assert rows_of(result_df.drop("code")) == [
        pytest.approx((0, 8, 1, 2)),
        *((lag, 8 - lag, None, None) for lag in range(1, 9)),
    ]
