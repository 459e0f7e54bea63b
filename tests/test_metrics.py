"""Example-based tests for the wage and permit series, marts and chart tables."""

from dataclasses import replace
from math import inf

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from metrogauge import (
    DataError,
    Study,
    annual_metrics,
    build_permits,
    build_wages,
    cumulative_metrics,
    list_metros,
)
from metrogauge.metrics import charts, marts, permits, wages
from tests.builders import make_df, metros, permit_row, table, wage_row
from tests.support import rows_of


def annual_series(spark, totals):
    """Build annual wage and permit DataFrames for one metro from a {year: (wages, permits)} mapping."""
    study = Study(metros(spark, 1), list(totals))
    wages_df = table(
        spark,
        "wage_rows",
        [wage_row(1, year, 1, amount) for year, (amount, _) in totals.items()],
    )
    permits_df = table(
        spark,
        "permit_rows",
        [permit_row(1, year, 1, units) for year, (_, units) in totals.items()],
    )
    return build_wages(study, wages_df).annual, build_permits(study, permits_df).annual


@pytest.fixture(scope="module")
def collapse(spark):
    return annual_series(
        spark,
        {
            2030: (100, 10),
            2031: (125, 20),
            2032: (250, None),
            2033: (250, 0),
            2034: (500, 5),
        },
    )


def test_zoning_pressure_when_permits_drop_to_zero_and_recover(collapse):
    assert rows_of(
        annual_metrics(*collapse),
        "year",
        "change_real_wage",
        "change_permit",
        "zoning_pressure",
    ) == [
        (2030, None, None, None),
        (2031, 25, 100, 0.625),
        (2032, 100, -100, inf),
        (2033, 0, None, None),
        (2034, 100, inf, 0),
    ]
    assert (
        annual_metrics(*collapse, keep_infinite=False)
        .filter("year = 2032")
        .first()
        .zoning_pressure
        is None
    )


@pytest.mark.parametrize(
    ("base_year", "gaps"),
    [(2031, [1, inf, inf, 16]), (2032, [None, None, 0]), (2029, [None] * 5)],
)
def test_structural_gap_with_valid_zero_and_missing_baseline(collapse, base_year, gaps):
    assert [
        gap
        for _, gap in rows_of(
            cumulative_metrics(*collapse, base_year), "year", "structural_gap"
        )
    ] == gaps


def test_real_wage_index_is_bit_exact(spark):
    # Total wages of Binghamton, NY. The permit counts are synthetic.
    totals = {
        2017: (4380684816, 1),
        2018: (4549000197, 0),
        2020: (4699674329, 1),
        2021: (5020028769, 0),
    }
    mart_df = annual_metrics(*annual_series(spark, totals)).filter("permit_index = 0")
    assert rows_of(mart_df, "year", "wage_index", "zoning_pressure") == [
        (2018, 1.0136636585673757, inf),
        (2021, 1.0202343970171752, inf),
    ]


def test_compute_study_metrics_matches_annual_metrics(collapse):
    expected_df = annual_metrics(*collapse)
    actual_df = marts.compute_study_metrics(*collapse)
    assert (actual_df.dtypes, rows_of(actual_df)) == (
        expected_df.dtypes,
        rows_of(expected_df),
    )


def test_renamed_metro_is_dropped_from_annual_mart_only(collapse):
    annual_wages_df = collapse[0]
    renamed_permits_df = collapse[1].withColumn("area", F.lit("Other"))
    assert annual_metrics(annual_wages_df, renamed_permits_df).count() == 0
    assert rows_of(
        cumulative_metrics(annual_wages_df, renamed_permits_df, 2034), "area"
    ) == [("Town 1",)]


def test_overlapping_extra_columns_are_suffixed(collapse):
    mart_df = annual_metrics(*(df.withColumn("note", F.lit("")) for df in collapse))
    assert {"note_wage", "note_permit"} < set(mart_df.columns)


def test_cumulative_metrics_and_gap_matrix_raise_on_duplicate_rows(collapse):
    annual_wages_df, annual_permits_df = collapse
    with pytest.raises(SparkRuntimeException, match="more than one base-year row"):
        cumulative_metrics(
            annual_wages_df.union(annual_wages_df), annual_permits_df, 2031
        ).count()
    gaps_df = cumulative_metrics(annual_wages_df, annual_permits_df, 2031)
    with pytest.raises(SparkRuntimeException, match="more than one gap"):
        charts.gap_matrix(gaps_df.union(gaps_df), [2031]).count()


def test_build_wages_uses_first_total_and_logs_or_raises_on_missing_quarters(
    spark, caplog
):
    rows = [
        wage_row(1, 2030, 1, 7, 1, level=41),
        wage_row(1, 2030, 1, 50, 2),
        wage_row(1, 2030, 1, 9, 3),
    ]
    rows += [
        wage_row(1, 2030, 2, None, 1),
        wage_row(1, 2030, 2, 9, 2),
        wage_row(1, 2030, 4, 1000),
    ]
    study = Study(metros(spark, 1), [2030], quarters=[1, 2, 3])
    wages_df = table(spark, "wage_rows", rows)
    detail_df, annual_df = build_wages(study, wages_df)
    assert rows_of(detail_df, "quarter", "total_wages", "found") == [
        (1, 50, True),
        (2, None, True),
        (3, None, False),
    ]
    assert rows_of(annual_df, "total_wages") == [(50,)]
    assert "Found 1 quarters without a wage total" in caplog.text
    with pytest.raises(DataError, match='"quarter":3'):
        build_wages(replace(study, strict=True), wages_df)


def test_missing_required_columns_raise_data_error(spark):
    study = Study(metros(spark, 1))
    with pytest.raises(DataError, match="agglvl_code"):
        build_wages(study, table(spark, "wage_rows", []).drop("agglvl_code"))
    with pytest.raises(DataError, match="metro_name"):
        build_permits(study, table(spark, "permit_rows", []).drop("metro_name"))


def test_like_for_like_pressure_ignores_missing_periods(spark):
    study = Study(metros(spark, 1), [2030, 2031])
    wage_rows = [
        wage_row(1, 2030, 1, 100),
        wage_row(1, 2030, 2, 100),
        wage_row(1, 2031, 2, 150),
    ]
    permit_rows = [
        permit_row(1, 2030, 5, 10),
        permit_row(1, 2031, 5, 5),
        permit_row(1, 2031, 6, 900),
    ]
    wage_panel_df = wages.wage_panel(study, table(spark, "wage_rows", wage_rows))
    permit_panel_df = permits.build_permit_panel(
        study, table(spark, "permit_rows", permit_rows)
    )
    assert rows_of(
        marts.like_for_like_pressure(wage_panel_df, permit_panel_df, study.prices)
    ) == [
        (1, 2030, 0, None, 0, None, None),
        (1, 2031, 1, 1.5, 1, 0.5, 3),
    ]


def test_metros_are_listed_in_display_order(spark):
    metros_df = table(
        spark,
        "metros",
        [(1, "B", "TX"), (2, "A", None), (3, "A", "OH"), (4, "A", "GA")],
    )
    assert [row.code for row in list_metros(metros_df, [1, 2, 3, 3, 99]).collect()] == [
        3,
        2,
        1,
    ]


def test_chart_table_has_a_column_per_metro_with_values(spark):
    rows = [
        ("St. Elm", 1, 2014, None),
        ("St. Elm", 1, 2015, 2.0),
        ("St. Elm", 2, 2016, 3.0),
        ("Ash", 3, 2015, None),
    ]
    chart_df = charts.chart_table(
        make_df(spark, "area string, code int, year int, v double", rows), "v"
    )
    assert chart_df.columns == ["year", "St. Elm, 1", "St. Elm, 2"]
    assert rows_of(chart_df) == [(2015, 2, None), (2016, None, 3)]


def test_chart_table_supports_many_metros(spark):
    mart_df = spark.range(600).selectExpr(
        "'A' AS area", "id AS code", "1 AS year", "double(id) AS v"
    )
    assert charts.chart_table(mart_df, "v").first().asDict() == {"year": 1} | {
        f"A, {n}": n for n in range(600)
    }


def test_exact_chart_table_preserves_nulls_and_rejects_duplicates(spark):
    mart_df = make_df(
        spark,
        "area string, code int, year int, v double",
        [("A", 1, 2014, None), ("B", 2, 2015, 3.0)],
    )
    assert rows_of(charts.chart_table(mart_df, "v", exact=True)) == [
        (2014, None, None),
        (2015, None, 3),
    ]
    with pytest.raises(SparkRuntimeException, match="more than one value"):
        charts.chart_table(mart_df.union(mart_df), "v", exact=True)
