"""Reshape the marts for charts and previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns
from metrogauge.operators.checks import with_row_assertion


def series_label() -> Column:
    """Build an ``Area, code`` label. The code disambiguates metros with the same name."""
    return F.expr("concat_ws(', ', area, string(code)) AS label")


def pressure_matrix(annual_metrics: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot mean pressure to one row per metro and one column per year, such as ``y2015``, omitting all-null metros."""
    year_exprs = [
        f"avg(IF(year = {year:d}, zoning_pressure, NULL)) AS y{year}" for year in years
    ]
    non_null_metrics = annual_metrics.filter("zoning_pressure IS NOT NULL")
    return non_null_metrics.groupBy(series_label()).agg(*columns(*year_exprs))


def gap_matrix(cumulative_metrics: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot the structural gap to one row per metro and one column per year. Duplicate metro-years fail the job."""
    year_exprs = [
        f"max(IF(year = {year:d}, structural_gap, NULL)) AS y{year}" for year in years
    ]
    max_count_expr = f"array_max(array({', '.join(f'count_if(year = {year:d})' for year in years)})) AS fullest"
    matrix = cumulative_metrics.groupBy("area", "code").agg(
        *columns(max_count_expr, *year_exprs)
    )
    validated = with_row_assertion(
        matrix,
        "fullest <= 1",
        "'Metro ' || code || ' has more than one gap for a year'",
    )
    return validated.select(series_label(), *[f"y{year}" for year in years])


def chart_table(mart: DataFrame, measure: str, exact: bool = False) -> DataFrame:
    """Pivot a subset of metros for plotting, with one row per year and one column per ``series_label``.

    By default, duplicates are averaged and all-null years and metros are dropped. With ``exact``, nulls are kept
    and duplicates fail the job. Each label becomes a column, so use the matrix functions for a full mart.
    """
    points = mart if exact else mart.filter(F.col(measure).isNotNull())
    cells = points.groupBy("year", series_label()).agg(
        F.avg(measure).alias("value"), F.expr("count(*) AS repeats")
    )
    if exact:
        cells = with_row_assertion(
            cells, "repeats = 1", "label || ' has more than one value for ' || year"
        )
    labels = sorted(label for (label,) in cells.select("label").distinct().collect())
    return cells.groupBy("year").pivot("label", labels).max("value").orderBy("year")


def build_request_charts(request_metrics: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the pressure and gap chart tables for all requests, with one row per request, ``chart`` and year.

    Metros vary by request, so each table's columns are stored as the parallel arrays ``labels`` and ``cells``, in
    display order. Array length is bounded by the request's code list. Both charts start in the request's
    second year, since the first is only used for comparison.
    """
    display_order = listings.select("request_id", "code", "list_no")
    points = request_metrics.filter("year >= base_year").join(
        display_order, ["request_id", "code"]
    )
    point = F.struct("list_no", series_label(), "zoning_pressure", "structural_gap")
    yearly_points = points.groupBy("request_id", "year").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    unpivot_expr = "stack(2, 'pressure', points.zoning_pressure, 'gap', points.structural_gap) AS (chart, cells)"
    charts = yearly_points.selectExpr(
        "request_id", "year", "points.label AS labels", unpivot_expr
    )
    return charts.select("request_id", "chart", "year", "labels", "cells")


def pressure_preview(annual_metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of the annual mart, ordered by area and year, with row numbers."""
    sort_columns = ["area", "year", "code"]
    top_rows = (
        annual_metrics.select(*sort_columns, "zoning_pressure")
        .orderBy(*sort_columns)
        .limit(limit)
    )
    numbered = top_rows.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (position, entry)"
    )
    return numbered.selectExpr(
        "position + 1L AS row_no",
        "entry.area",
        "entry.code",
        "entry.year",
        "entry.zoning_pressure",
    )
