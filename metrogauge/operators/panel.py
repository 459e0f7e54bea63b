"""Panels in wide format: one row per metro and year, pivoted by quarter or month.

Source rows have ``code``, ``year``, ``period``, ``row_no`` and ``total``. A period's total comes from its
first row in file order, even if it is null; later rows are ignored. A single aggregation deduplicates all
periods of a year, so the source is shuffled once, after partial aggregation, and both the annual and the
detailed series are projections of the result.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import percent_change
from metrogauge.functions.columns import bigint_array, columns, is_in_integers
from metrogauge.functions.windows import BY_YEAR

METRO_YEAR_KEY = ["code", "year"]
METRO_MONTH_KEY = ["code", "year", "month"]


def build_metro_year_grid(metros: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return the cross product of ``metros`` and the distinct ``years``."""
    return metros.withColumn("year", F.explode(bigint_array(years)))


def pivot_first_per_period(
    rows: DataFrame,
    keys: Sequence[str],
    periods: Sequence[int],
    value_cols: Sequence[str] = ("total",),
) -> DataFrame:
    """Pivot the ``value_cols`` of each period's first row into columns such as ``total_3``, one row per key.

    The ``seen`` column is a bitmask in which bit ``p`` is set if period ``p`` had a row.
    """
    first_value_exprs = [
        f"min_by({name}, IF(period = {p}, row_no, NULL)) AS {name}_{p}"
        for name in value_cols
        for p in periods
    ]
    seen_expr = "bit_or(shiftleft(1L, int(period))) AS seen"
    return (
        rows.filter(is_in_integers("period", periods))
        .groupBy(*keys)
        .agg(*columns(seen_expr, *first_value_exprs))
    )


def _summarize_periods(
    pivoted: DataFrame, keys: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    period_structs = [
        f"struct({p}L AS period, total_{p} AS total, bit_get(seen, {p}) <=> 1 AS found)"
        for p in periods
    ]
    return pivoted.selectExpr(
        *keys,
        " + ".join(f"coalesce(total_{p}, 0)" for p in periods) + " AS total",
        " + ".join(f"bigint(total_{p} IS NOT NULL)" for p in periods) + " AS reported",
        f"array({', '.join(period_structs)}) AS periods",
    )


def compute_yearly_totals(
    rows: DataFrame, periods: Sequence[int], keys: Sequence[str] = METRO_YEAR_KEY
) -> DataFrame:
    """Return one panel row for each key that has source rows. Also supports streaming DataFrames.

    ``total`` sums the periods, treating missing ones as 0, and ``reported`` counts the non-null periods.
    ``periods`` lists each ``period`` with its ``total`` and whether a row was ``found``.
    """
    return _summarize_periods(
        pivot_first_per_period(rows, keys, periods), keys, periods
    )


def build_metro_panel(
    metros: DataFrame, rows: DataFrame, years: Sequence[int], periods: Sequence[int]
) -> DataFrame:
    """Like ``compute_yearly_totals``, but for exactly the given metros and years, even without source rows."""
    totals = pivot_first_per_period(
        rows.filter(is_in_integers("year", years)), METRO_YEAR_KEY, periods
    )
    grid = build_metro_year_grid(metros.select("area", "code"), years)
    return _summarize_periods(
        grid.join(totals, METRO_YEAR_KEY, "left"), ["area", *METRO_YEAR_KEY], periods
    )


def with_growth(series: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the percent change in ``value_col`` from the metro's previous row, regardless of gaps between years."""
    return series.withColumn(
        output_col, percent_change(value_col, f"lag({value_col}) {BY_YEAR}")
    )


def collect_vectors(rows: DataFrame, order_by: str, *value_cols: str) -> DataFrame:
    """Collect each of ``value_cols`` into an array per ``code``, sorted by ``order_by`` and preserving nulls.

    Intended for dense series, whose length is bounded by the number of calendar periods.
    """
    points = F.expr(
        f"sort_array(collect_list(struct({order_by} AS _order, {', '.join(value_cols)}))) AS _points"
    )
    return (
        rows.groupBy("code")
        .agg(points)
        .select("code", *[f"_points.{name}" for name in value_cols])
    )
