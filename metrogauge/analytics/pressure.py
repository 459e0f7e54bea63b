"""Zoning pressure rankings, streaks and base-year sensitivity derived from the data marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import is_finite_positive, sorted_median
from metrogauge.functions.columns import columns
from metrogauge.functions.windows import BY_YEAR, START, range_between, rows_between
from metrogauge.operators.ordered import scan, sum_before
from metrogauge.operators.panel import METRO_YEAR_KEY
from metrogauge.operators.skew import salted_join
from metrogauge.session import materialize


def _filter_finite_pressures(annual_metrics: DataFrame) -> DataFrame:
    return annual_metrics.filter(is_finite_positive("zoning_pressure")).select(
        *METRO_YEAR_KEY, "zoning_pressure"
    )


def rank_by_pressure(annual_metrics: DataFrame) -> DataFrame:
    """Rank metros within each year by descending finite pressure and compute the year-over-year rank change.

    Ties share a rank. Ranks come from a prefix sum (``scan``) over distinct values, so neither a year nor a
    group of tied rows has to fit in a single task.
    """
    pressure_df = materialize(_filter_finite_pressures(annual_metrics))
    rank_keys = ["year", "zoning_pressure"]
    counts_df = (
        pressure_df.groupBy(*rank_keys)
        .agg(F.expr("count(*) AS metros"))
        .selectExpr("*", "-zoning_pressure AS descent")
    )
    ranks_df = scan(counts_df, ["year"], ["descent"], {"higher": sum_before("metros")})
    # Safe to broadcast: one row per year, regardless of the number of metros.
    year_counts_df = F.broadcast(
        pressure_df.groupBy("year").agg(F.expr("count(*) AS ranked_metros"))
    )
    prev_year_window = range_between("year", -1, -1)
    return (
        salted_join(pressure_df, ranks_df, rank_keys, ["code"])
        .join(year_counts_df, "year")
        .selectExpr(
            *METRO_YEAR_KEY,
            "zoning_pressure",
            "higher + 1 AS pressure_rank",
            "ranked_metros",
            "1 + (10 * higher) DIV ranked_metros AS decile",
            f"max(higher) {prev_year_window} - higher AS rank_change",
        )
    )


def pressure_streaks(annual_metrics: DataFrame, final_year: int) -> DataFrame:
    """Find streaks of consecutive years with finite pressure above 1. Streaks ending in ``final_year`` are ongoing."""
    high_pressure_df = _filter_finite_pressures(annual_metrics).filter(
        "zoning_pressure > 1"
    )
    streak_id_expr = f"year - row_number() {BY_YEAR} AS streak"
    agg_exprs = columns(
        "min(year) AS first_year",
        "max(year) AS last_year",
        "count(*) AS streak_years",
        "max(zoning_pressure) AS peak_pressure",
    )
    return (
        high_pressure_df.selectExpr("*", streak_id_expr)
        .groupBy("code", "streak")
        .agg(*agg_exprs, F.product("zoning_pressure").alias("compound_pressure"))
        .selectExpr("* EXCEPT (streak)", f"last_year = {final_year:d} AS ongoing")
    )


def compute_base_year_sensitivity(annual_totals: DataFrame) -> DataFrame:
    """Summarize how each year's structural gap varies across all earlier base years with positive totals."""
    prior_years_window = rows_between("year", START, -1)
    bases_expr = f"collect_list(struct(real_total_wages AS wages, total_permits AS permits)) {prior_years_window}"
    gaps_expr = "transform(bases, base -> (real_total_wages / base.wages) / (total_permits / base.permits))"
    return (
        annual_totals.filter("real_total_wages > 0 AND total_permits > 0")
        .selectExpr("*", f"{bases_expr} AS bases")
        .filter("size(bases) > 0")
        .selectExpr(
            *METRO_YEAR_KEY,
            "array_min(bases.permits) AS smallest_base_permits",
            f"sort_array({gaps_expr}) AS gaps",
        )
        .withColumn("median_gap", sorted_median("gaps"))
        .selectExpr(
            *METRO_YEAR_KEY,
            "bigint(size(gaps)) AS base_years",
            "array_min(gaps) AS min_gap",
            "median_gap",
            "array_max(gaps) AS max_gap",
            "bigint(size(filter(gaps, gap -> gap > 1))) AS bases_above_one",
            "smallest_base_permits",
        )
    )
