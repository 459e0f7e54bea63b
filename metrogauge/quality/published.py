"""Consistency checks across the four published tables.

Each table is upserted independently, so a partial run or a correction can leave them out of sync. The audit
is read-only and needs no source data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import percent_change
from metrogauge.functions.columns import Expression, column
from metrogauge.functions.windows import range_between
from metrogauge.metrics.marts import structural_gap, with_pressure
from metrogauge.operators.panel import METRO_YEAR_KEY


def find_inconsistent_metrics(
    annual_metrics: DataFrame,
    cumulative_metrics: DataFrame,
    wages_metrics: DataFrame,
    permits_metrics: DataFrame,
    base_year: int | None = None,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return ``code``, ``year``, ``check_name``, ``stored_value`` and ``expected_value`` for each failed check.

    - ``wage_total`` and ``permit_total``: the annual total must equal the sum of its detail rows, treating nulls as 0.
    - ``pressure``: recomputed from the current and previous calendar year's totals; null if there is no previous year.
    - ``gap``: recomputed from the gap mart's totals relative to ``base_year``, which defaults to each row's own value.

    Two values match if both are null, if they are equal, or if they are finite and differ by at most ``tolerance``
    times the larger absolute value.
    """
    annual_checks = _build_annual_checks(annual_metrics, wages_metrics, permits_metrics)
    max_abs = "greatest(abs(stored_value), abs(expected_value))"
    is_close = f"{max_abs} < double('inf') AND abs(stored_value - expected_value) <= {tolerance!r}D * {max_abs}"
    is_match = f"stored_value <=> expected_value OR ({is_close}) IS TRUE"
    return annual_checks.union(_build_gap_checks(cumulative_metrics, base_year)).filter(
        f"NOT ({is_match})"
    )


def _build_check(name: str, stored: str, expected: Expression) -> Column:
    values = {"stored_value": stored, "expected_value": expected}
    return F.struct(
        F.lit(name).alias("check_name"),
        *[column(v).cast("double").alias(k) for k, v in values.items()],
    )


def _build_annual_checks(
    mart: DataFrame, quarterly_wages: DataFrame, monthly_permits: DataFrame
) -> DataFrame:
    def sum_by_metro_year(detail_df: DataFrame, total_col: str) -> DataFrame:
        return detail_df.groupBy(*METRO_YEAR_KEY).agg(
            F.expr(f"sum(CAST({total_col} AS DECIMAL(28))) AS detail_{total_col}")
        )

    prior_year_window = range_between("year", -1, -1)
    total_cols = {
        "change_real_wage": "real_total_wages",
        "change_permit": "total_permits",
    }
    changes = {
        name: percent_change(total, f"max({total}) {prior_year_window}")
        for name, total in total_cols.items()
    }
    joined_df = (
        with_pressure(
            mart.withColumnRenamed("zoning_pressure", "stored_pressure").withColumns(
                changes
            )
        )
        .join(sum_by_metro_year(quarterly_wages, "total_wages"), METRO_YEAR_KEY, "left")
        .join(
            sum_by_metro_year(monthly_permits, "total_permits"), METRO_YEAR_KEY, "left"
        )
    )
    checks = F.array(
        _build_check("wage_total", "total_wages", "coalesce(detail_total_wages, 0)"),
        _build_check(
            "permit_total", "total_permits", "coalesce(detail_total_permits, 0)"
        ),
        _build_check("pressure", "stored_pressure", "zoning_pressure"),
    )
    return joined_df.select(*METRO_YEAR_KEY, F.inline(checks))


def _build_gap_checks(mart: DataFrame, base_year: int | None) -> DataFrame:
    df = mart.drop("base_wage", "base_permits")
    if base_year is not None:
        df = df.withColumn("base_year", F.lit(base_year))
    base_totals = mart.groupBy("code", F.col("year").alias("base_year")).agg(
        F.expr("max(real_total_wages) AS base_wage"),
        F.expr("max(total_permits) AS base_permits"),
    )
    expected = structural_gap(
        "real_total_wages", "base_wage", "total_permits", "base_permits"
    )
    checks = F.array(_build_check("gap", "structural_gap", expected))
    return df.join(base_totals, ["code", "base_year"], "left").select(
        *METRO_YEAR_KEY, F.inline(checks)
    )
