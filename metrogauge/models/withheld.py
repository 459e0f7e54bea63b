"""Impute the sector and industry wages suppressed by the publisher.

Establishment counts are never suppressed, and a series' wages per establishment closely track those of all
metros. An estimate is therefore the product of the establishment count, the quarter's baseline level and the
series' ratio to the baseline (``standing``) in its nearest disclosed year. All terms are computed in log space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.analytics.industries import SERIES
from metrogauge.defaults import QUARTERS
from metrogauge.functions.columns import columns
from metrogauge.operators.keyed import first_per_key
from metrogauge.operators.panel import pivot_first_per_period
from metrogauge.operators.skew import lookup_join
from metrogauge.session import materialize
from metrogauge.sources.wage_files import (
    FILE_KEY,
    INDUSTRY_LEVEL,
    IS_SUPPRESSED,
    SECTOR_LEVEL,
    SERIES_KEY,
    TOTAL_LEVEL,
)


def estimate_withheld(wage_rows: DataFrame, test_year: int | None = None) -> DataFrame:
    """Compute ``estimated_wages`` for every suppressed sector and industry row.

    If ``test_year`` is set, sector and industry wages from that year on are held out, and that year's disclosed
    rows are also estimated and returned with their ``actual_wages``. A series that was never disclosed falls
    back to the mean ``standing`` of its industry in other metros.
    """
    is_train, is_test = "true", "false"
    if test_year is not None:
        is_train = f"year < {test_year:d}"
        is_test = f"year = {test_year:d}"
    features_df = materialize(_build_series_year_features(wage_rows, is_train))
    industry_means_df = materialize(
        features_df.groupBy(*SERIES_KEY).agg(
            F.expr("avg(standing) AS industry_standing")
        )
    )

    to_estimate_df = features_df.filter(
        " OR ".join([is_test, *[f"withheld_{q}" for q in QUARTERS]])
    )
    stack_args = ", ".join(
        f"excess + {q}, withheld_{q}, wages_{q}, estabs_{q}, level_{q}"
        for q in QUARTERS
    )
    log_estabs_sql = "coalesce(ln(estabs), nearest_size, 0)"
    wage_offset_sql = "coalesce(nearest_standing, industry_standing, usual)"
    return (
        lookup_join(to_estimate_df, industry_means_df, SERIES_KEY, ["cbsa_code"])
        .selectExpr(
            "*",
            f"stack({len(QUARTERS)}, {stack_args}) AS (quarter, withheld, actual_wages, estabs, level)",
        )
        .filter(f"withheld OR ({is_test} AND actual_wages IS NOT NULL)")
        .withColumn(
            "estimated_wages",
            F.expr(f"exp({log_estabs_sql} + level + {wage_offset_sql})"),
        )
        .select(*FILE_KEY, *SERIES_KEY, "withheld", "actual_wages", "estimated_wages")
    )


def _compute_baseline_levels(wage_rows: DataFrame) -> DataFrame:
    """Return, per year, the metros' mean log wages per establishment (``usual``) and each quarter's deviation.

    Values are demeaned within each metro, so a missing file does not bias a quarter's level.
    """
    totals_df = wage_rows.filter(f"agglvl_code = {TOTAL_LEVEL}")
    log_pay_df = totals_df.selectExpr(
        "*", "ln(total_qtrly_wages) - ln(qtrly_estabs) AS pay"
    )
    level_exprs = [
        f"avg(IF(quarter = {q}, pay - own_mean, NULL)) AS level_{q}" for q in QUARTERS
    ]
    return (
        first_per_key(log_pay_df, FILE_KEY, ["row_no"], ["pay"])
        .selectExpr("*", "avg(pay) OVER (PARTITION BY cbsa_code) AS own_mean")
        .groupBy("year")
        .agg(*columns("avg(own_mean) AS usual", *level_exprs))
    )


def _quarterly_mean_sql(template: str) -> str:
    """Return SQL that averages ``template`` over the quarters, substituting each for ``{q}`` and ignoring nulls."""
    exprs = [template.format(q=q) for q in QUARTERS]
    sum_sql = " + ".join(f"coalesce({expr}, 0)" for expr in exprs)
    count_sql = " + ".join(f"int(({expr}) IS NOT NULL)" for expr in exprs)
    return f"try_divide({sum_sql}, {count_sql})"


def _fill_from_nearest_sql(col_name: str) -> str:
    """Return SQL that fills nulls with the mean of the series' previous and next non-null values, where available."""
    window_sql = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(SERIES)} ORDER BY year, excess)"
    )
    lag_sql = f"lag({col_name}) {window_sql}"
    lead_sql = f"lead({col_name}) {window_sql}"
    return f"coalesce({col_name}, ({lag_sql} + {lead_sql}) / 2, {lag_sql}, {lead_sql}) AS nearest_{col_name}"


def _build_series_year_features(wage_rows: DataFrame, is_train: str) -> DataFrame:
    """Pivot quarters into one row per series and year, and add the ``standing`` and ``size`` features."""
    detail_df = wage_rows.filter(
        f"agglvl_code IN ({SECTOR_LEVEL}, {INDUSTRY_LEVEL})"
    ).dropna(subset=SERIES_KEY)
    # Quarters outside 1 to 4 still need estimates. Including ``excess`` in the pivot key puts them in separate rows.
    quarterly_df = detail_df.selectExpr(
        *SERIES,
        "year",
        "pmod(quarter - 1, 4) + 1 AS period",
        "quarter - period AS excess",
        "row_no",
        "qtrly_estabs AS estabs",
        f"{IS_SUPPRESSED} AS withheld",
        f"IF(NOT {IS_SUPPRESSED} AND total_qtrly_wages > 0, total_qtrly_wages, NULL) AS wages",
    )
    # One row per year regardless of the number of metros, so it is safe to broadcast.
    baseline_df = F.broadcast(_compute_baseline_levels(wage_rows))
    wage_offset_sql = _quarterly_mean_sql("ln(wages_{q}) - ln(estabs_{q}) - level_{q}")
    log_estabs_sql = _quarterly_mean_sql("ln(estabs_{q})")
    return (
        pivot_first_per_period(
            quarterly_df,
            [*SERIES, "year", "excess"],
            QUARTERS,
            ["estabs", "withheld", "wages"],
        )
        .join(baseline_df, "year", "left")
        .fillna(0.0, baseline_df.columns[1:])
        .selectExpr(
            "*",
            f"IF({is_train}, {wage_offset_sql}, NULL) AS standing",
            f"{log_estabs_sql} AS size",
        )
        .selectExpr(
            "*", _fill_from_nearest_sql("standing"), _fill_from_nearest_sql("size")
        )
    )
