"""Metro wage breakdowns by ownership, sector and industry.

Data is keyed by series until it is aggregated, so a metro with many series does not become a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import QUARTERS
from metrogauge.functions.columns import columns
from metrogauge.functions.prices import PriceIndex
from metrogauge.operators.panel import compute_yearly_totals
from metrogauge.operators.skew import lookup_join
from metrogauge.session import materialize
from metrogauge.sources.wage_files import (
    INDUSTRY_LEVEL,
    IS_SUPPRESSED,
    SECTOR_LEVEL,
    SERIES_KEY,
)

SERIES = ["cbsa_code", *SERIES_KEY]


def compute_series_totals(wage_rows: DataFrame) -> DataFrame:
    """Sum nominal ``total_wages`` per series and year over its non-null, unsuppressed ``usable_quarters``."""
    quarterly_df = wage_rows.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in SERIES)
    ).selectExpr(
        *SERIES,
        "year",
        "quarter AS period",
        "row_no",
        f"IF({IS_SUPPRESSED}, NULL, total_qtrly_wages) AS total",
    )
    totals_df = compute_yearly_totals(quarterly_df, QUARTERS, [*SERIES, "year"])
    return totals_df.selectExpr(
        *SERIES, "year", "reported AS usable_quarters", "total AS total_wages"
    )


def compute_series_growth(wage_rows: DataFrame, prices: PriceIndex) -> DataFrame:
    """Extend ``compute_series_totals`` with real wages and year-over-year growth.

    ``previous_wages`` and ``wage_index`` are null unless both years are complete and have positive totals.
    """
    is_valid_year = f"usable_quarters = {len(QUARTERS)} AND real_total_wages > 0"
    window = f"OVER (PARTITION BY {', '.join(SERIES)} ORDER BY year)"
    prev_wages_expr = f"lag(IF({is_valid_year}, real_total_wages, NULL)) {window}"
    return (
        compute_series_totals(wage_rows)
        .withColumn("real_total_wages", prices.restate("total_wages"))
        .selectExpr(
            "*",
            f"IF({is_valid_year} AND lag(year) {window} = year - 1, {prev_wages_expr}, NULL) AS previous_wages",
        )
        .selectExpr("*", "real_total_wages / previous_wages AS wage_index")
    )


def get_growth_leaders(growth: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` sectors and top ``limit`` industries by real wage gain per metro and year."""
    group_keys = ["cbsa_code", "year", "agglvl_code"]
    growing_df = growth.filter(
        f"agglvl_code IN ({SECTOR_LEVEL}, {INDUSTRY_LEVEL}) AND wage_index > 1"
    )
    gains_df = growing_df.selectExpr(
        *group_keys,
        "own_code",
        "industry_code",
        "real_total_wages - previous_wages AS real_gain",
    )
    # Spark pushes the row_number limit below the shuffle, so each task only shuffles its local top N.
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY real_gain DESC, own_code, industry_code)"
    top_n_df = gains_df.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {limit:d}"
    )
    totals_df = gains_df.groupBy(*group_keys).agg(F.expr("sum(real_gain) AS all_gains"))
    return top_n_df.join(totals_df, group_keys).selectExpr(
        *group_keys,
        "bigint(place) AS gain_rank",
        "own_code",
        "industry_code",
        "real_gain",
        "real_gain / all_gains AS gain_share",
    )


def compute_shift_share(growth: DataFrame) -> DataFrame:
    """Compute a multiplicative shift-share decomposition of each metro's wage growth.

    The three factors are national growth, the sector mix effect and the local residual.
    """
    sector_keys = ["year", "own_code", "industry_code"]
    comparable_df = growth.filter(
        f"agglvl_code = {SECTOR_LEVEL} AND wage_index IS NOT NULL"
    )
    wages_df = materialize(
        comparable_df.selectExpr(
            "cbsa_code",
            *sector_keys,
            "real_total_wages AS now",
            "previous_wages AS before",
        )
    )
    sectors_df = materialize(
        wages_df.groupBy(*sector_keys)
        .agg(*columns("sum(now) AS now", "sum(before) AS before"))
        .selectExpr(
            *sector_keys,
            "now / before AS sector_index",
            "sum(now) OVER (PARTITION BY year) / sum(before) OVER (PARTITION BY year) AS national_index",
        )
    )
    agg_exprs = columns(
        "count(*) AS sectors",
        "sum(now) / sum(before) AS actual_index",
        "max(national_index) AS national_index",
        "sum(before * sector_index) / sum(before) AS expected_index",
    )
    metros_df = (
        lookup_join(wages_df, sectors_df, sector_keys, ["cbsa_code"])
        .groupBy("cbsa_code", "year")
        .agg(*agg_exprs)
    )
    return metros_df.selectExpr(
        "* EXCEPT (expected_index)",
        "expected_index / national_index AS mix_index",
        "actual_index / expected_index AS local_index",
    )
