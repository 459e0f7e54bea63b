"""Data profiling of all wage rows using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns
from metrogauge.sources.wage_files import IS_SUPPRESSED, SERIES_KEY

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# Theta sketches with 2**_SKETCH_BITS nominal entries have a standard error of 0.8%. Unlike
# HyperLogLog estimates, their estimates are unaffected by row order and duplicates.
_SKETCH_BITS = 14

_DISTINCT_COUNT_EXPRS = {
    "metro_count": "cbsa_code",
    "industry_count": "xxhash64(industry_code)",
    "series_count": "xxhash64(cbsa_code, own_code, industry_code)",
}


def compute_pay_quantiles(wage_rows: DataFrame) -> DataFrame:
    """Compute approximate ``PERCENTILES`` of disclosed weekly pay by year, aggregation level and ownership."""
    disclosed_df = wage_rows.filter(
        f"agglvl_code IS NOT NULL AND own_code IS NOT NULL AND avg_wkly_wage > 0 AND NOT {IS_SUPPRESSED}"
    )
    quantiles_expr = F.approx_percentile(
        "avg_wkly_wage", [p / 100 for p in PERCENTILES], _RANK_ACCURACY
    ).alias("pay")
    quantiles_df = disclosed_df.groupBy("year", "agglvl_code", "own_code").agg(
        F.expr("count(*) AS row_count"), quantiles_expr
    )
    return quantiles_df.selectExpr(
        "* EXCEPT (pay)", *[f"pay[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)]
    )


def estimate_series_counts(wage_rows: DataFrame) -> DataFrame:
    """Estimate distinct metro, industry and series counts per aggregation level, by year and across ``all`` years.

    The overall counts merge the yearly sketches, so the input is scanned only once.
    """
    sketch_exprs = [
        f"theta_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}"
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    ]
    estimate_exprs = [
        f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS {name}"
        for name in _DISTINCT_COUNT_EXPRS
    ]
    return (
        wage_rows.dropna(subset=SERIES_KEY)
        .groupBy("agglvl_code", "year")
        .agg(*columns("count(*) AS row_count", *sketch_exprs))
        .selectExpr("*", "explode(array(string(year), 'all')) AS period")
        .groupBy("agglvl_code", "period")
        .agg(*columns("sum(row_count) AS row_count", *estimate_exprs))
    )
