"""Housing pressure metrics. For each metric, a value above 1 means that demand outpaced supply."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import BASE_YEAR
from metrogauge.functions.arithmetic import (
    divide,
    finite_or_null,
    growth_index,
    positive_ratio,
)
from metrogauge.functions.columns import Expression
from metrogauge.functions.periods import QUARTER_SERIAL
from metrogauge.functions.prices import PriceIndex
from metrogauge.functions.windows import BY_YEAR, PER_METRO, range_between
from metrogauge.metrics.permits import with_permit_growth
from metrogauge.metrics.wages import with_wage_growth
from metrogauge.operators.checks import with_row_assertion
from metrogauge.operators.panel import METRO_YEAR_KEY


def with_pressure(growth_rates: DataFrame) -> DataFrame:
    """Add growth indices for ``change_real_wage`` and ``change_permit``, and their ratio as ``zoning_pressure``."""
    indices = {
        "wage_index": growth_index("change_real_wage"),
        "permit_index": growth_index("change_permit"),
    }
    return growth_rates.withColumns(indices).withColumn(
        "zoning_pressure", divide("wage_index", "permit_index")
    )


def annual_metrics(
    annual_wages: DataFrame, annual_permits: DataFrame, keep_infinite: bool = True
) -> DataFrame:
    """Compute annual zoning pressure: the real wage growth index divided by the permit growth index.

    The metro name is part of the join key, so it must match in both inputs. When permits fall to zero, pressure
    is infinite, or null if ``keep_infinite`` is false. Non-key columns present in both inputs get a suffix.
    """
    join_keys = ["area", *METRO_YEAR_KEY]
    shared_columns = set(annual_wages.columns) & set(annual_permits.columns) - set(
        join_keys
    )
    if shared_columns:
        annual_wages = annual_wages.withColumnsRenamed(
            {name: f"{name}_wage" for name in shared_columns}
        )
        annual_permits = annual_permits.withColumnsRenamed(
            {name: f"{name}_permit" for name in shared_columns}
        )
    mart = with_pressure(annual_wages.join(annual_permits, join_keys))
    return (
        mart
        if keep_infinite
        else mart.withColumn("zoning_pressure", finite_or_null("zoning_pressure"))
    )


def compute_pressure_from_totals(totals: DataFrame) -> DataFrame:
    """Recompute both growth rates and zoning pressure from ``real_total_wages`` and ``total_permits``."""
    return with_pressure(with_permit_growth(with_wage_growth(totals)))


def compute_study_metrics(
    annual_wages: DataFrame, annual_permits: DataFrame
) -> DataFrame:
    """Compute ``annual_metrics`` with three fewer shuffles, for two series built from the same study.

    These series have the same metro names and years, so they can be joined before computing growth.
    """
    permit_columns = annual_permits.drop("area", *METRO_YEAR_KEY).columns
    joined = annual_wages.join(annual_permits.drop("area"), METRO_YEAR_KEY).select(
        *annual_wages.columns, *permit_columns
    )
    return compute_pressure_from_totals(joined)


def structural_gap(
    wages: Expression,
    base_wage: Expression,
    permits: Expression,
    base_permits: Expression,
) -> Column:
    """Return the ratio of wages to permits, each indexed to its base value."""
    return divide(divide(wages, base_wage), divide(permits, base_permits))


def join_annual_totals(annual_wages: DataFrame, annual_permits: DataFrame) -> DataFrame:
    """Join real wages and permits by metro and year, taking the metro name from ``annual_wages``."""
    wages = annual_wages.select("area", *METRO_YEAR_KEY, "real_total_wages")
    totals = wages.join(
        annual_permits.select(*METRO_YEAR_KEY, "total_permits"), METRO_YEAR_KEY
    )
    return totals.select("area", *METRO_YEAR_KEY, "real_total_wages", "total_permits")


def cumulative_metrics(
    annual_wages: DataFrame, annual_permits: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute the structural gap from ``base_year`` onward: real wages divided by permits, both indexed to that year.

    Metros with no base-year row are kept with null indices. Duplicate base-year rows fail the job.
    """
    totals = join_annual_totals(annual_wages, annual_permits).filter(
        f"year >= {base_year:d}"
    )
    is_base_year = f"year = {base_year:d}"
    totals_with_base = totals.selectExpr(
        "*",
        f"max(IF({is_base_year}, real_total_wages, NULL)) {PER_METRO} AS base_wage",
        f"max(IF({is_base_year}, total_permits, NULL)) {PER_METRO} AS base_permits",
        f"count_if({is_base_year}) {PER_METRO} AS base_rows",
    )
    validated = with_row_assertion(
        totals_with_base,
        "base_rows <= 1",
        "'Metro ' || code || ' has more than one base-year row'",
    )
    return with_gap(validated.drop("base_rows"))


def with_gap(totals: DataFrame) -> DataFrame:
    """Index the totals to ``base_wage`` and ``base_permits``, and add the index ratio as ``structural_gap``."""
    indices = {
        "cumul_wage_index": divide("real_total_wages", "base_wage"),
        "cumul_permit_index": divide("total_permits", "base_permits"),
    }
    return totals.withColumns(indices).withColumn(
        "structural_gap", divide("cumul_wage_index", "cumul_permit_index")
    )


def _sum_shared_periods(panel: DataFrame) -> DataFrame:
    """Count each row's periods ``shared`` with the prior year, and sum them for both years (``now``, ``before``)."""
    prior_year_expr = (
        f"IF(lag(year) {BY_YEAR} = year - 1, lag(totals) {BY_YEAR}, array()) AS earlier"
    )
    pairs_expr = "filter(arrays_zip(totals, earlier), pair -> pair.totals IS NOT NULL AND pair.earlier IS NOT NULL) AS pairs"
    return (
        panel.selectExpr(*METRO_YEAR_KEY, "periods.total AS totals")
        .selectExpr("*", prior_year_expr)
        .selectExpr(*METRO_YEAR_KEY, pairs_expr)
        .selectExpr(
            *METRO_YEAR_KEY,
            "bigint(size(pairs)) AS shared",
            "aggregate(pairs, 0L, (so_far, pair) -> so_far + pair.totals) AS now",
            "aggregate(pairs, 0L, (so_far, pair) -> so_far + pair.earlier) AS before",
        )
    )


def like_for_like_pressure(
    wage_panel: DataFrame, permit_panel: DataFrame, prices: PriceIndex
) -> DataFrame:
    """Compute zoning pressure using only the quarters and months reported in both the current and prior year.

    In the annual mart, a missing file appears as a drop followed by a spike. Here its period is excluded in both years.
    """
    wage_index = divide(
        prices.restate("now"), prices.restate("before", "year - 1")
    ).alias("wage_index")
    permit_index = divide("now", "before").alias("permit_index")
    wages = _sum_shared_periods(wage_panel).select(
        *METRO_YEAR_KEY, F.expr("shared AS shared_quarters"), wage_index
    )
    permits = _sum_shared_periods(permit_panel).select(
        *METRO_YEAR_KEY, F.expr("shared AS shared_months"), permit_index
    )
    return wages.join(permits, METRO_YEAR_KEY).withColumn(
        "zoning_pressure", divide("wage_index", "permit_index")
    )


def quarterly_pressure(
    quarterly_wages: DataFrame, monthly_permits: DataFrame, prices: PriceIndex
) -> DataFrame:
    """Compute quarterly zoning pressure year over year, which removes seasonality.

    Only quarters with three reported months and positive values are compared, so the result is never infinite.
    """
    keys = [*METRO_YEAR_KEY, "quarter"]
    wages = quarterly_wages.select(
        *keys, prices.restate("total_wages").alias("real_wages")
    )
    permits = monthly_permits.select(*keys, "total_permits")
    # One shuffle by metro serves both the aggregation and the window. Rows per metro are bounded by the period count.
    quarterly_totals = (
        wages.unionByName(permits, allowMissingColumns=True)
        .repartition("code")
        .groupBy(*keys)
        .agg(
            F.expr("max(real_wages) AS real_wages"),
            F.expr(
                "IF(count(total_permits) = 3, sum(total_permits), NULL) AS total_permits"
            ),
        )
    )
    prior_year_window = range_between(QUARTER_SERIAL, -4, -4)
    indices = {
        "wage_index": positive_ratio(
            "real_wages", f"max(real_wages) {prior_year_window}"
        ),
        "permit_index": positive_ratio(
            "total_permits", f"max(total_permits) {prior_year_window}"
        ),
    }
    return quarterly_totals.withColumns(indices).withColumn(
        "zoning_pressure", F.try_divide("wage_index", "permit_index")
    )
