"""Regional rollups of zoning pressure and structural gap. Ratios are computed from summed totals, never averaged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns
from metrogauge.metrics.marts import structural_gap
from metrogauge.operators.keyed import last_per_key
from metrogauge.operators.panel import METRO_YEAR_KEY
from metrogauge.operators.skew import salted_join
from metrogauge.session import materialize

# Sentinel used in the permit files for metros outside any combined statistical area (CSA).
NO_COMBINED_AREA = 999

_GAP_TERMS = ("real_total_wages", "base_wage", "total_permits", "base_permits")


def state_pressure(annual_totals: DataFrame, metros: DataFrame) -> DataFrame:
    """Compute state and national zoning pressure. Multi-state metros are assigned to their first listed state."""
    state_expr = (
        "coalesce(nullif(regexp_extract(title, '^[^- ]*', 0), ''), 'unknown') AS state"
    )
    agg_exprs = columns(
        "IF(grouping(state) = 1, 'nation', 'state') AS scope",
        "count(*) AS metro_count",
        "sum(real_total_wages) AS real_total_wages",
        "sum(total_permits) AS total_permits",
    )
    totals_df = (
        annual_totals.join(metros.selectExpr("code", state_expr), "code")
        .groupingSets([["year", "state"], ["year"]], "year", "state")
        .agg(*agg_exprs)
        .selectExpr(
            "scope", "coalesce(state, 'all') AS state", "* EXCEPT (scope, state)"
        )
    )
    window = "OVER (PARTITION BY scope, state ORDER BY year)"
    pressure_expr = structural_gap(
        "real_total_wages",
        f"lag(real_total_wages) {window}",
        "total_permits",
        f"lag(total_permits) {window}",
    )
    return totals_df.withColumn("zoning_pressure", pressure_expr)


def get_latest_combined_areas(permit_rows: DataFrame) -> DataFrame:
    """Return the latest reported ``csa`` for each metro ``code``, excluding metros outside any CSA."""
    reported_df = permit_rows.filter("cbsa IS NOT NULL AND csa IS NOT NULL")
    latest_df = last_per_key(
        reported_df, ["cbsa"], ["year", "month", "~row_no"], ["csa"]
    )
    return latest_df.filter(f"csa <> {NO_COMBINED_AREA}").selectExpr(
        "cbsa AS code", "csa"
    )


def compute_combined_area_gaps(
    cumulative_metrics: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compare each metro's structural gap with that of its CSA, both including and excluding the metro.

    Leave-one-out totals subtract the metro's values from the CSA totals, which avoids a pairwise self-join. Sums
    use decimals so that the subtraction stays exact when one metro is much larger than the others.
    """
    members_df = materialize(
        cumulative_metrics.select(*METRO_YEAR_KEY, "structural_gap", *_GAP_TERMS).join(
            memberships, "code"
        )
    )
    decimal_exprs = {term: f"CAST({term} AS DECIMAL(32, 9))" for term in _GAP_TERMS}
    sum_exprs = [f"sum({expr}) AS all_{term}" for term, expr in decimal_exprs.items()]
    csa_totals_df = members_df.groupBy("csa", "year").agg(
        *columns("count(*) AS members", *sum_exprs)
    )
    neighbour_gap_expr = structural_gap(
        *[f"double(all_{term} - {expr})" for term, expr in decimal_exprs.items()]
    )
    gap_exprs = {
        "combined_gap": structural_gap(*[f"double(all_{term})" for term in _GAP_TERMS]),
        "neighbour_gap": F.when(F.expr("members > 1"), neighbour_gap_expr),
    }
    joined_df = salted_join(
        members_df, csa_totals_df, ["csa", "year"], ["code"]
    ).withColumns(gap_exprs)
    return joined_df.select(
        *METRO_YEAR_KEY, "csa", "members", "structural_gap", *gap_exprs
    )
