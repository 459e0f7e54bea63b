"""Incremental maintenance of the annual mart from the wage and permit streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metrogauge.defaults import MONTHS
from metrogauge.functions.columns import columns, is_in_integers
from metrogauge.metrics.permits import select_area_totals
from metrogauge.metrics.study import Study
from metrogauge.metrics.wages import select_metro_totals
from metrogauge.operators.keyed import anti_join
from metrogauge.operators.panel import (
    METRO_YEAR_KEY,
    build_metro_year_grid,
    compute_yearly_totals,
)
from metrogauge.plans.corrections import revise_mart
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import materialize
from metrogauge.sources.table import Table
from metrogauge.streaming.runner import StreamRunner


def maintain_annual_metrics(
    warehouse: Warehouse,
    study: Study,
    wage_rows: DataFrame,
    permit_rows: DataFrame,
    runner: StreamRunner,
) -> StreamingQuery:
    """Incrementally update ``live_metrics`` to match the annual mart over all rows received from both streams.

    The state keeps the first row in file order for each quarter and month. A late-arriving row with a lower
    row number replaces the previous one, and duplicate rows have no effect.
    """
    mart = warehouse.live_metrics
    _insert_placeholder_years(mart, study)
    wages_df = select_metro_totals(wage_rows).filter(
        is_in_integers("period", study.quarters)
    )
    permits_df = select_area_totals(permit_rows)
    union_df = wages_df.withColumn("is_wage", F.lit(True)).union(
        permits_df.withColumn("is_wage", F.lit(False))
    )
    totals_df = compute_yearly_totals(
        union_df.filter(is_in_integers("year", study.years)),
        MONTHS,
        ["is_wage", *METRO_YEAR_KEY],
    )

    def write_batch(batch_df: DataFrame) -> None:
        aggs = columns(
            "max(total) FILTER (WHERE is_wage) AS total_wages",
            "double(max(total) FILTER (WHERE NOT is_wage)) AS total_permits",
        )
        updates_df = batch_df.groupBy(*METRO_YEAR_KEY).agg(*aggs)
        revise_mart(
            mart,
            materialize(
                updates_df.withColumn(
                    "real_total_wages", study.prices.restate("total_wages")
                )
            ),
        )

    return runner.start(
        totals_df.select("is_wage", *METRO_YEAR_KEY, "total"), write_batch
    )


def _insert_placeholder_years(mart: Table, study: Study) -> None:
    """Insert a placeholder row with zero totals for each metro and year missing from the mart."""
    mart_df = mart.read()
    missing_df = anti_join(
        build_metro_year_grid(study.metros.select("area", "code"), study.years),
        mart_df,
        METRO_YEAR_KEY,
    )
    placeholders_df = missing_df.selectExpr(
        "*", "0L AS total_wages", "0D AS real_total_wages", "0D AS total_permits"
    )
    mart.append(mart_df.limit(0).unionByName(placeholders_df, allowMissingColumns=True))
