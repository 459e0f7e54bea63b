"""Data quality gate that publishes only the pressures and gaps computed from complete, positive totals.

The unvalidated marts treat a missing quarter or month as 0, so a missing file shows up as a decline or an infinite
ratio. Here such values are written to a quarantine table with the failure reason and published as null.
"""

import logging

from pyspark.sql import DataFrame

from metrogauge.defaults import MONTHS
from metrogauge.functions.periods import validate_quarters
from metrogauge.functions.windows import BY_YEAR, PER_METRO
from metrogauge.metrics.marts import compute_pressure_from_totals, structural_gap
from metrogauge.metrics.permits import build_permit_panel
from metrogauge.metrics.study import Study
from metrogauge.metrics.wages import wage_panel
from metrogauge.operators.panel import METRO_YEAR_KEY
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import materialize

logger = logging.getLogger(__name__)

METRIC_KEY = ["metric", *METRO_YEAR_KEY]


def check_metrics(
    study: Study, wage_rows: DataFrame, permit_rows: DataFrame
) -> DataFrame:
    """Compute each pressure and gap as a ``raw_value`` and validate its inputs.

    ``reason`` is the first check that fails for the metric's year or comparison year, or null if all pass.
    """
    checks = {
        "incomplete_wages": f"quarters < {len(validate_quarters(study.quarters))}",
        "incomplete_permits": f"months < {len(MONTHS)}",
        "no_wages": "total_wages <= 0",
        "no_permits": "total_permits <= 0",
    }
    wages = wage_panel(study, wage_rows).selectExpr(
        *METRO_YEAR_KEY, "total AS total_wages", "reported AS quarters"
    )
    permits = build_permit_panel(study.whole_years(), permit_rows)
    permits = permits.selectExpr(
        *METRO_YEAR_KEY, "double(total) AS total_permits", "reported AS months"
    )
    totals = wages.join(permits, METRO_YEAR_KEY).withColumn(
        "real_total_wages", study.prices.restate("total_wages")
    )
    first_failed_check = (
        f"nullif(array_position(array({', '.join(checks.values())}), true), 0) AS flaw"
    )

    def get_base_year_value(column: str) -> str:
        return f"max(IF(year = {study.base_year:d}, {column}, NULL)) {PER_METRO}"

    annual = compute_pressure_from_totals(
        totals.selectExpr("*", first_failed_check)
    ).selectExpr(
        "*",
        f"{get_base_year_value('real_total_wages')} AS base_wage",
        f"{get_base_year_value('total_permits')} AS base_permits",
        f"least(flaw, lag(flaw) {BY_YEAR}) AS pressure_flaw",
        f"least(flaw, {get_base_year_value('flaw')}) AS gap_flaw",
    )
    unpivot = "stack(2, 'pressure', zoning_pressure, pressure_flaw, 'gap', gap, gap_flaw) AS (metric, raw_value, flaw)"
    reasons = ", ".join(f"'{reason}'" for reason in checks)
    return (
        annual.withColumn(
            "gap",
            structural_gap(
                "real_total_wages", "base_wage", "total_permits", "base_permits"
            ),
        )
        .selectExpr(*METRO_YEAR_KEY, unpivot)
        .filter(
            f"IF(metric = 'gap', year >= {study.base_year:d}, year > {min(study.years):d})"
        )
        .selectExpr(
            *METRIC_KEY, "raw_value", f"get(array({reasons}), int(flaw) - 1) AS reason"
        )
    )


def publish_checked(
    warehouse: Warehouse, study: Study, wage_rows: DataFrame, permit_rows: DataFrame
) -> int:
    """Write ``quarantine`` and then ``checked_metrics`` for a study, and return the number of values that passed.

    A value is removed from quarantine on the first run after its source data is fixed.
    """
    checked = materialize(check_metrics(study, wage_rows, permit_rows))
    counts_by_reason = dict(checked.groupBy("reason").count().collect())
    num_passed = counts_by_reason.pop(None, 0)
    for reason, count in sorted(counts_by_reason.items()):
        logger.warning("Quarantined %d values for %s.", count, reason)
    warehouse.quarantine.replace_keys(
        checked.filter("reason IS NOT NULL"), also_remove=checked
    )
    warehouse.checked_metrics.replace_keys(
        checked.selectExpr(
            *METRIC_KEY, "IF(reason IS NULL, raw_value, NULL) AS published_value"
        )
    )
    logger.info("Published %d checked values.", num_passed)
    return num_passed


def build_quality_overview(warehouse: Warehouse) -> DataFrame:
    """Return every published value with its raw value and its quarantine reason, if any."""
    rows = warehouse.checked_metrics.read().join(
        warehouse.quarantine.read(), METRIC_KEY, "left"
    )
    raw_value = "coalesce(raw_value, published_value) AS raw_value"
    return rows.selectExpr(*METRIC_KEY, raw_value, "published_value", "reason")
