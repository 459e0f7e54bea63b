"""Force-reload downloaded files for selected metros and periods, leaving all other data unchanged."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from metrogauge.defaults import MONTHS
from metrogauge.functions.columns import is_in_integers
from metrogauge.functions.file_names import PERMIT_FILE_MONTH, is_wage_file
from metrogauge.metrics.study import Study
from metrogauge.operators.panel import build_metro_year_grid
from metrogauge.plans.downloads import get_required_wage_files
from metrogauge.plans.lake import (
    filter_manifest_by_study,
    load_files,
    summarize_partitions,
)
from metrogauge.plans.permit_cache import load_permits, compare_permit_totals
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize
from metrogauge.sources.folders import RawFiles
from metrogauge.sources.wage_files import FILE_KEY, wage_manifest

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadResult:
    # The ``cbsa_code``, ``year`` and ``quarter`` of each lake partition that was overwritten or added.
    quarters: DataFrame
    # The reloaded permit months as YYYYMM, e.g. 201911.
    months: list[int]
    # Snapshots of the wage lake and permit cache before the reload.
    old_lake: DataFrame
    old_cache: DataFrame


def reload_scope(
    warehouse: Warehouse,
    raw: RawFiles,
    metros: DataFrame,
    years: Sequence[int],
    months: Sequence[int] = MONTHS,
) -> ReloadResult:
    """Reload the given ``years`` and ``months`` from any valid landed files.

    Wages are reloaded for the given metros and the quarters containing those months. A permit file covers all areas,
    so its entire month is overwritten. Files for other periods are not opened, and the wage directory is not listed.
    """
    scope = Study(metros, years, sorted({(month + 2) // 3 for month in months}))
    landed = raw.landed_wage_files(
        get_required_wage_files(
            build_metro_year_grid(metros.select("code"), years), scope.quarters
        )
    )
    manifest = materialize(filter_manifest_by_study(wage_manifest(landed), scope))
    in_scope = is_in_integers(
        PERMIT_FILE_MONTH, [year * 100 + month for year in years for month in months]
    )
    snapshots = warehouse.wage_lake.read(), warehouse.permit_cache.read()
    load_result, permit_months = run_concurrently(
        warehouse.spark,
        lambda: load_files(
            warehouse, landed.filter(is_wage_file()), manifest, force=True
        ),
        lambda: load_permits(
            warehouse,
            raw.report_lines.filter(in_scope),
            raw.sheet_cells.filter(in_scope),
            force=True,
        ),
    )
    logger.info(
        "Reloaded %d wage quarters and the permit months %s.",
        load_result.written,
        permit_months,
    )
    return ReloadResult(
        load_result.outcomes.filter("status = 'written'").select(*FILE_KEY),
        permit_months,
        *snapshots
    )


def build_reload_report(warehouse: Warehouse, result: ReloadResult) -> DataFrame:
    """Return each area's stored wage quarters and permit months, with totals before and after the reload."""
    wages = (
        summarize_partitions(warehouse.wage_lake.read())
        .join(
            summarize_partitions(result.old_lake).selectExpr(
                *FILE_KEY, "total_wages AS old_total"
            ),
            FILE_KEY,
            "left",
        )
        .join(result.quarters.selectExpr("*", "true AS reloaded"), FILE_KEY, "left")
        .fillna(False)
        .withColumnsRenamed(
            {"cbsa_code": "code", "quarter": "period", "total_wages": "total"}
        )
        .selectExpr(
            "'wage' AS source",
            "code",
            "year",
            "period",
            "reloaded",
            "old_total",
            "total",
        )
    )
    permits = compare_permit_totals(result.old_cache, warehouse.permit_cache.read())
    return wages.union(
        permits.selectExpr(
            "'permit'",
            "cbsa",
            "year",
            "month",
            "source <> 'cache'",
            "cached_total",
            "total_permits",
        )
    )
