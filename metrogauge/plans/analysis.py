"""End-to-end analysis pipeline, from loaded rows or raw files to the published tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame

from metrogauge.defaults import QUARTERS
from metrogauge.functions.columns import is_in_integers
from metrogauge.metrics.study import Series, Study
from metrogauge.metrics.wages import quarterly_wages, wage_panel
from metrogauge.operators.checks import DataError, require_empty
from metrogauge.operators.keyed import find_duplicate_keys, anti_join
from metrogauge.plans.corrections import with_corrections, with_staging_batches
from metrogauge.plans.lake import load_lake
from metrogauge.plans.permit_cache import (
    get_cached_months,
    load_permits,
    build_permit_history,
    record_unexported,
)
from metrogauge.plans.publish import build_batch, publish
from metrogauge.plans.refresh import (
    PERMITS,
    WAGES,
    MeasureSpec,
    filter_metros_by_keys,
    missing_keys,
    refresh,
    filter_to_study,
)
from metrogauge.plans.staleness import StaleYearTracker
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently
from metrogauge.sources.folders import RawFiles
from metrogauge.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PipelineBranch:
    """The source and target tables for one branch of the pipeline: wages or permits."""

    measure: MeasureSpec
    source_rows: Callable[[], DataFrame]
    store: Table
    stale: StaleYearTracker
    published: Table
    as_published: Callable[[DataFrame], DataFrame]


def read_source_rows(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the warehouse's wage and permit rows in the format that ``analyze`` expects."""
    return warehouse.wage_lake.read(), _read_cached_permits(warehouse)


def _read_cached_permits(warehouse: Warehouse) -> DataFrame:
    # Co-locate each year's months, which the history scatters, so a panel doesn't shuffle each as a 12-month-wide row.
    return build_permit_history(warehouse.permit_cache.read()).repartition(
        "cbsa", "year"
    )


def analyze(
    warehouse: Warehouse,
    study: Study,
    wage_rows: DataFrame,
    permit_rows: DataFrame,
    rebuild: bool = False,
) -> dict[str, int]:
    """Refresh the annual stores and publish the study. Return the number of rows written per table.

    A metro is recomputed if a year is missing, was invalidated by a load, or was stored for different quarters or
    prices; ``rebuild`` forces a full refresh. Previously applied corrections are preserved. All state is persisted
    in the warehouse, so a run interrupted at any point can be resumed by rerunning it.
    """
    return _run_analysis(
        warehouse,
        study,
        lambda: wage_rows,
        lambda: permit_rows,
        partial(_refresh_series, rebuild=rebuild),
    )


def analyze_files(
    warehouse: Warehouse,
    study: Study,
    raw_files: RawFiles,
    force_wages: bool = False,
    force_permits: bool = False,
    rebuild: bool = False,
    keep_stored: bool = False,
) -> dict[str, int]:
    """Load new raw files into the lake and the permit cache, then ``analyze`` the loaded data.

    The force flags also overwrite existing data, but only for the study's metros and periods. With ``keep_stored``,
    new files invalidate nothing for this run: only metros with a year that is missing or stored for different quarters
    are rebuilt and have their detail rows published.
    """
    if rebuild and keep_stored:
        raise ValueError("Stored years cannot be both rebuilt and kept.")

    @cache
    def load_wage_rows() -> DataFrame:
        load_lake(warehouse, raw_files.wage_files, force_wages, within=study)
        return warehouse.wage_lake.read()

    @cache
    def load_permit_rows() -> DataFrame:
        load_permits(
            warehouse,
            raw_files.report_lines,
            raw_files.sheet_cells,
            force_permits,
            within=study.months(),
        )
        record_unexported(warehouse, raw_files)
        return _read_cached_permits(warehouse)

    if keep_stored:
        return _run_analysis(
            warehouse,
            study,
            load_wage_rows,
            load_permit_rows,
            _fill_missing_series,
            settles_loads=False,
        )
    return _run_analysis(
        warehouse,
        study,
        load_wage_rows,
        load_permit_rows,
        partial(_refresh_series, rebuild=rebuild),
    )


def require_sources(study: Study, wage_rows: DataFrame, permit_rows: DataFrame) -> None:
    """Fail if a metro has a quarter without a wage total, or if a month has no permit row for any area."""
    quarterly_wages(wage_panel(study, wage_rows), strict=True)
    cached_months = get_cached_months(
        permit_rows.filter(is_in_integers("year", study.years)).filter(
            "cbsa IS NOT NULL"
        )
    )
    if missing_months := sorted(set(study.months()) - set(cached_months)):
        raise DataError(
            f"Found {len(missing_months)} months without a permit file, such as {missing_months[0]}."
        )


def _run_analysis(
    warehouse: Warehouse,
    study: Study,
    load_wage_rows: Callable[[], DataFrame],
    load_permit_rows: Callable[[], DataFrame],
    build_series: Callable[[_PipelineBranch, Study], Series],
    settles_loads: bool = True,
) -> dict[str, int]:
    spark = warehouse.spark
    require_empty(
        find_duplicate_keys(study.metros, ["code"]),
        "metros that would have several base-year rows",
    )
    if study.strict:
        require_sources(
            study, *run_concurrently(spark, load_wage_rows, load_permit_rows)
        )

    wage_tables = (
        warehouse.annual_wages,
        StaleYearTracker.of_wages(warehouse),
        warehouse.wages_metrics,
    )
    permit_tables = (
        warehouse.annual_permits,
        StaleYearTracker.of_permits(warehouse),
        warehouse.permits_metrics,
    )
    corrections = warehouse.permit_corrections.read()
    branches = (
        _PipelineBranch(
            WAGES, load_wage_rows, *wage_tables, lambda quarterly_rows: quarterly_rows
        ),
        _PipelineBranch(
            PERMITS,
            lambda: with_corrections(load_permit_rows(), corrections),
            *permit_tables,
            lambda monthly_rows: with_staging_batches(monthly_rows, corrections),
        ),
    )

    def build_validated_series(branch: _PipelineBranch) -> Series:
        series = build_series(branch, study)
        missing_years = missing_keys(study, branch.store.read())
        require_empty(
            missing_years, f"requested metro years missing from {branch.store.path}"
        )
        return Series(branch.as_published(series.detail), series.annual)

    wages, permits = run_concurrently(
        spark, *[partial(build_validated_series, branch) for branch in branches]
    )
    row_counts = publish(warehouse, build_batch(wages, permits, study.base_year))
    if set(study.quarters) != set(QUARTERS):
        # Delete quarters the annual totals no longer include. They are rebuilt if a later study requests them.
        quarterly_rows = filter_to_study(warehouse.wages_metrics.read(), study)
        warehouse.wages_metrics.remove_keys(
            quarterly_rows.filter(~is_in_integers("quarter", study.quarters))
        )
    logger.info("Published rows: %s.", row_counts)
    if settles_loads:
        run_concurrently(
            spark, *[partial(branch.stale.settle, study) for branch in branches]
        )
    return row_counts


def _refresh_series(branch: _PipelineBranch, study: Study, rebuild: bool) -> Series:
    """Refresh and return the study's annual rows, along with any new or unpublished detail rows."""
    measure = branch.measure
    source_rows = branch.source_rows()
    full_refresh = rebuild or branch.store.is_empty()

    def mark_stale(_detail: DataFrame, changed: DataFrame) -> None:
        # Stale markers cover dependent years outside the study and force a recompute if the run stops before publishing.
        branch.stale.mark(changed)

    stale_markers = branch.stale.marks.read()
    result = refresh(
        measure,
        branch.store,
        study,
        source_rows,
        full_refresh,
        marks=stale_markers,
        before_storing=mark_stale,
    )
    if full_refresh:
        return Series(result.detail, result.annual)

    # A run interrupted between storing and publishing leaves metros with annual rows but no detail rows.
    reused_study = replace(
        study, metros=anti_join(study.metros, result.rebuilt_metros, ["code"])
    )
    unpublished_study = replace(
        study,
        metros=filter_metros_by_keys(
            study, missing_keys(reused_study, branch.published.read())
        ),
    )
    if unpublished_study.metros.isEmpty():
        return Series(result.detail, result.annual)
    unpublished_detail = measure.detail(
        unpublished_study, measure.rows_of(source_rows, unpublished_study)
    )
    return Series(result.detail.unionByName(unpublished_detail), result.annual)


def _fill_missing_series(branch: _PipelineBranch, study: Study) -> Series:
    """Return the study's annual rows, computing only the missing ones from the sources.

    Missing detail rows do not indicate an interrupted run here, so new ones are published before their years are stored.
    """

    def publish_detail(detail: DataFrame, changed: DataFrame) -> None:
        branch.stale.mark(changed)
        branch.published.replace_keys(branch.as_published(detail))

    result = refresh(
        branch.measure,
        branch.store,
        study,
        branch.source_rows(),
        before_storing=publish_detail,
    )
    return Series(result.detail.limit(0), result.annual)
