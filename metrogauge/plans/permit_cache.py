"""Build a single monthly permit history from the publisher's two file formats.

Months through October 2019 come from text reports and later ones from spreadsheets. Each cached month comes entirely
from one source: ``text``, ``sheet``, or ``cache`` for externally converted rows. A month may be split across several
files (volumes), each covering some of the areas, and these may land at different times.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import is_in_integers
from metrogauge.functions.file_names import (
    FIRST_REPORT_MONTH,
    FIRST_SHEET_MONTH,
    PERMIT_FILE_MONTH,
    is_permit_report,
    is_permit_sheet,
)
from metrogauge.functions.periods import YEAR_MONTH
from metrogauge.metrics.permits import AREA_MONTH_KEY
from metrogauge.operators.checks import log_findings
from metrogauge.operators.keyed import first_per_key
from metrogauge.plans.staleness import StaleYearTracker
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize
from metrogauge.sources.folders import RawFiles
from metrogauge.sources.permit_reports import (
    COUNT_COLUMNS,
    get_rejected_records,
    split_report_records,
    parse_report_rows,
)
from metrogauge.sources.permit_sheets import (
    find_missing_sheet_columns,
    detect_sheet_headers,
    parse_sheet_rows,
)
from metrogauge.sources.table import Table

logger = logging.getLogger(__name__)


def get_cached_months(rows: DataFrame) -> list[int]:
    """Return the distinct months in ``rows`` as sorted YYYYMM integers. There are few enough to collect safely."""
    return sorted(
        month for (month,) in rows.selectExpr(YEAR_MONTH).distinct().collect()
    )


def to_cache_rows(permit_rows: DataFrame) -> DataFrame:
    """Map externally converted rows to the cache schema, dropping invalid months and those before the first report."""
    supported = permit_rows.filter(
        f"month BETWEEN 1 AND 12 AND {YEAR_MONTH} >= {FIRST_REPORT_MONTH}"
    )
    default_file_path = [] if "file_path" in supported.columns else ["'' AS file_path"]
    return supported.selectExpr("*", "'cache' AS source", *default_file_path)


def import_permit_rows(
    cache: Table, permit_rows: DataFrame, stale_tracker: StaleYearTracker | None = None
) -> None:
    """Import externally converted months. Months already in the cache are left unchanged."""
    rows = to_cache_rows(permit_rows).filter(
        ~is_in_integers(YEAR_MONTH, get_cached_months(cache.read()))
    )
    if stale_tracker:
        stale_tracker.mark(rows.withColumnRenamed("cbsa", "code"))
    cache.append(rows)


def to_permit_rows(converted: DataFrame) -> DataFrame:
    """Rename the columns of converted sheets or normalised CSVs to the names the metrics expect."""
    return converted.withColumnsRenamed({"name": "metro_name", "total": "total_units"})


def load_permits(
    warehouse: Warehouse,
    report_lines: DataFrame,
    sheet_cells: DataFrame,
    force: bool = False,
    within: Collection[int] | None = None,
) -> list[int]:
    """Load the months and files missing from the cache, and return the months written.

    Files are identified by path. A file that arrives late, or is fixed after yielding no rows, is added to its month
    without rereading the files already loaded. An externally converted month is treated as complete.

    With ``force``, also reload the cached months, or only those ``within`` a list such as ``[201911]``. A reloaded
    month overwrites the entire cached month, unless none of its rows has a valid metro code. Files in the wrong
    format for their month are ignored. Malformed records and sheets are recorded in ``permit_problems``.
    """
    cache = warehouse.permit_cache
    is_forced = (
        F.lit(force)
        if within is None
        else F.lit(force) & is_in_integers(YEAR_MONTH, within)
    )
    retained = cache.read().filter(~is_forced)
    has_source_files = dict(
        retained.groupBy(F.expr(YEAR_MONTH))
        .agg(F.expr("bool_or(source <> 'cache')"))
        .collect()
    )
    is_pending = ~is_in_integers(
        PERMIT_FILE_MONTH,
        [month for month in has_source_files if not has_source_files[month]],
    )
    if may_extend_months := any(has_source_files.values()):
        is_pending &= ~_is_source_file_of(retained)
    in_report_period = (
        f"{PERMIT_FILE_MONTH} BETWEEN {FIRST_REPORT_MONTH} AND {FIRST_SHEET_MONTH - 1}"
    )
    lines = report_lines.filter(is_permit_report() & is_pending).filter(
        in_report_period
    )
    cells = sheet_cells.filter(is_permit_sheet() & is_pending).filter(
        f"{PERMIT_FILE_MONTH} >= {FIRST_SHEET_MONTH}"
    )
    files = lines.select("file_path").union(cells.select("file_path"))
    if files.isEmpty():
        return []

    records, headers = run_concurrently(
        warehouse.spark,
        lambda: materialize(split_report_records(lines)),
        lambda: materialize(detect_sheet_headers(cells)),
    )

    def write_rows() -> list[int]:
        rows = _converted_to_cache_rows(
            _cast_codes_to_numeric(parse_report_rows(records)), "text"
        )
        rows = rows.union(
            _converted_to_cache_rows(parse_sheet_rows(cells, headers), "sheet")
        )
        if may_extend_months:
            rows = materialize(rows)
            rows = rows.unionByName(
                retained.filter(is_in_integers(YEAR_MONTH, get_cached_months(rows)))
            )
        if not warehouse.annual_permits.is_empty():
            StaleYearTracker.of_permits(warehouse).mark(
                _find_changed_totals(
                    cache.read(), materialize(build_permit_history(rows))
                )
            )
        return get_cached_months(cache.replace_keys(rows))

    def write_problems() -> None:
        bad_records = get_rejected_records(records).selectExpr(
            "file_path", "line_no", "reason AS problem"
        )
        bad_sheets = find_missing_sheet_columns(cells, headers).selectExpr(
            "file_path", "NULL", "'lacks ' || missing_column"
        )
        problems = warehouse.permit_problems.replace_keys(
            bad_records.union(bad_sheets), also_remove=files
        )
        log_findings(problems, "problems in the permit files")

    months, _ = run_concurrently(warehouse.spark, write_rows, write_problems)
    logger.info("Converted %d months of permits.", len(months))
    return months


def record_unexported(warehouse: Warehouse, raw_files: RawFiles) -> None:
    """Record landed workbooks with no CSV export in ``permit_problems``. Entries remain until the export is loaded."""
    if raw_files.workbooks is not None:
        problem_columns = (
            "file_path",
            "NULL AS line_no",
            "'workbook has no CSV export' AS problem",
        )
        unexported = (
            raw_files.workbooks.filter(is_permit_sheet())
            .filter("NOT is_exported")
            .selectExpr(*problem_columns)
        )
        log_findings(
            warehouse.permit_problems.replace_keys(unexported),
            "workbooks without a CSV export",
        )


def _is_source_file_of(cached: DataFrame) -> Column:
    """Return a predicate that is true if ``file_path`` is the source of any ``cached`` row.

    Uses a subquery because, unlike a join, it is pushed down to the folder listing.
    """
    source_files = materialize(
        cached.filter("source <> 'cache'").selectExpr("file_path AS volume").distinct()
    )
    return source_files.filter(F.col("volume") == F.col("file_path").outer()).exists()


def _find_changed_totals(cached: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``code`` and ``year`` of each total added, changed or removed when ``new`` overwrites its months."""
    old = build_permit_history(
        cached.filter(is_in_integers(YEAR_MONTH, get_cached_months(new)))
    )
    totals = [
        rows.selectExpr("cbsa AS code", "year", "month", "total_units")
        for rows in (old, new)
    ]
    return (
        DataFrame.union(*totals).groupBy(*totals[0].columns).count().filter("count = 1")
    )


def _cast_codes_to_numeric(rows: DataFrame) -> DataFrame:
    casts = [
        f"IF({name} RLIKE '[^0-9]', NULL, try_cast({name} AS BIGINT)) AS {name}"
        for name in ("csa", "cbsa")
    ]
    return rows.selectExpr("* EXCEPT (csa, cbsa)", "line_no AS row_no", *casts)


def _converted_to_cache_rows(converted: DataFrame, source: str) -> DataFrame:
    columns = [
        "year",
        "month",
        "file_path",
        "row_no",
        "csa",
        "cbsa",
        "name",
        *COUNT_COLUMNS,
        "coverage_pct",
    ]
    return to_permit_rows(
        converted.filter("cbsa IS NOT NULL").selectExpr(
            f"'{source}' AS source", *columns
        )
    )


def build_permit_history(cache_rows: DataFrame) -> DataFrame:
    """Deduplicate the cache by area and month, keeping the first row of the first file."""
    return first_per_key(
        cache_rows.filter("cbsa IS NOT NULL"), AREA_MONTH_KEY, ["file_path", "row_no"]
    )


def compare_permit_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each cached total ``after`` a reload with its value ``before`` the reload."""
    old = build_permit_history(before).selectExpr(
        *AREA_MONTH_KEY, "total_units AS cached_total"
    )
    new = build_permit_history(after).selectExpr(
        *AREA_MONTH_KEY, "source", "total_units AS total_permits"
    )
    return new.join(old, AREA_MONTH_KEY, "left").selectExpr(
        "*", "total_permits - cached_total AS revision"
    )
