"""Load wage CSVs into the Parquet lake. A partition is one metro and quarter, and corresponds to one source file.

New files are detected by joining tables of file names, and only those are opened. Files from a landing folder are
also tracked in ``seen_wage_files``, so later loads skip them with a join instead of scanning the lake.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.functions.columns import columns, is_in_integers
from metrogauge.functions.periods import QUARTER_SERIAL
from metrogauge.metrics.study import Study
from metrogauge.operators.checks import log_findings
from metrogauge.operators.keyed import anti_join
from metrogauge.operators.skew import skew_aware_anti_join, skew_aware_semi_join
from metrogauge.plans.staleness import StaleYearTracker
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize
from metrogauge.sources import wage_files
from metrogauge.sources.filesystem import Folder
from metrogauge.sources.folders import read_wage_folder
from metrogauge.sources.landing import is_listing
from metrogauge.sources.table import Table
from metrogauge.sources.wage_columns import with_typed_columns
from metrogauge.sources.wage_files import FILE_KEY, TOTAL_LEVEL, TYPED_COLUMNS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakeLoadResult:
    """Result of a lake load. ``outcomes`` is the manifest with each file's ``status``."""

    outcomes: DataFrame
    written: int = 0
    skipped: int = 0
    failed: int = 0


def to_lake_rows(wage_rows: DataFrame) -> DataFrame:
    return wage_rows.select(*FILE_KEY, "row_no", *TYPED_COLUMNS)


def import_wage_rows(
    lake: Table, wage_rows: DataFrame, stale_tracker: StaleYearTracker | None = None
) -> None:
    """Deduplicate and import externally loaded rows. Partitions already in the lake are left unchanged."""
    rows = to_lake_rows(wage_rows)
    if not lake.is_empty():
        rows = skew_aware_anti_join(rows, lake.read().select(*FILE_KEY), ["row_no"])
    if stale_tracker:
        stale_tracker.mark(rows.withColumnRenamed("cbsa_code", "code"))
    # A single shuffle both co-locates duplicates and range-partitions the rows into output files.
    lake.append(lake.in_ranges(rows).distinct(), rebalance=False)


def replace_manifest(warehouse: Warehouse, files: DataFrame) -> int:
    """Overwrite the manifest table with the landed files and return the number listed."""
    warehouse.wage_manifest.overwrite(wage_files.wage_manifest(files))
    num_listed = warehouse.wage_manifest.read().count()
    logger.info("The manifest lists %d wage files.", num_listed)
    return num_listed


def load_lake(
    warehouse: Warehouse,
    files: DataFrame,
    force: bool = False,
    within: Study | None = None,
) -> LakeLoadResult:
    """Replace the manifest with all landed ``files``, then call ``load_files`` unless it is empty."""
    files = materialize(files) if is_listing(files) else files
    num_listed = replace_manifest(warehouse, files)
    manifest = warehouse.wage_manifest.read()
    if not num_listed:
        return LakeLoadResult(manifest.selectExpr("*", "string(NULL) AS status"))
    return load_files(warehouse, files, manifest, force, within)


def load_new_files(
    warehouse: Warehouse, folder: str, files_per_load: int | None = None
) -> int:
    """Call ``load_files`` on the files added or modified in ``folder`` since the last load, and return their count.

    Files are loaded in batches of roughly ``files_per_load``. A rejected file is not retried until it changes.
    """
    new_files = materialize(
        _find_new_or_changed_files(warehouse, read_wage_folder(warehouse.spark, folder))
    )
    num_files = new_files.count()
    num_batches = num_files and math.ceil(num_files / (files_per_load or num_files))
    for batch_index in range(num_batches):
        files = new_files.filter(
            F.pmod(F.xxhash64("file_name"), num_batches) == batch_index
        )
        load_files(warehouse, files, wage_files.wage_manifest(files))
    return num_files


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    manifest: DataFrame,
    force: bool = False,
    within: Study | None = None,
    names: DataFrame | None = None,
) -> LakeLoadResult:
    """Load the ``manifest`` files whose partition is not yet in the lake, casting each column to its type.

    With ``force``, also reload the other files, or only those ``within`` a study; a reloaded file overwrites its
    entire partition. Files that yield no rows leave the lake unchanged and are recorded in ``wage_problems``. The
    lake is updated atomically, so an interrupted load can safely be retried. Pass the ``names`` of all files if
    getting them from ``files`` would require reading the file contents.
    """
    lake, pending = warehouse.wage_lake, manifest
    misnamed = wage_files.find_misnamed_files(files if names is None else names)
    if not force or within is not None:
        pending = _find_unloaded_files(warehouse, manifest)
        pending = materialize(
            pending.unionByName(filter_manifest_by_study(manifest, within)).distinct()
            if force
            else pending
        )

    with Folder.temporary(warehouse.spark, "wage-load") as staging:
        files_to_load = skew_aware_semi_join(
            files, pending.select("file_name"), ["file_name"]
        )
        parsed = wage_files.read_wage_files(files_to_load, f"{staging.path}/rows")
        # Write problems and stale markers before the rows, because a file already in the lake is not reprocessed.
        (rows, fields), failures, _, num_pending, num_listed = run_concurrently(
            warehouse.spark,
            lambda: with_typed_columns(parsed.rows, lake.snapshot().schema),
            lambda: warehouse.wage_problems.replace_keys(
                misnamed.union(parsed.problems), also_remove=pending
            ),
            lambda: StaleYearTracker.of_wages(warehouse).mark(
                parsed.rows.withColumnRenamed("cbsa_code", "code")
            ),
            pending.count,
            manifest.count,
        )
        write = lake.replace_keys if force else lake.append
        write(rows, fields)

    num_failed = log_findings(
        failures.filter("problem <> 'bad_name'"), "wage files that cannot be loaded"
    )
    status = "CASE WHEN problem IS NOT NULL THEN 'failed' WHEN tried THEN 'written' ELSE 'skipped' END AS status"
    outcomes = (
        manifest.join(
            pending.selectExpr("file_name", "true AS tried"), "file_name", "left"
        )
        .join(failures, "file_name", "left")
        .selectExpr(*manifest.columns, status)
    )
    if is_listing(files):
        # Do this last, so a file is marked as seen only after both its rows and its problems are stored.
        processed = outcomes.selectExpr("file_name", "status <> 'failed' AS in_lake")
        processed = processed.union(misnamed.selectExpr("file_name", "false"))
        warehouse.seen_wage_files.replace_keys(
            _find_new_or_changed_files(warehouse, files).join(processed, "file_name")
        )
    logger.info(
        "Wage files written: %d, skipped: %d, failed: %d.",
        num_pending - num_failed,
        num_listed - num_pending,
        num_failed,
    )
    return LakeLoadResult(
        outcomes, num_pending - num_failed, num_listed - num_pending, num_failed
    )


def filter_manifest_by_study(manifest: DataFrame, study: Study) -> DataFrame:
    """Filter ``manifest`` to the study's metros, years and quarters."""
    in_period = manifest.filter(
        is_in_integers("year", study.years) & is_in_integers("quarter", study.quarters)
    )
    return in_period.join(
        study.metros.selectExpr("code AS cbsa_code"), "cbsa_code", "left_semi"
    )


def _find_new_or_changed_files(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    return anti_join(
        listing,
        warehouse.seen_wage_files.read(),
        ["file_name", "file_bytes", "modified"],
    )


def _find_unloaded_files(warehouse: Warehouse, manifest: DataFrame) -> DataFrame:
    """Return ``manifest`` rows with no lake partition, scanning only the quarters of files not marked as loaded."""
    candidates = anti_join(
        manifest, warehouse.seen_wage_files.read().filter("in_lake"), ["file_name"]
    )
    # Safe to collect: four-digit years bound the number of distinct periods.
    periods = candidates.selectExpr("year", QUARTER_SERIAL).distinct().collect()
    stored = warehouse.wage_lake.read(year=[year for year, _ in periods])
    return anti_join(
        candidates,
        stored.filter(
            is_in_integers(QUARTER_SERIAL, [serial for _, serial in periods])
        ),
        FILE_KEY,
    )


def summarize_partitions(lake_rows: DataFrame) -> DataFrame:
    """Return one row per partition with its row count (``lake_rows``) and the metro's ``total_wages``."""
    total_wages = f"min_by(total_qtrly_wages, IF(agglvl_code = {TOTAL_LEVEL}, row_no, NULL)) AS total_wages"
    return lake_rows.groupBy(*FILE_KEY).agg(
        *columns("count(*) AS lake_rows", total_wages)
    )


def with_partition_summary(manifest: DataFrame, lake_rows: DataFrame) -> DataFrame:
    return manifest.join(summarize_partitions(lake_rows), FILE_KEY, "left").fillna(
        0, "lake_rows"
    )


def get_file_statuses(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return each landed file's status: ``written``, ``ignored`` (invalid name), ``failed`` or ``pending``."""
    summaries = with_partition_summary(
        wage_files.wage_manifest(files), warehouse.wage_lake.read()
    )
    status = """CASE WHEN lake_rows > 0 THEN 'written'
                     WHEN problem = 'bad_name' THEN 'ignored'
                     WHEN problem IS NOT NULL THEN 'failed'
                     ELSE 'pending' END AS status"""
    return (
        files.join(summaries, "file_name", "left")
        .join(warehouse.wage_problems.read(), "file_name", "left")
        .selectExpr(
            "file_name", status, "coalesce(lake_rows, 0) AS lake_rows", "total_wages"
        )
    )


def diff_partitions(
    before: DataFrame, after: DataFrame, load_result: LakeLoadResult
) -> DataFrame:
    """Compare partitions before and after a load, labeling each with its ``origin``: kept, replaced or added."""
    counts_before = summarize_partitions(before).selectExpr(
        *FILE_KEY, "lake_rows AS rows_before"
    )
    written = load_result.outcomes.filter("status = 'written'").select(
        *FILE_KEY, "status"
    )
    origin = "CASE WHEN status IS NULL THEN 'kept' WHEN rows_before > 0 THEN 'replaced' ELSE 'added' END AS origin"
    return (
        summarize_partitions(after)
        .join(counts_before, FILE_KEY, "left")
        .join(written, FILE_KEY, "left")
        .fillna(0, "rows_before")
        .selectExpr(
            *FILE_KEY, origin, "rows_before", "lake_rows AS rows_after", "total_wages"
        )
    )
