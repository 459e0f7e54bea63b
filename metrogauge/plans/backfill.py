"""Backfill externally loaded source rows into a warehouse that may already have published their years.

Both jobs mark the affected years as stale before writing, so the next analysis of those years recomputes them.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.operators.keyed import anti_join
from metrogauge.operators.skew import apply_bloom_filter
from metrogauge.plans.lake import import_wage_rows, to_lake_rows
from metrogauge.plans.permit_cache import to_cache_rows, import_permit_rows
from metrogauge.plans.staleness import StaleYearTracker
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize
from metrogauge.sources.table import Table
from metrogauge.sources.wage_files import FILE_KEY

logger = logging.getLogger(__name__)

# Adjacent rows of a file tend to arrive together, so each Bloom filter entry covers a range of this many rows.
_ROWS_PER_RANGE = 16


def take_over(
    warehouse: Warehouse, wage_rows: DataFrame | None, permit_rows: DataFrame | None
) -> None:
    """Import the wage quarters and permit months that have no rows in the warehouse yet."""
    if wage_rows is not None:
        import_wage_rows(
            warehouse.wage_lake, wage_rows, StaleYearTracker.of_wages(warehouse)
        )
    if permit_rows is not None:
        import_permit_rows(
            warehouse.permit_cache, permit_rows, StaleYearTracker.of_permits(warehouse)
        )


def ingest_new_rows(
    warehouse: Warehouse, wage_rows: DataFrame, permit_rows: DataFrame
) -> tuple[int, int]:
    """Insert new rows, including late-arriving ones, and return the inserted wage and permit row counts.

    Rows are keyed by file and ``row_no``, so duplicates and redeliveries neither add nor invalidate anything. A
    late-arriving row that precedes a stored row in its file supersedes it as the period's total.
    """
    wage_args = (
        warehouse.wage_lake,
        StaleYearTracker.of_wages(warehouse),
        FILE_KEY,
        "cbsa_code",
    )
    permit_args = (
        warehouse.permit_cache,
        StaleYearTracker.of_permits(warehouse),
        ["year", "month", "file_path"],
        "cbsa",
    )
    wage_count, permit_count = run_concurrently(
        warehouse.spark,
        lambda: _insert_new_rows(to_lake_rows(wage_rows), *wage_args),
        lambda: _insert_new_rows(to_cache_rows(permit_rows), *permit_args),
    )
    logger.info(
        "Landed %d new wage rows and %d new permit rows.", wage_count, permit_count
    )
    return wage_count, permit_count


def _insert_new_rows(
    rows: DataFrame,
    table: Table,
    stale_tracker: StaleYearTracker,
    file_key: list[str],
    code_col: str,
) -> int:
    schema = table.snapshot().schema
    row_key = [*file_key, "row_no"]
    rows = rows.select(*[name for name in schema.names if name in rows.columns])
    is_initial_load = table.is_empty()
    if not is_initial_load:
        # Read only the incoming years, and use a Bloom filter to shuffle only stored rows that may match incoming ones.
        range_hash = F.xxhash64(*file_key, F.expr(f"row_no DIV {_ROWS_PER_RANGE}"))
        typed_keys = rows.select(
            *[F.col(name).cast(schema[name].dataType) for name in row_key]
        )
        incoming_ranges = materialize(
            typed_keys.select("year", range_hash.alias("stretch")).distinct()
        )
        years = [
            year for (year,) in incoming_ranges.select("year").distinct().collect()
        ]
        existing_keys = apply_bloom_filter(
            table.read(year=years).select(*row_key),
            range_hash,
            incoming_ranges.select("stretch"),
        )
        rows = materialize(anti_join(rows.distinct(), existing_keys, row_key))
    stale_tracker.mark(rows.withColumn("code", F.col(code_col)))
    write = table.append_distinct if is_initial_load else table.append
    write(rows)
    return (table.read() if is_initial_load else rows).count()
