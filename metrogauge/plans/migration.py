"""Migrate the stored results to a new version of the metro list."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.history.revisions import metro_list_changes
from metrogauge.metrics.study import Study
from metrogauge.operators.checks import log_findings
from metrogauge.operators.keyed import first_per_key
from metrogauge.plans.analysis import analyze
from metrogauge.plans.publish import build_published_overview
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize
from metrogauge.sources.metro_list import parse_metro_list, get_rejected_lines
from metrogauge.sources.table import Table

# Tables that store the metro name on each row.
_TABLES_WITH_AREA_NAME = (
    "annual_wages",
    "annual_permits",
    "annual_metrics",
    "cumulative_metrics",
    "wages_metrics",
    "permits_metrics",
)

_IS_INVALID_CHANGE = "change IN ('added', 'renamed') AND new_area IS NULL"


def migrate(
    warehouse: Warehouse,
    metro_list_lines: DataFrame,
    study: Study,
    wage_rows: DataFrame,
    permit_rows: DataFrame,
) -> DataFrame:
    """Archive dropped metros, update renamed ones, backfill added ones, and return the applied changes.

    ``study`` supplies the years, base year and prices for the added metros; only their sources are read. A change
    that would leave a metro without a name is logged and rejected. The dimension table is updated last and every
    step is idempotent, so an interrupted migration can be completed by rerunning it.
    """
    log_findings(
        get_rejected_lines(metro_list_lines),
        "lines of the metro list that cannot be loaded",
    )
    new_metro_list = materialize(
        first_per_key(parse_metro_list(metro_list_lines), ["code"], ["line_no"])
    )
    proposed = materialize(metro_list_changes(warehouse.metros(), new_metro_list))
    log_findings(
        proposed.filter(_IS_INVALID_CHANGE),
        "changes that are refused for lack of a name",
    )
    changes = proposed.filter(f"NOT ({_IS_INVALID_CHANGE})")

    archive = warehouse.archive()
    moves = changes.filter("change IN ('dropped', 'renamed')")
    tasks = [
        partial(_migrate_rows, warehouse.tables[name], archive.tables[name], moves)
        for name in _TABLES_WITH_AREA_NAME
    ]
    run_concurrently(warehouse.spark, *tasks)
    for stale_table in (warehouse.stale_wages, warehouse.stale_permits):
        stale_table.remove_keys(
            stale_table.read().join(
                changes.filter("change = 'dropped'"), "code", "left_semi"
            )
        )
    added = changes.filter("change = 'added'").selectExpr("code", "new_area AS area")
    if not added.isEmpty():
        analyze(
            warehouse,
            replace(study, metros=added),
            wage_rows,
            permit_rows,
            rebuild=True,
        )
    warehouse.dim_metro.replace_keys(
        new_metro_list.join(changes, "code", "left_semi"), also_remove=changes
    )
    return changes


def _migrate_rows(table: Table, archive: Table, moves: DataFrame) -> None:
    if table.is_empty():
        return
    rows = materialize(table.read().join(moves, "code"))
    dropped = rows.filter("change = 'dropped'")
    archive.replace_keys(dropped)
    table.replace_keys(
        rows.filter("change = 'renamed'").withColumn("area", F.col("new_area")),
        also_remove=dropped,
    )


def build_migration_report(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the current and archived mart rows, labeled with the migration ``action`` for each metro."""
    action = "IF(change IN ('added', 'renamed'), change, 'kept')"
    current = (
        build_published_overview(warehouse)
        .join(changes, "code", "left")
        .withColumn("action", F.expr(action))
    )
    archived = build_published_overview(warehouse.archive()).withColumn(
        "action", F.lit("archived")
    )
    columns = [
        "code",
        "year",
        "action",
        "area",
        "real_total_wages",
        "total_permits",
        "zoning_pressure",
        "structural_gap",
    ]
    return current.select(*columns).union(archived.select(*columns))
