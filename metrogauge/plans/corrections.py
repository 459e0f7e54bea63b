"""Apply staged corrections of monthly permit totals to stored tables.

Corrections arrive in numbered batches, and ``stage_id`` orders the rows within a batch. A null total retracts
the value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.functions.arithmetic import percent_change
from metrogauge.functions.columns import columns
from metrogauge.functions.periods import QUARTER_OF_MONTH
from metrogauge.functions.windows import BY_YEAR
from metrogauge.metrics.marts import (
    compute_pressure_from_totals,
    with_gap,
    with_pressure,
)
from metrogauge.operators.checks import require_columns
from metrogauge.operators.keyed import last_per_key, anti_join
from metrogauge.operators.panel import METRO_MONTH_KEY, METRO_YEAR_KEY
from metrogauge.operators.skew import salted_join
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize
from metrogauge.sources.table import Table

PUBLISHED_KEY = ["code", "year", "quarter", "month"]
STAGING_ORDER = ["batch_no", "stage_id"]


def get_monthly_store(spark: SparkSession, path: str) -> Table:
    """Return a permit table keyed by metro and month. Its schema evolves to include new columns on merge."""
    schema = "code bigint, year bigint, month bigint, area string, total_permits bigint, coverage_pct double"
    return Table(
        spark, path, f"{schema}, row_no bigint", METRO_MONTH_KEY, ["year"], ["row_no"]
    )


def add_permit_rows(store: Table, permit_rows: DataFrame) -> None:
    """Append source rows to the monthly store. The next merge deduplicates each month, keeping the file's last row."""
    rows = permit_rows.withColumnsRenamed(
        {"cbsa": "code", "metro_name": "area", "total_units": "total_permits"}
    )
    store.append(rows.filter("code IS NOT NULL"))


def merge_corrections(store: Table, staged: DataFrame) -> None:
    """Upsert corrections into the monthly store, keeping the latest staged row per metro and month."""
    order = f"struct({', '.join(STAGING_ORDER)}) AS position"
    store.upsert(
        staged.selectExpr(*METRO_MONTH_KEY, "area", "total_permits", "stage_id", order),
        sequence="position",
    )


def get_latest_batch_rows(staged: DataFrame) -> DataFrame:
    """Return each key's rows from its latest batch, which is equivalent to applying the batches in order."""
    latest_batches = staged.groupBy(*PUBLISHED_KEY).agg(
        F.expr("max(batch_no) AS batch_no")
    )
    rows = salted_join(
        staged, latest_batches, [*PUBLISHED_KEY, "batch_no"], ["stage_id"], "left_semi"
    )
    return rows.select("area", *PUBLISHED_KEY, "total_permits", "batch_no")


def apply_batches(published: Table, staged: DataFrame) -> None:
    """Apply any number of batches, including replayed ones, to the published monthly table in a single commit."""
    published.create_if_absent()
    published.replace_keys(get_latest_batch_rows(staged))


def corrected_months(monthly_permits: DataFrame, staged: DataFrame) -> DataFrame:
    """Return all months of the metro-years that have a correction.

    Corrected months take the total, ``batch_no`` and ``stage_id`` of their latest correction.
    """
    latest = last_per_key(
        staged, METRO_MONTH_KEY, STAGING_ORDER, ["total_permits", *STAGING_ORDER]
    )
    # Collect into a map (at most twelve entries) so one join both filters the years and attaches their corrections.
    map_entry = "struct(month, struct(total_permits, batch_no, stage_id))"
    month_map = F.expr(f"map_from_entries(collect_list({map_entry})) AS staged")
    corrections_by_year = (
        latest.filter("month BETWEEN 1 AND 12").groupBy(*METRO_YEAR_KEY).agg(month_map)
    )
    return (
        monthly_permits.join(corrections_by_year, METRO_YEAR_KEY)
        .selectExpr("*", "try_element_at(staged, month) AS correction")
        .selectExpr(
            "area",
            *METRO_MONTH_KEY,
            "IF(correction IS NULL, total_permits, correction.total_permits) AS total_permits",
            "correction.batch_no",
            "correction.stage_id",
        )
    )


def compute_corrected_totals(months: DataFrame) -> DataFrame:
    """Aggregate the output of ``corrected_months`` into annual totals and counts of corrected months."""
    aggs = columns(
        "count(batch_no) AS corrected_months",
        "double(coalesce(sum(total_permits), 0)) AS total_permits",
    )
    return months.groupBy(*METRO_YEAR_KEY).agg(*aggs).filter("corrected_months > 0")


def revise_mart(mart: Table, revised: DataFrame) -> DataFrame:
    """Update the annual mart with revised totals and return the updated rows.

    ``revised`` has ``code``, ``year`` and any of the mart's three totals; a null keeps the stored value.
    Only the revised years and the year after each, whose growth also changes, are rewritten.
    """
    total_columns = [
        name
        for name in ("total_wages", "real_total_wages", "total_permits")
        if name in revised.columns
    ]
    updates = revised.selectExpr(
        *METRO_YEAR_KEY, f"struct({', '.join(total_columns)}) AS new"
    )
    rows = (
        mart.read()
        .join(revised.select("code").distinct(), "code", "left_semi")
        .join(updates, METRO_YEAR_KEY, "left")
        .withColumns(
            {name: F.expr(f"coalesce(new.{name}, {name})") for name in total_columns}
        )
    )
    cause = f"coalesce(new, lag(new) {BY_YEAR}) AS cause"
    return mart.replace_keys(
        compute_pressure_from_totals(rows)
        .selectExpr("*", cause)
        .filter("cause IS NOT NULL")
    )


def correct_mart(
    mart: Table, monthly_permits: DataFrame, staged: DataFrame
) -> DataFrame:
    """Apply corrections to the annual mart and return its permits and pressure before and after."""
    before = mart.read().selectExpr(
        *METRO_YEAR_KEY,
        "total_permits AS old_total_permits",
        "zoning_pressure AS old_zoning_pressure",
    )
    revised = materialize(
        compute_corrected_totals(corrected_months(monthly_permits, staged))
    )
    revise_mart(mart, revised)
    permit_columns = [
        "corrected_months",
        "old_total_permits",
        "total_permits",
        "change_permit",
    ]
    return (
        mart.read()
        .join(before, METRO_YEAR_KEY)
        .join(
            revised.select(*METRO_YEAR_KEY, "corrected_months"), METRO_YEAR_KEY, "left"
        )
        .fillna(0, "corrected_months")
        .select(
            *METRO_YEAR_KEY, *permit_columns, "old_zoning_pressure", "zoning_pressure"
        )
    )


def revise_gaps(mart: Table, revised: DataFrame) -> None:
    """Update the gap mart with revised annual ``total_permits``, preserving each row's published base year.

    Only rows whose year or base year is in ``revised`` are rewritten.
    """
    year_totals = revised.selectExpr(*METRO_YEAR_KEY, "total_permits AS new_total")
    base_totals = revised.selectExpr(
        "code", "year AS base_year", "total_permits AS new_base"
    )
    rows = (
        mart.read()
        .join(year_totals, METRO_YEAR_KEY, "left")
        .join(base_totals, ["code", "base_year"], "left")
    )
    updates = {
        "total_permits": F.coalesce("new_total", "total_permits"),
        "base_permits": F.coalesce("new_base", "base_permits"),
    }
    mart.replace_keys(
        with_gap(
            rows.filter("coalesce(new_total, new_base) IS NOT NULL").withColumns(
                updates
            )
        )
    )


def correct_gaps(
    mart: Table, monthly_permits: DataFrame, staged: DataFrame
) -> DataFrame:
    """Apply corrections to the gap mart and return its permits and gaps before and after."""
    before = mart.read().selectExpr(
        *METRO_YEAR_KEY,
        "total_permits AS old_total_permits",
        "structural_gap AS old_structural_gap",
    )
    revised = materialize(
        compute_corrected_totals(corrected_months(monthly_permits, staged))
    )
    revise_gaps(mart, revised)
    permit_columns = [
        "old_total_permits",
        "total_permits",
        "base_permits",
        "cumul_permit_index",
    ]
    return (
        mart.read()
        .join(before, METRO_YEAR_KEY)
        .join(
            revised.select(*METRO_YEAR_KEY, "corrected_months"), METRO_YEAR_KEY, "left"
        )
        .join(
            revised.selectExpr("code", "year AS base_year", "true AS base_corrected"),
            ["code", "base_year"],
            "left",
        )
        .fillna({"corrected_months": 0, "base_corrected": False})
        .select(
            *METRO_YEAR_KEY,
            "corrected_months",
            "base_corrected",
            *permit_columns,
            "old_structural_gap",
            "structural_gap",
        )
    )


def revise_store(store: Table, revised: DataFrame) -> DataFrame:
    """Update the permit store with revised annual ``total_permits`` and return the updated rows.

    Rewrites the ``revised`` years and the years whose growth is computed against them. ``compared_year`` is preserved.
    """
    rows = (
        store.read()
        .join(revised.select("code").distinct(), "code", "left_semi")
        .join(
            revised.selectExpr(*METRO_YEAR_KEY, "total_permits AS new_total"),
            METRO_YEAR_KEY,
            "left",
        )
        .withColumn("total_permits", F.coalesce("new_total", "total_permits"))
    )
    earlier = rows.selectExpr(
        "code",
        "year AS compared_year",
        "total_permits AS earlier",
        "new_total AS new_earlier",
    )
    joined = rows.join(earlier, ["code", "compared_year"], "left")
    affected = joined.filter("coalesce(new_total, new_earlier) IS NOT NULL")
    return store.replace_keys(
        affected.withColumn("change_permit", percent_change("total_permits", "earlier"))
    )


def correct_warehouse(warehouse: Warehouse, staged: DataFrame) -> None:
    """Apply corrections to the published months and propagate them to the annual store and both marts.

    Corrections for unpublished months are ignored. The rest are recorded, so they survive a rebuild of the metro
    from its sources and take precedence over older corrections that arrive late. Every step is idempotent, so an
    interrupted run can safely be retried.
    """
    staged_months = staged.select(*METRO_MONTH_KEY).distinct()
    recorded = warehouse.permit_corrections.read().join(
        staged_months, METRO_MONTH_KEY, "left_semi"
    )
    candidates = staged.select(*recorded.columns).union(recorded)
    months = materialize(corrected_months(warehouse.permits_metrics.read(), candidates))
    totals = materialize(compute_corrected_totals(months))
    corrected_rows = months.filter("batch_no IS NOT NULL").selectExpr(
        "*", f"{QUARTER_OF_MONTH} AS quarter"
    )
    warehouse.permit_corrections.replace_keys(corrected_rows)
    warehouse.permits_metrics.replace_keys(corrected_rows)

    def revise_pressure(mart: Table) -> None:
        stored = revise_store(warehouse.annual_permits, totals).select(
            *METRO_YEAR_KEY, "total_permits", "change_permit"
        )
        mart.replace_keys(
            with_pressure(
                mart.read()
                .drop("total_permits", "change_permit")
                .join(stored, METRO_YEAR_KEY)
            )
        )
        if not (published_only := anti_join(totals, stored, METRO_YEAR_KEY)).isEmpty():
            revise_mart(mart, published_only)

    run_concurrently(
        warehouse.spark,
        lambda: revise_pressure(warehouse.annual_metrics),
        lambda: revise_gaps(warehouse.cumulative_metrics, totals),
    )


def with_corrections(permit_rows: DataFrame, recorded: DataFrame) -> DataFrame:
    """Union source rows with ``recorded`` corrections, which get the lowest ``row_no`` so deduplication keeps them."""
    min_row_no = f"{-(2**63)}L AS row_no"
    corrections = recorded.selectExpr(
        "code AS cbsa", "year", "month", min_row_no, "total_permits AS total_units"
    )
    require_columns(permit_rows, corrections.columns, "permit rows")
    return permit_rows.unionByName(corrections, allowMissingColumns=True)


def with_staging_batches(months: DataFrame, recorded: DataFrame) -> DataFrame:
    """Add the ``batch_no`` of each month's ``recorded`` correction, or 0 if it has none."""
    return months.join(
        recorded.select(*METRO_MONTH_KEY, "batch_no"), METRO_MONTH_KEY, "left"
    ).fillna(0, "batch_no")
