"""Batch jobs that run on a full dataset.

Each job creates a temporary warehouse in shared scratch storage, seeds it with the dataset's loaded rows,
runs and returns the stored result. This provides a dry run without modifying production tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metrogauge.defaults import BASE_YEAR
from metrogauge.functions.file_names import FIRST_REPORT_MONTH
from metrogauge.metrics import marts, permits, wages
from metrogauge.metrics import queries as metric_queries
from metrogauge.metrics.metros import get_metros_with_most_common_title
from metrogauge.metrics.permits import AREA_MONTH_KEY
from metrogauge.metrics.requests import get_requested_keys
from metrogauge.plans import (
    analysis,
    corrections,
    downloads,
    gate,
    lake,
    migration,
    permit_cache,
    reload,
    request_runs,
)
from metrogauge.plans import warehouse as setup
from metrogauge.plans.publish import (
    as_published,
    build_gap_rows,
    build_published_overview,
)
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import run_concurrently, materialize, scratch_folder
from metrogauge.sources.dataset import Dataset
from metrogauge.sources.folders import RawFiles
from metrogauge.sources.wage_columns import build_column_catalogue
from metrogauge.sources.wage_files import FILE_KEY

LAST_PLANNED_MONTH = 202512


def create_loaded_warehouse(data: Dataset) -> tuple[Warehouse, RawFiles]:
    """Seed a temporary warehouse's lake and cache from the dataset, and return it with the dataset's raw files."""
    warehouse = Warehouse.temporary(data.spark)
    run_concurrently(
        data.spark,
        lambda: lake.import_wage_rows(warehouse.wage_lake, data["wage_rows"]),
        lambda: permit_cache.import_permit_rows(
            warehouse.permit_cache, data["permit_rows"]
        ),
    )
    return warehouse, RawFiles(
        data["wage_files"], data["permit_report_lines"], data["permit_sheet_rows"]
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metro list, create the result tables, and return the metro dimension."""
    warehouse = Warehouse.temporary(spark)
    setup.build_warehouse(warehouse, Dataset(spark, data_dir)["metro_list_lines"])
    return warehouse.dim_metro.read()


def raw_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of landed wage files, with the metro and quarter parsed from each file name."""
    warehouse = Warehouse.temporary(spark)
    lake.replace_manifest(warehouse, Dataset(spark, data_dir)["wage_files"])
    return warehouse.wage_manifest.read()


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new wage files into the lake and return each file's load status."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    lake.import_wage_rows(warehouse.wage_lake, data["wage_rows"])
    load_result = lake.load_lake(warehouse, data["wage_files"])
    file_summary = lake.with_partition_summary(
        load_result.outcomes, warehouse.wage_lake.read()
    )
    return file_summary.select(
        "file_name", *FILE_KEY, "status", "lake_rows", "total_wages"
    )


def lake_forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force-reload all readable wage files into the lake and return a per-partition diff."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    lake.import_wage_rows(warehouse.wage_lake, data["wage_rows"])
    old_lake = warehouse.wage_lake.read()
    load_result = lake.load_lake(warehouse, data["wage_files"], force=True)
    return lake.diff_partitions(old_lake, warehouse.wage_lake.read(), load_result)


def typed_wage_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wage files into an empty lake with one typed column per header, and profile each column by year."""
    warehouse = Warehouse.temporary(spark)
    lake.load_lake(warehouse, Dataset(spark, data_dir)["wage_files"])
    return build_column_catalogue(warehouse.wage_lake.read())


def permit_era_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uncached permit months and return the full monthly history."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    permit_cache.import_permit_rows(warehouse.permit_cache, data["permit_rows"])
    permit_cache.load_permits(
        warehouse, data["permit_report_lines"], data["permit_sheet_rows"]
    )
    history = permit_cache.build_permit_history(warehouse.permit_cache.read())
    return history.selectExpr(
        *AREA_MONTH_KEY,
        "source",
        "nullif(trim(metro_name), '') AS name",
        "total_units AS total_permits"
    )


def permit_forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the permit cache from the raw files and compare the old and new totals."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    permit_cache.import_permit_rows(warehouse.permit_cache, data["permit_rows"])
    old_cache = warehouse.permit_cache.read()
    permit_cache.load_permits(
        warehouse, data["permit_report_lines"], data["permit_sheet_rows"], force=True
    )
    return permit_cache.compare_permit_totals(old_cache, warehouse.permit_cache.read())


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the raw files and return the published zoning pressure and structural gap.

    Loaded wage quarters are kept. The raw permit files are a newer release, so they overwrite the cache.
    """
    data = Dataset(spark, data_dir)
    warehouse, raw_files = create_loaded_warehouse(data)
    analysis.analyze_files(
        warehouse,
        metric_queries.build_default_study(data),
        raw_files,
        force_permits=True,
    )
    return build_published_overview(warehouse)


def strict_analysis_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requests from the raw files, reject those with missing source data, and return a summary of each."""
    data = Dataset(spark, data_dir)
    warehouse, raw_files = create_loaded_warehouse(data)
    run_concurrently(
        spark,
        lambda: lake.load_lake(warehouse, raw_files.wage_files),
        lambda: permit_cache.load_permits(
            warehouse, raw_files.report_lines, raw_files.sheet_cells, force=True
        ),
    )
    sources = warehouse.wage_lake.read(), permit_cache.build_permit_history(
        warehouse.permit_cache.read()
    )
    return request_runs.run_requests(
        warehouse, data["run_requests"], data["metros"], *sources, data.prices()
    )


def scoped_forced_reload(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Force-reload ``years`` for the state with the most metros, and compare all stored totals before and after."""
    data = Dataset(spark, data_dir)
    warehouse, raw_files = create_loaded_warehouse(data)
    result = reload.reload_scope(
        warehouse, raw_files, get_metros_with_most_common_title(data["metros"]), years
    )
    return reload.build_reload_report(warehouse, result)


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish zoning pressure and structural gap, quarantining values derived from missing periods or zero totals."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    gate.publish_checked(
        warehouse,
        metric_queries.build_default_study(data),
        data["wage_rows"],
        data["permit_rows"],
    )
    return gate.build_quality_overview(warehouse)


def metro_list_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the current results to the next edition of the metro list, and report on the marts and archive."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    study = metric_queries.build_default_study(data)
    sources = (data["wage_rows"], data["permit_rows"])
    warehouse.dim_metro.overwrite(study.metros.selectExpr("*", "0 AS line_no"))
    analysis.analyze(warehouse, study, *sources)
    changes = migration.migrate(warehouse, data["metro_list_lines"], study, *sources)
    return migration.build_migration_report(warehouse, changes)


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged corrections into a monthly permit store, keeping the last row for each month."""
    data = Dataset(spark, data_dir)
    store = corrections.get_monthly_store(
        spark, scratch_folder(spark, "monthly-permits")
    )
    corrections.add_permit_rows(store, data["permit_rows"])
    corrections.merge_corrections(store, data["staged_permits"])
    return store.read().drop("row_no")


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batches to the published monthly permits, replacing rows by key, and return the result."""
    mart = Warehouse.temporary(spark).permits_metrics
    mart.replace_keys(as_published(metric_queries.monthly_permits(spark, data_dir)))
    corrections.apply_batches(mart, Dataset(spark, data_dir)["staged_permits"])
    return mart.read()


def corrected_annual_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permits and zoning pressure from the annual mart, before and after the staged corrections."""
    data = Dataset(spark, data_dir)
    mart = Warehouse.temporary(spark).annual_metrics
    panel = materialize(metric_queries.permit_panel(data))
    annual_wages = wages.annual_wages(
        metric_queries.build_wage_panel(data), data.prices()
    )
    mart.replace_keys(
        marts.compute_study_metrics(annual_wages, permits.annual_permits(panel))
    )
    return corrections.correct_mart(
        mart, permits.monthly_permits(panel), data["staged_permits"]
    )


def corrected_cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permits and gaps from the structural gap mart, before and after the staged corrections."""
    data = Dataset(spark, data_dir)
    mart = Warehouse.temporary(spark).cumulative_metrics
    panel = materialize(metric_queries.permit_panel(data))
    annual_wages = wages.annual_wages(
        metric_queries.build_wage_panel(data), data.prices()
    )
    mart.replace_keys(
        build_gap_rows(annual_wages, permits.annual_permits(panel), BASE_YEAR)
    )
    return corrections.correct_gaps(
        mart, permits.monthly_permits(panel), data["staged_permits"]
    )


def wage_source_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wage file for each requested metro and quarter, and whether it still needs to be downloaded."""
    data = Dataset(spark, data_dir)
    keys = get_requested_keys(data["run_requests"], data["metros"])
    return downloads.plan_wage_downloads(keys, data["wage_rows"], data["wage_files"])


def permit_source_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permit file for each published month, and whether it still needs to be downloaded."""
    data = Dataset(spark, data_dir)
    existing_sources = (
        data["permit_rows"],
        data["permit_report_lines"],
        data["permit_sheet_rows"],
    )
    return downloads.plan_permit_downloads(
        FIRST_REPORT_MONTH, LAST_PLANNED_MONTH, *existing_sources
    )
