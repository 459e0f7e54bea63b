"""Handlers for the CLI subcommands."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from metrogauge.catalog import get_all_queries
from metrogauge.functions.columns import is_in_integers
from metrogauge.functions.prices import PriceIndex
from metrogauge.metrics.charts import chart_table, gap_matrix, pressure_matrix
from metrogauge.metrics.study import Study
from metrogauge.plans import (
    analysis,
    corrections,
    downloads,
    gate,
    lake,
    migration,
    permit_cache,
    request_runs,
)
from metrogauge.plans import backfill as late_rows
from metrogauge.plans import warehouse as setup
from metrogauge.plans.refresh import (
    PERMITS,
    WAGES,
    find_years_to_refresh,
    filter_to_study,
)
from metrogauge.plans.reload import reload_scope
from metrogauge.plans.staleness import find_stale_results
from metrogauge.plans.warehouse import Warehouse
from metrogauge.quality.published import find_inconsistent_metrics
from metrogauge.session import materialize
from metrogauge.sources import folders, permit_csv
from metrogauge.sources.dataset import PERIOD_NAMES, Dataset
from metrogauge.sources.folders import RawFiles
from metrogauge.sources.wage_columns import build_column_catalogue
from metrogauge.streaming import ingest, mart, monitors
from metrogauge.streaming.runner import StreamRunner, read_feed

# Chart name -> (mart table, measure column, matrix builder).
CHARTS = {
    "pressure": ("annual_metrics", "zoning_pressure", pressure_matrix),
    "gap": ("cumulative_metrics", "structural_gap", gap_matrix),
}

# Streaming job name -> (function, names of the arguments passed between the warehouse and the runner).
STREAMS = {
    "wage-files": (ingest.ingest_wage_folder, ["wage_folder", "files_per_batch"]),
    "corrections": (ingest.track_corrections, ["staged_permits"]),
    "annual-metrics": (
        mart.maintain_annual_metrics,
        ["study", "wage_rows", "permit_rows"],
    ),
    "ready-quarters": (monitors.announce_ready_quarters, ["wage_rows", "permit_rows"]),
    "arrivals": (monitors.monitor_arrivals, ["wage_rows"]),
    "permit-drops": (monitors.alert_on_permit_drops, ["permit_rows"]),
}


class UsageError(ValueError):
    """Raised when a command's options are missing or invalid."""


def _require_any(options: Namespace, *names: str) -> None:
    if not any(getattr(options, name) for name in names):
        raise UsageError(
            "Pass " + " or ".join(f"--{name.replace('_', '-')}" for name in names) + "."
        )


def _select_metros(warehouse: Warehouse, options: Namespace) -> DataFrame:
    metros = warehouse.metros()
    if options.codes:
        metros = metros.filter(is_in_integers("code", options.codes))
    if options.state:
        metros = metros.filter(metros["title"] == options.state)
    metros = materialize(metros)
    if metros.isEmpty():
        raise UsageError(
            f"No metro in {warehouse.root} matches. Has build-warehouse been run?"
        )
    return metros


def _load_study(warehouse: Warehouse, options: Namespace) -> Study:
    return _build_study(_select_metros(warehouse, options), options)


def _build_study(metros: DataFrame, options: Namespace) -> Study:
    base_year = options.base_year or options.years[:2][-1]
    price_index = _load_price_index(metros.sparkSession, options)
    return Study(
        metros, options.years, options.quarters, base_year, price_index, options.strict
    )


def _load_price_index(spark: SparkSession, options: Namespace) -> PriceIndex:
    if not options.price_index:
        return PriceIndex()
    cpi_df = spark.read.csv(
        options.price_index, "year bigint, cpi double", header=True, mode="FAILFAST"
    )
    return PriceIndex.from_table(cpi_df)


def _read_corrected_rows(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    wage_rows, permit_rows = analysis.read_source_rows(warehouse)
    return wage_rows, corrections.with_corrections(
        permit_rows, warehouse.permit_corrections.read()
    )


def _read_raw_files(spark: SparkSession, options: Namespace) -> RawFiles:
    return RawFiles.read(
        spark,
        getattr(options, "wage_folder", None),
        options.report_folder,
        options.sheet_folder,
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def build_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Load the metro list and create the result tables."""
    setup.build_warehouse(
        Warehouse(spark, options.warehouse),
        folders.read_metro_list(spark, options.metro_list),
    )


def take_over(spark: SparkSession, options: Namespace) -> None:
    """Import externally loaded rows into the lake and the permit cache."""
    _require_any(options, "dataset", "permit_csvs")
    warehouse = Warehouse(spark, options.warehouse)
    if options.dataset:
        dataset = Dataset(spark, options.dataset)
        late_rows.take_over(warehouse, dataset["wage_rows"], dataset["permit_rows"])
    if options.permit_csvs:
        permit_rows = permit_cache.to_permit_rows(
            permit_csv.read_permit_csvs(spark, options.permit_csvs)
        )
        late_rows.take_over(warehouse, None, permit_rows)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Ingest a dataset's late-arriving wage and permit rows and mark all affected years as stale."""
    dataset = Dataset(spark, options.data)
    late_rows.ingest_new_rows(
        Warehouse(spark, options.warehouse),
        dataset["wage_rows"],
        dataset["permit_rows"],
    )


def plan_downloads(spark: SparkSession, options: Namespace) -> None:
    """List the URL and name of every missing source file for a study."""
    warehouse = Warehouse(spark, options.warehouse)
    missing = downloads.find_missing_downloads(
        warehouse, _load_study(warehouse, options), _read_raw_files(spark, options)
    )
    _write_or_show(missing.orderBy("file_name"), options)


def load_wages(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of wage CSVs into the lake."""
    _require_any(options, "wage_folder")
    files = folders.read_wage_folder(spark, options.wage_folder)
    lake.load_lake(Warehouse(spark, options.warehouse), files, options.force)


def load_permits(spark: SparkSession, options: Namespace) -> None:
    """Load permit reports and spreadsheets into the permit cache."""
    _require_any(options, "report_folder", "sheet_folder")
    warehouse = Warehouse(spark, options.warehouse)
    raw_files = _read_raw_files(spark, options)
    permit_cache.load_permits(
        warehouse, raw_files.report_lines, raw_files.sheet_cells, options.force
    )
    permit_cache.record_unexported(warehouse, raw_files)


def reload(spark: SparkSession, options: Namespace) -> None:
    """Force a reload of the selected metros, years and months from new downloads, leaving other data unchanged."""
    _require_any(options, "wage_folder", "report_folder", "sheet_folder")
    warehouse = Warehouse(spark, options.warehouse)
    reload_scope(
        warehouse,
        _read_raw_files(spark, options),
        _select_metros(warehouse, options),
        options.years,
        options.months,
    )


def convert_permits(spark: SparkSession, options: Namespace) -> None:
    """Convert permit reports and spreadsheets to normalized monthly CSVs."""
    _require_any(options, "report_folder", "sheet_folder")
    raw_files = _read_raw_files(spark, options)
    if options.report_folder:
        permit_csv.convert_reports(raw_files.report_lines, f"{options.target}/reports")
    if options.sheet_folder:
        permit_csv.convert_sheets(raw_files.sheet_cells, f"{options.target}/sheets")


def analyze(spark: SparkSession, options: Namespace) -> None:
    """Load the raw folders, if any are given, then publish the pressure and gap metrics."""
    warehouse = Warehouse(spark, options.warehouse)
    study = _load_study(warehouse, options)
    if options.wage_folder or options.report_folder or options.sheet_folder:
        raw_files = _read_raw_files(spark, options)
        force = options.force
        analysis.analyze_files(
            warehouse,
            study,
            raw_files,
            force,
            force,
            options.rebuild,
            options.keep_stored,
        )
    elif options.keep_stored or options.force:
        _require_any(options, "wage_folder", "report_folder", "sheet_folder")
    else:
        analysis.analyze(
            warehouse, study, *analysis.read_source_rows(warehouse), options.rebuild
        )


def outdated(spark: SparkSession, options: Namespace) -> None:
    """List the years that analyze would refresh, with the reason for each."""
    warehouse = Warehouse(spark, options.warehouse)
    study = _load_study(warehouse, options)
    wages = find_years_to_refresh(
        WAGES, study, warehouse.annual_wages.read(), warehouse.stale_wages.read()
    )
    permits = find_years_to_refresh(
        PERMITS, study, warehouse.annual_permits.read(), warehouse.stale_permits.read()
    )
    gaps = filter_to_study(
        find_stale_results(warehouse).filter("cause = 'base'"), study
    )
    years_to_refresh = wages.selectExpr("'wages' AS series", "*").union(
        permits.selectExpr("'permits'", "*")
    )
    years_to_refresh = years_to_refresh.union(gaps.selectExpr("'gaps'", "*"))
    _write_or_show(years_to_refresh.orderBy("code", "year", "series"), options)


def audit(spark: SparkSession, options: Namespace) -> None:
    """List the published totals, pressures and gaps that are inconsistent with the other published tables."""
    tables = [
        table.read() for table in Warehouse(spark, options.warehouse).result_tables()
    ]
    _write_or_show(
        find_inconsistent_metrics(*tables, options.against_year).orderBy(
            "code", "year", "check_name"
        ),
        options,
    )


def catalogue(spark: SparkSession, options: Namespace) -> None:
    """Show the data type and yearly profile of every source column in the wage lake."""
    column_catalogue = build_column_catalogue(
        Warehouse(spark, options.warehouse).wage_lake.read()
    )
    _write_or_show(column_catalogue.orderBy("column_name", "year"), options)


def publish_checked(spark: SparkSession, options: Namespace) -> None:
    """Publish the pressure and gap metrics computed from complete data, and quarantine the rest."""
    warehouse = Warehouse(spark, options.warehouse)
    gate.publish_checked(
        warehouse, _load_study(warehouse, options), *_read_corrected_rows(warehouse)
    )


def run_requests(spark: SparkSession, options: Namespace) -> None:
    """Process a table of analyst requests, rejecting those with missing source data."""
    warehouse = Warehouse(spark, options.warehouse)
    requests = spark.read.parquet(options.requests)
    inputs = (
        requests,
        warehouse.metros(),
        *_read_corrected_rows(warehouse),
        _load_price_index(spark, options),
    )
    _write_or_show(request_runs.run_requests(warehouse, *inputs), options)


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate the stored results to a new version of the metro list."""
    warehouse = Warehouse(spark, options.warehouse)
    lines = folders.read_metro_list(spark, options.metro_list)
    study = _build_study(warehouse.metros(), options)
    _write_or_show(
        migration.migrate(
            warehouse, lines, study, *analysis.read_source_rows(warehouse)
        ),
        options,
    )


def correct(spark: SparkSession, options: Namespace) -> None:
    """Apply staged permit corrections to the published monthly data and all downstream tables."""
    staged_permits = spark.read.parquet(options.corrections).withColumnsRenamed(
        PERIOD_NAMES
    )
    corrections.correct_warehouse(Warehouse(spark, options.warehouse), staged_permits)


def chart(spark: SparkSession, options: Namespace) -> None:
    """Output chart data for a published measure, with one row per metro, or one row per year if codes are given."""
    warehouse = Warehouse(spark, options.warehouse)
    table, measure, build_matrix = CHARTS[options.measure]
    rows = filter_to_study(
        warehouse.tables[table].read(), _load_study(warehouse, options)
    )
    exact = options.measure == "gap"
    if options.codes:
        _write_or_show(chart_table(rows, measure, exact), options)
        return
    chart_rows = rows if exact else rows.dropna(subset=measure)
    years = sorted(year for (year,) in chart_rows.select("year").distinct().collect())
    _write_or_show(build_matrix(rows, years or options.years).orderBy("label"), options)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    warehouse = Warehouse(spark, options.warehouse)

    def resolve_argument(name: str) -> object:
        if name == "study":
            return _load_study(warehouse, options)
        if name in ("wage_folder", "files_per_batch"):
            _require_any(options, "wage_folder")
            return getattr(options, name)
        _require_any(options, "feeds")
        return read_feed(
            spark, name, f"{options.feeds}/{name}", options.files_per_batch
        )

    start_job, argument_names = STREAMS[options.job]
    runner = StreamRunner(f"{warehouse.root}/_progress/{options.job}", options.interval)
    start_job(
        warehouse, *map(resolve_argument, argument_names), runner
    ).awaitTermination()


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def status(spark: SparkSession, options: Namespace) -> None:
    """Show each stored table's version and row count."""
    for name, table in Warehouse(spark, options.warehouse).tables.items():
        if version := table.snapshot().version:
            print(f"{name}: version {version}, {table.read().count()} rows")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a dataset."""
    _write_or_show(get_all_queries()[options.query](spark, options.data), options)
