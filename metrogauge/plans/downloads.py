"""Determine which source files still need to be downloaded. Downloading is left to other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.defaults import QUARTERS
from metrogauge.functions import file_names
from metrogauge.functions.columns import bigint_array, is_in_integers
from metrogauge.functions.periods import YEAR_MONTH
from metrogauge.metrics.study import Study
from metrogauge.operators.keyed import anti_join
from metrogauge.operators.panel import build_metro_year_grid
from metrogauge.plans.warehouse import Warehouse
from metrogauge.session import materialize
from metrogauge.sources.folders import RawFiles


def get_required_wage_files(
    keys: DataFrame, quarters: Sequence[int] = QUARTERS
) -> DataFrame:
    """Return the ``area_id``, ``remote_path`` and ``file_name`` for each ``code``, ``year`` and ``quarter``.

    ``remote_path`` is relative to ``file_names.WAGE_URL``.
    """
    file_columns = {
        "remote_path": file_names.wage_remote_path("area_id", "year", "quarter"),
        "file_name": file_names.wage_file_name("area_id", "year", "quarter"),
    }
    periods = keys.filter("code >= 0 AND year >= 0").withColumn(
        "quarter", F.explode(bigint_array(quarters))
    )
    return periods.select(
        "code", "year", "quarter", file_names.area_id().alias("area_id")
    ).withColumns(file_columns)


def plan_wage_downloads(
    keys: DataFrame, wage_rows: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return the required wage files for all quarters, each with a status of loaded, landed or missing."""
    quarter_key = ["code", "year", "quarter"]
    loaded = wage_rows.selectExpr(
        "cbsa_code AS code", "year", "quarter", "true AS loaded"
    ).distinct()
    required = (
        get_required_wage_files(keys)
        .join(loaded, quarter_key, "left")
        .join(landed.selectExpr("file_name", "true AS landed"), "file_name", "left")
    )
    status = "CASE WHEN loaded THEN 'loaded' WHEN landed THEN 'landed' ELSE 'missing' END AS status"
    return required.selectExpr(
        *quarter_key, "area_id", "remote_path", "file_name", status
    )


def plan_permit_downloads(
    first_month: int,
    last_month: int,
    permit_rows: DataFrame,
    report_lines: DataFrame,
    sheet_cells: DataFrame,
) -> DataFrame:
    """Return the permit file and its status (cached, landed or missing) for each month in an inclusive YYYYMM range.

    ``remote_path`` is relative to ``file_names.PERMIT_URL``. A month may be split across several landed files.
    """
    if first_month < file_names.FIRST_REPORT_MONTH:
        raise ValueError(
            f"Permit files before {file_names.FIRST_REPORT_MONTH} are not supported."
        )
    month_range = permit_rows.sparkSession.range(
        first_month, last_month + 1, numPartitions=1
    )
    months = month_range.selectExpr("id DIV 100 AS year", "id % 100 AS month").filter(
        "month BETWEEN 1 AND 12"
    )
    file_columns = {
        "file_format": file_names.permit_format(YEAR_MONTH),
        "remote_path": file_names.permit_remote_path(YEAR_MONTH),
        "landed_name": file_names.permit_local_file_name(YEAR_MONTH),
        "csv_name": file_names.permit_csv_name("year", "month"),
    }
    files = report_lines.selectExpr("'txt' AS file_format", "file_path").union(
        sheet_cells.selectExpr("'xls'", "file_path")
    )
    landed = (
        files.distinct()
        .groupBy(
            "file_format", F.expr("substring_index(file_path, '/', -1) AS landed_name")
        )
        .agg(F.expr("count(*) AS landed_files"))
    )
    cached = permit_rows.selectExpr("year", "month", "true AS cached").distinct()
    status = "CASE WHEN cached THEN 'cached' WHEN landed_files > 0 THEN 'landed' ELSE 'missing' END AS status"
    return (
        months.withColumns(file_columns)
        .join(landed, ["file_format", "landed_name"], "left")
        .join(cached, ["year", "month"], "left")
        .selectExpr(
            "year",
            "month",
            *file_columns,
            "coalesce(landed_files, 0) AS landed_files",
            status,
        )
    )


def find_missing_downloads(
    warehouse: Warehouse, study: Study, raw_files: RawFiles
) -> DataFrame:
    """Return the ``url`` and target ``file_name`` of every source file the study needs that has not landed.

    The wage folder is checked only for the study's files that are missing from the lake, regardless of folder size.
    """
    loaded = warehouse.wage_lake.read(year=study.years).withColumnRenamed(
        "cbsa_code", "code"
    )
    required = get_required_wage_files(
        build_metro_year_grid(study.metros, study.years), study.quarters
    )
    unloaded = materialize(anti_join(required, loaded, ["code", "year", "quarter"]))
    wages = anti_join(unloaded, raw_files.landed_wage_files(unloaded), ["file_name"])

    month_bounds = min(study.months()), max(study.months())
    permits = plan_permit_downloads(
        *month_bounds, warehouse.permit_cache.read(), *raw_files.permit_paths()
    )
    permits = permits.filter(is_in_integers("year", study.years)).filter(
        "status = 'missing'"
    )
    return wages.selectExpr(
        f"'{file_names.WAGE_URL}' || remote_path AS url", "file_name"
    ).union(
        permits.selectExpr(f"'{file_names.PERMIT_URL}' || remote_path", "landed_name")
    )
