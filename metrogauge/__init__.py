"""Spark jobs that compare wage growth with housing supply by metro area."""

from metrogauge.functions.prices import PriceIndex
from metrogauge.metrics.charts import chart_table
from metrogauge.metrics.marts import annual_metrics, cumulative_metrics
from metrogauge.metrics.metros import list_metros
from metrogauge.metrics.permits import build_permits
from metrogauge.metrics.study import Study
from metrogauge.metrics.wages import build_wages
from metrogauge.operators.checks import DataError
from metrogauge.plans.analysis import analyze, analyze_files
from metrogauge.plans.lake import load_lake
from metrogauge.plans.permit_cache import load_permits
from metrogauge.plans.warehouse import Warehouse, build_warehouse
from metrogauge.session import build_session
from metrogauge.sources.dataset import Dataset
from metrogauge.sources.folders import RawFiles

__all__ = [
    "DataError",
    "Dataset",
    "PriceIndex",
    "RawFiles",
    "Study",
    "Warehouse",
    "analyze",
    "analyze_files",
    "annual_metrics",
    "build_permits",
    "build_session",
    "build_wages",
    "build_warehouse",
    "chart_table",
    "cumulative_metrics",
    "list_metros",
    "load_lake",
    "load_permits",
]
