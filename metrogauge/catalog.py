"""Registry of built-in queries by name. Each query takes a SparkSession and a dataset directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("metrics", "sources", "plans", "quality", "history", "analytics", "models")


def discover_queries(*module_names: str) -> dict[str, Query]:
    """Return the functions in the given modules whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    return discover_queries(*(f"metrogauge.{package}.queries" for package in _PACKAGES))
