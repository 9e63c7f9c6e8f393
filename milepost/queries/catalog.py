"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from milepost import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir)` functions in the query modules, keyed by name."""
    names = [module_info.name for module_info in pkgutil.iter_modules(queries.__path__)]
    modules = [
        import_module(f"{queries.__name__}.{name}")
        for name in names
        if name != "inputs"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
