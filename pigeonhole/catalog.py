"""Catalog of built-in queries: public functions that require only `(spark, data_dir)`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("jobs", "streaming", "quality", "reports", "models")


def _is_query(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def discover_queries() -> dict[str, QueryFunction]:
    """Return all query functions keyed by name, ordered by package and module."""
    queries = {}
    for package in (import_module(f"pigeonhole.{name}") for name in QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if func.__module__ == module.name and _is_query(func):
                    queries[name] = func
    return queries
