"""Registry of named queries, discovered from the library's ``query_<name>(spark, root)`` functions."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("analytics", "audits", "models", "operators", "plans")
_QUERY_PREFIX = "query_"


def named_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in alphabetical order."""
    queries = {}
    for package in (importlib.import_module(f"skyledger.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if name.startswith(_QUERY_PREFIX):
                    queries[name.removeprefix(_QUERY_PREFIX)] = function
    return dict(sorted(queries.items()))
