"""Registry of built-in queries: every public function in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "reports",
    "maintenance",
    "restaurants",
    "quality",
    "analytics",
    "estimates",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and an input directory and returns a DataFrame."""
    modules = (import_module(f"dishlake.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
