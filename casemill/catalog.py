"""Discover the named queries that each package exposes to the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "transforms",
    "plans",
    "quality",
    "reports",
    "chat",
    "streaming",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the package's ``queries`` module, keyed by name."""
    module = import_module(f"casemill.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries. Each takes a SparkSession and an input data directory."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
