"""Query registry used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "cleaning",
    "quality",
    "kpis",
    "dashboard",
    "analysis",
    "incremental",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules by name. Each takes a SparkSession and a data directory."""
    modules = (
        import_module(f"tallystar.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
