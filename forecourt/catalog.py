"""Find the ready-made queries by name, and the plain SQL that states what some of them return."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "ingest",
    "features",
    "plans",
    "operators",
    "quality",
    "reports",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module. All take a session and a folder of tables."""
    modules = [import_module(f"forecourt.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """The ``<query>.sql`` files beside the queries, by query name.

    Each states its query's result for the default reporting date in DuckDB's dialect, where nulls sort
    last. They are written to be evidently right rather than to scale, and the tests compare the two.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in sorted(
            resources.files(f"forecourt.{package}").iterdir(),
            key=lambda file: file.name,
        )
        if file.name.endswith(".sql")
    }
