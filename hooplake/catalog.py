"""Query lookup by name. Each query is a function that takes a session and an input table directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.bronze",
    "plans.silver",
    "plans.audits",
    "plans.gold",
    "plans.reports",
    "plans.models",
    "plans.daily",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each listed package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"hooplake.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
