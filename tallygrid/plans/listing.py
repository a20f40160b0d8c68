"""Discovery of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans import graphs, keyed, matrices, quality, staff, trips


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that require only ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in (keyed, staff, quality, trips, matrices, graphs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _required_parameters(function) == ["spark", "folder"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
