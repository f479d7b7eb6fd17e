"""Discover the queries whose only required input is a directory of landed tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from isotherm.plans.batch import queries as batch
from isotherm.plans.climate import queries as climate
from isotherm.plans.current import queries as current
from isotherm.plans.history import queries as history
from isotherm.plans.logs import queries as logs
from isotherm.plans.polls import queries as polls
from isotherm.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public DataFrame-returning functions in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (history, batch, climate, current, polls, logs, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }
