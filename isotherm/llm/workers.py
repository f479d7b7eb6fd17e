"""Share objects that are expensive to initialise across all tasks in a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class WorkerSingleton:
    """Broadcasts ``arguments`` and lazily calls ``factory`` with them once per worker.

    The arguments must be bounded in size. The object may cache results, but they must not depend
    on earlier inputs, since a retried task starts with a new instance.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
