"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To customise the output
path, years, states or models, call the underlying job or plan directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yieldframe.queries import counties, farms, inputs, states, streams


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (inputs, states, counties, farms, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
