"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A plan applies library functions to the tables in that directory, using standard parameters. A
streaming plan runs its job over the entire input in a new directory under ``spark.checkpoint.dir``
and returns the job's stored output. The ``*_sql`` modules contain independent reference
implementations in DuckDB SQL, which the tests compare the plans against.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

DOMAINS = ("words", "pages", "quakes", "market", "telemetry", "messaging")


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{domain}") for domain in DOMAINS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
