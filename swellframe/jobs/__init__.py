"""Built-in jobs for the tables of a marine data service.

Each job takes a Spark session and the directory containing the tables, and returns a DataFrame. Jobs that write
output use a new directory under the session's shared directory. The ``*_sql`` modules compute the same results in
DuckDB SQL as an independent check.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "selections",
    "statistics",
    "interpolation",
    "analysis",
    "geometry",
    "catalog",
    "write_log",
    "queries",
    "storing",
    "streams",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. A job is a public function in this package that takes ``(spark, data_dir)``."""
    members = (
        member
        for name in _MODULES
        for member in vars(import_module(f"{__name__}.{name}")).items()
    )
    return {
        name: value
        for name, value in members
        if isfunction(value)
        and name[0] != "_"
        and list(signature(value).parameters) == ["spark", "data_dir"]
    }
