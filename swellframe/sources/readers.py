"""Readers for datasources whose files are external to a store. An entry's ``driver`` selects its reader."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swellframe.errors import QueryError
from swellframe.functions.sql import quote, in_range
from swellframe.model.datasource import Datasource
from swellframe.model.times import to_utc
from swellframe.operators.aggregate import get_latest_records

Reader = Callable[[SparkSession, Datasource, Mapping[str, Any]], DataFrame]


def read_files(
    spark: SparkSession, entry: Datasource, parameters: Mapping[str, Any]
) -> DataFrame:
    """Read files in any format that Spark supports.

    The entry's ``args`` specify the ``path``, where ``$name`` is a placeholder for an access parameter, and optionally
    the ``format`` (Parquet by default), the ``schema`` and reader ``options``.
    """
    if unsafe := [
        name
        for name, value in parameters.items()
        if "/" in str(value) or ".." in str(value)
    ]:
        raise QueryError(
            f"The parameters {unsafe} would lead out of the datasource's folder"
        )
    reader = (
        spark.read.schema(entry.args["schema"])
        if "schema" in entry.args
        else spark.read
    )
    path = Template(entry.args["path"]).safe_substitute(parameters)
    return reader.load(
        path,
        format=entry.args.get("format", "parquet"),
        **entry.args.get("options", {}),
    )


def read_forecast_cycles(
    spark: SparkSession, entry: Datasource, parameters: Mapping[str, Any]
) -> DataFrame:
    """Read overlapping forecast cycles as one grid, keeping the most recently issued record for each cell.

    ``args["issued"]`` names the issue time column. The ``as_of`` parameter excludes cycles issued after that time.
    """
    issued = entry.args["issued"]
    as_of = parameters.get("as_of")
    cycles = read_files(spark, entry, parameters).where(
        in_range(quote(issued), None, as_of and to_utc(as_of))
    )
    return get_latest_records(cycles, list(entry.coordinates.values()), issued)


READERS: dict[str, Reader] = {
    "files": read_files,
    "forecast_cycles": read_forecast_cycles,
}
