"""Infer a datasource's schema, coordinates, footprint and time range from its data."""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellframe.errors import WriteError
from swellframe.functions.geojson import bounds, parse_geometry
from swellframe.functions.positions import usable_position
from swellframe.functions.sql import quote
from swellframe.functions.times import as_utc
from swellframe.model.datasource import Datasource
from swellframe.model.geometry import Box, Geometry
from swellframe.model.times import EPOCH
from swellframe.operators.columns import with_columns
from swellframe.operators.reproject import reproject_geometry

# Sentinel value for an unknown footprint.
PLACEHOLDER_FOOTPRINT = Geometry("Point", (((0.0, 0.0),),))


def to_frame(spark: SparkSession, data: DataFrame | pd.DataFrame) -> DataFrame:
    """Convert to a Spark DataFrame. For pandas input, named indexes become columns and naive times are read as UTC."""
    if isinstance(data, DataFrame):
        return data
    if not isinstance(data, pd.DataFrame):
        raise WriteError(
            f"Data must be a Spark or a pandas DataFrame, not {type(data).__name__}"
        )
    data = data.reset_index(drop=not any(data.index.names))
    naive_columns = data.select_dtypes("datetime64").columns
    df = spark.createDataFrame(
        data.assign(
            **{name: data[name].dt.tz_localize("UTC") for name in naive_columns}
        )
    )
    return with_columns(
        df,
        {
            name: as_utc(quote(name), dtype)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        },
    )


def with_utc_time(df: DataFrame, coordinates: Mapping[str, str]) -> DataFrame:
    """Convert the time coordinate to UTC timestamps if it holds timezone-aware timestamps or dates."""
    name = coordinates.get("t")
    dtype = dict(df.dtypes).get(name)
    return (
        with_columns(df, {name: as_utc(quote(name), dtype)})
        if dtype in ("timestamp", "date")
        else df
    )


def with_schema(entry: Datasource, struct: StructType) -> Datasource:
    """Return the entry with its schema set from ``struct``, preserving the declared attributes of those columns."""
    declared = {**entry.schema["coords"], **entry.variables}
    coord_names = set(entry.coordinates.values())
    columns = {
        field.name: {
            **declared.get(field.name, {}),
            "dtype": field.dataType.simpleString(),
        }
        for field in struct
    }
    coords = {name: column for name, column in columns.items() if name in coord_names}
    schema = {
        "attrs": entry.attributes,
        "dims": {name: entry.schema["dims"].get(name) for name in coords},
        "coords": coords,
        "data_vars": {
            name: column for name, column in columns.items() if name not in coord_names
        },
    }
    return entry.changed(schema=schema)


def extent_metrics(entry: Datasource, df: DataFrame) -> dict[str, str]:
    """Build the aggregate expressions `with_extents` needs to infer missing extents. Invalid positions are ignored."""
    columns = {key: quote(name) for key, name in entry.coordinates.items()}
    metrics = {"n_rows": "count(1)"}
    if dict(df.dtypes).get(entry.coordinates.get("t")) == "timestamp_ntz":
        metrics |= {
            "tstart": f"string(min({columns['t']}))",
            "tend": f"string(max({columns['t']}))",
        }
    if entry.geom not in (None, PLACEHOLDER_FOOTPRINT):
        return metrics
    if "x" in columns and "y" in columns:
        is_valid = usable_position(columns["x"], columns["y"], entry.crs.is_geographic)
        bound_exprs = {
            bound: f"IF({is_valid}, double({columns[bound[0]]}), NULL)"
            for bound in Box._fields
        }
    elif entry.has_bounds:
        bound_exprs = {bound: bound for bound in Box._fields}
    elif "g" in columns:
        bound_exprs = bounds(
            f"{parse_geometry(columns['g'], entry.crs.is_geographic, entry.multipart)}.rings"
        )
    else:
        bound_exprs = {}
    return metrics | {
        bound: f"{bound[1:]}({expr})" for bound, expr in bound_exprs.items()
    }


def with_extents(
    spark: SparkSession, entry: Datasource, metrics: Mapping[str, Any], now: dt.datetime
) -> Datasource:
    """Return the entry with any missing footprint and time range filled in. A forecast horizon leaves the end open."""
    inferred: dict[str, Any] = {}
    if metrics.get("xmin") is not None:
        box = Geometry.of_box(Box(*(metrics[bound] for bound in Box._fields)))
        inferred["geom"] = reproject_geometry(spark, box, entry.crs, 4326)
    defaults = {"tstart": EPOCH} | (
        {} if entry.pforecast is not None else {"tend": now}
    )
    for name, default in defaults.items():
        if getattr(entry, name) is None:
            inferred[name] = metrics.get(name) or default
            if not metrics.get(name):
                warnings.warn(
                    f"Datasource {entry.id!r} has no times, so {name} is set to {default}",
                    stacklevel=2,
                )
    return entry.changed(**inferred)
