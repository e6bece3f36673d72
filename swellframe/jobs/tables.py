"""Schemas and datasource definitions for the marine data service's tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swellframe.catalog.entries import CATALOG_COLUMNS
from swellframe.model.datasource import FEATURES, GRID, Datasource
from swellframe.session import new_work_folder
from swellframe.store import Store
from swellframe.streaming.batches import read_parquet_stream

# Fixed current time, so that job results are reproducible.
NOW = dt.datetime(2024, 3, 1)

GRID_CELL_KEYS = ["time_utc", "latitude", "longitude"]
DEPTH_CELL_KEYS = ["time_utc", "ensemble", "depth_m", "latitude", "longitude"]

SCHEMAS = {
    "observations": """obs_id bigint, station_id bigint, time_utc timestamp_ntz, received timestamp_ntz,
        longitude double, latitude double, hs double, u10 double, v10 double""",
    "stations": "station_id bigint, name string, category string, longitude double, latitude double",
    "wave_grid": """time_utc timestamp_ntz, latitude double, longitude double,
        hs double, tp_packed smallint, dp double, u10 double, v10 double""",
    "forecast_grid": """issued timestamp_ntz, step_no int, time_utc timestamp_ntz, latitude double, longitude double,
        hs double, u10 double, v10 double""",
    "depth_grid": """time_utc timestamp_ntz, ensemble int, depth_m double, latitude double, longitude double,
        temperature double, salinity double""",
    "survey_raster": "band int, northing double, easting double, packed smallint",
    "features": "feature_id bigint, layer string, geom string, props string",
    "tracks": """track_id bigint, platform string, points array<struct<longitude: double, latitude: double>>,
        times array<timestamp_ntz>, levels array<double>""",
    "datasources": ", ".join(
        f"{name} {data_type}" for name, data_type in CATALOG_COLUMNS.items()
    ),
    "write_requests": """request_id bigint, submitted timestamp_ntz, datasource_id string, verb string,
        name string, description string, tags array<string>, geom string, crs int,
        tstart timestamp_ntz, tend timestamp_ntz, pforecast string, driver string,
        payload array<struct<time_utc: timestamp_ntz, x: double, y: double, u10: double, v10: double>>""",
    "query_requests": "query_id bigint, submitted timestamp_ntz, workspace string, body string",
    "layer_requests": "query_id bigint, submitted timestamp_ntz, body string",
    "storage_objects": """object_name string, content_type string, size_bytes bigint, modified timestamp_ntz,
        body string""",
}

SURFACE_COORDINATES = {"t": "time_utc", "y": "latitude", "x": "longitude"}
READINGS_PROPERTIES = {
    "coordinates": SURFACE_COORDINATES | {"s": "station_id"},
    "row_id": "obs_id",
}

# The service does not accept user-submitted MultiPolygons.
FEATURE_SOURCE_PROPERTIES = {
    "container": FEATURES,
    "coordinates": {"g": "geom"},
    "row_id": "feature_id",
    "multipart": False,
}


def _packed_variable_schema(unpacked_name: str, offset: float) -> dict:
    return {
        "attrs": {
            "scale_factor": 0.01,
            "add_offset": offset,
            "_FillValue": -32768,
            "unpacked_name": unpacked_name,
        }
    }


_WAVE_VARIABLES = {
    "tp_packed": _packed_variable_schema("tp", 10),
    "dp": {
        "attrs": {"standard_name": "sea_surface_wave_from_direction", "units": "degree"}
    },
}

_DATASOURCES = {
    "observations": READINGS_PROPERTIES,
    "wave_grid": {
        "container": GRID,
        "coordinates": SURFACE_COORDINATES,
        "schema": {"data_vars": _WAVE_VARIABLES},
    },
    "forecast_grid": {
        "container": GRID,
        "coordinates": SURFACE_COORDINATES,
        "driver": "forecast_cycles",
        "args": {"issued": "issued"},
    },
    "depth_grid": {
        "container": GRID,
        "coordinates": SURFACE_COORDINATES | {"e": "ensemble", "z": "depth_m"},
    },
    "survey_raster": {
        "container": GRID,
        "coordinates": {"b": "band", "y": "northing", "x": "easting"},
        "schema": {
            "data_vars": {"packed": _packed_variable_schema("decoded", 100)},
            "attrs": {"crs": 2193},
        },
    },
    "features": FEATURE_SOURCE_PROPERTIES,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw Parquet table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(_path(data_dir, table_name))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table as a file stream using its declared schema."""
    return read_parquet_stream(spark, _path(data_dir, table_name), SCHEMAS[table_name])


def open_store(
    spark: SparkSession, data_dir: str, clock: Callable[[], dt.datetime] = lambda: NOW
) -> Store:
    """Create a store in the shared work directory and attach each data table as a datasource of the same name."""
    store = Store(spark, new_work_folder(spark, "store"), clock)
    for table_name, properties in _DATASOURCES.items():
        args = properties.get("args", {}) | {
            "path": _path(data_dir, table_name),
            "schema": SCHEMAS[table_name],
        }
        store.attach(
            Datasource(table_name, **{"driver": "files"} | properties | {"args": args})
        )
    return store


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
