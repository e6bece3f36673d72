"""Jobs that subset a datasource, load it in full, or derive variables from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.sql import in_range
from swellframe.jobs.tables import GRID_CELL_KEYS, NOW, open_store
from swellframe.model.geometry import Geometry
from swellframe.operators.columns import explode_by_conditions

_READING_COLUMNS = ["obs_id", "station_id", "time_utc", "longitude", "latitude", "hs"]

STUDY_AREA = [(168, -46), (190, -44), (194, -34), (180, -38), (170, -34)]
STUDY_AREA_HOLE = [(178, -43), (184, -43), (184, -40), (178, -40)]


def select_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select temperature at the listed ensemble members and depths, casting each filter value to its column's type."""
    coord_filters = [
        {"coord": "ensemble", "values": ["0", 2, 7]},
        {"coord": "depth_m", "values": [10, 50.0, 10, 75]},
    ]
    return open_store(spark, data_dir).query(
        datasource="depth_grid", variables=["temperature"], coordfilter=coord_filters
    )


def relative_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select readings from 36 hours before `NOW` to 6 hours after it."""
    time_filter = {"times": ["-P1DT12H", "PT6H"]}
    readings = open_store(spark, data_dir).query(
        datasource="observations", timefilter=time_filter, now=NOW
    )
    return readings.select("obs_id", "station_id", "time_utc", "hs", "u10", "v10")


def level_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells at depths of 7.5 to 20 m (range 1) and 200 m or more (range 2) in a single scan."""
    cells = open_store(spark, data_dir).query(datasource="depth_grid")
    return explode_by_conditions(
        cells,
        [in_range("depth_m", 7.5, 20.0), in_range("depth_m", 200.0, None)],
        "range_no",
    )


def observations_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select readings in a bounding box that crosses the antimeridian, regardless of their longitude convention."""
    readings = open_store(spark, data_dir).query(
        datasource="observations", geofilter={"geom": [175, -45, -170, -35]}
    )
    return readings.select(*_READING_COLUMNS)


def observations_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select readings in a concave study area with a hole, including those on any boundary."""
    geo_filter = {
        "type": "feature",
        "geom": Geometry.polygon(STUDY_AREA, STUDY_AREA_HOLE),
    }
    return (
        open_store(spark, data_dir)
        .query(datasource="observations", geofilter=geo_filter)
        .select(*_READING_COLUMNS)
    )


def load_grid_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full wave grid, decoded to physical units using the attributes in its catalog entry."""
    return open_store(spark, data_dir).load_datasource("wave_grid")


def load_forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest forecast for each cell as of 2024-03-05, using the datasource's ``as_of`` parameter."""
    forecast = open_store(spark, data_dir).dataset(
        "forecast_grid", parameters={"as_of": "2024-03-05"}
    )
    return forecast.frame.select(*GRID_CELL_KEYS, "issued", "hs", "u10", "v10")


def wind_speed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wind speed and the direction the wind blows from by applying named functions to its components."""
    functions = [
        {"id": name, "args": {"u": "u10", "v": "v10"}}
        for name in ("speed", "direction")
    ]
    return open_store(spark, data_dir).query(
        datasource="wave_grid", variables=["u10", "v10"], functions=functions
    )


def apply_function_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert temperature to Fahrenheit, clip it to 45..68, then add both variables' anomalies from their time means."""
    functions = [
        {
            "id": "scale",
            "args": {"factor": 1.8, "offset": 32},
            "vselect": ["temperature"],
            "replace": True,
        },
        {
            "id": "clip",
            "args": {"low": 45, "high": 68},
            "vselect": ["temperature"],
            "replace": True,
        },
        {
            "id": "anomaly",
            "args": {},
            "vselect": ["temperature", "salinity"],
            "replace": False,
        },
    ]
    return open_store(spark, data_dir).query(
        datasource="depth_grid", functions=functions
    )
