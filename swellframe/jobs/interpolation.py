"""Jobs that sample grids and time series at stations, along tracks, and at requested times and depths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.positions import (
    east_longitude,
    grid_longitude,
    valid_position,
)
from swellframe.functions.sql import literal, in_range
from swellframe.jobs.tables import (
    GRID_CELL_KEYS,
    DEPTH_CELL_KEYS,
    open_store,
    read_table,
)
from swellframe.model.query import Query
from swellframe.operators.aggregate import grouped, summarise
from swellframe.operators.axes import read_axes
from swellframe.operators.curvilinear import Mesh, locate, sample_located_points
from swellframe.operators.fields import interpolate_grid_at_values
from swellframe.operators.interpolate import SampleCoordinate, nearest_node, sample_grid
from swellframe.operators.joins import join_summary, spread
from swellframe.operators.series import current_readings
from swellframe.operators.spatial import (
    POINT_TYPES,
    explode_points,
    filter_valid_geometries,
)
from swellframe.operators.tracks import report_invalid_tracks, explode_track_points
from swellframe.operators.triangulation import sample_sites
from swellframe.operators.weights import left_join_targets
from swellframe.plans.sampling import sample_positions
from swellframe.session import checkpoint_frame, run_concurrently, new_work_folder

HAS_POSITION = valid_position("longitude", "latitude")

# Maps each of a track's parallel array columns to its column name after exploding.
_TRACK_ARRAY_COLUMNS = {"points": "point", "times": "time_utc", "levels": "depth_m"}


def at_position(method: str) -> list[SampleCoordinate]:
    """Build sample coordinates from ``longitude`` and ``latitude``, using the grids' 0-360 longitude convention."""
    return [
        SampleCoordinate("longitude", grid_longitude("longitude", "latitude"), method),
        SampleCoordinate("latitude", "latitude", method),
    ]


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = spread(read_table(spark, data_dir, "stations"))
    return stations.where(HAS_POSITION).select("station_id", "longitude", "latitude")


def grid_to_stations_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wave height and direction time series from the nearest wave grid node."""
    grid = read_table(spark, data_dir, "wave_grid")
    stations = _read_stations(spark, data_dir)
    sampled = sample_grid(
        grid, stations, at_position("nearest"), ["hs", "dp"], across=["time_utc"]
    )
    return sampled.select(
        "station_id", "time_utc", "grid_longitude", "grid_latitude", "hs", "dp"
    )


def grid_to_stations_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wave height and wind time series, interpolated bilinearly from the wave grid."""
    grid = read_table(spark, data_dir, "wave_grid")
    stations = _read_stations(spark, data_dir)
    sampled = sample_grid(
        grid, stations, at_position("linear"), ["hs", "u10", "v10"], across=["time_utc"]
    )
    return sampled.select("station_id", "time_utc", "hs", "u10", "v10")


def station_wave_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily mean wave direction and steadiness from a grid that may wrap in longitude."""
    archive = open_store(spark, data_dir).evaluate(
        Query(datasource="wave_grid", variables=["dp"])
    )
    archive = archive.with_frame(
        archive.frame, attributes={**archive.attributes, "longitude": {"modulo": 360}}
    )
    samples = sample_positions(archive, _read_stations(spark, data_dir), archive.crs)
    group_keys = {"station_id": "station_id", "day_utc": "date(time_utc)"}
    daily_stats = summarise(
        samples.frame,
        group_keys,
        ["dp"],
        ["count", "mean", "steadiness"],
        directions=samples.directions,
    )
    return daily_stats.withColumnsRenamed(
        {"dp_count": "n_values", "dp_steadiness": "steadiness"}
    )


def curvilinear_grid_to_stations(grid: DataFrame, stations: DataFrame) -> DataFrame:
    """Sample each station's wave height series from a grid of ``i``, ``j``, ``x``, ``y``, ``time_utc`` and ``hs``.

    The grid uses 0-360 longitudes and does not wrap. ``i`` and ``j`` index the quadrilateral containing the station.
    """
    mesh = Mesh("i", "j", "x", "y", geographic=False)
    coord_cols = ("east", "latitude")
    station_positions = stations.where(HAS_POSITION).selectExpr(
        "station_id", f"{east_longitude('longitude')} AS east", "latitude"
    )
    located, axes = run_concurrently(
        grid.sparkSession,
        lambda: checkpoint_frame(locate(grid, mesh, station_positions, coord_cols)),
        lambda: read_axes(grid, ["time_utc"]),
    )
    heights = sample_located_points(
        grid, mesh, located, coord_cols, ["hs"], across=["time_utc"]
    )
    series = left_join_targets(
        join_summary(station_positions, located, coord_cols),
        heights,
        coord_cols,
        axes.values(),
    )
    return series.select("station_id", "time_utc", "i", "j", "hs")


def stations_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each day's observed wave heights from the reporting stations onto the wave grid nodes."""
    cells = read_table(spark, data_dir, "wave_grid").selectExpr(
        "date(time_utc) AS day_utc", "latitude", "longitude"
    )
    nodes, axes = run_concurrently(
        spark,
        lambda: checkpoint_frame(grouped(cells, GRID_CELL_KEYS[1:], {})),
        lambda: read_axes(cells, ["day_utc"]),
    )
    readings = current_readings(
        read_table(spark, data_dir, "observations"),
        ["station_id"],
        "time_utc",
        ["hs"],
        "obs_id",
    )
    readings = readings.selectExpr("*", "date(time_utc) AS day_utc").where(
        in_range("day_utc", *axes["day_utc"].ends)
    )
    station_positions = _read_stations(spark, data_dir).selectExpr(
        "station_id", f"{east_longitude('longitude')} AS x", "latitude AS y"
    )
    coord_cols = ("longitude", "latitude")
    station_readings = join_summary(
        readings, station_positions, ["station_id"], "inner"
    )
    daily_grids = left_join_targets(
        nodes,
        sample_sites(
            station_readings, "x", "y", nodes, coord_cols, ["hs"], ["day_utc"]
        ),
        coord_cols,
        axes.values(),
    )
    return daily_grids.select("day_utc", "latitude", "longitude", "hs")


def grid_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate wave height at 2024-02-23 07:30 to every position of the point features, keeping their properties."""
    features = filter_valid_geometries(
        read_table(spark, data_dir, "features"), "geom", POINT_TYPES
    )
    points = checkpoint_frame(
        explode_points(features, ["feature_id", "props"], "longitude", "latitude")
    )
    sample_coords = [
        *at_position("linear"),
        SampleCoordinate("time_utc", literal(dt.datetime(2024, 2, 23, 7, 30))),
    ]
    sampled = sample_grid(
        read_table(spark, data_dir, "wave_grid"), points, sample_coords, ["hs"]
    )
    return sampled.select(
        "feature_id", "point_no", "longitude", "latitude", "props", "hs"
    )


def observations_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each station's corrected wave height readings to five requested times."""
    times = [
        "2024-02-29 12:00",
        "2024-02-15",
        "2024-02-21 07:45",
        "2024-02-15",
        "2024-03-20",
    ]
    store = open_store(spark, data_dir)
    return store.query(
        datasource="observations",
        variables=["hs"],
        timefilter={"type": "series", "times": times},
    )


def grid_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the full wave height field from the stored time steps to five requested times."""
    times = [
        "2024-02-29 12:00",
        "2024-02-15 01:30",
        "2024-02-23 06:00",
        "2024-03-04 18:00",
        "2024-03-20",
    ]
    store = open_store(spark, data_dir)
    fields = store.query(
        datasource="wave_grid",
        variables=["hs"],
        timefilter={"type": "series", "times": times},
    )
    return fields.select("time_no", *GRID_CELL_KEYS, "hs")


def levels_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each water column to five requested depths, without extrapolating."""
    level_filter = {"type": "series", "levels": [0, 2.5, 50, 150, 500]}
    profiles = open_store(spark, data_dir).query(
        datasource="depth_grid", levelfilter=level_filter
    )
    return profiles.select(*DEPTH_CELL_KEYS, "temperature", "salinity")


def levels_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each water column's temperature at the stored level nearest to each of four requested depths."""
    grid = read_table(spark, data_dir, "depth_grid")
    water_column_keys = ["time_utc", "ensemble", "latitude", "longitude"]
    sampled = interpolate_grid_at_values(
        grid,
        "depth_m",
        [0.0, 15.0, 120.0, 800.0],
        water_column_keys,
        ["temperature"],
        "nearest",
    )
    return sampled.selectExpr(
        *DEPTH_CELL_KEYS, "grid_depth_m AS grid_depth", "temperature"
    )


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature over time at three depths of each station's nearest water column, per ensemble member."""
    grid = read_table(spark, data_dir, "depth_grid")
    coord_cols = ["longitude", "latitude"]
    axes = read_axes(grid, [*coord_cols, "depth_m", "ensemble", "time_utc"])
    stations = _read_stations(spark, data_dir)
    for coord in at_position("nearest"):
        axis = axes[coord.coordinate]
        located = axis.locate(
            stations.selectExpr("*", f"{coord.value} AS _at"), "_at", "_at"
        )
        stations = located.selectExpr(
            *stations.columns, f"{nearest_node('_at', axis)} AS node_{axis.name}"
        )
    # Deduplicate by node so that statistics are computed once for stations that share a node.
    node_keys = [f"node_{name}" for name in coord_cols]
    points = grouped(stations, node_keys, {}).selectExpr(
        "*", "explode(array(2.5D, 35D, 150D)) AS depth_m"
    )
    sample_coords = [
        *(
            SampleCoordinate(name, key, "nearest")
            for name, key in zip(coord_cols, node_keys)
        ),
        SampleCoordinate("depth_m", "depth_m"),
    ]
    sampled = sample_grid(
        grid, points, sample_coords, ["temperature"], ["ensemble", "time_utc"], axes
    )
    aggregations = {
        "n_times": "count(temperature)",
        "temperature_mean": "avg(temperature)",
        "temperature_min": "min(temperature)",
        "temperature_max": "max(temperature)",
    }
    profiles = grouped(sampled, [*node_keys, "ensemble", "depth_m"], aggregations)
    return join_summary(
        stations.select("station_id", *node_keys), profiles, node_keys, "inner"
    ).drop(*node_keys)


def track_sample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate wave height to the position and time of each track point."""
    sample_coords = [*at_position("linear"), SampleCoordinate("time_utc", "time_utc")]
    tracks = read_table(spark, data_dir, "tracks").drop("levels")
    sampled = _sample_tracks(
        read_table(spark, data_dir, "wave_grid"), tracks, sample_coords, ["hs"]
    )
    return sampled.select("track_id", "point_no", "time_utc", "hs")


def track_sample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample wave height and direction at each track point's nearest cell, since directions cannot be averaged."""
    has_position_and_time = f"{HAS_POSITION} AND time_utc IS NOT NULL"
    base_coords = [*at_position("nearest"), SampleCoordinate("time_utc", "time_utc")]
    sample_coords = [
        SampleCoordinate(
            coord.coordinate,
            f"IF({has_position_and_time}, {coord.value}, NULL)",
            "nearest",
        )
        for coord in base_coords
    ]
    tracks = read_table(spark, data_dir, "tracks").drop("levels")
    sampled = _sample_tracks(
        read_table(spark, data_dir, "wave_grid"), tracks, sample_coords, ["hs", "dp"]
    )
    cell_exprs = ["grid_time_utc AS grid_time", "grid_latitude", "grid_longitude"]
    return sampled.selectExpr("track_id", "point_no", *cell_exprs, "hs", "dp")


def dive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperature to the position, time and depth of each dive point, per ensemble member."""
    sample_coords = [
        *at_position("linear"),
        SampleCoordinate("time_utc", "time_utc"),
        SampleCoordinate("depth_m", "depth_m"),
    ]
    dives = read_table(spark, data_dir, "tracks").where("levels IS NOT NULL")
    sampled = _sample_tracks(
        read_table(spark, data_dir, "depth_grid"),
        dives,
        sample_coords,
        ["temperature"],
        ("ensemble",),
    )
    return sampled.select(
        "track_id", "point_no", "ensemble", "time_utc", "depth_m", "temperature"
    )


def _sample_tracks(
    grid: DataFrame,
    tracks: DataFrame,
    sample_coords: list[SampleCoordinate],
    variables: list[str],
    across: tuple[str, ...] = (),
) -> DataFrame:
    """Sample a grid along tracks whose parallel arrays match in length, and report the other tracks as invalid."""
    array_cols = {
        name: alias
        for name, alias in _TRACK_ARRAY_COLUMNS.items()
        if name in tracks.columns
    }
    points = (
        explode_track_points(tracks, "track_id", array_cols)
        .select("*", "point.*")
        .drop("point")
    )
    report_dir = new_work_folder(tracks.sparkSession, "unusable-tracks")
    sampled, _ = run_concurrently(
        tracks.sparkSession,
        lambda: sample_grid(grid, points, sample_coords, variables, across),
        lambda: report_invalid_tracks(tracks, "track_id", list(array_cols), report_dir),
    )
    return sampled
