"""DuckDB reference queries for the jobs in `interpolation`."""

from swellframe.jobs.shared_sql import (
    CORRECTED_READINGS,
    EAST_LONGITUDE,
    HAS_POSITION,
    geometries,
    interpolate_grid,
    nan_to_null,
    nan_to_null_columns,
    nearest_on_axis,
)

SPATIAL_COORDS = {
    "longitude": f"CASE WHEN {HAS_POSITION} THEN {EAST_LONGITUDE} END",
    "latitude": "latitude",
}
SPACE_TIME_COORDS = SPATIAL_COORDS | {"time_utc": "time_utc"}
SPACE_TIME_DEPTH_COORDS = SPACE_TIME_COORDS | {"depth_m": "depth_m"}


def _snap_stations_to_grid(grid: str) -> str:
    return f"""(
        SELECT station_id, {nearest_on_axis(grid, "longitude", "x")} AS longitude,
            {nearest_on_axis(grid, "latitude", "y")} AS latitude
        FROM (SELECT station_id, {EAST_LONGITUDE} AS x, latitude AS y FROM stations WHERE {HAS_POSITION}))"""


def _track_points(predicate: str, extra_cols: str = "") -> str:
    return f"""
        SELECT track_id, generate_subscripts(points, 1) - 1 AS point_no, unnest(times) AS time_utc,
            unnest([p.longitude FOR p IN points]) AS longitude, unnest([p.latitude FOR p IN points]) AS latitude {extra_cols}
        FROM tracks WHERE {predicate}"""


def _times_subquery(*times: str) -> str:
    return f"(SELECT unnest(range({len(times)})) AS time_no, unnest({list(times)}::TIMESTAMP[]) AS time_utc)"


_GRID_TIMES = "(SELECT DISTINCT time_utc FROM wave_grid)"
_WATER_COLUMNS = (
    "(SELECT DISTINCT time_utc, ensemble, latitude, longitude FROM depth_grid)"
)
_VOYAGES = _track_points("len(points) = len(times)")

GRID_TO_STATIONS_NEAREST = f"""
SELECT station_id, time_utc, longitude AS grid_longitude, latitude AS grid_latitude, {nan_to_null_columns("hs", "dp")}
FROM (FROM {_snap_stations_to_grid("wave_grid")}, {_GRID_TIMES}) LEFT JOIN wave_grid USING (time_utc, latitude, longitude)"""

_STATION_TIMES = f"FROM stations, {_GRID_TIMES} WHERE {HAS_POSITION}"
GRID_TO_STATIONS_LINEAR = f"""
SELECT station_id, time_utc, hs, u10, v10
FROM {interpolate_grid(_STATION_TIMES, "wave_grid", SPATIAL_COORDS, ["time_utc"], ["hs", "u10", "v10"])}"""

_FEATURE_POINTS = """
    SELECT id, point_no, x AS longitude, y AS latitude, props, TIMESTAMP '2024-02-23 07:30:00' AS time_utc
    FROM shapes_positions JOIN features ON id = feature_id WHERE geom_type != 'Polygon'"""
GRID_TO_FEATURES = f"""
WITH {geometries("shapes", "SELECT feature_id AS id, geom FROM features")}
SELECT id AS feature_id, point_no, longitude, latitude, props, hs
FROM {interpolate_grid(_FEATURE_POINTS, "wave_grid", SPACE_TIME_COORDS, [], ["hs"])}"""

_READING_TIMES = _times_subquery(
    "2024-02-29 12:00:00",
    "2024-02-15",
    "2024-02-21 07:45:00",
    "2024-02-15",
    "2024-03-20",
)
OBSERVATIONS_AT_TIMES = f"""
WITH heights AS (SELECT station_id, time_utc, hs FROM {CORRECTED_READINGS} WHERE {nan_to_null("hs")} IS NOT NULL),
    asked AS (FROM (SELECT DISTINCT station_id FROM heights), {_READING_TIMES})
SELECT t.*, CASE WHEN a.time_utc = b.time_utc THEN a.hs
    ELSE a.hs + (b.hs - a.hs) * epoch(t.time_utc - a.time_utc) / epoch(b.time_utc - a.time_utc) END AS hs
FROM asked t ASOF LEFT JOIN heights a ON t.station_id = a.station_id AND t.time_utc >= a.time_utc
    ASOF LEFT JOIN heights b ON t.station_id = b.station_id AND t.time_utc <= b.time_utc"""

_FIELD_TIMES = _times_subquery(
    "2024-02-29 12:00:00",
    "2024-02-15 01:30:00",
    "2024-02-23 06:00:00",
    "2024-03-04 18:00:00",
    "2024-03-20",
)
_FIELDS = f"FROM {_FIELD_TIMES}, (SELECT DISTINCT latitude, longitude FROM wave_grid)"
GRID_AT_TIMES = f"""
SELECT time_no, time_utc, latitude, longitude, hs
FROM {interpolate_grid(_FIELDS, "wave_grid", {"time_utc": "time_utc"}, ["latitude", "longitude"], ["hs"])}"""

_WATER_COLUMN_KEYS = ["time_utc", "ensemble", "latitude", "longitude"]
_LEVELS = f"SELECT *, unnest([0, 2.5, 50, 150, 500]::DOUBLE[]) AS depth_m FROM {_WATER_COLUMNS}"
LEVELS_LINEAR = f"""
SELECT time_utc, ensemble, depth_m, latitude, longitude, temperature, salinity
FROM {interpolate_grid(_LEVELS, "depth_grid", {"depth_m": "depth_m"}, _WATER_COLUMN_KEYS, ["temperature", "salinity"])}"""

LEVELS_NEAREST = f"""
WITH levels AS (
    SELECT asked, {nearest_on_axis("depth_grid", "depth_m", "asked")} AS depth_m
    FROM (SELECT unnest([0, 15, 120, 800]::DOUBLE[]) AS asked))
SELECT time_utc, ensemble, asked AS depth_m, latitude, longitude, c.depth_m AS grid_depth,
    {nan_to_null_columns("temperature")}
FROM (FROM levels, {_WATER_COLUMNS}) c LEFT JOIN depth_grid USING (time_utc, ensemble, depth_m, latitude, longitude)"""

_STATION_LEVELS = f"""
    SELECT *, unnest([2.5, 35, 150]::DOUBLE[]) AS depth_m
    FROM {_snap_stations_to_grid("depth_grid")}, (SELECT DISTINCT ensemble, time_utc FROM depth_grid)"""
STATION_PROFILES = f"""
SELECT station_id, ensemble, depth_m, count(temperature) AS n_times, avg(temperature) AS temperature_mean,
    min(temperature) AS temperature_min, max(temperature) AS temperature_max
FROM {interpolate_grid(_STATION_LEVELS, "depth_grid", {"depth_m": "depth_m"}, _WATER_COLUMN_KEYS, ["temperature"])} GROUP BY ALL"""

TRACK_SAMPLE_LINEAR = f"""
SELECT track_id, point_no, time_utc, hs FROM {interpolate_grid(_VOYAGES, "wave_grid", SPACE_TIME_COORDS, [], ["hs"])}"""

TRACK_SAMPLE_NEAREST = f"""
WITH voyages AS ({_VOYAGES}),
    nearest AS (
        SELECT track_id, point_no, {nearest_on_axis("wave_grid", "time_utc", "t")} AS time_utc,
            {nearest_on_axis("wave_grid", "latitude", "y")} AS latitude,
            {nearest_on_axis("wave_grid", "longitude", "x")} AS longitude
        FROM (SELECT track_id, point_no, time_utc AS t, latitude AS y, {EAST_LONGITUDE} AS x
              FROM voyages WHERE {HAS_POSITION} AND time_utc IS NOT NULL))
SELECT track_id, point_no, time_utc AS grid_time, latitude AS grid_latitude, longitude AS grid_longitude,
    {nan_to_null_columns("hs", "dp")}
FROM (SELECT track_id, point_no FROM voyages) LEFT JOIN nearest USING (track_id, point_no)
    LEFT JOIN wave_grid USING (time_utc, latitude, longitude)"""

_DIVES = _track_points(
    "len(points) = len(times) AND len(points) = len(levels)",
    ", unnest(levels) AS depth_m",
)
_DIVE_MEMBERS = f"FROM ({_DIVES}), (SELECT DISTINCT ensemble FROM depth_grid)"
DIVE_SAMPLE = f"""
SELECT track_id, point_no, ensemble, time_utc, depth_m, temperature
FROM {interpolate_grid(_DIVE_MEMBERS, "depth_grid", SPACE_TIME_DEPTH_COORDS, ["ensemble"], ["temperature"])}"""

_DIRECTION_VECTORS = f"""(
    WITH steps AS (SELECT longitude, longitude - lag(longitude) OVER (ORDER BY longitude) AS gap
                   FROM (SELECT DISTINCT longitude FROM wave_grid)),
         seam AS (SELECT min(longitude) FROM steps HAVING min(longitude) + 360 - max(longitude) <= min(gap))
    SELECT time_utc, latitude, longitude + turn AS longitude,
        sin(radians({nan_to_null("dp")})) AS east, cos(radians({nan_to_null("dp")})) AS north
    FROM wave_grid, (VALUES (0), (360)) AS turns(turn) WHERE turn = 0 OR longitude IN (FROM seam))"""

_STATION_VECTORS = interpolate_grid(
    f"SELECT station_id, longitude, latitude, time_utc FROM stations, (SELECT DISTINCT time_utc FROM wave_grid)"
    f" WHERE {HAS_POSITION}",
    _DIRECTION_VECTORS,
    {"longitude": EAST_LONGITUDE, "latitude": "latitude"},
    ["time_utc"],
    ["east", "north"],
)

STATION_WAVE_DIRECTIONS = f"""
SELECT station_id, day_utc, n_values,
    CASE WHEN length >= 1e-6 THEN round(degrees(atan2(east, north)) + 360, 10) % 360 END AS dp_mean,
    length AS steadiness
FROM (SELECT *, sqrt(east * east + north * north) AS length FROM (
    SELECT station_id, time_utc::DATE AS day_utc, count(size) AS n_values,
        avg(east / size) AS east, avg(north / size) AS north
    FROM (SELECT *, sqrt(east * east + north * north) AS raw, CASE WHEN raw >= 1e-6 THEN raw END AS size
          FROM {_STATION_VECTORS})
    GROUP BY 1, 2))"""
