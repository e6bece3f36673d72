"""DuckDB reference queries for the jobs in `selections`."""

from swellframe.jobs.selections import STUDY_AREA, STUDY_AREA_HOLE
from swellframe.jobs.shared_sql import (
    EAST_LONGITUDE,
    HAS_POSITION,
    PEAK_PERIOD,
    covered_positions,
    geometries,
    nan_to_null,
    nan_to_null_columns,
    polygon_row,
    select_valid_positions,
)

SELECT_BY_COORDINATES = f"""
SELECT time_utc, ensemble, depth_m, latitude, longitude, {nan_to_null_columns("temperature")}
FROM depth_grid WHERE ensemble IN (0, 2, 7) AND depth_m IN (10, 50, 75)"""

RELATIVE_TIME_RANGE = """
SELECT obs_id, station_id, time_utc, hs, u10, v10
FROM observations WHERE time_utc BETWEEN '2024-02-28 12:00:00' AND '2024-03-01 06:00:00'"""

LEVEL_RANGE = f"""
SELECT range_no, time_utc, ensemble, depth_m, latitude, longitude, {nan_to_null_columns("temperature", "salinity")}
FROM depth_grid JOIN (VALUES (1, 7.5, 20), (2, 200, NULL)) AS ranges(range_no, top, bottom)
    ON depth_m >= top AND (bottom IS NULL OR depth_m <= bottom)"""

OBSERVATIONS_IN_BOX = f"""
SELECT obs_id, station_id, time_utc, longitude, latitude, hs
FROM observations WHERE {HAS_POSITION} AND {EAST_LONGITUDE} BETWEEN 175 AND 190 AND latitude BETWEEN -45 AND -35"""

OBSERVATIONS_IN_POLYGON = f"""
WITH {geometries("area", polygon_row(STUDY_AREA, STUDY_AREA_HOLE))}
SELECT obs_id, station_id, time_utc, longitude, latitude, hs
FROM observations SEMI JOIN {covered_positions("area", select_valid_positions("observations"))} c ON x = longitude AND y = latitude"""

LOAD_GRID_DECODED = f"""
SELECT time_utc, latitude, longitude, {nan_to_null_columns("hs")}, {PEAK_PERIOD} AS tp, {nan_to_null_columns("dp", "u10", "v10")}
FROM wave_grid"""

LOAD_FORECAST_AS_OF = f"""
SELECT time_utc, latitude, longitude, issued, {nan_to_null_columns("hs", "u10", "v10")}
FROM forecast_grid WHERE issued <= '2024-03-05'
QUALIFY row_number() OVER (PARTITION BY time_utc, latitude, longitude ORDER BY issued DESC) = 1"""

WIND_SPEED_DIRECTION = f"""
SELECT *, sqrt(u10 * u10 + v10 * v10) AS speed,
    CASE WHEN speed > 0 THEN (degrees(atan2(-u10, -v10)) + 360) % 360 END AS direction
FROM (SELECT time_utc, latitude, longitude, {nan_to_null_columns("u10", "v10")} FROM wave_grid)"""

APPLY_FUNCTION_CHAIN = f"""
SELECT *, temperature - avg(temperature) OVER node AS temperature_anomaly,
    salinity - avg(salinity) OVER node AS salinity_anomaly
FROM (
    SELECT time_utc, ensemble, depth_m, latitude, longitude,
        CASE WHEN {nan_to_null("temperature")} IS NOT NULL THEN least(greatest(temperature * 1.8 + 32, 45), 68) END
            AS temperature,
        {nan_to_null_columns("salinity")}
    FROM depth_grid)
WINDOW node AS (PARTITION BY ensemble, depth_m, latitude, longitude)"""
