"""DuckDB reference queries for the expected results of the jobs in `statistics`."""

from swellframe.jobs.shared_sql import (
    CORRECTED_READINGS,
    EAST_LONGITUDE,
    HAS_POSITION,
    PEAK_PERIOD,
    nan_to_null,
    nan_to_null_columns,
)

GRID_STATS_OVER_TIME = f"""
SELECT latitude, longitude,
    avg(hs) AS hs_mean, min(hs) AS hs_min, max(hs) AS hs_max, stddev_pop(hs) AS hs_std, sum(hs) AS hs_sum
FROM (SELECT * REPLACE ({nan_to_null_columns("hs")}) FROM wave_grid) GROUP BY ALL"""

GRID_STATS_OVER_SPACE = f"""
SELECT time_utc, avg(hs) AS hs_mean, min(hs) AS hs_min, max(hs) AS hs_max, stddev_pop(hs) AS hs_std,
    avg(tp) AS tp_mean, min(tp) AS tp_min, max(tp) AS tp_max, stddev_pop(tp) AS tp_std
FROM (SELECT time_utc, {nan_to_null_columns("hs")}, {PEAK_PERIOD} AS tp FROM wave_grid) GROUP BY ALL"""

DEPTH_STATS_OVERALL = f"""
SELECT ensemble, depth_m,
    avg(temperature) AS temperature_mean, stddev_pop(temperature) AS temperature_std,
    sum(temperature) AS temperature_sum,
    avg(salinity) AS salinity_mean, stddev_pop(salinity) AS salinity_std, sum(salinity) AS salinity_sum
FROM (SELECT * REPLACE ({nan_to_null_columns("temperature", "salinity")}) FROM depth_grid) GROUP BY ALL"""

STATION_STATS = f"""
SELECT station_id,
    avg(hs) AS hs_mean, min(hs) AS hs_min, max(hs) AS hs_max, stddev_samp(hs) AS hs_std, sum(hs) AS hs_sum
FROM (SELECT * REPLACE ({nan_to_null_columns("hs")}) FROM observations)
WHERE time_utc BETWEEN '2024-02-12' AND '2024-03-03' GROUP BY ALL"""

RESAMPLE_MEAN = f"""
SELECT station_id, time_bucket(INTERVAL 6 HOUR, time_utc) AS bucket_start,
    avg({nan_to_null("hs")}) AS hs, avg({nan_to_null("u10")}) AS u10, avg({nan_to_null("v10")}) AS v10
FROM observations WHERE time_utc IS NOT NULL GROUP BY ALL"""

_AROUND_TICKS = f"""
WITH heights AS (SELECT station_id, time_utc, hs FROM {CORRECTED_READINGS} WHERE {nan_to_null("hs")} IS NOT NULL),
    ticks AS (SELECT DISTINCT station_id, time_bucket(INTERVAL 6 HOUR, time_utc) AS tick FROM heights),
    around AS (
        SELECT t.*, a.time_utc AS t0, a.hs AS hs0, b.time_utc AS t1, b.hs AS hs1
        FROM ticks t ASOF LEFT JOIN heights a ON t.station_id = a.station_id AND t.tick >= a.time_utc
            ASOF LEFT JOIN heights b ON t.station_id = b.station_id AND t.tick <= b.time_utc)"""

RESAMPLE_NEAREST = f"""{_AROUND_TICKS}
SELECT station_id, tick, CASE WHEN tick - t0 <= t1 - tick THEN t0 ELSE t1 END AS source_time,
    CASE WHEN source_time = t0 THEN hs0 ELSE hs1 END AS hs
FROM around"""

RESAMPLE_LINEAR = f"""{_AROUND_TICKS}
SELECT station_id, tick,
    CASE WHEN t0 = t1 THEN hs0 ELSE hs0 + (hs1 - hs0) * epoch(tick - t0) / epoch(t1 - t0) END AS hs
FROM around"""

RESAMPLE_CALENDAR = f"""
SELECT resolution, date_trunc(resolution, time_utc)::TIMESTAMP AS period_start, latitude, longitude,
    avg({nan_to_null("hs")}) AS hs
FROM wave_grid, (VALUES ('week'), ('month')) AS resolutions(resolution) GROUP BY ALL"""

THIN_OBSERVATIONS = f"""
SELECT floor({EAST_LONGITUDE} / 0.25)::INT AS cell_x, floor(latitude / 0.25)::INT AS cell_y,
    count(*) OVER (PARTITION BY cell_x, cell_y) AS n_rows, obs_id, time_utc, longitude, latitude, hs
FROM observations WHERE {HAS_POSITION}
QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY obs_id) = 1"""

COARSEN_GRID = f"""
SELECT time_utc, floor(latitude / 2.5) * 2.5 AS block_latitude, floor(longitude / 2.5) * 2.5 AS block_longitude,
    count(*) AS n_cells, avg({nan_to_null("hs")}) AS hs
FROM wave_grid GROUP BY ALL"""
