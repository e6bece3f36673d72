"""DuckDB reference queries for the expected results of the jobs in `streams`."""

from swellframe.jobs.shared_sql import (
    CORRECTED_READINGS,
    VALIDATED_CYCLES_CTE,
    nan_to_null,
)

STREAM_APPEND_CYCLES = f"""
WITH {VALIDATED_CYCLES_CTE}
SELECT time_utc, latitude, longitude, {nan_to_null("IF(issued IS NULL, w.hs, f.hs)")} AS hs, issued
FROM wave_grid w FULL JOIN newest_accepted f USING (time_utc, latitude, longitude)"""

STREAM_OBSERVATION_UPSERT = f"SELECT station_id, time_utc, obs_id, received, hs, u10, v10 FROM {CORRECTED_READINGS}"

STREAM_RESAMPLE_MEAN = f"""
SELECT station_id, time_utc::DATE::TIMESTAMP AS day_start,
    count({nan_to_null("hs")}) AS n_values, avg({nan_to_null("hs")}) AS hs_mean, max({nan_to_null("hs")}) AS hs_max
FROM observations WHERE time_utc IS NOT NULL GROUP BY ALL"""

STREAM_CLOSED_WINDOWS = f"""
WITH timed AS (
    SELECT DISTINCT obs_id, station_id, time_utc, {nan_to_null("hs")} AS hs,
        time_utc::DATE::TIMESTAMP + to_hours(hour(time_utc) // 6 * 6) AS window_start,
        received >= window_start + INTERVAL 8 HOUR AS is_late
    FROM observations WHERE time_utc <= received)
SELECT station_id, window_start, count(value) AS n_values, avg(value) AS hs_mean, max(value) AS hs_max,
    count(*) FILTER (is_late) AS n_late
FROM (SELECT *, CASE WHEN NOT is_late AND obs_id = max(obs_id) OVER (PARTITION BY station_id, time_utc, is_late)
                     THEN hs END AS value FROM timed)
WHERE window_start + INTERVAL 8 HOUR <= (SELECT max(received) FROM observations) GROUP BY 1, 2"""

STREAM_ROLLING_ARCHIVE = """
SELECT obs_id, station_id, time_utc, hs FROM observations
WHERE time_utc <= received + INTERVAL 7 DAY
    AND time_utc >= (SELECT max(received) FROM observations) - INTERVAL 14 DAY"""
