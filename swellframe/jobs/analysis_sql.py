"""DuckDB reference queries for the jobs in `analysis`."""

from swellframe.jobs.interpolation_sql import SPACE_TIME_COORDS
from swellframe.jobs.shared_sql import (
    CORRECTED_READINGS,
    interpolate_grid,
    nan_to_null,
    nan_to_null_columns,
)

_NUMBERED_CELLS = f"""
    SELECT time_utc, latitude, longitude, {nan_to_null_columns("hs")}, dense_rank() OVER (ORDER BY time_utc) AS t,
        dense_rank() OVER (ORDER BY latitude) AS y, dense_rank() OVER (ORDER BY longitude) AS x
    FROM wave_grid"""

_FILL_PASS_CTES = ", ".join(f"""pass{n} AS (
        SELECT c.* REPLACE (
            coalesce(c.hs, around.hs) AS hs,
            coalesce(c.fill_round, CASE WHEN around.hs IS NOT NULL THEN {n} END) AS fill_round)
        FROM pass{n - 1} c LEFT JOIN (
            SELECT t, y + dy AS y, x + dx AS x, avg(hs) AS hs
            FROM pass{n - 1}, (VALUES (1, 0), (-1, 0), (0, 1), (0, -1)) AS steps(dy, dx) GROUP BY 1, 2, 3
        ) around USING (t, y, x))""" for n in range(1, 6))

FILL_COASTAL_GAPS = f"""
WITH pass0 AS (SELECT *, CASE WHEN hs IS NOT NULL THEN 0 END AS fill_round FROM ({_NUMBERED_CELLS})), {_FILL_PASS_CTES}
SELECT time_utc, latitude, longitude, hs, fill_round FROM pass5"""

_READINGS = f"""
    SELECT station_id, time_utc, longitude, latitude, hs AS seen
    FROM {CORRECTED_READINGS} WHERE {nan_to_null("hs")} IS NOT NULL"""
MODEL_VERSUS_OBSERVATIONS = f"""
SELECT station_id, count(*) AS n_pairs, avg(seen) AS obs_mean, avg(hs) AS model_mean,
    sqrt(avg((hs - seen) ** 2)) AS rmse
FROM {interpolate_grid(_READINGS, "wave_grid", SPACE_TIME_COORDS, [], ["hs"])} WHERE hs IS NOT NULL GROUP BY ALL"""

FORECAST_ERROR_BY_LEAD = f"""
SELECT floor(epoch(time_utc - issued) / 60)::BIGINT AS lead_minutes, count(DISTINCT issued) AS n_cycles,
    count(*) AS n_pairs, avg(f.hs - w.hs) AS bias, sqrt(avg((f.hs - w.hs) ** 2)) AS rmse
FROM (SELECT DISTINCT * FROM forecast_grid) f JOIN wave_grid w USING (time_utc, latitude, longitude)
WHERE {nan_to_null("f.hs - w.hs")} IS NOT NULL GROUP BY ALL"""
