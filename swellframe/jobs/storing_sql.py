"""DuckDB reference queries for the expected results of the jobs in `storing`."""

from swellframe.jobs.shared_sql import (
    VALIDATED_CYCLES_CTE,
    PEAK_PERIOD,
    geometries,
    nan_to_null,
    nan_to_null_columns,
    parse_time_text,
)

WRITE_GRID_SOURCE = """
SELECT 'regional_wave-hindcast' AS datasource_id, 'Regional wave hindcast' AS name,
    'time_utc' AS t_column, 'longitude' AS x_column, 'latitude' AS y_column,
    ['dp', 'hs', 'tp_packed', 'u10', 'v10'] AS variables,
    min(longitude) AS xmin, min(latitude) AS ymin, max(longitude) AS xmax, max(latitude) AS ymax,
    min(time_utc) AS tstart, max(time_utc) AS tend, count(*) AS n_rows
FROM wave_grid"""

WRITE_TABLE_SOURCE = "SELECT obs_id, station_id, time_utc, received, longitude, latitude, hs, u10, v10 FROM observations"

WRITE_FEATURE_SOURCE = f"""
WITH {geometries("shapes", "SELECT feature_id AS id, geom FROM features")}
SELECT feature_id, layer, props, geom_type, count(*) AS n_positions,
    min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM features JOIN shapes_positions ON id = feature_id GROUP BY ALL"""

_CSV_VALUE_PATTERN = r"(NaN|[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)?"
INGEST_CSV_SERIES = rf"""
WITH files AS (
        SELECT object_name, regexp_split_to_array(body, '\r?\n') AS lines
        FROM storage_objects WHERE content_type = 'text/csv'),
    records AS (
        SELECT object_name, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
        FROM (SELECT object_name, unnest(lines[2:]) AS line FROM files WHERE lines[1] = 'time,u10,v10'))
SELECT object_name, {parse_time_text("fields[1]")} AS time_utc,
    {nan_to_null("try_cast(fields[2] AS DOUBLE)")} AS u10, {nan_to_null("try_cast(fields[3] AS DOUBLE)")} AS v10
FROM records
WHERE len(fields) = 3 AND time_utc IS NOT NULL
    AND regexp_full_match(fields[2], '{_CSV_VALUE_PATTERN}') AND regexp_full_match(fields[3], '{_CSV_VALUE_PATTERN}')"""

APPEND_TABLE_ROWS = """
SELECT station_id, count(*) AS n_rows, min(time_utc) AS first_time, max(time_utc) AS last_time, tstart, tend
FROM observations,
    (SELECT min(time_utc) AS tstart, max(time_utc) AS tend FROM observations WHERE received < '2024-02-27')
GROUP BY ALL"""

OVERWRITE_SOURCE = f"""
SELECT time_utc, count(*) AS n_cells, avg({nan_to_null("hs")}) AS hs_mean, 'Latest waves' AS name,
    'Newest cycle' AS description, ['wave', 'operational'] AS tags, tstart, tend
FROM (SELECT DISTINCT * FROM forecast_grid WHERE issued = (SELECT max(issued) FROM forecast_grid)),
    (SELECT min(time_utc) AS tstart, max(time_utc) AS tend FROM wave_grid)
GROUP BY time_utc, tstart, tend"""

WRITE_CYCLE_GROUPS = f"""
SELECT printf('cycle/%03d', dense_rank() OVER (ORDER BY issued)) AS group_name, time_utc, issued,
    count(*) AS n_cells, max({nan_to_null("hs")}) AS hs_max
FROM (SELECT DISTINCT * FROM forecast_grid) GROUP BY time_utc, issued"""

APPEND_CYCLE_VERDICTS = f"""
WITH {VALIDATED_CYCLES_CTE}
SELECT issued, verdict, n_times, IF(verdict = 'accepted', n_overlap, 0) AS n_replaced,
    IF(verdict = 'accepted', n_times - n_overlap, 0) AS n_appended
FROM judged WHERE n > 0"""

APPEND_FORECAST_CYCLES = f"""
WITH {VALIDATED_CYCLES_CTE}
SELECT time_utc, latitude, longitude, {nan_to_null("IF(issued IS NULL, w.hs, f.hs)")} AS hs, {nan_to_null_columns("dp")},
    {nan_to_null("IF(issued IS NULL, w.u10, f.u10)")} AS u10, {nan_to_null("IF(issued IS NULL, w.v10, f.v10)")} AS v10
FROM wave_grid w FULL JOIN newest_accepted f USING (time_utc, latitude, longitude)"""

ROLLING_RETENTION = """
SELECT obs_id, station_id, time_utc, hs
FROM observations WHERE time_utc BETWEEN '2024-02-12 06:30:00' AND '2024-03-04 06:30:00'"""

EXPORT_GRID_CHUNKS = f"""
WITH cells AS (
        SELECT concat_ws('.', t // 7, y // 16, x // 16) AS chunk_key, t % 7 * 256 + y % 16 * 16 + x % 16 AS place, hs
        FROM (SELECT dense_rank() OVER (ORDER BY time_utc) - 1 AS t, dense_rank() OVER (ORDER BY latitude) - 1 AS y,
                  dense_rank() OVER (ORDER BY longitude) - 1 AS x, {nan_to_null_columns("hs")}
              FROM wave_grid)),
    places AS (SELECT chunk_key, unnest(range(1792)) AS place FROM (SELECT DISTINCT chunk_key FROM cells))
SELECT chunk_key, count(hs) AS n_values, list(hs ORDER BY place) AS hs
FROM places LEFT JOIN cells USING (chunk_key, place) GROUP BY chunk_key"""

APPEND_TABLE_SERIES = """
WITH sent AS (
    SELECT DISTINCT ON (from_batch, station_id, time_utc)
        station_id, time_utc, obs_id, longitude, latitude, hs, u10, v10, from_batch
    FROM observations, (VALUES (FALSE), (TRUE)) AS sides(from_batch)
    WHERE time_utc IS NOT NULL AND CASE WHEN from_batch THEN time_utc >= '2024-02-18' ELSE received < '2024-02-23' END
    ORDER BY obs_id DESC),
times AS (
    SELECT station_id, list(time_utc ORDER BY time_utc) FILTER (from_batch) AS batch,
        list(time_utc ORDER BY time_utc) FILTER (NOT from_batch) AS kept
    FROM sent GROUP BY station_id),
refused AS (
    SELECT station_id FROM (SELECT *, [t FOR t IN kept IF t BETWEEN batch[1] AND batch[-1]] AS met FROM times)
    WHERE met != batch[:len(met)])
FROM sent WHERE NOT (from_batch AND station_id IN (FROM refused))
QUALIFY row_number() OVER (PARTITION BY station_id, time_utc ORDER BY from_batch DESC) = 1"""

REFRESH_DERIVED_SOURCE = f"""
WITH cells AS (SELECT *, time_utc::DATE::TIMESTAMP AS midnight FROM wave_grid)
SELECT midnight AS time_utc, latitude, longitude, avg({nan_to_null("hs")}) AS hs, avg({PEAK_PERIOD}) AS tp,
    CASE WHEN midnight < (SELECT max(midnight) FROM cells WHERE time_utc <= '2024-02-26 06:00') THEN 1 ELSE 2 END
        AS run_no
FROM cells GROUP BY midnight, latitude, longitude"""
