"""DuckDB reference queries for the jobs in `queries`."""

from swellframe.jobs.interpolation_sql import SPATIAL_COORDS, SPACE_TIME_DEPTH_COORDS
from swellframe.jobs.shared_sql import (
    PEAK_PERIOD,
    covered_positions,
    geometries,
    interpolate_grid,
    parse_json,
    nan_to_null,
    nan_to_null_columns,
    select_valid_positions,
    parse_time_text,
)

_DOCUMENTS_CTE = (
    f"documents AS (SELECT *, {parse_json('body')} AS d FROM query_requests)"
)

_PERIOD_PATTERN = r"^-?P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"
_PERIOD_SECONDS = " + ".join(
    f"('0' || regexp_extract(written, '{_PERIOD_PATTERN}', {group}))::BIGINT * {seconds}"
    for group, seconds in enumerate([86400, 3600, 60, 1], start=1)
)
_TIMES_CTE = rf"""times AS (
    SELECT query_id, ordinal,
        CASE WHEN json_kind = 'NULL' THEN 'open' WHEN {parse_time_text("written")} IS NOT NULL THEN 'time'
             WHEN regexp_matches(written, '{_PERIOD_PATTERN}') AND regexp_matches(written, '\d') THEN 'period'
             ELSE 'invalid' END AS kind,
        CASE WHEN kind = 'period' THEN submitted + to_seconds(({_PERIOD_SECONDS}) * IF(written[1] = '-', -1, 1))
             ELSE {parse_time_text("written")} END AS time_utc
    FROM (SELECT query_id, submitted, e.key::INT AS ordinal, e.type AS json_kind, e.value ->> '$' AS written
          FROM (FROM documents WHERE json_type(d, '$.timefilter.times') = 'ARRAY'),
              json_each(d, '$.timefilter.times') e))"""

_IS_BOX = """(json_array_length(d, '$.geofilter.geom') = 4
    AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(d, '$.geofilter.geom[*]')))"""


def _filter_type(section: str, default: str) -> str:
    return (
        f"IF(json_exists(d, '$.{section}.type'), d ->> '$.{section}.type', '{default}')"
    )


def _is_invalid(section: str, predicate: str) -> str:
    return f"coalesce(json_type(d, '$.{section}'), 'NULL') != 'NULL' AND NOT coalesce({predicate}, FALSE)"


def _has_length(section: str, array_key: str, min_length: int) -> str:
    length_expr = f"json_array_length(d, '$.{section}.{array_key}')"
    return f"""json_type(d, '$.{section}.{array_key}') = 'ARRAY' AND CASE {_filter_type(section, "range")}
        WHEN 'range' THEN {length_expr} = 2 WHEN 'series' THEN {length_expr} >= {min_length}
        WHEN 'trajectory' THEN {length_expr} >= {min_length} END"""


RUN_GRID_QUERY = f"""
SELECT time_utc, latitude, longitude, {nan_to_null_columns("hs", "dp")} FROM wave_grid
WHERE time_utc BETWEEN '2024-02-20' AND '2024-03-01' AND latitude BETWEEN -43 AND 40
    AND (longitude <= 174.75 OR longitude >= 189.5)"""

_POINTS = """
    FROM (VALUES (0, 176.2::DOUBLE, -39.3::DOUBLE), (1, -171.4, -44.1), (2, 179.95, -35.6), (3, 170, -85))
        AS points(point_no, longitude, latitude),
        (SELECT DISTINCT time_utc FROM wave_grid WHERE time_utc BETWEEN '2024-02-16' AND '2024-03-03')"""
RUN_POINT_QUERY = f"""
WITH decoded AS (SELECT *, {PEAK_PERIOD} AS tp FROM wave_grid)
SELECT point_no, time_utc, hs, tp FROM {interpolate_grid(_POINTS, "decoded", SPATIAL_COORDS, ["time_utc"], ["hs", "tp"])}"""

RUN_TABLE_QUERY = """
SELECT obs_id, station_id, time_utc, longitude, latitude, hs, count(*) OVER () AS n_matches
FROM observations WHERE time_utc >= '2024-02-25' ORDER BY time_utc, station_id, obs_id LIMIT 1000"""

_DIVE = """
    FROM (VALUES (0, 178.5::DOUBLE, -41.2::DOUBLE, TIMESTAMP '2024-02-16', 1::DOUBLE),
                 (1, 179.9, -41.5, TIMESTAMP '2024-02-19 09:00:00', 35),
                 (2, -178.6, -41.9, TIMESTAMP '2024-02-23', 180),
                 (3, -177.2, -42.1, TIMESTAMP '2024-02-27 12:00:00', 7.5))
        AS dive(point_no, longitude, latitude, time_utc, depth_m), (SELECT DISTINCT ensemble FROM depth_grid)"""
RUN_TRAJECTORY_QUERY = f"""
SELECT point_no, ensemble, time_utc, depth_m, temperature, salinity
FROM {interpolate_grid(_DIVE, "depth_grid", SPACE_TIME_DEPTH_COORDS, ["ensemble"], ["temperature", "salinity"])}"""

RUN_LAYER_QUERY = f"""
WITH {geometries("shapes", "SELECT feature_id AS id, geom FROM features")}
SELECT time_utc, avg({nan_to_null("hs")}) AS hs_mean, max({nan_to_null("hs")}) AS hs_max
FROM wave_grid SEMI JOIN {covered_positions("shapes", select_valid_positions("wave_grid"))} c ON x = longitude AND y = latitude
GROUP BY time_utc"""

CACHED_QUERY = f"""
SELECT call_no, station_id, call_no IN (2, 4) AS from_cache, avg({nan_to_null("hs")}) AS hs_mean
FROM observations, (VALUES (1), (2), (3), (4)) AS calls(call_no)
WHERE call_no > 2 OR received < '2024-02-27' GROUP BY ALL"""

RUN_WORKSPACES = f"""
WITH {_DOCUMENTS_CTE}, {_TIMES_CTE},
    ranges AS (
        SELECT query_id, max(time_utc) FILTER (ordinal = 0) AS tstart, max(time_utc) FILTER (ordinal = 1) AS tend
        FROM times GROUP BY query_id HAVING count(*) = 2 AND bool_and(kind != 'invalid')),
    saved AS (
        SELECT query_id, workspace, tstart, tend, try_cast(d -> '$.geofilter.geom' AS DOUBLE[]) AS box,
            box[3] - box[1] + IF(box[1] > box[3], 360, 0) AS width
        FROM documents JOIN ranges USING (query_id)
        WHERE workspace IS NOT NULL AND (d ->> 'datasource') = 'wave_grid' AND {_IS_BOX}
            AND {_filter_type("geofilter", "bbox")} = 'bbox' AND {_filter_type("timefilter", "range")} = 'range')
SELECT query_id, workspace, count(time_utc) AS n_cells, avg({nan_to_null("hs")}) AS hs_mean, max({nan_to_null("hs")}) AS hs_max
FROM saved LEFT JOIN wave_grid
    ON latitude BETWEEN box[2] AND box[4] AND ((longitude - box[1]) % 360 + 360) % 360 <= width
    AND time_utc BETWEEN coalesce(tstart, time_utc) AND coalesce(tend, time_utc)
GROUP BY ALL"""

_KNOWN_KEYS = """['datasource', 'parameters', 'description', 'variables', 'timefilter', 'geofilter', 'levelfilter',
    'coordfilter', 'crs', 'aggregate', 'functions', 'limit', 'id']"""
_VALID_TIMES = "query_id NOT IN (SELECT query_id FROM times WHERE kind = 'invalid')"
_VALID_GEOFILTER = f"""{_filter_type("geofilter", "bbox")} IN ('bbox', 'feature')
    AND ({_IS_BOX} OR json_type(d, '$.geofilter.geom') = 'OBJECT')"""
_VALID_OPERATIONS = "list_has_all(['mean', 'min', 'max', 'std', 'sum'], d ->> '$.aggregate.operations[*]')"
VALIDATE_QUERIES = f"""
WITH {_DOCUMENTS_CTE}, {_TIMES_CTE}
SELECT query_id,
    CASE WHEN json_type(d) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN json_type(d, 'datasource') IS DISTINCT FROM 'VARCHAR' OR length(d ->> 'datasource') NOT BETWEEN 3 AND 80
             THEN 'bad_datasource'
         WHEN {_is_invalid("timefilter", _has_length("timefilter", "times", 0) + " AND " + _VALID_TIMES)}
             THEN 'bad_timefilter'
         WHEN {_is_invalid("geofilter", _VALID_GEOFILTER)} THEN 'bad_geofilter'
         WHEN {_is_invalid("levelfilter", _has_length("levelfilter", "levels", 1))} THEN 'bad_levelfilter'
         WHEN {_is_invalid("aggregate", _VALID_OPERATIONS)} THEN 'bad_aggregate'
         ELSE 'ok' END AS verdict,
    CASE WHEN json_type(d) = 'OBJECT'
         THEN list_sort([name FOR name IN json_keys(d) IF NOT list_contains({_KNOWN_KEYS}, name)]) END AS unknown_keys
FROM documents"""

RESOLVE_QUERY_TIMES = f"WITH {_DOCUMENTS_CTE}, {_TIMES_CTE} FROM times"

ROUTE_QUERIES_THROUGH_CATALOG = f"""
WITH {_DOCUMENTS_CTE}
SELECT query_id, asked AS datasource_id,
    CASE WHEN asked IS NULL THEN 'unreadable' WHEN e.datasource_id IS NULL THEN 'not_in_catalog' ELSE 'found' END
        AS status,
    driver
FROM (SELECT query_id, CASE WHEN json_type(d, 'datasource') = 'VARCHAR' THEN d ->> 'datasource' END AS asked
      FROM documents)
    LEFT JOIN datasources e ON e.datasource_id = asked"""
