"""DuckDB SQL equivalents of the jobs in `write_log`."""

from swellframe.jobs.shared_sql import parse_catalog_period

_STORED_READINGS = """(
    SELECT datasource_id, len(payload) AS n FROM write_requests WHERE verb = 'write'
    QUALIFY row_number() OVER (PARTITION BY datasource_id ORDER BY request_id DESC) = 1)"""

UPDATE_SOURCE_METADATA = """
SELECT datasource_id, coalesce(u.name, d.name) AS name, coalesce(u.description, d.description) AS description,
    coalesce(u.tags, d.tags) AS tags, coalesce(u.tend, d.tend) AS tend, driver, coalesce(n, 0) AS n_applied
FROM datasources d LEFT JOIN (
    SELECT datasource_id, arg_max(name, request_id) AS name, arg_max(description, request_id) AS description,
        arg_max(tags, request_id) AS tags, arg_max(tend, request_id) AS tend, count(DISTINCT request_id) AS n
    FROM write_requests
    WHERE verb = 'update' AND coalesce(length(name), 0) <= 128 AND coalesce(length(description), 0) <= 1500
    GROUP BY datasource_id) u USING (datasource_id)"""

DELETE_SOURCES = f"""
SELECT datasource_id, CASE WHEN listed AND named THEN 'deleted' WHEN listed THEN 'kept' ELSE 'not_found' END AS status,
    CASE WHEN status = 'deleted' THEN coalesce(n, 0) ELSE 0 END AS n_removed,
    CASE WHEN status = 'kept' THEN coalesce(n, 0) ELSE 0 END AS n_left
FROM (SELECT datasource_id, TRUE AS listed FROM datasources)
    FULL JOIN (SELECT DISTINCT datasource_id, TRUE AS named FROM write_requests WHERE verb = 'delete')
        USING (datasource_id)
    LEFT JOIN {_STORED_READINGS} USING (datasource_id)"""

EXPIRE_SOURCES = f"""
SELECT datasource_id, expires, coalesce(n, 0) AS n_readings
FROM datasources LEFT JOIN {_STORED_READINGS} USING (datasource_id) WHERE expires IS NULL OR expires > '2024-03-01'"""

SWEEP_STORE = f"""
WITH rules AS (
    SELECT datasource_id, TIMESTAMP '2024-03-01' AS moment,
        nullif(moment - {parse_catalog_period("parchive")}, moment) AS earliest,
        nullif(moment + {parse_catalog_period("pforecast")}, moment) AS latest,
        CASE WHEN expires <= moment THEN 'expired'
             WHEN coalesce(earliest, latest) IS NULL THEN 'kept' ELSE 'rolling' END AS status
    FROM datasources),
readings AS (
    SELECT datasource_id, unnest(payload).time_utc AS time_utc, TRUE AS is_reading
    FROM (SELECT DISTINCT ON (request_id) * FROM write_requests WHERE verb IN ('write', 'append'))),
judged AS (
    SELECT *, status = 'expired' OR status = 'rolling'
        AND coalesce(time_utc IS NULL OR time_utc < earliest OR time_utc > latest, FALSE) AS goes
    FROM rules LEFT JOIN readings USING (datasource_id))
SELECT datasource_id, status, count(is_reading) FILTER (goes) AS n_removed,
    count(is_reading) FILTER (NOT goes) AS n_left, min(time_utc) FILTER (NOT goes) AS first_time
FROM judged GROUP BY ALL"""
