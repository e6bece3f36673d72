"""DuckDB reference queries for the jobs in `catalog`."""

from swellframe.jobs.selections import STUDY_AREA
from swellframe.jobs.shared_sql import (
    CATALOG_PERIOD_PATTERN,
    VALID_ID,
    parse_catalog_period,
    covered_positions,
    geometries,
    parse_json,
    intersecting_pairs,
    polygon_row,
    select_valid_positions,
)


def _matches_keyword(keyword_expr: str) -> str:
    text_fields = "[datasource_id, name, description] || coalesce(tags, [])"
    return f"coalesce(list_bool_or([contains(lower(field), {keyword_expr}) FOR field IN {text_fields}]), FALSE)"


def _section_names(section: str) -> str:
    return f"coalesce(json_keys({parse_json('dataschema')}, '{section}'), [])"


_NOW = "TIMESTAMP '2024-03-01'"
_ENTRIES = f"""
    SELECT *, datasource_id AS id, coalesce(tstart, {_NOW} - {parse_catalog_period("parchive")}) AS range_start,
        coalesce(tend, {_NOW} + {parse_catalog_period("pforecast")}, {_NOW}) AS range_end
    FROM datasources"""
_FOOTPRINTS_CTE = geometries("footprints", _ENTRIES)

CATALOG_SEARCH = f"""
WITH {_FOOTPRINTS_CTE}, {geometries("area", polygon_row([(165, -47), (188, -47), (188, -34), (165, -34)]))}
SELECT datasource_id, name, count(*) OVER () AS n_matches
FROM footprints JOIN {intersecting_pairs("footprints", "area")} ON left_id = id
WHERE {_matches_keyword("'wave'")} AND range_end >= '2024-02-01' ORDER BY datasource_id LIMIT 10"""

CATALOG_TEXT_SEARCH = f"""
SELECT search_no, datasource_id, name
FROM datasources,
    (VALUES (1, 'wave'), (1, 'ørlith'), (2, 'wind_forecast'), (3, '波高'), (3, 'coastal')) s(search_no, word)
GROUP BY search_no, datasource_id, name HAVING bool_and({_matches_keyword("word")})"""

CATALOG_TIME_SEARCH = f"""
SELECT search_no, datasource_id, range_start, range_end
FROM ({_ENTRIES}), (VALUES (1, '2010-01-01', '2020-01-01'), (2, '2024-03-02', '2500-01-01'),
                           (3, '0001-01-01', '2024-02-20')) AS searches(search_no, earliest, latest)
WHERE (range_start IS NULL OR range_start <= latest::TIMESTAMP) AND range_end >= earliest::TIMESTAMP"""

CATALOG_GEOMETRY_SEARCH = f"""
WITH {_FOOTPRINTS_CTE}, {geometries("area", polygon_row(STUDY_AREA))}
SELECT datasource_id, name, geom_type FROM footprints JOIN {intersecting_pairs("footprints", "area")} ON left_id = id"""

SOURCES_COVERING_STATIONS = f"""
WITH {_FOOTPRINTS_CTE}
SELECT station_id, datasource_id
FROM stations JOIN {covered_positions("footprints", select_valid_positions("stations"))} c ON x = longitude AND y = latitude
    JOIN footprints USING (id)
WHERE (range_start IS NULL OR range_start <= '2024-02-25') AND range_end >= '2024-02-25'"""

CATALOG_VALIDATE = f"""
WITH {_FOOTPRINTS_CTE},
    checked AS (
        SELECT datasource_id, {parse_json("coordinates")} AS mapping, list_sort([problem FOR problem IN [
            CASE WHEN NOT {VALID_ID} THEN 'datasource_id' END,
            CASE WHEN name IS NULL OR length(name) > 128 THEN 'name' END,
            CASE WHEN length(description) > 1500 THEN 'description' END,
            CASE WHEN geom IS NOT NULL AND id IS NULL THEN 'geom' END,
            CASE WHEN NOT regexp_matches(parchive, '{CATALOG_PERIOD_PATTERN}') THEN 'parchive' END,
            CASE WHEN NOT regexp_matches(pforecast, '{CATALOG_PERIOD_PATTERN}') THEN 'pforecast' END,
            CASE WHEN coordinates IS NOT NULL AND (json_type(mapping) IS DISTINCT FROM 'OBJECT'
                OR NOT list_has_all(string_split('bcdefgijkmqstxyz', ''), json_keys(mapping))
                OR NOT list_has_all(['VARCHAR'], json_type(mapping, '$.*'))) THEN 'coordinates' END,
            CASE WHEN driver IS NULL THEN 'driver' END] IF problem IS NOT NULL]) AS problems
        FROM datasources LEFT JOIN (SELECT id FROM footprints) ON id = datasource_id)
SELECT datasource_id, len(problems) = 0 AS is_valid, problems FROM checked"""

CATALOG_DESCRIBE = f"""
WITH {_FOOTPRINTS_CTE}
SELECT datasource_id, name, xmin, ymin, xmax, ymax, range_start, range_end,
    len({_section_names("data_vars")}) AS n_variables, len({_section_names("attrs")}) AS n_attributes
FROM ({_ENTRIES}) LEFT JOIN (
    SELECT id, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM footprints_positions GROUP BY id
) USING (id)"""

CATALOG_FIELD_REPORT = f"""
SELECT datasource_id, document ->> '$.provider.name' AS provider, document ->> '$.provider.tier' AS tier,
    list_aggregate(document ->> '$.licences[*].code', 'string_agg', ', ') AS licences
FROM (SELECT datasource_id, {parse_json("info")} AS document FROM datasources)"""

INFER_COORDINATE_KEYS = f"""
SELECT datasource_id, coord_key, arg_max(column_name, place) AS column_name
FROM (SELECT datasource_id, unnest(written) AS column_name, generate_subscripts(written, 1) AS place
      FROM (SELECT *, {_section_names("coords")} AS written FROM datasources)
      WHERE coordinates IS NULL OR json({parse_json("coordinates")})::VARCHAR = '{{}}')
    JOIN (VALUES ('lon', 'x'), ('eas', 'x'), ('x', 'x'), ('lat', 'y'), ('nor', 'y'), ('y', 'y'), ('dep', 'z'),
                 ('lev', 'z'), ('z', 'z'), ('sta', 's'), ('sit', 's'), ('sea', 's'), ('tim', 't'), ('ens', 'e'),
                 ('ban', 'b'), ('mon', 'm'), ('fre', 'f'), ('dir', 'd'), ('cat', 'c'), ('geo', 'g')) k(start, coord_key)
    ON start = lower(column_name[:3])
GROUP BY ALL"""

CHECK_COORDINATE_KEYS = f"""
SELECT datasource_id, m.key AS coord_key, m.value ->> '$' AS column_name
FROM datasources, json_each({parse_json("coordinates")}) m
WHERE json_type({parse_json("coordinates")}) = 'OBJECT' AND m.type = 'VARCHAR'
    AND NOT list_contains({_section_names("coords")} || {_section_names("data_vars")}, m.value ->> '$')"""

STORAGE_LISTING = """
SELECT object_name, size_bytes, modified,
    CASE WHEN size_bytes < 2 ** 10 THEN size_bytes || ' B'
         WHEN size_bytes < 2 ** 20 THEN printf('%.1f KiB', round_even(size_bytes * 10 / 2 ** 10, 0) / 10)
         WHEN size_bytes < 2 ** 30 THEN printf('%.1f MiB', round_even(size_bytes * 10 / 2 ** 20, 0) / 10)
         WHEN size_bytes < 2 ** 40 THEN printf('%.1f GiB', round_even(size_bytes * 10 / 2 ** 30, 0) / 10)
         ELSE printf('%.1f TiB', round_even(size_bytes * 10 / 2 ** 40, 0) / 10) END AS size_text,
    count(*) OVER () AS total_objects, (sum(coalesce(size_bytes, 0)) OVER ())::BIGINT AS total_bytes
FROM storage_objects WHERE regexp_full_match(object_name, '(?s)archive/(.*/)?wave_[^/]*[.]nc')"""

STORAGE_FOLDER_TOTALS = """
SELECT folder, count(*) FILTER (is_file) AS n_files,
    coalesce(sum(size_bytes) FILTER (is_file), 0)::BIGINT AS total_bytes,
    max(modified) FILTER (is_file) AS last_modified
FROM (SELECT *, NOT ends_with(object_name, '/') AS is_file,
          unnest([object_name[:n] FOR n IN range(1, length(object_name) + 1) IF object_name[n] = '/']) AS folder
      FROM storage_objects)
GROUP BY folder"""

_LAST_NON_NULL_COLUMNS = ", ".join(
    f"arg_max({name}, request_id) AS {name}" for name in ("name", "description", "tags")
)
RUN_CATALOG_SEARCHES = rf"""
WITH updates AS (
    SELECT datasource_id, {_LAST_NON_NULL_COLUMNS} FROM write_requests
    WHERE verb = 'update' AND coalesce(length(name), 0) <= 128 AND coalesce(length(description), 0) <= 1500 GROUP BY 1),
catalogs AS (
    SELECT 1 AS pass_no, datasource_id, name, description, tags FROM datasources
    UNION ALL
    SELECT 2, datasource_id, coalesce(u.name, d.name), coalesce(u.description, d.description), coalesce(u.tags, d.tags)
    FROM datasources d LEFT JOIN updates u USING (datasource_id)
    WHERE datasource_id NOT IN (SELECT datasource_id FROM write_requests WHERE verb = 'delete')),
texts AS (
    SELECT pass_no, datasource_id,
        lower(concat_ws(' ', datasource_id, name, description, array_to_string(tags, ' '))) AS t
    FROM catalogs),
words AS (
    SELECT DISTINCT query_id, field, unnest(regexp_extract_all(lower(d ->> field), '[^\s\pZ]+')) AS word
    FROM (SELECT query_id, {parse_json("body")} AS d FROM query_requests),
        (VALUES ('datasource'), ('description')) f(field)
    WHERE json_type(d, '$.' || field) = 'VARCHAR'),
searches AS (
    SELECT pass_no, query_id, field, count(*) AS n_words FROM words, (VALUES (1), (2)) p(pass_no) GROUP BY 1, 2, 3),
found AS (
    SELECT pass_no, query_id, field, datasource_id, count(*) AS n_words FROM words JOIN texts ON contains(t, word)
    GROUP BY 1, 2, 3, 4)
SELECT pass_no, query_id, field, count(datasource_id) AS n_matches,
    coalesce(list_sort(list(datasource_id) FILTER (datasource_id IS NOT NULL))[1:10], []) AS first_ids
FROM searches LEFT JOIN found USING (pass_no, query_id, field, n_words) GROUP BY 1, 2, 3"""
