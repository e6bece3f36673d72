"""DuckDB reference queries for the jobs in `geometry`."""

from swellframe.jobs.shared_sql import (
    HAS_POSITION,
    LONGITUDE_OFFSETS,
    covered_positions,
    geometries,
    nan_to_null_columns,
    intersecting_pairs,
    select_valid_positions,
)


def _features_cte(name: str, where: str = "TRUE") -> str:
    return geometries(
        name, f"SELECT feature_id AS id, layer, geom FROM features WHERE {where}"
    )


def _polygons_cte(name: str, where: str = "TRUE") -> str:
    return _features_cte(name, f"""{where} AND contains(geom, '"Polygon"')""")


_CELLS = f"(SELECT time_utc, latitude, longitude, {nan_to_null_columns('hs')} FROM wave_grid)"

OBSERVATIONS_IN_LAYER = f"""
WITH {_polygons_cte("reserves", "layer = 'reserves'")}
SELECT obs_id, station_id, time_utc, hs
FROM observations SEMI JOIN {covered_positions("reserves", select_valid_positions("observations"))} c ON x = longitude AND y = latitude"""

OBSERVATIONS_NEAR_POLYGONS = f"""
WITH {_polygons_cte("reserves", "layer = 'reserves'")},
gaps AS (
    SELECT id, x, y, 0::DOUBLE AS gap FROM {covered_positions("reserves", select_valid_positions("observations"))}
    UNION ALL SELECT id, x, y, sqrt((px - along * dx) ^ 2 + (py - along * dy) ^ 2) FROM (
        SELECT id, x, y, x2 - x1 AS dx, y2 - y1 AS dy, x + turn - x1 AS px, y - y1 AS py,
            least(greatest((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along
        FROM (SELECT DISTINCT * FROM {select_valid_positions("observations")}), {LONGITUDE_OFFSETS}, reserves_edges
        WHERE y BETWEEN least(y1, y2) - 0.11 AND greatest(y1, y2) + 0.11
            AND x + turn BETWEEN least(x1, x2) - 0.11 AND greatest(x1, x2) + 0.11)),
nearest AS (
    SELECT x, y, min(id) AS feature_id, min(gap) AS distance_deg
    FROM (FROM gaps QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 1e-9) GROUP BY x, y)
SELECT obs_id, station_id, time_utc, hs, feature_id, distance_deg
FROM observations JOIN nearest ON x = longitude AND y = latitude WHERE distance_deg <= 0.1"""

OBSERVATIONS_NEAR_FEATURES = f"""
WITH {_features_cte("structures", "layer = 'structures'")},
    distances AS (
        SELECT p.x, p.y, s.id, abs(p.x - s.x) % 360 AS dx, sqrt(least(dx, 360 - dx) ** 2 + (p.y - s.y) ** 2) AS distance
        FROM (SELECT DISTINCT * FROM {select_valid_positions("observations")}) p, structures_positions s
        WHERE s.geom_type != 'Polygon'),
    nearest AS (
        FROM distances WHERE distance <= 0.03125
        QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY distance, id) = 1)
SELECT obs_id, station_id, time_utc, hs, id AS feature_id, distance AS distance_deg
FROM observations JOIN nearest ON x = longitude AND y = latitude"""

FEATURES_INTERSECTING = f"""
WITH {_polygons_cte("leases", "layer = 'leases'")}, {_features_cte("others", "layer != 'leases'")}
SELECT left_id AS filter_id, right_id AS feature_id, layer
FROM {intersecting_pairs("leases", "others")} JOIN others ON id = right_id"""

GRID_MASK_CENTRES = f"""
WITH {_polygons_cte("areas", "layer = 'forecast_areas'")}
SELECT id AS feature_id, cells.*
FROM {_CELLS} cells JOIN {covered_positions("areas", select_valid_positions("wave_grid"))} c ON x = longitude AND y = latitude"""

_HALF_STEPS = ", ".join(f"""(SELECT coalesce(min(gap), 0) / 2 FROM (
            SELECT {axis} - lag({axis}) OVER (ORDER BY {axis}) AS gap FROM (SELECT DISTINCT {axis} FROM wave_grid)))
        AS {name}""" for axis, name in (("longitude", "w"), ("latitude", "h")))
_CELL_RECTANGLES = f"""
    SELECT [x, y] AS id, json_object('type', 'Polygon', 'coordinates',
        [[[x - w, y - h], [x + w, y - h], [x + w, y + h], [x - w, y + h], [x - w, y - h]]])::VARCHAR AS geom
    FROM (SELECT DISTINCT longitude AS x, latitude AS y, {_HALF_STEPS} FROM wave_grid)"""
GRID_MASK_ALL_TOUCHED = f"""
WITH {_polygons_cte("areas", "layer = 'forecast_areas'")}, {geometries("rectangles", _CELL_RECTANGLES, in_degrees=False)}
SELECT left_id AS feature_id, cells.*, c.id IS NOT NULL AS centre_inside
FROM {_CELLS} cells JOIN {intersecting_pairs("areas", "rectangles")} m ON right_id = [longitude, latitude]
    LEFT JOIN {covered_positions("areas", select_valid_positions("wave_grid"))} c ON c.id = left_id AND x = longitude AND y = latitude"""

ZONAL_STATISTICS = f"""
WITH {_polygons_cte("zones")}
SELECT id AS feature_id, time_utc::DATE AS day_utc,
    count(hs) AS n_values, avg(hs) AS hs_mean, max(hs) AS hs_max, stddev_pop(hs) AS hs_std
FROM {_CELLS} cells JOIN {covered_positions("zones", select_valid_positions("wave_grid"))} c ON x = longitude AND y = latitude
GROUP BY ALL"""

REPROJECT_TO_MERCATOR = f"""
SELECT obs_id, time_utc, 6378137 * radians(CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END) AS x,
    6378137 * asinh(tan(radians(latitude))) AS y, hs
FROM observations WHERE {HAS_POSITION} AND latitude BETWEEN -85 AND 85"""
