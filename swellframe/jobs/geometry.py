"""Jobs that spatially join readings, grid cells and features with feature layers, or transform coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.geojson import bounds, box_rings, to_geojson, to_wkt
from swellframe.functions.positions import in_box, valid_position
from swellframe.functions.sql import pushdown_barrier, literal
from swellframe.functions.values import present
from swellframe.jobs.tables import (
    GRID_CELL_KEYS,
    FEATURE_SOURCE_PROPERTIES,
    open_store,
    read_table,
)
from swellframe.model.datasource import Datasource
from swellframe.model.geometry import GEOMETRY_TYPES, Box
from swellframe.operators import spatial
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import read_axes
from swellframe.operators.clip import clip_to_regional_box
from swellframe.operators.joins import union_all
from swellframe.operators.nearest import join_nearest_point
from swellframe.operators.reproject import reproject, reproject_geometries
from swellframe.operators.simplify import simplify
from swellframe.operators.spatial import POINT_TYPES, POLYGON_TYPES
from swellframe.plans.areas import means_over_polygons, warp
from swellframe.plans.places import join_nearest_polygon
from swellframe.sources.derived import publish_overlay

_READING_COLUMNS = ["obs_id", "station_id", "time_utc", "hs"]

# Areas of use for Web Mercator and New Zealand Transverse Mercator (NZTM).
WEB_MAP_AREA = Box(-180, -85, 180, 85)
NEW_ZEALAND_AREA = Box(160, -60, 186, -25)

# Coordinate reference systems requested by customers, one per supported format: EPSG code, PROJ string and WKT.
DELIVERY_CRS = {
    "continental_shelf": "EPSG:3851",
    "equal_area": "+proj=aea +lat_0=-40 +lon_0=180 +lat_1=-30 +lat_2=-50 +ellps=GRS80 +units=km",
    "antarctic": """PROJCS["South polar",
        GEOGCS["WGS 84", DATUM["WGS_1984", SPHEROID["WGS 84", 6378137, 298.257223563]],
            PRIMEM["Greenwich", 0], UNIT["degree", 0.0174532925199433]],
        PROJECTION["Polar_Stereographic"],
        PARAMETER["latitude_of_origin", -71], PARAMETER["central_meridian", 180], UNIT["metre", 1]]""",
}

# Conformal projections with low distortion in the service area: the legacy national grid, one for the roughly circular
# plateau to its east, and one for the elongated ridge to the north-east.
LOCAL_GRIDS = {
    "national": "EPSG:27200",
    "plateau": "+proj=sterea +lat_0=-43.5 +lon_0=180 +k=0.9995 +x_0=2000000 +y_0=2000000 +ellps=GRS80",
    "ridge": "+proj=omerc +lat_0=-35 +lonc=179 +alpha=25 +k=0.9996 +x_0=2000000 +y_0=2000000 +ellps=GRS80",
}


def _read_features(
    spark: SparkSession,
    data_dir: str,
    geometry_types: Sequence[str] = GEOMETRY_TYPES,
    where: str = "TRUE",
) -> DataFrame:
    return spatial.filter_valid_geometries(
        read_table(spark, data_dir, "features").where(where), "geom", geometry_types
    )


def _read_wave_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wave_grid").selectExpr(
        *GRID_CELL_KEYS, f"{present('hs')} AS hs"
    )


def observations_in_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings taken inside any marine reserve."""
    reserves = _read_features(spark, data_dir, POLYGON_TYPES, "layer = 'reserves'")
    observations = read_table(spark, data_dir, "observations")
    return spatial.filter_by_shapes(
        observations, "longitude", "latitude", reserves
    ).select(*_READING_COLUMNS)


def observations_near_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within 1/32 degree of a structure, each with the nearest structure and its distance."""
    structures = _read_features(spark, data_dir, POINT_TYPES, "layer = 'structures'")
    observations = read_table(spark, data_dir, "observations")
    matched = join_nearest_point(
        observations, "longitude", "latitude", structures, "feature_id", 0.03125
    )
    return matched.selectExpr(
        *_READING_COLUMNS, "feature_id", "distance AS distance_deg"
    )


def observations_near_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings inside or within 0.1 degrees of a marine reserve, with the nearest reserve and its distance."""
    store = open_store(spark, data_dir)
    matched = join_nearest_polygon(
        store.dataset("observations"),
        store.dataset("features").where("layer = 'reserves'"),
        0.1,
    )
    return matched.selectExpr(
        *_READING_COLUMNS, "feature_id", "distance AS distance_deg"
    )


def features_intersecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each lease polygon with the features from other layers that it touches or overlaps."""
    leases = _read_features(
        spark, data_dir, POLYGON_TYPES, "layer = 'leases'"
    ).withColumnRenamed("feature_id", "filter_id")
    other_features = _read_features(spark, data_dir, where="layer != 'leases'")
    return spatial.find_intersecting_pairs(
        leases, ["filter_id"], other_features, ["feature_id", "layer"]
    )


def grid_mask_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the wave archive by each forecast area, keeping the cells whose centres the area covers."""
    areas = _read_features(spark, data_dir, POLYGON_TYPES, "layer = 'forecast_areas'")
    masked = spatial.join_covering_shapes(
        _read_wave_heights(spark, data_dir),
        "longitude",
        "latitude",
        areas,
        "feature_id",
    )
    return masked.select("feature_id", *GRID_CELL_KEYS, "hs")


def grid_mask_all_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the wave archive by each forecast area, keeping all touched cells so that small areas are not left empty."""
    grid = _read_wave_heights(spark, data_dir)
    areas = _read_features(spark, data_dir, POLYGON_TYPES, "layer = 'forecast_areas'")
    half_cell = tuple(
        axis.step / 2 for axis in read_axes(grid, ["longitude", "latitude"]).values()
    )
    masked = spatial.join_covering_shapes(
        grid, "longitude", "latitude", areas, "feature_id", half_cell
    )
    return masked.select("feature_id", *GRID_CELL_KEYS, "hs", "centre_inside")


def zonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily wave height statistics over the cells in each polygon."""
    polygons = _read_features(spark, data_dir, POLYGON_TYPES)
    cells = spatial.join_covering_shapes(
        _read_wave_heights(spark, data_dir),
        "longitude",
        "latitude",
        polygons,
        "feature_id",
    )
    aggregations = {
        "n_values": "count(hs)",
        "hs_mean": "avg(hs)",
        "hs_max": "max(hs)",
        "hs_std": "stddev_pop(hs)",
    }
    return grouped(
        cells, {"feature_id": "feature_id", "day_utc": "date(time_utc)"}, aggregations
    )


def grid_to_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mean wave height time series per polygon, weighting each cell by its area of overlap."""
    store = open_store(spark, data_dir)
    series = means_over_polygons(
        store.dataset("wave_grid"), store.dataset("features")
    ).frame
    return series.selectExpr(
        "feature_id",
        "time_utc",
        "layer",
        "props",
        "polygon_area",
        "hs_weight AS valued_area",
        "hs",
    )


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each feature to a box that crosses the antimeridian and return it as GeoJSON with its point count or area."""
    clipped = clip_to_regional_box(
        _read_features(spark, data_dir), Box(168, -45, 186, -36)
    )
    geojson_expr = f"{to_geojson('geom_type', 'rings')} AS clipped"
    return clipped.selectExpr(
        "feature_id", "layer", "geom_type", "n_points", "area", geojson_expr
    )


def overlay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect each lease with the features of other layers, publish the result as a datasource and read it back."""
    store = open_store(spark, data_dir)
    features = read_table(spark, data_dir, "features")
    store.attach(
        Datasource("leases", **FEATURE_SOURCE_PROPERTIES),
        features.where("layer = 'leases'"),
    )
    store.attach(
        Datasource("other_layers", **FEATURE_SOURCE_PROPERTIES),
        features.where("layer != 'leases'"),
    )
    intersections = store.load_datasource(
        publish_overlay(store, "leased_features", "other_layers", "leases").id
    )
    return intersections.select(
        "filter_id", "feature_id", "layer", "props", "n_points", "area", "geom"
    )


def simplify_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each polygon by removing vertices that are redundant at a resolution of 0.02 degrees."""
    vertex_count_expr = "size(flatten(rings))"
    polygons = _read_features(spark, data_dir, POLYGON_TYPES).selectExpr(
        "*", f"{vertex_count_expr} AS n_before"
    )
    geojson_expr = f"{to_geojson('geom_type', 'rings')} AS simplified"
    return simplify(polygons, 0.02).selectExpr(
        "feature_id", "n_before", f"{vertex_count_expr} AS n_after", geojson_expr
    )


def features_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature and its bounding box to well-known text (WKT) for databases and GIS tools."""
    envelope = to_wkt("'Polygon'", box_rings(*bounds("rings").values()))
    features = _read_features(spark, data_dir)
    return features.selectExpr(
        "feature_id",
        f"{to_wkt('geom_type', 'rings')} AS wkt",
        f"{envelope} AS envelope_wkt",
    )


def reproject_to_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the readings to Web Mercator (EPSG:3857)."""
    readings = read_table(spark, data_dir, "observations").where(
        in_box("longitude", "latitude", WEB_MAP_AREA)
    )
    return reproject(readings, "longitude", "latitude", 4326, 3857, ("x", "y")).select(
        "obs_id", "time_utc", "x", "y", "hs"
    )


def query_in_projected_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the readings to NZTM (EPSG:2193) and filter them by a bounding box in projected metres."""
    readings = read_table(spark, data_dir, "observations").where(
        in_box("longitude", "latitude", NEW_ZEALAND_AREA)
    )
    projected = reproject(
        readings, "longitude", "latitude", 4326, 2193, ("easting", "northing")
    )
    bbox_condition = in_box(
        "easting",
        "northing",
        Box(1_200_000, 4_900_000, 2_100_000, 6_100_000),
        geographic=False,
    )
    return projected.where(bbox_condition).select(
        "obs_id", "time_utc", "easting", "northing", "hs"
    )


def raster_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seabed raster in physical units, with the longitude and latitude of each pixel."""
    raster = open_store(spark, data_dir).dataset("survey_raster")
    reprojected = reproject(
        raster.frame, "easting", "northing", raster.crs, 4326, ("longitude", "latitude")
    )
    return reprojected.select(
        "band", "northing", "easting", "longitude", "latitude", "decoded"
    )


def warp_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warp the seabed raster to a 1/128 degree grid, conserving totals, and report each cell's surveyed fraction."""
    warped = warp(
        open_store(spark, data_dir).dataset("survey_raster"), 4326, 1 / 128
    ).frame
    return warped.selectExpr(
        "band",
        "northing AS latitude",
        "easting AS longitude",
        "decoded_weight AS coverage",
        "decoded AS value",
    )


def reproject_any_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject reading positions (``x``, ``y``) and feature geometries (``geom``) to each CRS in `DELIVERY_CRS`.

    ``longitude``, ``latitude`` and ``geom_wgs84`` hold the results of the round trip back to WGS 84.
    """
    readings = read_table(spark, data_dir, "observations").where(
        valid_position("longitude", "latitude")
    )
    readings = readings.selectExpr(
        "'observations' AS datasource",
        "obs_id AS row_id",
        "longitude AS x",
        "latitude AS y",
    )
    features = read_table(spark, data_dir, "features").selectExpr(
        "'features' AS datasource", "feature_id AS row_id", "geom"
    )

    def reproject_round_trip(name: str, crs: str) -> DataFrame:
        positions = reproject(
            reproject(readings, "x", "y", 4326, crs),
            "x",
            "y",
            crs,
            4326,
            ("longitude", "latitude"),
        )
        geometries = reproject_geometries(features, "geom", 4326, crs).selectExpr(
            "*", pushdown_barrier(geom_wgs84="geom")
        )
        combined = union_all(
            [positions, reproject_geometries(geometries, "geom_wgs84", crs, 4326)]
        )
        return combined.selectExpr(f"{literal(name)} AS crs", "*")

    return union_all(
        reproject_round_trip(name, crs) for name, crs in DELIVERY_CRS.items()
    )


def reproject_to_local_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject readings with a valid position to each CRS in `LOCAL_GRIDS`, adding ``<grid>_x`` and ``<grid>_y``.

    The coordinates are null for positions outside the projection's domain.
    """
    readings = read_table(spark, data_dir, "observations").where(
        valid_position("longitude", "latitude")
    )
    readings = readings.select(*_READING_COLUMNS, "longitude", "latitude")
    for name, crs in LOCAL_GRIDS.items():
        readings = reproject(
            readings, "longitude", "latitude", 4326, crs, (f"{name}_x", f"{name}_y")
        )
    return readings
