"""Query plan steps for spatial filtering and CRS reprojection."""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swellframe.errors import CrsError, QueryError
from swellframe.functions.geojson import bounds, parts_to_geojson
from swellframe.functions.positions import extent_intersects, in_box
from swellframe.functions.sql import literal, quote, quote_all
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import FEATURES, GRID, Datasource
from swellframe.model.geometry import Box, Geometry
from swellframe.model.query import (
    AREA_INTERPOLATION,
    FeatureCollection,
    GeoFilter,
    Query,
)
from swellframe.operators import spatial
from swellframe.operators.axes import AxisReader
from swellframe.operators.clip import (
    box_in_degrees,
    clip_to_box,
    reproject_clipped,
    should_clip_in_degrees,
)
from swellframe.operators.columns import named, with_columns
from swellframe.operators.directions import on_unit_vectors
from swellframe.operators.downsample import coarsen, get_axes_finer_than, thin_points
from swellframe.operators.joins import join_summary
from swellframe.operators.overlay import overlay
from swellframe.operators.reproject import (
    reproject,
    reproject_geometries,
    reproject_geometry,
)
from swellframe.operators.simplify import simplify
from swellframe.operators.spatial import POLYGON_TYPES, parse_dataset_geometries
from swellframe.plans.sampling import InterpolationTargets, geometry_to_points
from swellframe.session import checkpoint_frame


def reproject_dataset(dataset: Dataset, crs: Crs) -> Dataset:
    """Reproject the dataset's coordinates and geometries to ``crs``, preserving column names."""
    if crs == dataset.crs:
        return dataset
    frame = dataset.frame
    if dataset.has("x", "y"):
        frame = reproject(
            frame, dataset.column("x"), dataset.column("y"), dataset.crs, crs
        )
    if dataset.has("g"):
        frame = reproject_geometries(
            frame, dataset.column("g"), dataset.crs, crs, dataset.multipart
        )
    return dataset.with_frame(frame, crs=crs, has_bounds=False)


def collection_to_layer(spark: SparkSession, collection: FeatureCollection) -> Dataset:
    """Convert a FeatureCollection to a feature dataset.

    ``feature_id`` is the feature's ``id`` if all IDs are integers, and its zero-based index otherwise.
    """
    features = collection.features
    ids = [feature["id"] for feature in features]
    json_columns = {
        name: [json.dumps(feature[name], default=str) for feature in features]
        for name in ("geometry", "properties")
    }
    table = pa.table(
        {
            "feature_id": pa.array(
                ids if all(type(id_) is int for id_ in ids) else range(len(ids)),
                pa.int64(),
            ),
            "geom": pa.array(json_columns["geometry"], pa.string()),
            "properties": pa.array(json_columns["properties"], pa.string()),
        }
    )
    return Dataset(
        spark.createDataFrame(table), {"g": "geom"}, FEATURES, row_id="feature_id"
    )


def join_nearest_polygon(table: Dataset, layer: Dataset, distance: float) -> DataFrame:
    """Return rows within ``distance`` of a polygon in ``layer``, with the nearest polygon's row ID and ``distance``."""
    polygons = parse_dataset_geometries(
        reproject_dataset(layer, table.crs), POLYGON_TYPES
    )
    x, y = table.column("x"), table.column("y")
    return spatial.join_nearest_shape(
        table.frame, x, y, polygons, layer.row_id, distance, table.crs.is_geographic
    )


def intersect_features(subjects: Dataset, filters: Dataset) -> Dataset:
    """Intersect each feature in ``subjects`` with each polygon in ``filters``, in the CRS of ``subjects``.

    Each output row has the filter's row ID as ``filter_id``, the subject's columns with the clipped geometry, and the
    intersection's ``n_points`` or ``area`` and bounds. See `swellframe.operators.overlay`.
    """
    if filters.row_id is None:
        raise QueryError("The filter polygons need a row id to be named by")
    geometry_column = subjects.column("g")
    clip_polygons = parse_dataset_geometries(
        reproject_dataset(filters, subjects.crs), POLYGON_TYPES
    )
    clip_polygons = clip_polygons.selectExpr(
        f"{quote(filters.row_id)} AS filter_id", "geom_type", "rings", "part_sizes"
    )
    parsed_subjects = checkpoint_frame(
        parse_dataset_geometries(subjects).selectExpr(
            "*", "monotonically_increasing_id() AS _subject"
        )
    )
    intersections = overlay(
        parsed_subjects,
        "_subject",
        clip_polygons,
        "filter_id",
        subjects.crs.is_geographic,
    )

    output_exprs = {
        "n_points": "n_points",
        "area": "area",
        geometry_column: parts_to_geojson("geom_type", "rings", "part_sizes"),
    }
    intersections = intersections.selectExpr(
        "_subject", "filter_id", *named(output_exprs | bounds("rings"))
    )
    subject_columns = quote_all(
        name for name in subjects.frame.columns if name not in intersections.columns
    )
    frame = join_summary(
        intersections,
        parsed_subjects.selectExpr("_subject", *subject_columns),
        ["_subject"],
    )
    frame = frame.selectExpr(
        "filter_id", *subject_columns, *quote_all(intersections.columns[2:])
    )
    return subjects.with_frame(frame, row_id=None, has_bounds=True, multipart=True)


def get_pushdown_box(query: Query, entry: Datasource) -> Box | None:
    """Return a box in the datasource's CRS that bounds all required rows, or None if unknown without reading data."""
    geofilter = query.geofilter
    if (
        geofilter is None
        or geofilter.interp == AREA_INTERPOLATION
        or query.crs is not None
        and Crs.parse(query.crs) != entry.crs
    ):
        return None
    filter_geom = geofilter.geom
    if isinstance(filter_geom, Geometry) and (
        entry.container != GRID or filter_geom.is_polygon and not geofilter.alltouched
    ):
        return filter_geom.bounds.widened(geofilter.resolution, geofilter.resolution)
    return filter_geom if isinstance(filter_geom, Box) else None


def is_point_filter(geofilter: GeoFilter, layer: Dataset | None) -> bool:
    """Return whether the geofilter contains only points, in which case a grid is interpolated rather than masked."""
    if layer is None:
        return isinstance(geofilter.geom, Geometry) and not geofilter.geom.is_polygon
    return parse_dataset_geometries(layer, POLYGON_TYPES).isEmpty()


def apply_geofilter(
    dataset: Dataset,
    geofilter: GeoFilter,
    crs: Crs,
    layer: Dataset | None,
    read_axes: AxisReader,
    interp_targets: Sequence[InterpolationTargets] = (),
) -> Dataset:
    """Select the rows, cells or features matching the geofilter, downsampled to its resolution, in ``crs`` units."""
    if dataset.has("x", "y") and dataset.container == GRID:
        return _select_cells(dataset, geofilter, crs, layer, read_axes)
    if dataset.has("x", "y"):
        return _select_rows(
            reproject_dataset(_prefilter_by_geofilter(dataset, geofilter, crs), crs),
            geofilter,
            layer,
            interp_targets,
        )
    if any(targets.per_point for targets in interp_targets):
        raise QueryError("A trajectory needs a datasource with x and y coordinates")
    if dataset.has("g"):
        return _select_features(
            dataset, geofilter, crs, layer and reproject_dataset(layer, crs)
        )
    warnings.warn(
        "The datasource has no positions, so the geofilter selects everything",
        stacklevel=3,
    )
    return dataset


def _select_cells(
    grid: Dataset,
    geofilter: GeoFilter,
    crs: Crs,
    layer: Dataset | None,
    read_axes: AxisReader,
) -> Dataset:
    x = grid.column("x")
    y = grid.column("y")
    region = layer or geofilter.geom
    axes_to_coarsen = [y, x]
    if geofilter.resolution and crs == grid.crs and grid.is_rectilinear:
        axes_to_coarsen = get_axes_finer_than(
            geofilter.resolution, read_axes(axes_to_coarsen).values()
        )
    if geofilter.alltouched and not isinstance(region, Box) and grid.is_rectilinear:
        # Cells are only rectangular in the grid's native CRS, so reproject the filter to that CRS.
        region = layer or reproject_geometry(
            grid.frame.sparkSession, region, crs, grid.crs
        )
        grid = reproject_dataset(
            _filter_spatially(
                grid,
                region,
                half_cell=tuple(axis.step / 2 for axis in read_axes([x, y]).values()),
            ),
            crs,
        )
    else:
        grid = _filter_spatially(
            reproject_dataset(_prefilter_by_geofilter(grid, geofilter, crs), crs),
            region,
        )
    return (
        _coarsen_grid(grid, axes_to_coarsen, geofilter.resolution)
        if geofilter.resolution and axes_to_coarsen
        else grid
    )


@on_unit_vectors
def _coarsen_grid(grid: Dataset, along: Sequence[str], resolution: float) -> Dataset:
    node_keys = {*grid.space_keys} - {"x", "y"}
    group_columns = [
        name for name in grid.columns_without(*node_keys) if name not in along
    ]
    return grid.with_frame(
        coarsen(
            grid.frame, along, group_columns, grid.numeric_variables, resolution
        ).drop("n_cells")
    )


def _select_rows(
    table: Dataset,
    geofilter: GeoFilter,
    layer: Dataset | None,
    interp_targets: Sequence[InterpolationTargets],
) -> Dataset:
    if any(targets.per_point for targets in interp_targets):
        return _join_track_points(table, geofilter.geom, geofilter.resolution)
    table = _filter_spatially(
        table, layer or geofilter.geom, distance=geofilter.resolution
    )
    if not (geofilter.resolution and isinstance(geofilter.geom, Box)):
        return table
    x, y = table.column("x"), table.column("y")
    thinned = thin_points(
        table.frame, x, y, geofilter.resolution, table.row_id, table.crs.is_geographic
    )
    return table.with_frame(thinned.selectExpr(*quote_all(table.frame.columns)))


def _filter_spatially(
    dataset: Dataset,
    region: Box | Geometry | Dataset,
    distance: float = 0.0,
    half_cell: tuple[float, float] | None = None,
) -> Dataset:
    """Filter rows by a bounding box, or by `spatial.position_predicate` for a geometry or a layer of geometries."""
    frame = dataset.frame
    x = dataset.column("x")
    y = dataset.column("y")
    is_geographic = dataset.crs.is_geographic
    if isinstance(region, Box):
        return dataset.where(in_box(quote(x), quote(y), region, is_geographic))
    if isinstance(region, Geometry):
        return dataset.with_frame(
            spatial.filter_by_geometry(
                frame, x, y, region, distance, half_cell, is_geographic
            )
        )
    shapes = parse_dataset_geometries(reproject_dataset(region, dataset.crs))
    return dataset.with_frame(
        spatial.filter_by_shapes(
            frame, x, y, shapes, distance, half_cell, is_geographic
        )
    )


def _prefilter_by_geofilter(
    dataset: Dataset, geofilter: GeoFilter, crs: Crs
) -> Dataset:
    """Prefilter by the bounds of a geofilter in another CRS, so the scan can skip distant rows before reprojection."""
    filter_geom = geofilter.geom
    margin = geofilter.resolution
    box = (
        filter_geom.bounds.widened(margin, margin)
        if isinstance(filter_geom, Geometry)
        else filter_geom
    )
    if crs == dataset.crs or not isinstance(box, Box) or box.xmin > box.xmax:
        return dataset
    return prefilter_by_box(dataset, box, crs)


def prefilter_by_box(
    dataset: Dataset, box: Box, crs: Crs, padding: float = 0.0
) -> Dataset:
    """Apply a pushdown-friendly filter that keeps all rows within ``padding`` of a bounding box in ``crs``.

    ``padding`` is in the units of the dataset's CRS. The filter is conservative and may keep extra rows.
    """
    x, y = quote_all([dataset.column("x"), dataset.column("y")])
    if crs == dataset.crs:
        return dataset.where(
            in_box(x, y, box.widened(padding, padding), crs.is_geographic)
        )
    xs = np.linspace(box.xmin, box.xmax, 9)
    ys = np.linspace(box.ymin, box.ymax, 9)
    sample_points = Geometry("MultiPoint", (tuple(product(xs, ys)),))
    try:
        native_box = reproject_geometry(
            dataset.frame.sparkSession, sample_points, crs, dataset.crs
        ).bounds
    except CrsError:
        return dataset
    geographic_boxes = [
        bbox
        for bbox, bbox_crs in ((native_box, dataset.crs), (box, crs))
        if bbox_crs.is_geographic
    ]
    # A few sample points do not give reliable bounds near a pole or across much of the globe.
    if not geographic_boxes or any(
        bbox.xmax - bbox.xmin > 90 or max(-bbox.ymin, bbox.ymax) > 80
        for bbox in geographic_boxes
    ):
        return dataset
    margin = (
        0.05 * max(native_box.xmax - native_box.xmin, native_box.ymax - native_box.ymin)
        + 1e-3
        + padding
    )
    return dataset.where(
        in_box(x, y, native_box.widened(margin, margin), dataset.crs.is_geographic)
    )


def _join_track_points(table: Dataset, track: Geometry, distance: float) -> Dataset:
    """Join each row to every track point within ``distance``, identifying the matched point by ``point_no``."""
    points = geometry_to_points(table.frame.sparkSession, track, "x", "y")
    features = points.selectExpr(
        "point_no", "'Point' AS geom_type", "array(array(struct(x, y))) AS rings"
    )
    index = spatial.index_shapes(
        features, ["point_no"], (literal(distance),) * 2, table.crs.is_geographic
    )
    pairs = index.join_points(
        table.frame,
        table.column("x"),
        table.column("y"),
        spatial.position_predicate("shape", distance),
    )
    frame = pairs.selectExpr("point_no", *quote_all(table.frame.columns))
    return table.with_frame(frame, companions={**table.companions, "point_no": "g"})


def _select_features(
    dataset: Dataset, geofilter: GeoFilter, crs: Crs, layer: Dataset | None
) -> Dataset:
    geometry_column = dataset.column("g")
    is_geographic = crs.is_geographic
    filter_geom = geofilter.geom
    reprojected = reproject_dataset(dataset, crs)
    if isinstance(filter_geom, Box):
        features = _clip_features(dataset, filter_geom, crs)
    elif layer:
        features = parse_dataset_geometries(reprojected).selectExpr(
            "*", f"sha2({quote(geometry_column)}, 224) AS _digest"
        )
        matches = spatial.find_intersecting_pairs(
            features, ["_digest"], parse_dataset_geometries(layer), [], is_geographic
        )
        features = features.join(matches, "_digest", "left_semi")
    else:
        features = spatial.filter_intersecting_features(
            _prefilter_geometries(reprojected, filter_geom.bounds),
            filter_geom,
            is_geographic,
        )
    if geofilter.resolution:
        features = simplify(
            features, f"IF(geom_type = 'Polygon', {literal(geofilter.resolution)}, -1D)"
        )
    if geofilter.resolution or isinstance(filter_geom, Box):
        new_bounds = bounds("rings") if dataset.has_bounds else {}
        features = with_columns(
            features,
            {geometry_column: parts_to_geojson("geom_type", "rings", "part_sizes")}
            | new_bounds,
        )
    return reprojected.with_frame(
        features.selectExpr(*quote_all(dataset.frame.columns)), multipart=True
    )


def _prefilter_geometries(dataset: Dataset, box: Box) -> DataFrame:
    """Parse the feature geometries, skipping features whose stored bounds lie outside ``box``."""
    intersects_box = (
        extent_intersects(Box._fields, box, dataset.crs.is_geographic)
        if dataset.has_bounds
        else "TRUE"
    )
    return parse_dataset_geometries(dataset.where(intersects_box))


def _clip_features(dataset: Dataset, box: Box, crs: Crs) -> DataFrame:
    """Return the parsed features reprojected to ``crs`` and clipped to ``box``, which is in that CRS."""
    if not should_clip_in_degrees(dataset.crs, crs):
        return clip_to_box(
            _prefilter_geometries(reproject_dataset(dataset, crs), box),
            box,
            crs.is_geographic,
        )
    (degree_bounds,) = dataset.frame.sparkSession.sql(
        f"SELECT {box_in_degrees(box, dataset.crs, crs)} FROM VALUES (0)"
    ).first()
    candidates = _prefilter_geometries(
        dataset.where(literal(box.xmin <= box.xmax)), Box(*degree_bounds)
    )
    return reproject_clipped(
        clip_to_box(candidates, Box(*degree_bounds)), box, dataset.crs, crs
    )
