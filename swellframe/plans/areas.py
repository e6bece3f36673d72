"""Area-weighted query steps: zonal means over polygons, and resampling onto another grid."""

from __future__ import annotations

import math

from swellframe.errors import QueryError
from swellframe.functions.sql import pushdown_barrier, quote, quote_all
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.geometry import Box
from swellframe.model.query import FeatureCollection, GeoFilter
from swellframe.operators.axes import AxisReader, make_axis_reader
from swellframe.operators.coverage import compute_cell_weights, covered_area
from swellframe.operators.directions import on_unit_vectors
from swellframe.operators.spatial import POLYGON_TYPES, parse_dataset_geometries
from swellframe.operators.warp import compute_warp_weights
from swellframe.operators.weights import (
    left_join_targets,
    has_weight,
    compute_weighted_means,
)
from swellframe.plans.places import (
    reproject_dataset,
    collection_to_layer,
    prefilter_by_box,
)
from swellframe.session import checkpoint_frame, run_concurrently

RESOLUTION_REQUIRED_MESSAGE = "Warping needs a resolution above 0"
AXES_REQUIRED_MESSAGE = (
    "Weighing by area needs a grid with axes for x and y, and a numeric variable"
)


@on_unit_vectors
def means_over_polygons(
    grid: Dataset, layer: Dataset, read_axes: AxisReader | None = None
) -> Dataset:
    """Compute the grid's area-weighted means for every polygon in ``layer``, at every time, level and other coordinate.

    Every polygon is returned with its columns, however small it is or far from the grid. The result adds the planar
    ``polygon_area`` in grid units and, for each numeric variable, its mean and the area with data as ``<variable>_weight``.
    """
    x, y, group_cols, variables = (
        *_get_xy_axes(grid),
        grid.columns_without("x", "y"),
        grid.numeric_variables,
    )
    parsed = parse_dataset_geometries(reproject_dataset(layer, grid.crs), POLYGON_TYPES)
    polygon_exprs = "monotonically_increasing_id() AS _polygon", pushdown_barrier(
        polygon_area=covered_area(parsed)
    )
    polygons, axes = run_concurrently(
        grid.frame.sparkSession,
        lambda: checkpoint_frame(parsed.selectExpr("*", *polygon_exprs)),
        lambda: (read_axes or make_axis_reader(lambda: grid.frame))(
            [x, y, *group_cols]
        ),
    )
    weights = compute_cell_weights(
        polygons, "_polygon", axes[x], axes[y], grid.crs.is_geographic
    )
    means = compute_weighted_means(grid.frame, weights, [x, y], group_cols, variables)
    series = left_join_targets(
        polygons.select("_polygon"),
        means,
        ["_polygon"],
        (axes[name] for name in group_cols),
    )

    polygon_cols = [
        *layer.frame.drop(x, y, "polygon_area", *series.columns).columns,
        "polygon_area",
    ]
    df = (
        polygons.select("_polygon", *quote_all(polygon_cols))
        .join(series, "_polygon")
        .drop("_polygon")
    )
    df = df.fillna(0.0, [quote(f"{name}_weight") for name in variables])
    coordinates = {**grid.coordinates, "g": layer.column("g")}
    return grid.with_frame(
        df,
        coordinates=coordinates,
        companions=dict.fromkeys(polygon_cols, "g"),
        row_id=layer.row_id,
    )


@on_unit_vectors
def warp(
    raster: Dataset,
    crs: object,
    resolution: float,
    read_axes: AxisReader | None = None,
    box: Box | None = None,
) -> Dataset:
    """Resample a grid onto square cells of width ``resolution`` in ``crs``, with x and y set to the cell centres.

    Each numeric variable becomes the area-weighted mean of the overlapping pixels, and ``<variable>_weight`` is the
    fraction of the cell with data. This leaves no gaps at any resolution, and the sum of mean times weight equals the
    area-weighted total of the pixels. Cells are omitted if they have no data or their centre lies outside the optional
    ``box``. See `swellframe.operators.warp`.
    """
    if not 0 < resolution < math.inf:
        raise QueryError(RESOLUTION_REQUIRED_MESSAGE)
    x, y, group_cols, variables = (
        *_get_xy_axes(raster),
        raster.columns_without("x", "y"),
        raster.numeric_variables,
    )
    crs = Crs.parse(crs)
    axes = (read_axes or make_axis_reader(lambda: raster.frame))([x, y])
    weights = compute_warp_weights(
        raster.frame, axes[x], axes[y], raster.crs, crs, resolution, box
    )
    cells = compute_weighted_means(
        raster.frame, weights, [x, y], group_cols, variables
    ).where(has_weight(variables))
    return raster.with_frame(
        cells.withColumnsRenamed({"square_x": x, "square_y": y}), crs=crs
    )


def apply_area_weighting(
    grid: Dataset,
    geofilter: GeoFilter,
    crs: Crs,
    layer: Dataset | None,
    read_axes: AxisReader,
) -> Dataset:
    """Apply a geofilter whose ``interp`` is ``area``: warp the grid for a box, or compute zonal means for polygons."""
    geometry = geofilter.geom
    resolution = geofilter.resolution
    if isinstance(geometry, Box):
        x, y = _get_xy_axes(grid)
        margin = max(axis.step for axis in read_axes([x, y]).values())
        padded_box = (geometry.unwrapped() if crs.is_geographic else geometry).widened(
            resolution, resolution
        )
        result = warp(
            prefilter_by_box(grid, padded_box, crs, margin),
            crs,
            resolution,
            read_axes,
            geometry,
        )
    elif layer:
        result = means_over_polygons(grid, layer, read_axes)
    else:
        feature = {
            "type": "Feature",
            "geometry": geometry.__geo_interface__,
            "properties": geofilter.properties,
        }
        inline_layer = collection_to_layer(
            grid.frame.sparkSession, FeatureCollection([feature])
        )
        result = means_over_polygons(
            grid,
            inline_layer.with_frame(
                inline_layer.frame.drop(inline_layer.row_id), crs=crs
            ),
            read_axes,
        )
    return result.with_frame(
        result.frame.drop(*(f"{name}_weight" for name in grid.numeric_variables))
    )


def _get_xy_axes(grid: Dataset) -> tuple[str, str]:
    if not (grid.is_rectilinear and grid.numeric_variables):
        raise QueryError(AXES_REQUIRED_MESSAGE)
    return grid.column("x"), grid.column("y")
