"""Query plan step that samples a grid at points and at any requested times and levels."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swellframe.errors import QueryError
from swellframe.functions.positions import grid_longitude
from swellframe.functions.sql import all_of, constant, literal, quote, quote_all
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.geometry import FULL_TURN, Geometry
from swellframe.model.query import GeoFilter
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis, AxisReader, make_axis_reader
from swellframe.operators.columns import with_columns
from swellframe.operators.curvilinear import Mesh, sample_mesh
from swellframe.operators.directions import on_unit_vectors
from swellframe.operators.interpolate import SampleCoordinate, nearest_node, sample_grid
from swellframe.operators.joins import weighed
from swellframe.operators.nearest import join_nearest_point
from swellframe.operators.reproject import reproject
from swellframe.operators.spatial import (
    POINT_TYPES,
    explode_points,
    filter_valid_geometries,
)
from swellframe.operators.triangulation import sample_sites
from swellframe.operators.weights import left_join_targets

DEGREES_REQUIRED_MESSAGE = (
    "The nearest station is only found among longitudes and latitudes"
)

# Columns holding a point's coordinates in the grid's CRS.
_POSITION_COLUMNS = ("_east", "_north")

# Longitude intervals within this factor of each other are treated as equal, to allow for rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9

# Upper bound on the planar distance between any two positions, in degrees.
_GLOBAL_SEARCH_RADIUS = 256.0


@dataclass(frozen=True)
class InterpolationTargets:
    """Times (key ``t``) or levels (key ``z``) to interpolate to.

    Every value applies to every point, unless ``per_point`` is set, in which case there is one value per point.
    """

    key: str
    values: Sequence[Any]
    method: str
    per_point: bool = False

    @property
    def ordinal(self) -> str:
        """Name of the column that holds each value's index in ``values``."""
        return "time_no" if self.key == "t" else "level_no"

    @property
    def array(self) -> str:
        return constant(
            list(self.values),
            "array<timestamp_ntz>" if self.key == "t" else "array<double>",
        )


def geometry_to_points(
    spark: SparkSession, geometry: Geometry, x: str, y: str
) -> DataFrame:
    """Convert a query's Point or MultiPoint to one row per position, indexed by ``point_no``."""
    indexed_points = [
        {"n": n, "x": east, "y": north}
        for n, (east, north) in enumerate(geometry.positions)
    ]
    points_expr = constant(indexed_points, "array<struct<n:int,x:double,y:double>>")
    return spark.sql(
        f"SELECT inline({points_expr}) AS (point_no, {quote(x)}, {quote(y)})"
    )


def add_cyclic_longitude(
    grid: Dataset, axes: Mapping[str, Axis]
) -> tuple[Dataset, Mapping[str, Axis]]:
    """Repeat a periodic grid's first longitude at +360 degrees and return the extended grid and axes.

    The inputs are returned unchanged unless the grid wraps and has a seam gap no wider than its smallest step.
    """
    axis = axes[grid.column("x")]
    if not (
        grid.wraps
        and axis.size
        and 0 < axis.ends[0] + FULL_TURN - axis.ends[1] <= axis.step * _TOLERANCE_FACTOR
    ):
        return grid, axes
    first_lon = axis.ends[0]
    cyclic_lon = axis.ends[0] + int(FULL_TURN)
    seam_rows = grid.frame.where(f"{quote(axis.name)} = {literal(first_lon)}")
    cyclic_rows = with_columns(
        seam_rows, {axis.name: f"CAST({literal(cyclic_lon)} AS {axis.data_type})"}
    )
    return grid.with_frame(grid.frame.union(cyclic_rows)), {
        **axes,
        axis.name: axis.extended(cyclic_lon),
    }


def normalize_x(x: str, y: str, grid: Dataset, axis: Axis) -> str:
    """Return SQL that normalizes ``x`` to the grid's longitude convention, or ``x`` itself for a projected grid."""
    if not grid.crs.is_geographic:
        return x
    lon = grid_longitude(x, y, signed=any(value < 0 for value in axis.around([0.0])))
    return (
        f"({lon} + IF({lon} < {literal(axis.ends[0])}, {FULL_TURN}D, 0D))"
        if _spans_full_circle(grid, axis)
        else lon
    )


def _spans_full_circle(grid: Dataset, axis: Axis) -> bool:
    return grid.wraps and axis.size > 0 and axis.ends[1] >= axis.ends[0] + FULL_TURN


def _with_grid_coordinates(
    points: DataFrame, grid: Dataset, axes: Mapping[str, Axis]
) -> DataFrame:
    """Convert each point's position in the grid's CRS to the sampling coordinates ``_at_x`` and ``_at_y``.

    Points whose ``_interp`` is ``nearest`` are snapped to the nearest node, so one interpolation method serves all.
    """
    for key, target_expr in (
        ("x", normalize_x(*_POSITION_COLUMNS, grid, axes[grid.column("x")])),
        ("y", _POSITION_COLUMNS[1]),
    ):
        axis = axes[grid.column(key)]
        located = axis.locate(
            points.selectExpr("*", f"{target_expr} AS _wanted"), "_wanted", "_wanted"
        )
        snapped_expr = (
            f"IF(_interp = 'nearest', {nearest_node('_wanted', axis)}, _wanted)"
        )
        points = located.selectExpr(
            *quote_all(points.columns), f"{snapped_expr} AS _at_{key}"
        )
    return points.drop(*_POSITION_COLUMNS)


@on_unit_vectors
def sample_by_own_method(
    grid: Dataset,
    points: DataFrame,
    crs: Crs,
    axes: Mapping[str, Axis],
    also_at: Sequence[SampleCoordinate] = (),
) -> Dataset:
    """Sample a rectilinear grid like `sample_positions`, using the method in each point's ``_interp`` column."""
    x = grid.column("x")
    y = grid.column("y")
    sampled_coords = [sample.coordinate for sample in also_at]
    other_coords = [
        name for name in grid.columns_without("x", "y") if name not in sampled_coords
    ]
    cyclic_grid, axes = add_cyclic_longitude(grid, axes)
    target_points = _with_grid_coordinates(
        reproject(points, x, y, crs, grid.crs, into=_POSITION_COLUMNS),
        cyclic_grid,
        axes,
    ).drop("_interp")
    sampled = sample_grid(
        cyclic_grid.frame,
        target_points,
        [SampleCoordinate(x, "_at_x"), SampleCoordinate(y, "_at_y"), *also_at],
        grid.variables,
        other_coords,
        axes,
    )
    return grid.with_frame(sampled.drop("_at_x", "_at_y"), crs=crs)


def sample_in_time_ranges(
    grid: Dataset, points: DataFrame, crs: Crs, axes: Mapping[str, Axis]
) -> Dataset:
    """Run `sample_by_own_method` at the grid times between each point's ``_from`` and ``_to``; null is unbounded."""
    time = grid.column("t")
    point_times = (
        axes[time]
        .spread(points)
        .where(f"({quote(time)} < _from OR {quote(time)} > _to) IS NOT TRUE")
    )
    sampled = sample_by_own_method(
        grid,
        point_times.drop("_from", "_to"),
        crs,
        axes,
        [SampleCoordinate(time, quote(time), "nearest")],
    )
    return sampled.with_frame(sampled.frame.drop(f"grid_{time}"))


def sample_at_points(
    grid: Dataset,
    geofilter: GeoFilter,
    crs: Crs,
    layer: Dataset | None,
    interp_targets: Sequence[InterpolationTargets],
    conditions: Sequence[tuple[str, str]],
    read_axes: AxisReader,
) -> Dataset:
    """Sample the grid at the geofilter's points, preserving their original coordinates and properties.

    ``conditions`` holds the single-coordinate filters already applied to the grid, as (column, predicate) pairs.
    """
    x, y = grid.column("x"), grid.column("y")
    points, crs = _get_query_points(geofilter, layer, grid), layer.crs if layer else crs
    companions = {name: "x" for name in points.columns if name not in (x, y)}

    for targets in interp_targets:
        column = quote(grid.column(targets.key))
        if targets.per_point:
            points = points.selectExpr("*", f"{targets.array}[point_no] AS {column}")
        else:
            points = points.selectExpr(
                "*", f"posexplode({targets.array}) AS ({targets.ordinal}, {column})"
            )
            companions[targets.ordinal] = targets.key

    also_at = []
    for targets in interp_targets:
        column, along_track = (
            grid.column(targets.key),
            targets.per_point and targets.key == "t",
        )
        also_at.append(
            SampleCoordinate(
                column,
                quote(column),
                geofilter.interp if along_track else targets.method,
            )
        )

    sampled = sample_positions(grid, points, crs, geofilter.interp, read_axes, also_at)
    other_coords = {*sampled.frame.columns} - {*points.columns, *grid.variables}
    frame = sampled.frame.where(
        all_of(condition for column, condition in conditions if column in other_coords)
    )
    return sampled.with_frame(
        frame, companions=companions, row_id=layer and layer.row_id
    )


@on_unit_vectors
def sample_positions(
    grid: Dataset,
    points: DataFrame,
    crs: Crs,
    method: str = "linear",
    read_axes: AxisReader | None = None,
    also_at: Sequence[SampleCoordinate] = (),
) -> Dataset:
    """Sample any type of grid at ``points``, whose coordinates are in ``crs`` and use the grid's x and y column names.

    Each point keeps its columns and yields one row per combination of the grid's other coordinates. For a rectilinear
    grid, ``also_at`` can specify where to sample along some of those coordinates. Curvilinear grids are interpolated
    within their quadrilateral cells, and station grids within a triangulation of the stations.
    """
    x = grid.column("x")
    y = grid.column("y")
    read_axes = read_axes or make_axis_reader(lambda: grid.frame)
    sampled_coords = [sample.coordinate for sample in also_at]
    other_coords = [
        name
        for name in grid.columns_without(*grid.space_keys)
        if name not in sampled_coords
    ]
    target_points = reproject(points, x, y, crs, grid.crs, into=_POSITION_COLUMNS)
    if grid.is_rectilinear:
        cyclic_grid, axes = add_cyclic_longitude(
            grid, read_axes([x, y, *sampled_coords, *other_coords])
        )
        sample_specs = [
            SampleCoordinate(x, normalize_x(*_POSITION_COLUMNS, grid, axes[x]), method),
            SampleCoordinate(y, _POSITION_COLUMNS[1], method),
            *also_at,
        ]
        sampled = sample_grid(
            cyclic_grid.frame,
            target_points,
            sample_specs,
            grid.variables,
            other_coords,
            axes,
        )
    else:
        if grid.is_curvilinear:
            mesh = Mesh(
                grid.column("i"), grid.column("j"), x, y, grid.crs.is_geographic
            )
            values = sample_mesh(
                grid.frame,
                mesh,
                target_points,
                _POSITION_COLUMNS,
                grid.variables,
                other_coords,
                method,
            )
        else:
            target_points, values = _interpolate_stations(
                grid, target_points, other_coords, method
            )
        sampled = left_join_targets(
            target_points, values, _POSITION_COLUMNS, read_axes(other_coords).values()
        )
    frame = sampled.selectExpr(
        *quote_all([*points.columns, *other_coords, *grid.variables])
    )
    companions = {
        name: "x" for name in points.columns if name not in (x, y, *sampled_coords)
    }
    return grid.with_frame(frame, crs=crs, companions=companions)


def _interpolate_stations(
    stations: Dataset,
    target_points: DataFrame,
    other_coords: Sequence[str],
    method: str,
) -> tuple[DataFrame, DataFrame]:
    """Interpolate station data and return the target points and the values at their positions.

    Longitudes are normalized to whichever convention, signed or unsigned, gives the stations the smaller extent.
    """
    x = stations.column("x")
    y = stations.column("y")
    frame = stations.frame
    if stations.crs.is_geographic:
        lon_exprs = [
            grid_longitude(quote(x), quote(y), signed) for signed in (False, True)
        ]
        lon_spans = frame.selectExpr(
            *(f"coalesce(max({lon}) - min({lon}), 0)" for lon in lon_exprs)
        ).first()
        signed = lon_spans[1] * _TOLERANCE_FACTOR < lon_spans[0]
        frame = with_columns(frame, {x: lon_exprs[signed]})
        target_points = with_columns(
            target_points,
            {_POSITION_COLUMNS[0]: grid_longitude(*_POSITION_COLUMNS, signed)},
        )
    if method != "nearest":
        return target_points, sample_sites(
            frame,
            x,
            y,
            target_points,
            _POSITION_COLUMNS,
            stations.variables,
            other_coords,
        )
    if not stations.crs.is_geographic:
        raise QueryError(DEGREES_REQUIRED_MESSAGE)
    frame = frame.dropna(subset=[quote(x)]).selectExpr(
        "*", f"struct({quote(x)} AS x, double({quote(y)}) AS y) AS _site"
    )
    sites = grouped(frame, ["_site"], {}).selectExpr(
        "_site", "'Point' AS geom_type", "array(array(_site)) AS rings"
    )
    nearest = join_nearest_point(
        grouped(target_points, _POSITION_COLUMNS, {}),
        *_POSITION_COLUMNS,
        sites,
        "_site",
        _GLOBAL_SEARCH_RADIUS,
    )
    values = frame.join(weighed(nearest.drop("distance")), "_site")
    return target_points, values.selectExpr(
        *quote_all([*_POSITION_COLUMNS, *other_coords, *stations.variables])
    )


def _get_query_points(
    geofilter: GeoFilter, layer: Dataset | None, grid: Dataset
) -> DataFrame:
    """Return the query's or layer's points with their properties, using the grid's x and y column names."""
    x, y = grid.column("x"), grid.column("y")
    if layer:
        property_columns = [
            name
            for name in layer.frame.columns
            if name not in (layer.column("g"), *grid.frame.columns)
        ]
        features = filter_valid_geometries(
            layer.frame, layer.column("g"), POINT_TYPES, layer.crs.is_geographic
        )
        return explode_points(features, property_columns, x, y).distinct()
    points = geometry_to_points(grid.frame.sparkSession, geofilter.geom, x, y)
    properties = literal(json.dumps(geofilter.properties, default=str))
    return (
        points.selectExpr("*", f"{properties} AS properties")
        if geofilter.properties
        else points
    )
