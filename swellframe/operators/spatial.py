"""Spatial filters and joins for rows, grid cells and features.

With many shapes, exact predicates are evaluated once per distinct position rather than once per row: a station or grid
node repeats its position thousands of times, and a single skewed position may account for much of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.functions import shapes
from swellframe.functions.geojson import bounds_intersect, parse_geometry, split_parts
from swellframe.functions.positions import in_box
from swellframe.functions.sql import (
    any_of,
    pushdown_barrier,
    constant,
    let,
    literal,
    is_in,
    quote,
    quote_all,
    in_range,
)
from swellframe.model.dataset import Dataset
from swellframe.model.geometry import FULL_TURN, GEOMETRY_TYPES, Geometry
from swellframe.operators.aggregate import grouped
from swellframe.operators.box_index import BoxIndex, PositionPredicate, max_margin
from swellframe.operators.columns import with_columns
from swellframe.operators.joins import fixed_row_bytes, row_bytes_expr, spread, weighed

POINT_TYPES = ("Point", "MultiPoint")
POLYGON_TYPES = ("Polygon",)

_EDGE_BYTES = 48

# Distances that differ by no more than this are treated as equal.
_ROUNDING_TOLERANCE = 1e-9

# With many more inlined edges than this, the generated method is too large for the JVM to compile.
_MAX_INLINE_EDGES = 16


def with_geometry(
    df: DataFrame, column: str, geographic: bool = True, multipart: bool = False
) -> DataFrame:
    """Parse a column of GeoJSON text once, adding ``geom_type``, ``rings`` and ``geom_problem``.

    With ``multipart``, MultiPolygons are also parsed and ``part_sizes`` is added.
    """
    geometry_cols = [
        "geom_type",
        "rings",
        "geom_problem",
        *(["part_sizes"] if multipart else []),
    ]
    other_cols = quote_all(name for name in df.columns if name not in geometry_cols)
    return spread(df).selectExpr(
        *other_cols,
        f"inline(array({parse_geometry(quote(column), geographic, multipart)}))",
    )


def filter_valid_geometries(
    df: DataFrame,
    column: str,
    types: Sequence[str] = GEOMETRY_TYPES,
    geographic: bool = True,
    multipart: bool = False,
) -> DataFrame:
    """Return the rows whose GeoJSON is a valid geometry of one of ``types``, adding ``geom_type`` and ``rings``."""
    parsed_df = with_geometry(df, column, geographic, multipart)
    return parsed_df.where(
        f"geom_problem IS NULL AND {is_in('geom_type', types)}"
    ).drop("geom_problem")


def parse_dataset_geometries(
    features: Dataset, types: Sequence[str] = GEOMETRY_TYPES
) -> DataFrame:
    """Apply `filter_valid_geometries` with the dataset's CRS and multipart settings, always adding ``part_sizes``."""
    column = features.column("g")
    geographic = features.crs.is_geographic
    valid_df = filter_valid_geometries(
        features.frame, column, types, geographic, features.multipart
    )
    return (
        valid_df
        if features.multipart
        else with_columns(valid_df, {"part_sizes": "array(size(rings))"})
    )


def geometry_parts_expr(features: DataFrame) -> str:
    """Build SQL that groups a parsed geometry's rings by part. Without ``part_sizes``, a single part is assumed."""
    return (
        split_parts("rings", "part_sizes")
        if "part_sizes" in features.columns
        else "array(rings)"
    )


def explode_parts(features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode parsed geometries into one row per part, with ``keep_cols``, ``geom_type`` and the part's ``rings``."""
    return features.selectExpr(
        *quote_all(keep_cols),
        "geom_type",
        f"explode({geometry_parts_expr(features)}) AS rings",
    )


def explode_points(
    features: DataFrame, keep_cols: Sequence[str], x: str = "x", y: str = "y"
) -> DataFrame:
    """Explode parsed Points and MultiPoints into one row per position, with a zero-based ``point_no``."""
    points = features.where(is_in("geom_type", POINT_TYPES))
    exploded_df = points.selectExpr(
        *quote_all(keep_cols), "posexplode(rings[0]) AS (point_no, _p)"
    )
    return exploded_df.selectExpr(
        *quote_all(keep_cols), "point_no", f"_p.x AS {quote(x)}", f"_p.y AS {quote(y)}"
    )


def index_shapes(
    features: DataFrame,
    keep_cols: Sequence[str],
    margin: tuple[str, str] = ("0", "0"),
    geographic: bool = True,
    shape: str = "shape",
) -> BoxIndex:
    """Build a spatial index of parsed geometries, with ``keep_cols`` and ``shape`` for each separate part or point."""
    parts_expr = f"IF(geom_type = 'Polygon', {geometry_parts_expr(features)}, transform(rings[0], _p -> array(array(_p))))"
    parts_df = features.selectExpr(
        *quote_all(keep_cols), "geom_type", f"explode({parts_expr}) AS _part"
    )
    shapes_df = parts_df.selectExpr(
        *quote_all(keep_cols),
        pushdown_barrier(**{shape: shapes.to_shape("geom_type", "_part")}),
    )
    n_edges = f"aggregate({shape}.bands, 0, (_sum, _band) -> _sum + size(_band))"
    size_expr = f"{row_bytes_expr(shapes_df.drop(shape))} + {fixed_row_bytes(16)} + {_EDGE_BYTES} * {n_edges}"
    return BoxIndex(shapes_df, shape, size_expr, margin, geographic)


def position_predicate(
    shape: str, distance: float = 0.0, half_cell: tuple[float, float] | None = None
) -> PositionPredicate:
    """Build a predicate for whether ``shape`` covers a position, is within ``distance`` of it, or touches its cell."""
    if half_cell is not None:
        return lambda x, y: shapes.touches_cell(shape, x, y, *map(literal, half_cell))
    if distance:
        return lambda x, y: shapes.within_distance(shape, x, y, literal(distance))
    return lambda x, y: shapes.covers(shape, x, y)


def index_selection_shapes(
    features: DataFrame,
    keep_cols: Sequence[str],
    half_cell: tuple[float, float] = (0.0, 0.0),
    geographic: bool = True,
) -> BoxIndex:
    """Apply `index_shapes` to geometries with per-row selection settings, for use with `selection_predicate`.

    If ``_touched`` is true, a geometry matches the positions whose cells it touches. Otherwise it matches those within
    the distance ``_reach``.
    """
    margin = tuple(
        f"IF(_touched, {literal(half_step)}, _reach)" for half_step in half_cell
    )
    return index_shapes(
        features, [*keep_cols, "_reach", "_touched"], margin, geographic
    )


def selection_predicate(
    half_cell: tuple[float, float] = (0.0, 0.0)
) -> PositionPredicate:
    """Build a predicate for whether a row from `index_selection_shapes` matches a position."""
    return (
        lambda x, y: f"""CASE WHEN _touched THEN {shapes.touches_cell("shape", x, y, *map(literal, half_cell))}
        WHEN _reach > 0 THEN {shapes.within_distance("shape", x, y, "_reach")}
        ELSE {shapes.covers("shape", x, y)} END"""
    )


def filter_by_geometry(
    df: DataFrame,
    x: str,
    y: str,
    geometry: Geometry,
    distance: float = 0.0,
    half_cell: tuple[float, float] | None = None,
    geographic: bool = True,
) -> DataFrame:
    """Filter rows by `position_predicate` for one geometry. The bounding box filter is pushed down to the scan."""
    x, y, distance = quote(x), quote(y), min(distance, max_margin(geographic))
    bbox = geometry.bounds.widened(*(half_cell or (distance, distance)))
    candidates = df.where(in_box(x, y, bbox, geographic))
    # One (condition, shifted x) pair for each longitude convention in which a row can match the geometry.
    longitude_cases = [
        (in_range(x, bbox.xmin + shift, bbox.xmax + shift), f"({x} - {literal(shift)})")
        for shift in (geographic and bbox.turns() or [0.0])
    ]
    is_containment_query = geometry.is_polygon and not distance and half_cell is None
    if (
        is_containment_query
        and len(geometry.positions) <= _MAX_INLINE_EDGES
        and (len(longitude_cases) == 1 or bbox.xmax - bbox.xmin < FULL_TURN)
    ):
        local_x = (
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {shifted_x}"
                for condition, shifted_x in longitude_cases
            )
            + " END"
        )
        covers_expr = shapes.polygon_covers(geometry, "_x", y)
        return (
            candidates.selectExpr("*", pushdown_barrier(_x=local_x))
            .where(covers_expr)
            .drop("_x")
        )
    predicate = position_predicate("_shape", distance, half_cell)
    match_expr = any_of(
        f"{condition} AND {predicate(shifted_x, y)}"
        for condition, shifted_x in longitude_cases
    )
    return candidates.where(let(match_expr, _shape=shapes.shape_constant(geometry)))


def filter_by_shapes(
    df: DataFrame,
    x: str,
    y: str,
    features: DataFrame,
    distance: float = 0.0,
    half_cell: tuple[float, float] | None = None,
    geographic: bool = True,
) -> DataFrame:
    """Return the rows that satisfy `position_predicate` for any of the parsed geometries, without duplicating rows."""
    margin = tuple(map(literal, half_cell or (distance, distance)))
    index = index_shapes(explode_parts(features, []).distinct(), [], margin, geographic)
    candidates, positions = _filter_to_index_extent(df, x, y, index)
    matches = index.join_points(
        positions, x, y, position_predicate("shape", distance, half_cell)
    )
    return candidates.join(
        weighed(grouped(matches, [x, y], {})), [x, y], "left_semi"
    ).selectExpr(*quote_all(df.columns))


def join_nearest_shape(
    df: DataFrame,
    x: str,
    y: str,
    features: DataFrame,
    key: str,
    max_distance: float,
    geographic: bool = True,
) -> DataFrame:
    """Inner join each row to the nearest parsed geometry within ``max_distance``, adding its ``key`` and ``distance``.

    The distance is 0 if the geometry covers the position. Ties are broken by the lowest key.
    """
    search_radius = literal(max_distance + _ROUNDING_TOLERANCE)
    index = index_shapes(features, [key], (search_radius, search_radius), geographic)
    candidates, positions = _filter_to_index_extent(df, x, y, index)
    distance_expr = shapes.distance_within("shape", "_local_x", quote(y), search_radius)
    distances = grouped(
        index.join_points(positions, x, y),
        [key, x, y],
        {"_gap": f"min({distance_expr})"},
    )
    min_distance_expr = (
        f"min(_gap) OVER (PARTITION BY {quote(x)}, {quote(y)}) AS _least"
    )
    nearest_df = distances.where(f"_gap <= {search_radius}").selectExpr(
        "*", min_distance_expr
    )
    nearest_df = nearest_df.where(
        f"_least <= {literal(float(max_distance))} AND _gap <= _least + {literal(_ROUNDING_TOLERANCE)}"
    )
    matches = grouped(
        nearest_df, [x, y], {key: f"min({quote(key)})", "distance": "min(_gap)"}
    )
    return candidates.join(weighed(matches), [x, y])


def join_covering_shapes(
    df: DataFrame,
    x: str,
    y: str,
    features: DataFrame,
    key: str,
    half_cell: tuple[float, float] | None = None,
    geographic: bool = True,
) -> DataFrame:
    """Inner join each row to every parsed geometry that covers its position, adding the geometry's ``key``.

    With ``half_cell`` (half the grid spacing in x and y), a geometry only needs to touch the row's cell, and
    ``centre_inside`` indicates whether it also covers the position itself.
    """
    index = index_shapes(
        features, [key], tuple(map(literal, half_cell or (0.0, 0.0))), geographic
    )
    candidates, positions = _filter_to_index_extent(df, x, y, index)
    matches = index.join_points(
        positions, x, y, position_predicate("shape", half_cell=half_cell)
    )
    agg_exprs = (
        {}
        if half_cell is None
        else {"centre_inside": f"max({shapes.covers('shape', '_local_x', quote(y))})"}
    )
    return candidates.join(weighed(grouped(matches, [key, x, y], agg_exprs)), [x, y])


def _filter_to_index_extent(
    df: DataFrame, x: str, y: str, index: BoxIndex
) -> tuple[DataFrame, DataFrame]:
    """Return the rows within the overall extent of the index, and their distinct positions."""
    candidates = df.where(index.near(quote(x), quote(y)))
    return candidates, grouped(candidates, [x, y], {})


def filter_intersecting_features(
    features: DataFrame, geometry: Geometry, geographic: bool = True
) -> DataFrame:
    """Return the parsed features that intersect ``geometry``."""
    xmin, ymin, xmax, ymax = map(literal, geometry.bounds)
    longitude_shifts = constant(
        geometry.bounds.turns() if geographic else [0], "array<double>"
    )
    bbox_overlaps = bounds_intersect(
        "_part", (f"{xmin} + _turn", ymin, f"{xmax} + _turn", ymax)
    )
    intersects_expr = let(
        shapes.intersects("_given", "_own", "(-_turn)"),
        _given=shapes.shape_constant(geometry),
        _own=shapes.to_shape("geom_type", "_part"),
    )
    part_intersects = f"exists({longitude_shifts}, _turn -> IF({bbox_overlaps}, {intersects_expr}, FALSE))"
    return features.where(
        f"exists({geometry_parts_expr(features)}, _part -> {part_intersects})"
    )


def find_intersecting_pairs(
    left: DataFrame,
    left_cols: Sequence[str],
    right: DataFrame,
    right_cols: Sequence[str],
    geographic: bool = True,
) -> DataFrame:
    """Join two sets of parsed geometries on intersection, returning the distinct ``left_cols`` and ``right_cols``."""
    left_index = index_shapes(left, left_cols, geographic=geographic, shape="_left")
    right_index = index_shapes(right, right_cols, geographic=geographic, shape="_right")
    pairs = left_index.join_index(
        right_index, lambda shift: shapes.intersects("_left", "_right", shift)
    )
    return grouped(pairs, [*left_cols, *right_cols], {})
