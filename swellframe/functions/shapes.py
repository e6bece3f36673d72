"""Exact planar spatial predicates on *shapes*, the indexed representation used to compare geometries.

A shape holds its bounding box, one anchor position per ring, and its edges bucketed into horizontal bands, so a
predicate scans about sqrt(n) of its n edges. Every edge has y1 <= y2. A point is stored as a zero-length edge, so the
same predicates work for points and polygons. A polygon covers its boundary and its interior under the even-odd rule.
"""

from __future__ import annotations

import math
from itertools import pairwise

from swellframe.functions.geojson import bounds
from swellframe.functions.sql import constant, let, literal, in_range
from swellframe.model.geometry import Geometry, Position

SHAPE_TYPE = (
    "struct<xmin:double,ymin:double,xmax:double,ymax:double,band_scale:double,"
    "bands:array<array<struct<x1:double,y1:double,x2:double,y2:double>>>,anchors:array<struct<x:double,y:double>>>"
)


def to_shape(geom_type: str, rings: str) -> str:
    """Convert a parsed geometry to a shape."""
    upward_edge = f"IF(_a.y <= _b.y, {_edge('_a', '_b')}, {_edge('_b', '_a')})"
    ring_edges = f"zip_with(slice(_ring, 1, size(_ring) - 1), slice(_ring, 2, size(_ring)), (_a, _b) -> {upward_edge})"
    lowest, highest = (
        _band(y, "_box.ymin", "_scale", "_count") for y in ("_e.y1", "_e.y2")
    )
    return let(
        f"""named_struct(
            'xmin', _box.xmin, 'ymin', _box.ymin, 'xmax', _box.xmax, 'ymax', _box.ymax, 'band_scale', _scale,
            'bands', transform(sequence(0, _count - 1), _n -> filter(_edges, _e -> {lowest} <= _n AND {highest} >= _n)),
            'anchors', IF({geom_type} = 'Polygon', transform({rings}, _ring -> _ring[0]), flatten({rings})))""",
        _box="struct("
        + ", ".join(f"{value} AS {name}" for name, value in bounds(rings).items())
        + ")",
        _edges=f"""IF({geom_type} = 'Polygon', flatten(transform({rings}, _ring -> {ring_edges})),
                      transform(flatten({rings}), _a -> {_edge("_a", "_a")}))""",
        _count="greatest(int(sqrt(size(_edges))) - 1, 1)",
        _scale="coalesce(try_divide(_count, _box.ymax - _box.ymin), 0D)",
    )


def shape_constant(geometry: Geometry) -> str:
    """Build the shape of a query geometry as a SQL constant."""
    bbox = geometry.bounds
    if geometry.is_polygon:
        edges, anchors = _upward_edges(geometry), [ring[0] for ring in geometry.rings]
    else:
        edges, anchors = [
            (point, point) for point in geometry.positions
        ], geometry.positions
    num_bands = math.isqrt(len(edges))
    scale = num_bands / (bbox.ymax - bbox.ymin) if bbox.ymax > bbox.ymin else 0.0
    bands: list[list[dict]] = [[] for _ in range(num_bands)]
    for (x1, y1), (x2, y2) in edges:
        lowest, highest = (
            min(int((y - bbox.ymin) * scale), num_bands - 1) for y in (y1, y2)
        )
        for band in bands[lowest : highest + 1]:
            band.append({"x1": x1, "y1": y1, "x2": x2, "y2": y2})
    fields = {
        "band_scale": scale,
        "bands": bands,
        "anchors": [{"x": x, "y": y} for x, y in anchors],
    }
    return constant(bbox._asdict() | fields, SHAPE_TYPE)


def covers(shape: str, x: str, y: str) -> str:
    """Test whether ``shape`` covers a position, using ray casting.

    A position is covered if it lies on an edge or an eastward ray from it crosses an odd number of edges.
    """
    side = _side_of_edge("_e", x, y)
    outside, inside, on_edge = 0, 1, 2
    return f"""(aggregate({shape}.bands[{_band_index(shape, y)}], {outside}, (_state, _e) -> CASE
        WHEN {y} < _e.y1 OR {y} > _e.y2 OR _state = {on_edge} THEN _state
        WHEN {side} > 0 THEN IF({y} < _e.y2, {inside} - _state, _state)
        WHEN {x} <= greatest(_e.x1, _e.x2) AND {x} >= least(_e.x1, _e.x2) AND {side} = 0 THEN {on_edge}
        ELSE _state END) != {outside})"""


def polygon_covers(polygon: Geometry, x: str, y: str) -> str:
    """Build the `covers` predicate for a polygon with few edges, unrolled so that Spark can use codegen."""
    terms = []
    for (x1, y1), (x2, y2) in _upward_edges(polygon):
        if y1 == y2:
            terms.append(
                f"IF({y} = {literal(y1)} AND {in_range(x, min(x1, x2), max(x1, x2))}, NULL, 0)"
            )
            continue
        side = f"{literal(x2 - x1)} * ({y} - {literal(y1)}) - {literal(y2 - y1)} * ({x} - {literal(x1)})"
        terms.append(
            f"IF({in_range(y, y1, y2)} AND {side} >= 0, IF({side} = 0, NULL, int({y} < {literal(y2)})), 0)"
        )
    # An edge adds 1 if the ray crosses it, and makes the sum null if the position lies on it.
    return f"coalesce(({' + '.join(terms)}) % 2 = 1, TRUE)"


def touches_cell(shape: str, x: str, y: str, half_width: str, half_height: str) -> str:
    """Test whether ``shape`` intersects the rectangle centred on a position, including its boundary."""
    # The line through an edge intersects the rectangle unless all four corners lie on the same side of it.
    threshold = f"abs(_e.x2 - _e.x1) * {half_height} + (_e.y2 - _e.y1) * {half_width}"
    edge_intersects = _any_edge_in(
        shape,
        (
            f"({x} - {half_width})",
            f"({y} - {half_height})",
            f"({x} + {half_width})",
            f"({y} + {half_height})",
        ),
        f"abs({_side_of_edge('_e', x, y)}) <= {threshold}",
    )
    return f"({covers(shape, x, y)} OR {edge_intersects})"


def within_distance(shape: str, x: str, y: str, distance: str) -> str:
    """Test whether a position is covered by ``shape`` or at most ``distance`` away from it."""
    has_nearby_edge = _any_edge_in(
        shape,
        (
            f"({x} - {distance})",
            f"({y} - {distance})",
            f"({x} + {distance})",
            f"({y} + {distance})",
        ),
        f"{_distance_to_edge(x, y)} <= {distance}",
    )
    return f"({covers(shape, x, y)} OR {has_nearby_edge})"


def distance_within(shape: str, x: str, y: str, radius: str) -> str:
    """Compute the distance from a position to ``shape``, or 0 if the shape covers it.

    The result is exact up to ``radius``. A larger result only means that the distance exceeds ``radius``.
    """
    bands = f"sequence({_band_index(shape, f'({y} - {radius})')}, {_band_index(shape, f'({y} + {radius})')})"
    band_min_distance = (
        f"array_min(transform({shape}.bands[_n], _e -> {_distance_to_edge(x, y)}))"
    )
    return f"IF({covers(shape, x, y)}, 0D, array_min(transform({bands}, _n -> {band_min_distance})))"


def intersects(shape: str, other: str, shift: str = "0D") -> str:
    """Test whether ``shape`` intersects ``other`` after translating ``other`` east by ``shift``.

    If no edges intersect, each ring is entirely inside or outside the other shape, so one anchor per ring is enough.
    """
    x1 = f"(_f.x1 + {shift})"
    y1 = "_f.y1"
    x2 = f"(_f.x2 + {shift})"
    y2 = "_f.y2"
    straddles = f"sign({_side_of_edge('_e', x1, y1)}) * sign({_side_of_edge('_e', x2, y2)}) <= 0"
    endpoint_sides = [
        _side_of_edge("_f", f"(_e.x{endpoint} - {shift})", f"_e.y{endpoint}")
        for endpoint in (1, 2)
    ]
    edge_intersects = _any_edge_in(
        shape,
        (f"least({x1}, {x2})", y1, f"greatest({x1}, {x2})", y2),
        f"{straddles} AND sign({endpoint_sides[0]}) * sign({endpoint_sides[1]}) <= 0",
    )
    return f"""IF(
        {shape}.xmin <= {other}.xmax + {shift} AND {shape}.xmax >= {other}.xmin + {shift}
            AND {shape}.ymin <= {other}.ymax AND {shape}.ymax >= {other}.ymin,
        exists({other}.anchors, _p -> {covers(shape, f"(_p.x + {shift})", "_p.y")})
            OR exists({shape}.anchors, _p -> {covers(other, f"(_p.x - {shift})", "_p.y")})
            OR exists({other}.bands, _others -> exists(_others, _f -> {edge_intersects})),
        FALSE)"""


def edges_between(shape: str, ymin: str, ymax: str) -> str:
    """Return the non-horizontal edges of ``shape`` that overlap the range ``ymin`` to ``ymax``, each exactly once."""
    overlaps = f"greatest(_e.y1, {ymin}) < least(_e.y2, {ymax})"
    is_first_band = f"{_band_index(shape, f'greatest(_e.y1, {ymin})')} = _n"
    bands = f"sequence({_band_index(shape, ymin)}, {_band_index(shape, ymax)})"
    return f"flatten(transform({bands}, _n -> filter({shape}.bands[_n], _e -> {overlaps} AND {is_first_band})))"


def _distance_to_edge(x: str, y: str) -> str:
    dx = "(_e.x2 - _e.x1)"
    dy = "(_e.y2 - _e.y1)"
    px = f"({x} - _e.x1)"
    py = f"({y} - _e.y1)"
    fraction = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D), 1D)"
    return f"hypot({px} - {fraction} * {dx}, {py} - {fraction} * {dy})"


def _upward_edges(polygon: Geometry) -> list[list[Position]]:
    return [
        sorted(edge, key=lambda point: point[1])
        for ring in polygon.rings
        for edge in pairwise(ring)
    ]


def _edge(start: str, end: str) -> str:
    return (
        f"named_struct('x1', {start}.x, 'y1', {start}.y, 'x2', {end}.x, 'y2', {end}.y)"
    )


def _side_of_edge(edge: str, x: str, y: str) -> str:
    """Compute the cross product: positive if the position is left of the edge, negative if right, zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _band(y: str, ymin: str, scale: str, num_bands: str) -> str:
    return f"int(least(greatest(({y} - {ymin}) * {scale}, 0D), {num_bands} - 1))"


def _band_index(shape: str, y: str) -> str:
    return _band(y, f"{shape}.ymin", f"{shape}.band_scale", f"size({shape}.bands)")


def _any_edge_in(shape: str, bbox: tuple[str, str, str, str], condition: str) -> str:
    """Test whether ``condition`` holds for any edge ``_e`` of ``shape`` whose bounding box intersects ``bbox``."""
    xmin, ymin, xmax, ymax = bbox
    near = f"_e.y1 <= {ymax} AND _e.y2 >= {ymin} AND least(_e.x1, _e.x2) <= {xmax} AND greatest(_e.x1, _e.x2) >= {xmin}"
    return f"""({shape}.ymin <= {ymax} AND {shape}.ymax >= {ymin} AND {shape}.xmin <= {xmax} AND {shape}.xmax >= {xmin}
        AND exists(sequence({_band_index(shape, ymin)}, {_band_index(shape, ymax)}),
                   _n -> exists({shape}.bands[_n], _e -> {near} AND {condition})))"""
