"""Bounding box clipping and polygon area calculations."""

from __future__ import annotations

from swellframe.functions.geojson import bounds, map_positions
from swellframe.functions.sql import let
from swellframe.model.geometry import FULL_TURN

# SQL expressions for xmin, ymin, xmax and ymax.
BoxExpressions = tuple[str, str, str, str]


def wrap_rings_to_box(rings: str, box: BoxExpressions) -> str:
    """Shift rings by the multiple of 360 degrees of longitude that brings them closest to ``box``.

    Rings that already overlap the box's longitude range are unchanged. Rings with longitudes of both signs are
    treated as centered on 0.
    """
    ring_bounds = bounds(rings)
    center_offset = (
        f"({box[0]} + {box[2]} - IF(_west < 0 AND _east >= 0, 0, _west + _east)) / 2"
    )
    shift = f"IF(_west <= {box[2]} AND _east >= {box[0]}, 0D, rint({center_offset} / {FULL_TURN}D) * {FULL_TURN}D)"
    shifted = map_positions(rings, "named_struct('x', _p.x + _turn, 'y', _p.y)")
    return let(
        f"IF(_turn = 0, {rings}, {shifted})",
        _west=ring_bounds["xmin"],
        _east=ring_bounds["xmax"],
        _turn=shift,
    )


def wrapped_ring_copies(rings: str, box: BoxExpressions) -> str:
    """Return a shifted copy of the rings for each multiple of 360 degrees at which they overlap ``box`` in longitude."""
    ring_bounds = bounds(rings)
    shifted = map_positions(
        rings, f"named_struct('x', _p.x + _n * {FULL_TURN}D, 'y', _p.y)"
    )
    return let(
        f"IF(_least <= _most, transform(sequence(_least, _most), _n -> {shifted}), array())",
        _least=f"ceil(({box[0]} - {ring_bounds['xmax']}) / {FULL_TURN}D)",
        _most=f"floor(({box[2]} - {ring_bounds['xmin']}) / {FULL_TURN}D)",
    )


def wrap_points_to_box(rings: str, box: BoxExpressions) -> str:
    """Wrap longitudes that fall outside ``box`` into [xmin, xmin + 360)."""
    n_wraps = f"IF(_p.x BETWEEN {box[0]} AND {box[2]}, 0, ceil(({box[0]} - _p.x) / {FULL_TURN}D))"
    return map_positions(
        rings, f"named_struct('x', _p.x + {n_wraps} * {FULL_TURN}D, 'y', _p.y)"
    )


def clip_points_to_box(rings: str, box: BoxExpressions) -> str:
    """Filter the single ring of a Point or MultiPoint to the positions in ``box``, including its boundary."""
    xmin, ymin, xmax, ymax = box
    return f"array(filter({rings}[0], _p -> _p.x >= {xmin} AND _p.x <= {xmax} AND _p.y >= {ymin} AND _p.y <= {ymax}))"


def clip_rings_to_box(rings: str, box: BoxExpressions) -> str:
    """Clip each polygon ring to ``box`` using the Sutherland-Hodgman algorithm. Rings outside it become empty."""
    for axis, op, bound in zip("xyxy", (">=", ">=", "<=", "<="), box):
        other_axis = "y" if axis == "x" else "x"
        a, b = f"_a.{other_axis}", f"_b.{other_axis}"
        interpolated = (
            f"{a} + ({b} - {a}) * ({bound} - _a.{axis}) / (_b.{axis} - _a.{axis})"
        )
        intersection = {
            axis: bound,
            other_axis: f"least(greatest({interpolated}, least({a}, {b})), greatest({a}, {b}))",
        }
        vertices = f"""concat(
            IF(_a.{axis} {op} {bound}, array(_a), array()),
            IF(sign(_a.{axis} - {bound}) * sign(_b.{axis} - {bound}) < 0,
               array(named_struct('x', {intersection["x"]}, 'y', {intersection["y"]})), array()))"""
        closed_ring = let(
            "concat(_open, slice(_open, 1, 1))",
            _open=f"flatten({map_edges('_ring', vertices)})",
        )
        rings = f"transform({rings}, _ring -> {closed_ring})"
    return rings


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring, which is negative for clockwise winding."""
    trapezoids = map_edges(ring, f"(_a.x - _b.x) * (_a.y + _b.y - 2 * {ring}[0].y)")
    return f"(aggregate({trapezoids}, 0D, (_sum, _piece) -> _sum + _piece) / 2)"


def ring_area(ring: str) -> str:
    """Return the area of a closed ring, regardless of winding order."""
    return f"abs({signed_area(ring)})"


def ring_signs(rings: str) -> str:
    """Return 1 for each exterior ring and -1 for each hole, based on nesting depth.

    Rings may touch, so containment is tested with the first vertex or edge midpoint that is not on the other ring.
    """
    cross_product = "((_b.x - _a.x) * (_p.y - _a.y) - (_b.y - _a.y) * (_p.x - _a.x))"
    on_edge = f"{cross_product} = 0 AND (_p.x - _a.x) * (_p.x - _b.x) <= 0 AND (_p.y - _a.y) * (_p.y - _b.y) <= 0"
    crosses_ray = f"IF({on_edge}, NULL, (_a.y <= _p.y) != (_b.y <= _p.y) AND ({cross_product} > 0) = (_a.y < _b.y))"
    is_inside = f"aggregate({map_edges('_outer', crosses_ray)}, FALSE, (_odd, _crossed) -> _odd != _crossed)"
    midpoints = map_edges(
        "_inner", "named_struct('x', (_a.x + _b.x) / 2, 'y', (_a.y + _b.y) / 2)"
    )
    encloses = f"aggregate(concat(_inner, {midpoints}), boolean(NULL), (_known, _p) -> coalesce(_known, {is_inside}))"
    depth = f"size(filter({rings}, (_outer, _j) -> _j != _i AND coalesce({encloses}, _j < _i)))"
    return f"transform({rings}, (_inner, _i) -> 1 - 2 * ({depth} % 2))"


def map_edges(ring: str, edge_expr: str) -> str:
    """Evaluate ``edge_expr`` for each edge of a closed or empty ring, with endpoints bound to ``_a`` and ``_b``."""
    n_edges = f"greatest(size({ring}) - 1, 0)"
    return f"zip_with(slice({ring}, 1, {n_edges}), slice({ring}, 2, {n_edges}), (_a, _b) -> {edge_expr})"
