"""Geometry parsing and serialization.

A geometry is represented by its type and its *rings*, an ``array<array<struct<x, y>>>``. A Point or MultiPoint has a
single "ring" that lists its positions. A MultiPolygon is represented as a Polygon with the rings of all its parts, and
``part_sizes`` gives the number of rings in each part. It covers the union of its parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from swellframe.functions.positions import usable_position
from swellframe.functions.sql import first_failed_rule, let, is_in
from swellframe.functions.values import format_decimal
from swellframe.model.geometry import GEOMETRY_TYPES

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_geometry(text: str, geographic: bool = True, multipart: bool = False) -> str:
    """Parse a GeoJSON string into a ``struct<geom_type, rings, geom_problem>``.

    ``geom_problem`` is null for a valid geometry; otherwise it holds an error code and ``rings`` is null. If
    ``geographic`` is set, positions must be valid longitudes and latitudes; otherwise they only need to be finite. If
    ``multipart`` is set, MultiPolygons are also accepted and the struct includes ``part_sizes``.
    """
    coordinates = f"""CASE _type
        WHEN 'Point' THEN array(array({_parse_coordinates(text, "array<double>")}))
        WHEN 'MultiPoint' THEN array({_parse_coordinates(text, "array<array<double>>")})
        WHEN 'Polygon' THEN {_parse_coordinates(text, "array<array<array<double>>>")} END"""
    bindings = {"_type": f"get_json_object({text}, '$.type')", "_numbers": coordinates}
    part_sizes = "array(size(_numbers))"
    if multipart:
        parts = _parse_coordinates(text, "array<array<array<array<double>>>>")
        part_sizes = (
            f"coalesce(transform(_members, _member -> size(_member)), {part_sizes})"
        )
        bindings = {
            "_named": bindings["_type"],
            "_members": f"IF(_named = 'MultiPolygon', {parts}, NULL)",
            "_type": "IF(_named = 'MultiPolygon', 'Polygon', _named)",
            "_numbers": f"IF(_named = 'MultiPolygon', flatten(_members), {coordinates})",
        }
    x, y = "get(_p, 0)", "get(_p, 1)"
    is_closed = "slice(get(_ring, 0), 1, 2) = slice(get(_ring, size(_ring) - 1), 1, 2)"
    error_code = first_failed_rule(
        [
            ("missing", f"{text} IS NOT NULL"),
            ("malformed", "_type IS NOT NULL"),
            ("unsupported_type", is_in("_type", GEOMETRY_TYPES)),
            (
                "malformed",
                _all_positions(
                    "size(_p) = 2 OR size(_p) > 2 AND get(_p, 2) IS NOT NULL"
                ),
            ),
            ("empty", f"size(get(_numbers, 0)) > 0 AND array_min({part_sizes}) > 0"),
            (
                "short_ring",
                "_type != 'Polygon' OR forall(_numbers, _ring -> size(_ring) >= 4)",
            ),
            ("invalid_position", _all_positions(usable_position(x, y, geographic))),
            (
                "unclosed_ring",
                f"_type != 'Polygon' OR forall(_numbers, _ring -> {is_closed})",
            ),
        ]
    )
    rings = map_positions("_numbers", f"named_struct('x', {x}, 'y', {y})")
    fields = f"'geom_type', _type, 'rings', IF(_problem IS NULL, {rings}, NULL), 'geom_problem', _problem"
    fields += f", 'part_sizes', {part_sizes}" if multipart else ""
    return let(f"named_struct({fields})", **bindings, _problem=error_code)


def _parse_coordinates(text: str, data_type: str) -> str:
    """Parse ``coordinates``, or return null. A trailing sentinel verifies that the text is one complete object."""
    with_sentinel = f"""concat('[', {text}, ',{{"coordinates":[]}}]')"""
    return let(
        "IF(size(_framed) = 2 AND size(get(_framed, 1).coordinates) = 0, get(_framed, 0).coordinates, NULL)",
        _framed=f"from_json({with_sentinel}, 'array<struct<coordinates:{data_type}>>', {_STRICT_JSON_OPTIONS})",
    )


def _all_positions(condition: str) -> str:
    return f"forall(_numbers, _ring -> forall(_ring, _p -> {condition}))"


def map_positions(rings: str, position_expr: str) -> str:
    """Replace each position ``_p`` in ``rings`` with the result of ``position_expr``."""
    return f"transform({rings}, _ring -> transform(_ring, _p -> {position_expr}))"


def bounds(rings: str) -> dict[str, str]:
    """Return expressions for ``xmin``, ``ymin``, ``xmax`` and ``ymax``, without normalizing longitudes."""
    return {
        f"{axis}{agg}": f"array_{agg}(flatten({rings}).{axis})"
        for agg in ("min", "max")
        for axis in "xy"
    }


def bounds_intersect(rings: str, box: Sequence[str]) -> str:
    """Check whether the rings' bounds intersect ``box``, given as expressions for xmin, ymin, xmax and ymax."""
    (west, south, east, north), (xmin, ymin, xmax, ymax) = bounds(rings).values(), box
    return f"({east} >= {xmin} AND {north} >= {ymin} AND {west} <= {xmax} AND {south} <= {ymax})"


def box_rings(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Convert a bounding box to polygon rings, wound counter-clockwise from the south-east corner."""
    corners = [(xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin), (xmax, ymin)]
    return (
        "array(array("
        + ", ".join(f"named_struct('x', {x}, 'y', {y})" for x, y in corners)
        + "))"
    )


def to_geojson(geom_type: str, rings: str) -> str:
    """Serialize a geometry to GeoJSON."""
    coordinates = let(
        f"""CASE {geom_type} WHEN 'Point' THEN to_json(get(get(_numbers, 0), 0))
            WHEN 'MultiPoint' THEN to_json(get(_numbers, 0)) ELSE to_json(_numbers) END""",
        _numbers=map_positions(rings, "array(_p.x, _p.y)"),
    )
    return f"""concat('{{"type":"', {geom_type}, '","coordinates":', {coordinates}, '}}')"""


def split_parts(rings: str, part_sizes: str) -> str:
    """Split a geometry's rings into one array per part."""
    start = (
        f"aggregate(slice({part_sizes}, 1, _n), 1, (_sum, _earlier) -> _sum + _earlier)"
    )
    return f"transform({part_sizes}, (_size, _n) -> slice({rings}, {start}, _size))"


def parts_to_geojson(geom_type: str, rings: str, part_sizes: str) -> str:
    """Serialize like `to_geojson`, but emit a MultiPolygon if ``part_sizes`` lists more than one part."""
    coordinates = map_positions("_part", "array(_p.x, _p.y)")
    parts = (
        f"to_json(transform({split_parts(rings, part_sizes)}, _part -> {coordinates}))"
    )
    multipolygon = (
        f"""concat('{{"type":"MultiPolygon","coordinates":', {parts}, '}}')"""
    )
    return f"IF(size({part_sizes}) > 1, {multipolygon}, {to_geojson(geom_type, rings)})"


def to_wkt(geom_type: str, rings: str) -> str:
    """Serialize a geometry to well-known text (WKT), using the shortest plain decimal form of each number."""
    pair = f"array_join(transform(array(_p.x, _p.y), _number -> {format_decimal('_number')}), ' ')"
    separator = f"IF({geom_type} = 'MultiPoint', '), (', ', ')"
    body = f"array_join(transform({map_positions(rings, pair)}, _pairs -> array_join(_pairs, {separator})), '), (')"
    depth = f"IF({geom_type} = 'Point', 1, 2)"
    return f"concat(upper({geom_type}), ' ', repeat('(', {depth}), {body}, repeat(')', {depth}))"
