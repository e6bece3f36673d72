"""Delaunay triangulation of the sites in a single tile, run inside a `triangulation` task.

All geometric predicates use exact integer arithmetic. Sites are inserted from west to east, and a site exactly on a
circumcircle counts as outside it. Every tile therefore breaks ties the same way a global triangulation would.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

_Point = tuple[int, int]


def triangulate_tile(
    xs: Sequence[float], ys: Sequence[float], width: float, finer_width: float
) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Return the counter-clockwise triangles finalised by this tile and the sites deferred to a larger tile.

    Sites must be distinct and sorted by x, then y. A triangle is finalised by the smallest tile that contains its
    circumcircle, since no outside site can then invalidate it. Tile boundaries lie at multiples of ``width``, which
    may be infinite. Tiles of ``finer_width``, which may be 0, have already been processed.
    """
    sizes = [size for size in (width, finer_width) if 0 < size < math.inf]
    ratios = [value.as_integer_ratio() for value in (*xs, *ys, *sizes)]
    scale = max(denominator for _, denominator in ratios)
    scaled = [numerator * (scale // denominator) for numerator, denominator in ratios]
    points = list(zip(scaled[: len(xs)], scaled[len(xs) :]))
    scaled_sizes = dict(zip(sizes, scaled[2 * len(xs) :]))

    def fits_tile(triangle: tuple[int, ...], size: float) -> bool:
        return (
            _circumcircle_fits_tile(*(points[n] for n in triangle), scaled_sizes[size])
            if size in scaled_sizes
            else size > 0
        )

    apex_by_edge = _triangulate(points)
    final_triangles = []
    deferred_sites = set() if apex_by_edge else set(range(len(points)))
    for (a, b), c in apex_by_edge.items():
        if (b, a) not in apex_by_edge:
            deferred_sites.add(a)
        if a < b and a < c:
            if not fits_tile((a, b, c), width):
                deferred_sites |= {a, b, c}
            elif not fits_tile((a, b, c), finer_width):
                final_triangles.append((a, b, c))
    return final_triangles, sorted(deferred_sites) if width < math.inf else []


def _triangulate(points: Sequence[_Point]) -> dict[tuple[int, int], int]:
    """Triangulate the points, mapping each directed edge to the third vertex of the triangle on its left."""
    apex_by_edge, lower_hull, upper_hull = {}, [], []
    for index, point in enumerate(points):
        visible_edges = []
        while (
            len(lower_hull) > 1
            and _turn(points[lower_hull[-2]], points[lower_hull[-1]], point) < 0
        ):
            visible_edges.append((lower_hull.pop(), lower_hull[-1]))
        while (
            len(upper_hull) > 1
            and _turn(points[upper_hull[-2]], points[upper_hull[-1]], point) > 0
        ):
            visible_edges.append((upper_hull[-2], upper_hull.pop()))
        lower_hull.append(index)
        upper_hull.append(index)
        while visible_edges:
            a, b = visible_edges.pop()
            opposite = apex_by_edge.get((b, a))
            if opposite is not None and _in_circumcircle(
                points[b], points[a], points[opposite], point
            ):
                del (
                    apex_by_edge[b, a],
                    apex_by_edge[a, opposite],
                    apex_by_edge[opposite, b],
                )
                visible_edges += [(a, opposite), (opposite, b)]
            else:
                apex_by_edge[a, b], apex_by_edge[b, index], apex_by_edge[index, a] = (
                    index,
                    a,
                    b,
                )
    return apex_by_edge


def _turn(a: _Point, b: _Point, c: _Point) -> int:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _in_circumcircle(a: _Point, b: _Point, c: _Point, point: _Point) -> bool:
    x, y = point
    ax = a[0] - x
    ay = a[1] - y
    bx = b[0] - x
    by = b[1] - y
    cx = c[0] - x
    cy = c[1] - y
    partial_det = (ax * ax + ay * ay) * (bx * cy - by * cx) + (bx * bx + by * by) * (
        cx * ay - cy * ax
    )
    return partial_det + (cx * cx + cy * cy) * (ax * by - ay * bx) > 0


def _circumcircle_fits_tile(a: _Point, b: _Point, c: _Point, width: int) -> bool:
    """Return whether the triangle's circumcircle lies strictly inside its tile. Lengths are scaled by ``d``."""
    bx = b[0] - a[0]
    by = b[1] - a[1]
    cx = c[0] - a[0]
    cy = c[1] - a[1]
    d = 2 * _turn(a, b, c)
    b_squared = bx * bx + by * by
    c_squared = cx * cx + cy * cy
    centre_offset = cy * b_squared - by * c_squared, bx * c_squared - cx * b_squared
    x, y = (
        coordinate % width * d + offset for coordinate, offset in zip(a, centre_offset)
    )
    clearance = min(x, y, width * d - x, width * d - y)
    return (
        clearance > 0
        and clearance * clearance > centre_offset[0] ** 2 + centre_offset[1] ** 2
    )
