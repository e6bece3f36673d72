"""Reference planar geometry for tests: triangulation, convex clipping and ray casting. Points are complex numbers."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np

LONGITUDE_SHIFTS = (-360, 0, 360)


def parse_polygons(geojson: str) -> list[list]:
    """Return the rings of each polygon in a GeoJSON Polygon or MultiPolygon."""
    geometry = json.loads(geojson)
    return (
        geometry["coordinates"]
        if geometry["type"] == "MultiPolygon"
        else [geometry["coordinates"]]
    )


def to_complex_points(ring: list, shift: float = 0) -> np.ndarray:
    return np.array([complex(x + shift, y) for x, y, *_ in ring])


def cross(a, b):
    return (a.conjugate() * b).imag


def signed_area(corners) -> float:
    return sum(cross(a - corners[0], b - corners[0]) for a, b in pairwise(corners)) / 2


def clipped(corners: list[complex], clip_ring: list[complex]) -> list[complex]:
    """Clip an open ring to a convex, counter-clockwise ring (Sutherland-Hodgman)."""
    for start, end in pairwise([*clip_ring, clip_ring[0]]):
        sides = [cross(end - start, corner - start) for corner in corners]
        output = []
        for n, (corner, side) in enumerate(zip(corners, sides)):
            if side * sides[n - 1] < 0:
                output.append(
                    corner + (corners[n - 1] - corner) * side / (side - sides[n - 1])
                )
            output += [corner] * bool(side >= 0)
        corners = output
    return corners


def trapezoids(rings: list, shift: float = 0) -> list[list[complex]]:
    """Decompose a polygon into counter-clockwise trapezoids using the even-odd rule. Rings must not cross."""
    edges = [
        (a, b)
        for ring in rings
        for a, b in pairwise(to_complex_points(ring, shift).tolist())
    ]
    candidates = []
    for low, high in pairwise(sorted({a.imag for a, _ in edges})):
        active_edges = [(a, b) for a, b in edges if (a.imag > low) != (b.imag > low)]
        sides = [
            [a + (b - a) * (y - a.imag) / (b - a).imag for y in (low, high)]
            for a, b in active_edges
        ]
        sides.sort(key=lambda endpoints: sum(endpoints).real)
        candidates += [
            [left[0], *right, left[1]] for left, right in zip(sides[::2], sides[1::2])
        ]
    return [corners for corners in candidates if signed_area(corners) > 1e-16]


def intersection_area(first: list[list[complex]], second: list[list[complex]]) -> float:
    """Return the intersection area of two sets of `trapezoids`."""
    if not (first and second):
        return 0.0
    a = np.array(first)[:, None]
    b = np.array(second)[None]
    overlaps = np.logical_and(
        *(
            (f(a).min(2) < f(b).max(2)) & (f(b).min(2) < f(a).max(2))
            for f in (np.real, np.imag)
        )
    )
    return sum(
        signed_area(clipped(first[i], _deduplicate_vertices(second[j])))
        for i, j in zip(*np.nonzero(overlaps))
    )


def distances(rings: list, is_polygon: bool, points: np.ndarray) -> np.ndarray:
    """Return each point's planar distance to a geometry, without longitude wrapping; exactly 0 inside or on an edge."""
    if not is_polygon:
        return np.abs(points[:, None] - to_complex_points(rings[0])).min(axis=1)
    a, b = np.array(
        [edge for ring in rings for edge in pairwise(to_complex_points(ring))]
    ).T
    offset = points[:, None] - a
    side = cross(b - a, offset)
    t = ((b - a).conj() * offset).real / np.maximum(np.abs(b - a) ** 2, 1e-300)
    edge_distances = np.where(
        (side == 0) & (t > 0) & (t < 1), 0, np.abs(offset - t.clip(0, 1) * (b - a))
    )
    spans_y = (offset.imag < 0) != (offset.imag < (b - a).imag)
    return np.where(
        (spans_y & ((side > 0) == ((b - a).imag > 0))).sum(axis=1) % 2,
        0,
        edge_distances.min(axis=1),
    )


def locate_in_mesh(
    nodes: np.ndarray, point: complex
) -> tuple[int | None, int | None, dict]:
    """Find the first mesh cell containing a point and solve for its bilinear corner weights by Newton's method."""
    corners = (
        np.stack(
            [
                nodes[:-1, :-1],
                nodes[1:, :-1],
                nodes[1:, 1:],
                nodes[:-1, 1:],
                nodes[:-1, :-1],
            ]
        )
        - point
    )
    for i, j in np.argwhere(
        abs(np.angle(corners[1:] * corners[:-1].conj()).sum(axis=0)) > np.pi
    ).tolist():
        (a, c), (b, d), s, t = *nodes[i : i + 2, j : j + 2], 0.5, 0.5
        for _ in range(40):
            tangent_i = (b - a) * (1 - t) + (d - c) * t
            tangent_j = (c - a) * (1 - s) + (d - b) * s
            residual = point - (a + (c - a) * t + tangent_i * s)
            det = cross(tangent_i, tangent_j)
            s, t = (
                s + cross(residual, tangent_j) / det,
                t + cross(tangent_i, residual) / det,
            )
        return (
            i,
            j,
            {
                (i + u, j + v): (s if u else 1 - s) * (t if v else 1 - t)
                for u in (0, 1)
                for v in (0, 1)
            },
        )
    return None, None, {}


def delaunay_triangles(sites: np.ndarray) -> np.ndarray:
    """Return all counter-clockwise triangles with an empty circumcircle, including every option for cocircular sites.

    Expands from each known Delaunay edge to the triangles on its left with the largest opposite angle.
    """
    if len(sites) < 3:
        return np.zeros((0, 3), int)
    nearest = int(np.abs(sites[1:] - sites[0]).argmin()) + 1
    edges = [(0, nearest), (nearest, 0)]
    triangles = set()
    for a, b in edges:
        rotations = (sites[a] - sites).conj() * (sites[b] - sites)
        angles = np.where(rotations.imag > 0, np.angle(rotations), 0)
        for c in np.flatnonzero(
            (angles > 0) & (angles >= angles.max() - 1e-13)
        ).tolist():
            if (triangle := min((a, b, c), (b, c, a), (c, a, b))) not in triangles:
                triangles.add(triangle)
                edges += [(c, b), (a, c), (b, c), (c, a)]
    return np.array(sorted(triangles), int).reshape(-1, 3)


def _deduplicate_vertices(corners: list[complex]) -> list[complex]:
    return [
        corner
        for n, corner in enumerate(corners)
        if abs(corner - corners[n - 1]) > 1e-11
    ]
