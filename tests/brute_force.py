"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import bisect
import cmath
import json
import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np

GRS80_ECCENTRICITY = math.sqrt(2 / 298.257222101 - 298.257222101**-2)
EARTH_RADIUS = 6378137.0


def is_valid_position(x: Any, y: Any) -> bool:
    return (
        all(type(v) in (int, float) for v in (x, y))
        and -180 <= x <= 360
        and -90 <= y <= 90
    )


def read_geometry(
    text: str | None, transform=lambda x, y: (x, y)
) -> tuple[str, list] | None:
    """Parse GeoJSON and transform its coordinates. Return the geometry type and rings, or None if invalid."""
    try:
        geojson = json.loads(text)
        geometry_type = geojson["type"]
        coordinates = geojson["coordinates"]
        raw_rings = {
            "Point": [[coordinates]],
            "MultiPoint": [coordinates],
            "Polygon": coordinates,
        }[geometry_type]
        rings = [
            [transform(position[0], position[1]) for position in ring]
            for ring in raw_rings
        ]
    except (TypeError, ValueError, LookupError):
        return None
    is_closed = geometry_type != "Polygon" or all(
        len(ring) >= 4 and ring[0] == ring[-1] for ring in rings
    )
    is_valid = (
        rings
        and all(rings)
        and is_closed
        and all(is_valid_position(*p) for ring in rings for p in ring)
    )
    return (geometry_type, rings) if is_valid else None


def weights_along(axis: list, value, interp: str) -> list[tuple]:
    if interp == "nearest":
        return [(min(axis, key=lambda node: (abs(node - value), node)), 1)]
    upper = bisect.bisect_left(axis, value)
    if value in axis or not 0 < upper < len(axis):
        return [(value, 1)]
    weight = (value - axis[upper - 1]) / (axis[upper] - axis[upper - 1])
    return [(axis[upper - 1], 1 - weight), (axis[upper], weight)]


def area_in_box(
    rings: list, xmin: float, ymin: float, xmax: float, ymax: float
) -> float:
    """Compute the even-odd polygon area inside a box by summing horizontal slices whose width varies linearly."""
    edges = [(a, b) for ring in rings for a, b in pairwise(ring) if a[1] != b[1]]
    y_breaks = {y for ring in rings for _, y in ring}
    y_breaks |= {
        y1 + (y2 - y1) * (x - x1) / (x2 - x1)
        for (x1, y1), (x2, y2) in edges
        for x in (xmin, xmax)
        if min(x1, x2) < x < max(x1, x2)
    }
    area = 0.0
    for low, high in pairwise(sorted({min(max(y, ymin), ymax) for y in y_breaks})):
        y = (low + high) / 2
        xs = sorted(
            x1 + (x2 - x1) * (y - y1) / (y2 - y1)
            for (x1, y1), (x2, y2) in edges
            if (y1 > y) != (y2 > y)
        )
        xs = [min(max(x, xmin), xmax) for x in xs]
        area += (high - low) * (sum(xs[1::2]) - sum(xs[::2]))
    return area


def distance_to_segment(
    point: Iterable[float], start: Iterable[float], end: Iterable[float]
) -> float:
    p, a, b = (complex(*position) for position in (point, start, end))
    fraction = 0 if a == b else min(max(((p - a) / (b - a)).real, 0), 1)
    return abs(p - a - fraction * (b - a))


def douglas_peucker_count(line: list, tolerance: float) -> int:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return 2
    split = distances.index(max(distances))
    return (
        douglas_peucker_count(line[: split + 1], tolerance)
        + douglas_peucker_count(line[split:], tolerance)
        - 1
    )


def to_new_zealand_metres(longitude: float, latitude: float) -> tuple[float, float]:
    """Project to NZTM using the definition of transverse Mercator: the meridian arc continued to complex latitudes."""
    e = GRS80_ECCENTRICITY

    def isometric_latitude(angle: complex) -> complex:
        return cmath.atanh(cmath.sin(angle)) - e * cmath.atanh(e * cmath.sin(angle))

    angle = complex(math.radians(latitude))
    target = isometric_latitude(angle) + 1j * math.radians(
        (longitude - 173 + 180) % 360 - 180
    )
    for _ in range(9):
        angle = cmath.asin(cmath.tanh(target + e * cmath.atanh(e * cmath.sin(angle))))
    curvature = (1 - (e * np.sin(angle * (_NODES + 1) / 2)) ** 2) ** -1.5
    arc = complex(
        0.9996 * EARTH_RADIUS * (1 - e * e) * angle / 2 * (_WEIGHTS @ curvature)
    )
    return 1_600_000 + arc.imag, 10_000_000 + arc.real


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(12)


def to_degrees(x: float, y: float, crs: int | None) -> tuple[float, float]:
    if crs == 3857:
        return (
            math.degrees(x / EARTH_RADIUS),
            math.degrees(2 * math.atan(math.exp(y / EARTH_RADIUS))) - 90,
        )
    if crs != 2193:
        return x, y
    longitude, latitude = 173.0, -41.0
    for _ in range(30):
        easting, northing = to_new_zealand_metres(longitude, latitude)
        latitude += (y - northing) / 111_000
        longitude += (x - easting) / 111_300 / math.cos(math.radians(latitude))
    return longitude, latitude


def connected_components(
    cells: Iterable[tuple[int, ...]],
) -> Iterator[list[tuple[int, ...]]]:
    """Yield the connected components of grid cells, where adjacent cells differ by one along a single axis."""
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            neighbours = {
                (*cell[:n], cell[n] + step, *cell[n + 1 :])
                for n in range(len(cell))
                for step in (-1, 1)
            }
            component += neighbours & unvisited
            unvisited -= neighbours
        yield component


def deduplicate_and_sort(requests: Iterable[dict]) -> list[dict]:
    return [
        request
        for _, request in sorted(
            {request["request_id"]: request for request in requests}.items()
        )
    ]


def replay(requests: Iterable[dict]) -> tuple[list[tuple], list[tuple]]:
    """Replay a request log and return the outcome of each append and the final stored readings."""
    series_by_id: dict[str, list] = {}
    outcomes = []
    for request in deduplicate_and_sort(requests):
        key, verb = request["datasource_id"], request["verb"]
        payload = [reading or {} for reading in request["payload"] or []]
        new_readings = [
            (*map(reading.get, ("time_utc", "u10", "v10")), request["request_id"])
            for reading in payload
        ]
        is_valid = re.fullmatch("[a-z0-9_-]{3,80}", key)
        if verb == "append":
            outcome = (
                _append(series_by_id.get(key), new_readings)
                if is_valid
                else ("bad_id", 0, 0)
            )
            outcomes.append((request["request_id"], key, *outcome))
        elif verb == "write" and is_valid:
            series_by_id[key] = new_readings
        elif verb == "delete":
            series_by_id.pop(key, None)
    return outcomes, [
        (key, n, *reading)
        for key, series in series_by_id.items()
        for n, reading in enumerate(series)
    ]


def _append(series: list | None, new_readings: list) -> tuple[str, int, int]:
    times = [reading[0] for reading in new_readings]
    if series is None or not new_readings:
        return "no_series" if series is None else "empty", 0, 0
    if None in times or times != sorted(times):
        return "not_monotonic", 0, 0
    overlap = [
        n
        for n, (time, *_) in enumerate(series)
        if time is not None and times[0] <= time <= times[-1]
    ]
    if any(current - previous != 1 for previous, current in pairwise(overlap)):
        return "non_contiguous", 0, 0
    if [series[n][0] for n in overlap] != times[: len(overlap)]:
        return "too_short" if len(overlap) > len(new_readings) else "mismatch", 0, 0
    for n, reading in zip(overlap, new_readings):
        series[n] = reading
    series += new_readings[len(overlap) :]
    return "accepted", len(overlap), len(new_readings) - len(overlap)
