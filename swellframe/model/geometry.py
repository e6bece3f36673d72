"""Types for individual geometries in queries and catalog entries."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from swellframe.errors import GeometryError

GEOMETRY_TYPES = ("Point", "MultiPoint", "Polygon")
FULL_TURN = 360.0

# Longitude limits covering both the -180..180 and 0..360 conventions.
_WESTMOST, _EASTMOST = -180.0, 360.0


Position = tuple[float, float]


class Box(NamedTuple):
    """An axis-aligned bounding box. In degrees, ``xmin > xmax`` means it extends east across the antimeridian."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def unwrapped(self) -> Box:
        """Return the equivalent geographic box with ``xmax >= xmin``."""
        return (
            self._replace(xmax=self.xmax + FULL_TURN) if self.xmin > self.xmax else self
        )

    def widened(self, x_margin: float, y_margin: float) -> Box:
        """Return the box padded by the given margins on every side."""
        return Box(
            self.xmin - x_margin,
            self.ymin - y_margin,
            self.xmax + x_margin,
            self.ymax + y_margin,
        )

    def turns(self) -> list[float]:
        """Return the offsets, in multiples of 360, at which the shifted box intersects the valid longitude range."""
        west, _, east, _ = self.unwrapped()
        first = math.ceil((_WESTMOST - east) / FULL_TURN)
        last = math.floor((_EASTMOST - west) / FULL_TURN)
        return [n_wraps * FULL_TURN for n_wraps in range(first, last + 1)]

    def longitude_ranges(self) -> list[tuple[float, float]]:
        """Return the valid longitude ranges covered by the box, in either convention."""
        west, _, east, _ = self.unwrapped()
        if east - west >= FULL_TURN:
            return [(_WESTMOST, _EASTMOST)]
        return [
            (max(west + offset, _WESTMOST), min(east + offset, _EASTMOST))
            for offset in self.turns()
        ]


# Bounding box of all valid geographic positions.
WORLD_BBOX = Box(_WESTMOST, -90.0, _EASTMOST, 90.0)


@dataclass(frozen=True)
class Geometry:
    """A Point, MultiPoint or Polygon. Point and MultiPoint positions are stored as a single ring."""

    type: str
    rings: tuple[tuple[Position, ...], ...]

    def __post_init__(self) -> None:
        if not self.rings or not all(self.rings):
            raise GeometryError(f"The {self.type} is empty")
        if not all(
            math.isfinite(coordinate)
            for position in self.positions
            for coordinate in position
        ):
            raise GeometryError("Positions must be finite")
        if self.is_polygon and any(
            len(ring) < 4 or ring[0] != ring[-1] for ring in self.rings
        ):
            raise GeometryError(
                "Every ring needs four positions or more, the last equal to the first"
            )

    @classmethod
    def parse(cls, value: Any) -> Geometry:
        """Parse a GeoJSON geometry or Feature from a string, a mapping, or an object with ``__geo_interface__``."""
        try:
            geojson = (
                json.loads(value)
                if isinstance(value, str)
                else getattr(value, "__geo_interface__", value)
            )
            if geojson["type"] == "Feature":
                geojson = geojson["geometry"]
            geom_type = geojson["type"]
            coordinates = geojson["coordinates"]
            rings = {
                "Point": [[coordinates]],
                "MultiPoint": [coordinates],
                "Polygon": coordinates,
            }[geom_type]
            positions = tuple(
                tuple((x + 0.0, y + 0.0) for x, y, *_ in ring) for ring in rings
            )
        except (KeyError, TypeError, ValueError) as error:
            raise GeometryError(
                f"Not a GeoJSON {', '.join(GEOMETRY_TYPES)}: {str(value):.80}"
            ) from error
        return cls(geom_type, positions)

    @classmethod
    def of_box(cls, bbox: Box) -> Geometry:
        """Convert a bounding box to a polygon, wound counter-clockwise from the south-east corner."""
        west, south, east, north = map(float, bbox)
        return cls(
            "Polygon",
            (
                (
                    (east, south),
                    (east, north),
                    (west, north),
                    (west, south),
                    (east, south),
                ),
            ),
        )

    @classmethod
    def polygon(cls, *rings: list[Position]) -> Geometry:
        """Build a polygon from rings of vertices, closing each ring automatically."""
        return cls.parse(
            {"type": "Polygon", "coordinates": [[*ring, ring[0]] for ring in rings]}
        )

    @property
    def is_polygon(self) -> bool:
        return self.type == "Polygon"

    @property
    def positions(self) -> list[Position]:
        return [position for ring in self.rings for position in ring]

    @property
    def bounds(self) -> Box:
        xs, ys = zip(*self.positions)
        return Box(min(xs), min(ys), max(xs), max(ys))

    @property
    def is_geographic(self) -> bool:
        """Whether all positions are valid longitudes and latitudes."""
        return all(
            WORLD_BBOX.xmin <= x <= WORLD_BBOX.xmax
            and WORLD_BBOX.ymin <= y <= WORLD_BBOX.ymax
            for x, y in self.positions
        )

    @property
    def __geo_interface__(self) -> Mapping[str, Any]:
        rings = [[list(position) for position in ring] for ring in self.rings]
        coordinates = {"Point": rings[0][0], "MultiPoint": rings[0], "Polygon": rings}[
            self.type
        ]
        return {"type": self.type, "coordinates": coordinates}
