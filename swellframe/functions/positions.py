"""Position predicates, written as plain column comparisons to allow Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence

from swellframe.functions.sql import all_of, any_of, in_range
from swellframe.functions.values import is_finite
from swellframe.model.geometry import FULL_TURN, WORLD_BBOX, Box


def valid_position(x: str, y: str) -> str:
    """Check that longitude is in [-180, 360] and latitude is in [-90, 90]. NaN is invalid."""
    return all_of(
        [
            in_range(x, WORLD_BBOX.xmin, WORLD_BBOX.xmax),
            in_range(y, WORLD_BBOX.ymin, WORLD_BBOX.ymax),
        ]
    )


def usable_position(x: str, y: str, geographic: bool) -> str:
    """Check that geographic coordinates are in range, or that projected coordinates are finite."""
    return valid_position(x, y) if geographic else all_of([is_finite(x), is_finite(y)])


def in_box(x: str, y: str, box: Box, geographic: bool = True) -> str:
    """Check whether a position is within ``box``, including its boundary.

    Geographic positions must also be valid. They may use either longitude convention, and the box may cross the
    antimeridian.
    """
    if not geographic:
        return all_of(
            [in_range(x, box.xmin, box.xmax), in_range(y, box.ymin, box.ymax)]
        )
    in_x_range = any_of(
        in_range(x, west, east) for west, east in box.longitude_ranges()
    )
    return all_of(
        [
            in_x_range,
            in_range(y, max(box.ymin, WORLD_BBOX.ymin), min(box.ymax, WORLD_BBOX.ymax)),
        ]
    )


def extent_intersects(extent: Sequence[str], box: Box, geographic: bool = True) -> str:
    """Check whether an extent, given as expressions for xmin, ymin, xmax and ymax, intersects ``box``."""
    xmin, ymin, xmax, ymax = extent
    x_ranges = box.longitude_ranges() if geographic else [(box.xmin, box.xmax)]
    overlaps_x = any_of(
        all_of([in_range(xmax, west, None), in_range(xmin, None, east)])
        for west, east in x_ranges
    )
    return all_of(
        [overlaps_x, in_range(ymax, box.ymin, None), in_range(ymin, None, box.ymax)]
    )


def east_longitude(x: str) -> str:
    """Normalize a longitude to [0, 360)."""
    return f"(pmod({x}, {FULL_TURN}D) + 0D)"


def signed_longitude(x: str) -> str:
    """Normalize a longitude in [-540, 540] to [-180, 180], leaving -180 and 180 unchanged."""
    return f"CASE WHEN {x} > 180 THEN {x} - {FULL_TURN}D WHEN {x} < -180 THEN {x} + {FULL_TURN}D ELSE {x} END"


def grid_longitude(x: str, y: str, signed: bool = False) -> str:
    """Normalize a longitude to the grid's convention, or return null if the position is invalid."""
    return f"IF({valid_position(x, y)}, {signed_longitude(x) if signed else east_longitude(x)}, NULL)"
