"""Circular statistics for directions in degrees clockwise from north."""

from __future__ import annotations

from swellframe.functions.sql import literal

# Direction is undefined for vectors shorter than this, such as the mean of two opposite directions.
MIN_VECTOR_LENGTH = 1e-6


def unit_vector(direction: str) -> tuple[str, str]:
    """Return the eastward and northward components of a direction, or nulls if it is not finite."""
    return (
        f"nanvl(sin(radians({direction})), NULL)",
        f"nanvl(cos(radians({direction})), NULL)",
    )


def vector_direction(east: str, north: str) -> str:
    """Return a vector's direction in [0, 360), rounded to ten decimals so that north is never 359.999..."""
    angle = f"pmod(rint(degrees(atan2({east}, {north})) * 1e10) + 0D, 360e10) / 1e10"
    return f"IF(hypot({east}, {north}) >= {literal(MIN_VECTOR_LENGTH)}, {angle}, NULL)"


def circular_aggregates(direction: str) -> dict[str, str]:
    """Build aggregates for the circular ``mean``, ``steadiness`` (mean resultant length) and circular ``std``."""
    return circular_statistics(
        *(f"avg({component})" for component in unit_vector(direction))
    )


def circular_statistics(east: str, north: str) -> dict[str, str]:
    """Compute the `circular_aggregates` statistics from a precomputed mean of unit vectors."""
    length = f"hypot({east}, {north})"
    std = f"IF({length} >= 1, 0D, degrees(sqrt(-2 * ln({length}))))"
    return {"mean": vector_direction(east, north), "steadiness": length, "std": std}
