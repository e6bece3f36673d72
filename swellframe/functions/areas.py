"""Polygon-rectangle intersection area, computed as a sum over the polygon's edges.

Each edge contributes the area of the rectangle west of it and within its y range: positive for northward edges and
negative for southward ones. Summed over a counter-clockwise ring, everything outside the polygon cancels out.
"""

from __future__ import annotations


def fraction_west_of_edge(xmin: str, xmax: str) -> str:
    """Return the mean fraction of a unit width west of an edge whose normalized x spans ``xmin`` to ``xmax``."""
    start = clamp_to_unit(xmin)
    end = clamp_to_unit(xmax)
    integral = f"({end} - {start}) * ({end} + {start}) / 2 + greatest({xmax} - greatest({xmin}, 1D), 0D)"
    return f"IF({xmin} = {xmax}, {start}, ({integral}) / ({xmax} - {xmin}))"


def edge_x_at_y(y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Return x at ``y`` on the line through an edge, or ``x1`` if the edge is horizontal."""
    return (
        f"IF({y1} = {y2}, {x1}, {x1} + ({x2} - {x1}) * (({y} - {y1}) / ({y2} - {y1})))"
    )


def clamp_to_unit(value: str) -> str:
    """Clamp a value to [0, 1]."""
    return f"least(greatest({value}, 0D), 1D)"
