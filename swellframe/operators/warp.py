"""Overlap weights between raster pixels and the square cells of a regular grid in another CRS.

The weights depend only on pixel positions, so they are computed once and reused for every band and time step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.functions.areas import clamp_to_unit, fraction_west_of_edge, edge_x_at_y
from swellframe.functions.clipping import BoxExpressions
from swellframe.functions.positions import east_longitude
from swellframe.functions.projections import map_span
from swellframe.functions.sql import all_of, pushdown_barrier, literal, quote, quote_all
from swellframe.functions.values import clamp
from swellframe.model.crs import Crs
from swellframe.model.geometry import FULL_TURN, Box
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis
from swellframe.operators.box_index import BoxIndex, bounding_box, max_margin
from swellframe.operators.columns import named, with_columns
from swellframe.operators.joins import fixed_row_bytes, row_bytes_expr
from swellframe.operators.reproject import reproject

# A pixel's corners in ring order, followed by its centre, as half-step offsets from the centre.
_CONTROL_POINTS = ((-1, -1), (1, -1), (1, 1), (-1, 1), (0, 0))
_CORNERS = range(4)
_CENTRE_INDEX = 4

_UNBOUNDED_BOX = tuple(map(literal, Box(-math.inf, -math.inf, math.inf, math.inf)))
_REQUESTED_BOX = tuple(f"_wanted.{side}" for side in Box._fields)


def compute_warp_weights(
    pixels: DataFrame,
    x: Axis,
    y: Axis,
    source: Crs,
    target: Crs,
    resolution: float,
    box: Box | None = None,
) -> DataFrame:
    """Compute the ``weight`` of each distinct pixel in each target cell it overlaps, as a fraction of the cell's area.

    Cells are ``resolution`` wide, aligned to multiples of it, and identified by their centre (``square_x``,
    ``square_y``). Longitudes run from 0 to 360. A pixel extends half a step in each direction, and its footprint is the
    quadrilateral through its reprojected corners. A pixel that crosses the edge of a cylindrical projection contributes
    to both sides. A pixel with no contiguous footprint in the target CRS gets no weights.

    If a ``box`` in the target CRS is given, only cells whose centres lie in it are generated, however large the pixel
    is. When the box spans the whole globe, a cell centred on both its west and east edges gets each weight twice.
    """
    footprints = _project_footprints(pixels, x, y, source, target)
    bounds = _UNBOUNDED_BOX
    if box is not None:
        box_exprs = tuple(
            literal(float(side))
            for side in (box.unwrapped() if target.is_geographic else box)
        )
        footprints = _with_requested_box(footprints, box_exprs, target)
        bounds = _REQUESTED_BOX
    return _compute_overlaps(
        footprints, [x.name, y.name], target, literal(float(resolution)), bounds
    )


def compute_warp_weights_by_box(
    pixels: DataFrame,
    x: Axis,
    y: Axis,
    source: Crs,
    target: Crs,
    boxes: DataFrame,
    key: str,
    box: BoxExpressions,
    resolution: str,
) -> DataFrame:
    """Compute warp weights by ``key`` for the cells centred in each of ``boxes``, at that box's resolution.

    ``box`` and ``resolution`` are SQL expressions over ``boxes``, in units of ``target``. Footprints are computed once
    for all boxes. See `compute_warp_weights`.
    """
    boxes = _with_requested_box(boxes, box, target).selectExpr(
        quote(key), "_wanted", f"{resolution} AS _size"
    )
    boxes = boxes.where("_wanted.xmin <= _wanted.xmax AND _wanted.ymin <= _wanted.ymax")
    box_index = BoxIndex(
        boxes, "_wanted", row_bytes_expr(boxes), ("_size", "_size"), geographic=False
    )

    bounds = bounding_box([(f"_u{n}", f"_v{n}") for n in _CORNERS])
    footprints = _project_footprints(pixels, x, y, source, target).selectExpr(
        "*", f"{bounds} AS _bounds"
    )
    footprint_index = BoxIndex(
        footprints,
        "_bounds",
        str(fixed_row_bytes(len(footprints.columns) + 4)),
        geographic=False,
    )
    return _compute_overlaps(
        box_index.join_index(footprint_index, lambda _: "TRUE"),
        [key, x.name, y.name],
        target,
        "_size",
        _REQUESTED_BOX,
    )


def _with_requested_box(df: DataFrame, box: BoxExpressions, target: Crs) -> DataFrame:
    """Add ``box`` as the ``_wanted`` column, clamped to the largest possible map extent.

    For a geographic CRS, each row is duplicated to cover both sides of longitude 0.
    """
    west, south, east, north = box
    if target.is_geographic:
        shift = f"(_turn - floor({west} / {FULL_TURN}D)) * {FULL_TURN}D"
        df = df.selectExpr("*", "explode(array(0D, -1D)) AS _turn")
        west, east = (
            f"{west} + {shift}",
            f"least({east}, {west} + {FULL_TURN}D) + {shift}",
        )
    limit = max_margin(target.is_geographic)
    bounds = (
        clamp(side, literal(-limit), literal(limit))
        for side in (west, south, east, north)
    )
    return df.selectExpr(
        "*", f"struct({', '.join(named(dict(zip(Box._fields, bounds))))}) AS _wanted"
    )


def _compute_overlaps(
    footprints: DataFrame,
    key_cols: Sequence[str],
    target: Crs,
    size: str,
    box: BoxExpressions,
) -> DataFrame:
    """Compute overlap weights between footprints and the cells of width ``size`` whose centres lie in ``box``."""
    west, east = (
        f"({literal(edge)} / {size})"
        for edge in map_span(target) or (-math.inf, math.inf)
    )
    scaled = {f"_{axis}{n}": f"_{axis}{n} / {size}" for n in _CORNERS for axis in "uv"}
    pairs = _explode_target_cells(
        with_columns(footprints, scaled), "u", "_column", size, box[0::2], (west, east)
    )
    pairs = _explode_target_cells(
        pairs, "v", "_row", size, box[1::2], _UNBOUNDED_BOX[1::2]
    )
    # The outermost cells may be clipped by the edge of the map.
    start = f"greatest(_column, {west})"
    width = f"(least(_column + 1, {east}) - greatest(_column, {west}))"
    local_coords = {f"_u{n}": f"try_divide(_u{n} - {start}, {width})" for n in _CORNERS}
    local_coords |= {f"_v{n}": f"_v{n} - _row" for n in _CORNERS}
    centres = {
        "square_x": _cell_centre("_column", size),
        "square_y": _cell_centre("_row", size),
    }
    pairs = pairs.selectExpr(
        *quote_all(key_cols), pushdown_barrier(**centres, _width=width, **local_coords)
    )

    output_cols = quote_all([*key_cols, *centres])
    clipped = pairs.selectExpr(*output_cols, "_width", _edges_in_cell())
    area = " + ".join(
        f"_height{n} * {fraction_west_of_edge(f'_low{n}', f'_high{n}')}"
        for n in _CORNERS
    )
    return clipped.selectExpr(
        *output_cols, pushdown_barrier(weight=f"abs({area}) * _width")
    ).where("weight > 1e-14")


def _explode_target_cells(
    footprints: DataFrame,
    axis: str,
    index_col: str,
    size: str,
    centre_range: Sequence[str],
    span: Sequence[str],
) -> DataFrame:
    """Explode each footprint into one row per cell it overlaps along ``axis``, with the cell index in ``index_col``.

    Cells must lie within the map's ``span``, measured in cells, and have their centre in ``centre_range``.
    """
    low, high = centre_range
    start = f"floor(greatest({_footprint_bound('least', axis)}, {span[0]}, {low} / {size} - 1))"
    stop = f"ceil(least({_footprint_bound('greatest', axis)}, {span[1]}, {high} / {size} + 1))"
    indices = f"IF({start} < {stop}, sequence({start}, {stop} - 1), NULL)"
    cells = footprints.selectExpr("*", f"explode({indices}) AS {index_col}")
    return cells.where(
        f"{_cell_centre(index_col, size)} >= {low} AND {_cell_centre(index_col, size)} <= {high}"
    )


def _cell_centre(index_col: str, size: str) -> str:
    return f"({index_col} + 0.5D) * {size}"


def _project_footprints(
    pixels: DataFrame, x: Axis, y: Axis, source: Crs, target: Crs
) -> DataFrame:
    """Reproject each pixel's `_CONTROL_POINTS` to ``_u<n>`` and ``_v<n>``, with one row per side of the map it overlaps."""
    stack_args = ", ".join(
        f"{n}, {literal(dx * x.step / 2)}, {literal(dy * y.step / 2)}"
        for n, (dx, dy) in enumerate(_CONTROL_POINTS)
    )
    east = f"({quote(x.name)} + _dx)"
    north = f"({quote(y.name)} + _dy)"
    if source.is_geographic:
        east = east_longitude(east)
        north = clamp(north, "-90D", "90D")
    points = grouped(pixels, [x.name, y.name], {}).selectExpr(
        "*", f"stack({len(_CONTROL_POINTS)}, {stack_args}) AS (_n, _dx, _dy)"
    )
    projected = reproject(
        points.selectExpr("*", pushdown_barrier(_u=east, _v=north)),
        "_u",
        "_v",
        source,
        target,
    )
    pivot_exprs = {
        f"_{axis}{n}": f"max(IF(_n = {n}, _{axis}, NULL))"
        for n in range(len(_CONTROL_POINTS))
        for axis in "uv"
    }
    footprints = grouped(projected, [x.name, y.name], pivot_exprs).dropna()
    span = map_span(target)
    return (
        _wrap_footprints(footprints, *map(literal, span))
        if span
        else footprints.where(_is_contiguous())
    )


def _wrap_footprints(footprints: DataFrame, west: str, east: str) -> DataFrame:
    """Unwrap each footprint's corners around its centre and emit a copy for each side of the map it overlaps."""
    period = f"({east} - {west})"
    centre = f"({west} + pmod(_u{_CENTRE_INDEX} - {west}, {period}) + _side * {period})"
    shifted = {
        f"_u{n}": f"_u{n} + rint(({centre} - _u{n}) / {period}) * {period}"
        for n in _CORNERS
    }
    copies = with_columns(
        footprints.selectExpr("*", "explode(array(-1, 0, 1)) AS _side"), shifted
    )
    return copies.where(
        f"{_footprint_bound('least', 'u')} < {east} AND {_footprint_bound('greatest', 'u')} > {west}"
    )


def _is_contiguous() -> str:
    """Build a predicate that rejects footprints split by a discontinuity in the projection.

    A split footprint has its centre near one end of its bounding box instead of in the middle.
    """
    bounds = {
        axis: (_footprint_bound("least", axis), _footprint_bound("greatest", axis))
        for axis in "uv"
    }
    size = f"greatest({', '.join(f'{high} - {low}' for low, high in bounds.values())})"
    return all_of(
        f"abs(_{axis}{_CENTRE_INDEX} - ({low} + {high}) / 2) <= {size} / 4"
        for axis, (low, high) in bounds.items()
    )


def _footprint_bound(sql_function: str, axis: str) -> str:
    return f"{sql_function}({', '.join(f'_{axis}{n}' for n in _CORNERS)})"


def _edges_in_cell() -> str:
    """Build a select expression for each edge's signed height and x range, after clipping it to the unit cell's y range."""
    edge_exprs = {}
    for n in _CORNERS:
        edge = f"_u{n}", f"_v{n}", f"_u{(n + 1) % 4}", f"_v{(n + 1) % 4}"
        y_start = clamp_to_unit(edge[1])
        y_end = clamp_to_unit(edge[3])
        x_coords = f"{edge_x_at_y(y_start, *edge)}, {edge_x_at_y(y_end, *edge)}"
        edge_exprs |= {
            f"_height{n}": f"{y_end} - {y_start}",
            f"_low{n}": f"least({x_coords})",
            f"_high{n}": f"greatest({x_coords})",
        }
    return pushdown_barrier(**edge_exprs)
