"""Compute the exact area of each grid cell covered by polygons, using scanline edge accumulation.

Edges are split at cell boundaries. Each segment contributes the area west of it to its own cell, and a full-width strip
to every cell further west in its row. The strip is recorded once and propagated by a running sum. No polygon-cell
intersection tests are needed: cost scales with the perimeter plus the covered cells, and a window spans one grid row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from swellframe.functions.areas import fraction_west_of_edge, edge_x_at_y
from swellframe.functions.clipping import map_edges, ring_area, ring_signs, signed_area
from swellframe.functions.geojson import bounds_intersect
from swellframe.functions.sql import pushdown_barrier, constant, literal, quote
from swellframe.model.geometry import FULL_TURN, Box
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis
from swellframe.operators.spatial import explode_parts, geometry_parts_expr

# Cell fractions below this threshold are rounding error left over when strips cancel out.
_AREA_EPSILON = 1e-12


def covered_area(polygons: DataFrame) -> str:
    """Build SQL for the planar area of the parsed polygons, excluding holes."""
    areas = f"zip_with(_part, {ring_signs('_part')}, (_ring, _sign) -> _sign * {ring_area('_ring')})"
    return f"aggregate(flatten(transform({geometry_parts_expr(polygons)}, _part -> {areas})), 0D, (_sum, _area) -> _sum + _area)"


def compute_cell_weights(
    polygons: DataFrame, key: str, x: Axis, y: Axis, geographic: bool = True
) -> DataFrame:
    """Return the overlap area of each parsed polygon and intersecting cell as ``weight``, by ``key`` and both axes.

    A cell extends half its axis's smallest step in each direction, so an irregular axis has gaps between cells. Rings
    may use either winding order, and holes may contain islands; weights are undefined where rings cross or parts
    overlap. A cell that a polygon covers under two longitude conventions produces two rows.
    """
    scanline_keys = [key, "_turn", "_y"]
    contributions_df = _compute_column_areas(
        _split_edges_by_row(_extract_upward_edges(polygons, key, x, y, geographic), y),
        x,
    )
    column_totals_df = grouped(
        contributions_df,
        [*scanline_keys, "_column"],
        {"_own": "sum(_own)", "_strip": "sum(_strip)"},
    )

    westward_window = (
        f"OVER (PARTITION BY {quote(key)}, _turn, _y ORDER BY _column DESC)"
    )
    min_area = literal(_AREA_EPSILON * x.step * y.step)
    running_sums_df = column_totals_df.selectExpr(
        "*",
        f"sum(_strip) {westward_window} AS _carried",
        f"lead(_column, 1, -1) {westward_window} AS _next",
    )
    cells_df = running_sums_df.selectExpr(
        "*",
        f"explode(sequence(IF(_carried > {min_area}, _next + 1, _column), _column)) AS _cell",
    )
    weights_df = cells_df.selectExpr(
        quote(key), "_y", "_cell", "_carried + IF(_cell = _column, _own, 0D) AS weight"
    )
    covered_cells_df = x.with_value(
        weights_df.where(f"weight > {min_area}"), "_cell", "_x"
    )
    return covered_cells_df.selectExpr(
        quote(key), f"_x AS {quote(x.name)}", f"_y AS {quote(y.name)}", "weight"
    )


def _extract_upward_edges(
    polygons: DataFrame, key: str, x: Axis, y: Axis, geographic: bool
) -> DataFrame:
    """Return edges oriented upward, once per longitude offset ``_turn`` at which their ring overlaps the grid.

    ``_sense`` is 1 if the polygon lies west of the edge and -1 if it lies east.
    """
    grid_extent = Box(
        *(float(axis.ends[end] or 0) for end in (0, 1) for axis in (x, y))
    ).widened(x.step / 2, y.step / 2)
    west, south, east, north = map(literal, grid_extent)
    lon_offsets = constant(
        [-FULL_TURN, 0, FULL_TURN] if geographic else [0], "array<double>"
    )
    rings_df = explode_parts(polygons, [key]).selectExpr(
        quote(key),
        f"inline(arrays_zip(rings, {ring_signs('rings')})) AS (_outline, _role)",
    )
    rings_df = rings_df.selectExpr(
        "*", pushdown_barrier(_winding=f"_role * sign({signed_area('_outline')})")
    )
    rings_df = rings_df.selectExpr("*", f"explode({lon_offsets}) AS _turn")
    rings_df = rings_df.where(
        bounds_intersect(
            "array(_outline)", (f"{west} - _turn", south, f"{east} - _turn", north)
        )
    )
    edge_expr = "struct(IF(_a.y < _b.y, _a, _b) AS _from, IF(_a.y < _b.y, _b, _a) AS _to, sign(_b.y - _a.y) AS _heading)"
    edges_df = rings_df.selectExpr(
        quote(key), "_turn", "_winding", f"inline({map_edges('_outline', edge_expr)})"
    )
    return edges_df.selectExpr(
        quote(key), "_turn", "_from", "_to", "_winding * _heading AS _sense"
    ).where("_sense != 0")


def _split_edges_by_row(edges_df: DataFrame, y: Axis) -> DataFrame:
    """Split edges into one segment per grid row ``_y``, with signed ``_height`` and bounds ``_west`` and ``_east``."""
    half_step = literal(y.step / 2)
    located_df = y.locate(
        y.locate(edges_df, f"(_from.y - {half_step})", "_below"),
        f"(_to.y + {half_step})",
        "_top",
    )
    edge_rows_df = located_df.selectExpr(
        *edges_df.columns,
        "explode(sequence(least(_below_index + 1, _top_index), _top_index)) AS _n",
    )
    y_min = f"greatest(_from.y, _y - {half_step})"
    y_max = f"least(_to.y, _y + {half_step})"
    x_start, x_end = (
        edge_x_at_y(y_bound, "_from.x", "_from.y", "_to.x", "_to.y")
        for y_bound in (y_min, y_max)
    )
    segment_expr = pushdown_barrier(
        _height=f"_sense * ({y_max} - {y_min})",
        _west=f"least({x_start}, {x_end})",
        _east=f"greatest({x_start}, {x_end})",
    )
    return (
        y.with_value(edge_rows_df, "_n", "_y")
        .where(f"_y IS NOT NULL AND {y_min} < {y_max}")
        .selectExpr("*", segment_expr)
    )


def _compute_column_areas(segments_df: DataFrame, x: Axis) -> DataFrame:
    """Compute each segment's area contribution: ``_own`` for one ``_column``, ``_strip`` for it and all to its west."""
    half_step = literal(x.step / 2)
    width = literal(float(x.step))
    located_df = x.locate(
        x.locate(segments_df, f"(_west + _turn - {half_step})", "_clear"),
        f"(_east + _turn + {half_step})",
        "_last",
    )
    cells_df = located_df.selectExpr(
        *segments_df.columns,
        "posexplode(sequence(_clear_index, _last_index)) AS (_nth, _column)",
    )
    west_fraction, east_fraction = (
        f"try_divide({end} - (_x - {half_step} - _turn), {width})"
        for end in ("_west", "_east")
    )
    cells_df = x.with_value(cells_df.where("_column >= 0"), "_column", "_x").selectExpr(
        "*", pushdown_barrier(_low=west_fraction, _high=east_fraction)
    )
    return cells_df.selectExpr(
        "*",
        f"IF(_nth = 0, _height * {width}, 0D) AS _strip",
        f"IF(_nth = 0, 0D, _height * {width} * {fraction_west_of_edge('_low', '_high')}) AS _own",
    )
