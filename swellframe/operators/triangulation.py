"""Linear interpolation between scattered sites using a distributed Delaunay triangulation.

The plane is partitioned into tiles small enough for one task each. Each tile finalizes the triangles whose circumcircles
it contains and passes only its boundary sites, about sqrt(n) of them, to a parent tile four times as wide. The last tile
covers the whole plane. The result is the exact triangulation of all sites and does not depend on the tile size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from swellframe.functions.positions import usable_position
from swellframe.functions.sql import pushdown_barrier, literal, quote, quote_all
from swellframe.limits import SITES_PER_TILE
from swellframe.operators.aggregate import grouped
from swellframe.operators.box_index import BoxIndex, bounding_box
from swellframe.operators.columns import nan_to_null_exprs
from swellframe.operators.delaunay import triangulate_tile
from swellframe.operators.joins import fixed_row_bytes, row_bytes_expr, union_all
from swellframe.session import measured, register_pickle_by_value, written

register_pickle_by_value(__name__)

_SITE_COLUMNS = ("_x", "_y", "_value")
_CORNERS = range(3)
_TILE_GROWTH_FACTOR = 4


def sample_sites(
    readings: DataFrame,
    x: str,
    y: str,
    points: DataFrame,
    point_cols: tuple[str, str],
    variables: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Interpolate ``variables`` from scattered readings at the distinct positions in ``point_cols``.

    Coordinates are treated as planar. Each combination of ``group_cols`` and variable is triangulated separately, using
    the positions where it has a value. Readings at the same position are averaged. A point on an edge counts as inside.
    Points outside the convex hull get null or no row, as do all points if the sites form no triangle.
    """
    stack_args = ", ".join(
        f"{n}, double({value})"
        for n, value in enumerate(nan_to_null_exprs(readings, variables).values())
    )
    stacked = readings.where(
        usable_position(quote(x), quote(y), geographic=False)
    ).selectExpr(
        *quote_all(group_cols),
        f"double({quote(x)}) AS _x",
        f"double({quote(y)}) AS _y",
        f"stack({len(variables)}, {stack_args}) AS (_variable, _value)",
    )
    group_keys = [*group_cols, "_variable"]
    sites = grouped(
        stacked.where("_value IS NOT NULL"),
        [*group_keys, "_x", "_y"],
        {"_value": "avg(_value)"},
    )
    interpolated = _interpolate_barycentric(
        triangulate(sites, group_keys), grouped(points, point_cols, {}), point_cols
    )
    # A point on a shared edge gets the same value from both triangles. Use the larger one to reduce rounding error.
    aggregates = {
        name: f"max_by(_value, IF(_variable = {n}, _area, NULL))"
        for n, name in enumerate(variables)
    }
    return grouped(interpolated, [*point_cols, *group_cols], aggregates)


def triangulate(sites: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Delaunay triangulation of each group of sites.

    Sites in a group must have distinct, finite (``_x``, ``_y``) positions and a ``_value``. Each output row contains
    ``group_cols`` and a triangle's three corners in counter-clockwise order, as ``_x0`` to ``_value2``.
    """
    sites, stats = measured(
        sites,
        n_sites="count(1)",
        extent="greatest(max(_x) - min(_x), max(_y) - min(_y))",
    )
    widths = (
        _compute_tile_widths(sites, group_cols, stats["extent"])
        if (stats["n_sites"] or 0) > SITES_PER_TILE.of(sites)
        else []
    )
    triangles = []
    for finer_width, width in pairwise([0.0, *widths, math.inf]):
        result = _triangulate_tiles(sites, group_cols, width, finer_width)
        result = written(result) if width < math.inf else result
        triangles.append(result.where("_x1 IS NOT NULL"))
        sites = result.where("_x1 IS NULL").selectExpr(
            *quote_all(group_cols), *(f"{name}0 AS {name}" for name in _SITE_COLUMNS)
        )
    return union_all(triangles)


def _with_tile_indices(sites: DataFrame, width: float) -> DataFrame:
    return sites.selectExpr(
        "*",
        f"floor(_x / {literal(width)}) AS _column",
        f"floor(_y / {literal(width)}) AS _row",
    )


def _compute_tile_widths(
    sites: DataFrame, group_cols: Sequence[str], extent: float
) -> list[float]:
    """Return ascending power-of-two tile widths, starting with the largest that keeps every tile within the site limit.

    The list is empty if no group exceeds the limit.
    """
    widths = [math.inf]
    limit = max(SITES_PER_TILE.of(sites), 1)
    while (
        grouped(
            _with_tile_indices(sites, widths[0]),
            [*group_cols, "_column", "_row"],
            {"n": "count(1)"},
        )
        .where(f"n > {limit}")
        .head()
    ):
        widths.insert(
            0, min(widths[0], 2.0 ** math.ceil(math.log2(extent))) / _TILE_GROWTH_FACTOR
        )
    return widths[:-1]


def _triangulate_tiles(
    sites: DataFrame, group_cols: Sequence[str], width: float, finer_width: float
) -> DataFrame:
    """Triangulate tiles of one width, returning finalized triangles and a single-corner row per unresolved site."""

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("_x", "ascending"), ("_y", "ascending")])
        triangles, unresolved = triangulate_tile(
            tile["_x"].to_pylist(), tile["_y"].to_pylist(), width, finer_width
        )
        corner_indices = np.array(
            triangles + [(site, -1, -1) for site in unresolved], np.int64
        ).reshape(-1, 3)
        corners = [
            tile.take(pa.array(indices, mask=indices < 0))
            for indices in corner_indices.T
        ]
        corner_cols = {
            f"{name}{n}": corners[n][name] for n in _CORNERS for name in _SITE_COLUMNS
        }
        return pa.table({name: corners[0][name] for name in group_cols} | corner_cols)

    corner_fields = [
        StructField(f"{name}{n}", DoubleType())
        for n in _CORNERS
        for name in _SITE_COLUMNS
    ]
    schema = StructType([*(sites.schema[name] for name in group_cols), *corner_fields])
    tile_keys = [*quote_all(group_cols), "_column", "_row"]
    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _with_tile_indices(sites, width)
        .repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema.toNullable())
    )


def _interpolate_barycentric(
    triangles: DataFrame, points: DataFrame, point_cols: tuple[str, str]
) -> DataFrame:
    """Join points to their containing triangles, adding the barycentric ``_value`` and ``_area`` (twice the triangle area)."""
    with_bounds = triangles.selectExpr(
        "*", f"{bounding_box([(f'_x{n}', f'_y{n}') for n in _CORNERS])} AS _box"
    )
    index = BoxIndex(
        with_bounds,
        "_box",
        f"{row_bytes_expr(triangles)} + {fixed_row_bytes(12)}",
        geographic=False,
    )

    def weight_exprs(x: str, y: str) -> list[str]:
        """Build SQL expressions for the unnormalized barycentric weights.

        Adjacent triangles get exactly opposite values for their shared edge, so no point can fall between them.
        """
        opposite_edges = (((n + 1) % 3, (n + 2) % 3) for n in _CORNERS)
        return [
            f"((_x{a} - {x}) * (_y{b} - {y}) - (_x{b} - {x}) * (_y{a} - {y}))"
            for a, b in opposite_edges
        ]

    matched = index.join_points(
        points, *point_cols, lambda x, y: f"least({', '.join(weight_exprs(x, y))}) >= 0"
    )
    weighted = matched.selectExpr(
        "*",
        pushdown_barrier(
            **{
                f"_w{n}": sql
                for n, sql in enumerate(weight_exprs(*quote_all(point_cols)))
            }
        ),
    )
    value_expr = (
        f"({' + '.join(f'_w{n} * _value{n}' for n in _CORNERS)}) / _area AS _value"
    )
    return (
        weighted.selectExpr("*", "_w0 + _w1 + _w2 AS _area")
        .where("_area > 0")
        .selectExpr("*", value_expr)
    )
