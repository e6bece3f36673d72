"""Nearest-neighbour join to point features within a radius.

Where features are sparse, each position is compared with every feature in its radius. Where they are dense, that would
approach a cross join, so the search descends a hierarchy of progressively smaller grid cells instead. One feature from
each cell gives an upper bound on the distance, and cells that lie beyond that bound are pruned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from swellframe.functions.sql import literal, quote, quote_all
from swellframe.limits import POINTS_PER_SQUARE
from swellframe.operators.aggregate import grouped
from swellframe.operators.box_index import BoxIndex
from swellframe.operators.columns import named
from swellframe.operators.joins import fixed_row_bytes, weighed
from swellframe.operators.spatial import explode_points
from swellframe.session import checkpoint_frame, measured

_SPLIT_FACTOR = 4


def join_nearest_point(
    df: DataFrame, x: str, y: str, features: DataFrame, key: str, radius: float
) -> DataFrame:
    """Return the rows within ``radius`` degrees of any point in the parsed point features.

    Each row gains the ``key`` of the nearest feature (the lowest key on a tie) and the planar ``distance`` to it.
    """
    feature_points = explode_points(features, [key], "_x", "_y")
    targets = checkpoint_frame(
        grouped(feature_points, ["_x", "_y"], {"_owner": f"min({quote(key)})"})
    )
    coarsest_level, *finer_levels = _build_index_levels(
        targets, 2.0 ** math.ceil(math.log2(radius or 1))
    )
    padded_radius = literal(radius * (1 + 1e-9))
    index = BoxIndex(
        coarsest_level, "_box", str(fixed_row_bytes(20)), (padded_radius, padded_radius)
    )

    nearby = df.where(index.near(quote(x), quote(y)))
    position_columns = quote_all([x, y])
    y_column = quote(y)
    candidates = index.join_points(grouped(nearby, [x, y], {}), x, y)
    distance = f"sqrt(pow(_local_x - _x, 2) + pow({y_column} - _y, 2))"
    axis_distances = [
        f"greatest(_box.{axis}min - {coord}, {coord} - _box.{axis}max, 0)"
        for axis, coord in (("x", "_local_x"), ("y", y_column))
    ]
    upper_bound = f"least(min({distance}) OVER (PARTITION BY {', '.join(position_columns)}), {literal(radius)})"
    may_contain_nearest = f"sqrt(pow({axis_distances[0]}, 2) + pow({axis_distances[1]}, 2)) <= {upper_bound} AS _is_open"
    for level in finer_levels:
        parent_cells = candidates.selectExpr(
            *position_columns, "_local_x", "_square AS _parent", may_contain_nearest
        ).where("_is_open")
        candidates = parent_cells.join(level.hint("shuffle_hash"), "_parent")

    best_match = f"min(struct({distance} AS distance, _owner))"
    within_radius = candidates.where(f"{distance} <= {literal(radius)}")
    nearest = grouped(
        within_radius,
        [x, y],
        {key: f"{best_match}._owner", "distance": f"{best_match}.distance"},
    )
    return nearby.join(weighed(nearest), [x, y])


def _build_index_levels(targets: DataFrame, cell_size: float) -> list[DataFrame]:
    """Build index levels from coarse to fine, subdividing while any cell has too many points. The targets come last.

    Each row has the bounding ``_box`` of its targets, the position of one of them, and its ``_parent`` cell.
    """

    def cell_key_expr(size: float) -> str:
        return f"struct(floor(_x / {literal(size)}) AS column, floor(_y / {literal(size)}) AS row)"

    cell_bbox = (
        "struct(min(_x) AS xmin, min(_y) AS ymin, max(_x) AS xmax, max(_y) AS ymax)"
    )
    point_bbox = "struct(_x AS xmin, _y AS ymin, _x AS xmax, _y AS ymax)"
    aggregates = {
        "_box": cell_bbox,
        "_x": "min(_x)",
        "_y": "min_by(_y, _x)",
        "_n": "count(1)",
    }
    levels = []
    while True:
        group_keys = {
            "_parent": cell_key_expr(cell_size * _SPLIT_FACTOR),
            "_square": cell_key_expr(cell_size),
        }
        cells, metrics = measured(
            grouped(targets, group_keys, aggregates), fullest="max(_n)"
        )
        should_subdivide = (metrics["fullest"] or 0) > POINTS_PER_SQUARE.of(
            targets
        ) and cell_size > 1e-14
        if not should_subdivide:
            leaf_level = targets.selectExpr(
                "*", *named({"_box": point_bbox, "_parent": cell_key_expr(cell_size)})
            )
            return [*levels, cells, leaf_level] if levels else [leaf_level]
        levels.append(cells)
        cell_size /= _SPLIT_FACTOR
