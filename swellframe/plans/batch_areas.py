"""Area weighting for many geofilters at once; the batch equivalent of `swellframe.plans.areas`.

All filters share one weight table, so the grid is read and joined once. Each filter has a time range, ``_from`` to
``_to``, that covers all its queries, with null meaning unbounded. Cells outside that range are not aggregated for it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from swellframe.functions.sql import quote, quote_all
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.operators.axes import Axis
from swellframe.operators.columns import with_columns
from swellframe.operators.coverage import compute_cell_weights
from swellframe.operators.directions import on_unit_vectors
from swellframe.operators.warp import compute_warp_weights_by_box
from swellframe.operators.weights import (
    left_join_targets,
    has_weight,
    compute_weighted_means,
)
from swellframe.plans.batch_shapes import box_sides
from swellframe.session import checkpoint_frame

# Hash the geometry too, so that polygons with the same id and properties still get separate series.
_FEATURE_WITH_GEOMETRY_DIGEST = (
    "struct(_feature.number, _feature.id, xxhash64(_feature.digest, rings) AS digest)"
)


@on_unit_vectors
def means_by_filter(
    grid: Dataset, polygons: DataFrame, axes: Mapping[str, Axis]
) -> Dataset:
    """Compute area-weighted means over parsed polygons in the grid's CRS, by ``_filter`` and, if present, ``_feature``."""
    x = grid.column("x")
    y = grid.column("y")
    group_cols = grid.columns_without("x", "y")
    key_exprs = {"_filter": "_filter"} | (
        {"_feature": _FEATURE_WITH_GEOMETRY_DIGEST}
        if "_feature" in polygons.columns
        else {}
    )
    target_expr = "struct(monotonically_increasing_id() AS _polygon, _from, _to)"
    polygons = checkpoint_frame(
        with_columns(polygons, key_exprs | {"_target": target_expr})
    )
    means = _compute_area_means(
        grid,
        compute_cell_weights(
            polygons, "_target", axes[x], axes[y], grid.crs.is_geographic
        ),
    )
    series = left_join_targets(
        polygons.select("_target", *key_exprs),
        means,
        ["_target"],
        (axes[name] for name in group_cols),
    )
    return grid.with_frame(
        series.select(*key_exprs, *quote_all([*group_cols, *grid.numeric_variables]))
    )


@on_unit_vectors
def squares_by_filter(
    grid: Dataset, boxes: DataFrame, crs: Crs, axes: Mapping[str, Axis]
) -> Dataset:
    """Warp the grid onto square cells of width ``_spacing`` in ``crs`` whose centres lie in each filter's ``_box``."""
    x = grid.column("x")
    y = grid.column("y")
    variables = grid.numeric_variables
    boxes = boxes.selectExpr(
        "struct(_filter, _from, _to) AS _target", "_box", "_spacing"
    )
    weights = compute_warp_weights_by_box(
        grid.frame,
        axes[x],
        axes[y],
        grid.crs,
        crs,
        boxes,
        "_target",
        box_sides(crs),
        "_spacing",
    )
    cells = (
        _compute_area_means(grid, weights)
        .where(has_weight(variables))
        .withColumnsRenamed({"square_x": x, "square_y": y})
    )
    return grid.with_frame(
        cells.select(
            "_target._filter", *quote_all([*grid.columns_without(), *variables])
        ),
        crs=crs,
    )


def _compute_area_means(grid: Dataset, weights: DataFrame) -> DataFrame:
    time_expr = quote(grid.column("t")) if grid.has("t") else "NULL"
    in_time_range = (
        f"({time_expr} < _target._from OR {time_expr} > _target._to) IS NOT TRUE"
    )
    join_keys = [grid.column("x"), grid.column("y")]
    group_cols = grid.columns_without("x", "y")
    return compute_weighted_means(
        grid.frame,
        weights,
        join_keys,
        group_cols,
        grid.numeric_variables,
        in_time_range,
    )
