"""Interpolate entire grid fields at requested times or levels, with the same semantics as `interpolate`."""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from swellframe.functions.sql import constant, literal, is_in, quote, quote_all
from swellframe.functions.values import blend, nearer
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis, read_axes, to_number
from swellframe.operators.columns import is_numeric, named, nan_to_null_exprs
from swellframe.operators.joins import union_all

# Use one aggregate per value (fastest) up to this many selected values per grid column; above it, collect into a map.
_MAX_SEPARATE_SELECTIONS = 48


def interpolate_grid_at_values(
    grid: DataFrame,
    coordinate: str,
    targets: Sequence[Any],
    other_coords: Sequence[str],
    variables: Sequence[str],
    method: str = "linear",
    index_col: str = "target_no",
    axis: Axis | None = None,
) -> DataFrame:
    """Interpolate entire grid fields at the given values of one coordinate, such as times or depths.

    Returns one row per target and combination of ``other_coords`` present in the grid. ``index_col`` holds the index
    into ``targets``; ``nearest`` also returns the matched axis value as ``grid_<coordinate>``. Variables are read only
    at the required axis values; for all other cells, only the coordinates are read.
    """
    axis = axis or read_axes(grid, [coordinate])[coordinate]
    axis_values = axis.around([target for target in targets if target is not None])
    brackets = [
        _find_bracket(axis_values, target, method) | {"n": n, "target": target}
        for n, target in enumerate(targets)
    ]
    required_values = sorted(
        {bracket[bound] for bracket in brackets for bound in ("lower", "upper")}
        - {None}
    )
    column = quote(coordinate)
    axis_type = axis.data_type
    value_exprs = list(nan_to_null_exprs(grid, variables).values())

    if 0 < len(required_values) * len(value_exprs) <= _MAX_SEPARATE_SELECTIONS:
        map_exprs = [
            "map("
            + ", ".join(
                f"{key}, max(IF({column} = {key}, {value}, NULL))"
                for key in map(literal, required_values)
            )
            + ")"
            for value in value_exprs
        ]
    else:
        filter_clause = f"FILTER (WHERE {is_in(column, required_values)})"
        map_exprs = [
            f"map_from_entries(collect_list(struct({column}, {value})) {filter_clause})"
            for value in value_exprs
        ]
    cells_df = grid.where(is_in(column, required_values)).selectExpr(
        *quote_all([*other_coords, coordinate, *variables])
    )
    cells_df = union_all([cells_df, grid.selectExpr(*quote_all(other_coords))])
    value_maps_df = grouped(
        cells_df,
        other_coords,
        {f"_picked{n}": map_expr for n, map_expr in enumerate(map_exprs)},
    )

    def build_result_expr(n: int) -> str:
        lower, upper = (
            f"try_element_at(_picked{n}, _step.{bound})" for bound in ("lower", "upper")
        )
        interpolate = blend if is_numeric(grid, variables[n]) else nearer
        return (
            lower
            if method == "nearest"
            else interpolate(lower, upper, "_step.fraction")
        )

    brackets_expr = constant(
        brackets,
        f"array<struct<n:int,target:{_target_type(axis_type)},lower:{axis_type},upper:{axis_type},fraction:double>>",
    )
    label_exprs = {index_col: "_step.n", coordinate: "_step.target"}
    if method == "nearest":
        label_exprs[f"grid_{coordinate}"] = "_step.lower"
    result_exprs = {name: build_result_expr(n) for n, name in enumerate(variables)}
    return value_maps_df.selectExpr(
        "*", f"explode({brackets_expr}) AS _step"
    ).selectExpr(*quote_all(other_coords), *named(label_exprs | result_exprs))


def _target_type(axis_type: str) -> str:
    return axis_type if axis_type == "timestamp_ntz" else "double"


def _find_bracket(
    axis_values: Sequence[Any], target: Any, method: str
) -> dict[str, Any]:
    """Return the axis values used to interpolate a target and its fractional distance from lower to upper."""
    empty_bracket = {"lower": None, "upper": None, "fraction": 0.0}
    if not axis_values or target is None or math.isnan(to_number(target)):
        return empty_bracket
    upper_index = bisect.bisect_right(axis_values, target)
    neighbours = axis_values[max(upper_index - 1, 0) : upper_index + 1]
    distances = [abs(to_number(target) - to_number(value)) for value in neighbours]
    if method == "nearest" or distances[0] == 0:
        return empty_bracket | {"lower": neighbours[distances.index(min(distances))]}
    if len(neighbours) < 2:
        return empty_bracket
    return {
        "lower": neighbours[0],
        "upper": neighbours[1],
        "fraction": distances[0] / sum(distances),
    }
