"""Grid interpolation at points and along tracks.

The same rules apply to every axis. ``linear`` interpolates between the two enclosing axis values, uses only the
matching value on an exact match, and returns null outside the axis or if a required cell is absent or has a missing
value; weights are never renormalised. ``nearest`` takes the closest axis value at any distance, the lower one on a
tie. Axes do not wrap. Non-numeric variables cannot be interpolated, so they take the value of the nearest node.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from swellframe.functions.sql import (
    all_of,
    pushdown_barrier,
    quote,
    quote_all,
    in_range,
)
from swellframe.functions.times import as_number
from swellframe.functions.values import present
from swellframe.limits import BROADCAST_BYTES
from swellframe.operators.aggregate import repartition_for_aggregation, grouped
from swellframe.operators.axes import Axis, read_axes
from swellframe.operators.chunks import to_dense_blocks, row_major_strides
from swellframe.operators.columns import is_numeric, named, nan_to_null_exprs
from swellframe.operators.joins import (
    fixed_row_bytes,
    row_bytes_expr,
    with_join_hint,
    union_all,
)
from swellframe.session import run_concurrently

# Approximate number of cells per block: large enough to keep the overlap with neighbouring blocks small.
_BLOCK_CELLS = 1024


@dataclass(frozen=True)
class SampleCoordinate:
    """A SQL expression for each point's position along the grid column ``coordinate``, and its interpolation method."""

    coordinate: str
    value: str
    method: str = "linear"

    def known_value(self, axis_type: str) -> str:
        """Return the position expression with NaN replaced by null."""
        return self.value if axis_type == "timestamp_ntz" else present(self.value)


def sample_grid(
    grid: DataFrame,
    points: DataFrame,
    coords: Sequence[SampleCoordinate],
    variables: Sequence[str],
    across: Sequence[str] = (),
    axes: Mapping[str, Axis] | None = None,
    many_points: bool = False,
) -> DataFrame:
    """Sample the grid's ``variables`` at each point, once for every combination of the axes in ``across``.

    ``coords`` and ``across`` together name all coordinates of the grid. All points, including duplicates, keep their
    columns and gain ``grid_<coordinate>`` for each axis sampled with ``nearest``.

    Statistics on the points are collected first. Their extent is pushed down to the scan, and if they are small
    enough, their nodes are broadcast and the grid is never shuffled. Otherwise the grid is packed into small dense
    blocks, and each point is joined to the one block that contains all its cells. Set ``many_points`` to skip
    collecting statistics for a large table.
    """
    axes, stats = run_concurrently(
        grid.sparkSession,
        lambda: axes
        or read_axes(grid, [*(coord.coordinate for coord in coords), *across]),
        lambda: (
            None
            if many_points
            else _collect_point_stats(points, coords, dict(grid.dtypes))
        ),
    )
    can_interpolate = {name: is_numeric(grid, name) for name in variables}
    sampler = _GridSampler(
        coords,
        [axes[coord.coordinate] for coord in coords],
        [axes[name] for name in across],
        can_interpolate,
    )
    if stats is not None:
        grid = grid.where(
            all_of(
                _enclosing_range_condition(axis, *bounds)
                for axis, bounds in zip(sampler.axes, stats.extents)
            )
        )
    cells = sampler.cells(grid)
    located = sampler.locate(points)
    if stats is not None and stats.point_bytes * 2 ** len(
        sampler.linear
    ) <= BROADCAST_BYTES.of(grid):
        return sampler.by_broadcast_nodes(cells, located, stats.n_points)
    return sampler.by_bricks(cells, located)


def _collect_point_stats(
    points: DataFrame, coords: Sequence[SampleCoordinate], dtypes: Mapping[str, str]
) -> Row:
    """Collect ``n_points``, ``point_bytes`` (at one corner per point) and ``extents`` (min and max on each axis)."""
    values = (coord.known_value(dtypes[coord.coordinate]) for coord in coords)
    return points.selectExpr(
        "count(1) AS n_points",
        f"coalesce(sum({row_bytes_expr(points)} + {16 * (len(coords) + 1)}), 0) AS point_bytes",
        f"struct({', '.join(f'array(min({value}), max({value}))' for value in values)}) AS extents",
    ).first()


def _enclosing_range_condition(axis: Axis, low: Any, high: Any) -> str:
    """Build a predicate for the cells between the axis values that enclose the range ``low`` to ``high``."""
    if low is None:
        return "FALSE"
    axis_values = axis.around([low, high])
    lower_bound = max((value for value in axis_values if value <= low), default=None)
    return in_range(
        quote(axis.name),
        lower_bound,
        min((value for value in axis_values if value >= high), default=None),
    )


def nearest_node(column: str, axis: Axis) -> str:
    """Return SQL for the axis value nearest to a column that `Axis.locate` has located under its own name."""
    return f"IF({_is_upper_nearer(column, axis)}, {column}_upper, {column}_lower)"


def fraction_of_step(column: str, axis: Axis) -> str:
    """Return SQL for a located column's fractional position between its enclosing nodes; null outside the axis."""
    position, lower, upper = (
        as_number(column + suffix, axis.data_type)
        for suffix in ("", "_lower", "_upper")
    )
    return f"IF({column} = {column}_lower, 0D, ({position} - {lower}) / ({upper} - {lower}))"


def _is_upper_nearer(column: str, axis: Axis) -> str:
    position, lower, upper = (
        as_number(column + suffix, axis.data_type)
        for suffix in ("", "_lower", "_upper")
    )
    return f"({column}_lower IS NULL OR {upper} - {position} < {position} - {lower})"


class _GridSampler:
    """Builds the query plan for one `sample_grid` call.

    Along axis ``n``, a cell's position is ``_node<n>``. A point is interpolated between the axis value ``_base<n>``,
    at index ``_i<n>``, and the next value ``_next<n>``, which has weight ``_share<n>``. The ``blends`` attribute maps
    each variable to whether it can be interpolated.
    """

    def __init__(
        self,
        coords: Sequence[SampleCoordinate],
        axes: Sequence[Axis],
        across: Sequence[Axis],
        can_interpolate: Mapping[str, bool],
    ):
        self.at = coords
        self.axes = axes
        self.across = across
        self.variables = list(can_interpolate)
        self.blends = can_interpolate
        self.numbers = range(len(coords))
        self.linear = [n for n in self.numbers if coords[n].method != "nearest"]
        self.free = quote_all(axis.name for axis in across)
        self.values = [f"_value{n}" for n in range(len(can_interpolate))]
        self.working = {
            f"{name}{n}"
            for name in ("_base", "_next", "_share", "_i")
            for n in self.numbers
        }

    def cells(self, grid: DataFrame) -> DataFrame:
        nodes = {f"_node{n}": quote(self.axes[n].name) for n in self.numbers}
        values = dict(
            zip(self.values, nan_to_null_exprs(grid, self.variables).values())
        )
        return grid.selectExpr(*self.free, *named(nodes | values))

    def locate(self, points: DataFrame) -> DataFrame:
        df, new_columns = points, {}
        for n, (coord, axis) in enumerate(zip(self.at, self.axes)):
            column = f"_at{n}"
            position = coord.known_value(axis.data_type)
            df = axis.locate(
                df.selectExpr("*", f"{position} AS {column}"), column, column
            )
            base = f"{column}_lower"
            index = f"{column}_index"
            fraction = fraction_of_step(column, axis)
            if n not in self.linear:
                base = nearest_node(column, axis)
                index = f"{index} + IF({_is_upper_nearer(column, axis)}, 1, 0)"
                fraction = "0D"
                new_columns[f"grid_{axis.name}"] = base
            new_columns |= {
                f"_base{n}": base,
                f"_next{n}": f"{column}_upper",
                f"_share{n}": fraction,
                f"_i{n}": index,
            }
        return df.selectExpr(*quote_all(points.columns), *named(new_columns))

    def by_broadcast_nodes(
        self, cells: DataFrame, located: DataFrame, n_points: int
    ) -> DataFrame:
        """Broadcast-join each point's corners to the cells, and sum the weighted values where no corner is missing."""
        point_columns = self._own_columns(located)
        corners = located
        for n in self.numbers:
            weighted_nodes = f"arrays_zip(array(_base{n}, _next{n}), array(1 - _share{n}, _share{n}))"
            required_nodes = f"slice({weighted_nodes}, 1, 1 + int(_share{n} > 0))"
            corners = corners.selectExpr(
                "*", f"inline({required_nodes}) AS (_node{n}, _weight{n})"
            )
        join_keys = [f"_node{n}" for n in self.numbers]
        weight = " * ".join(f"_weight{n}" for n in self.numbers)
        n_corners = " * ".join(f"(1 + int(_share{n} > 0))" for n in self.numbers)
        is_nearest = all_of(
            f"_node{n} = IF(_share{n} > 0.5, _next{n}, _base{n})" for n in self.linear
        )
        corner_columns = {
            "_weight": weight,
            "_n_corners": n_corners,
            "_is_nearest": is_nearest,
        }
        corners = corners.selectExpr(
            *quote_all(point_columns), *join_keys, *named(corner_columns)
        )

        placeholder_rows = self._spread(located.selectExpr(*quote_all(point_columns)))
        combined = union_all(
            [cells.join(corners.hint("broadcast"), join_keys), placeholder_rows]
        )
        # Duplicate points fall into one group, which has a placeholder row with a null weight for each of them.
        n_copies = "count_if(_weight IS NULL)"
        linear_template = (
            "IF(count({0}) = max(_n_corners) * {1}, sum({0} * _weight) / {1}, NULL)"
        )
        nearest_template = "max(IF(_is_nearest, {0}, NULL))"
        aggregates = {
            name: (
                linear_template
                if self.linear and self.blends[name]
                else nearest_template
            ).format(value, n_copies)
            for name, value in zip(self.variables, self.values)
        }
        group_keys = [*point_columns, *(axis.name for axis in self.across)]
        n_results = n_points * math.prod(axis.size for axis in self.across)
        aggregated = grouped(
            repartition_for_aggregation(combined, group_keys, n_results),
            group_keys,
            aggregates | {"_copies": n_copies},
        )
        return aggregated.selectExpr(
            "*", "explode(array_repeat(TRUE, int(_copies))) AS _copy"
        ).drop("_copies", "_copy")

    def by_bricks(self, cells: DataFrame, located: DataFrame) -> DataFrame:
        """Join each point to one dense block and look up its corners there. Neighbouring blocks overlap by one cell.

        No aggregation follows the join, so adaptive query execution can split the points of a skewed block.
        """
        max_side = round(_BLOCK_CELLS ** (1 / max(len(self.linear), 1))) - 1
        sides = {n: max(min(max_side, self.axes[n].size), 1) for n in self.linear}
        strides = dict(
            zip(sides, row_major_strides([side + 1 for side in sides.values()]))
        )
        cell_counts = [axis.size for axis in [*self.axes, *self.across]]
        for n, side in sides.items():
            cell_counts[n] = math.ceil(cell_counts[n] / side) * (side + 1)
        cell_bytes = (
            1 + 9 * len(self.values) if sides else fixed_row_bytes(len(cells.columns))
        )
        blocks = with_join_hint(
            self._bricks(cells, sides, strides) if sides else cells,
            math.prod(cell_counts) * cell_bytes,
        )

        join_keys = {
            f"_node{n}": f"_i{n} DIV {sides[n]}" if n in sides else f"_base{n}"
            for n in self.numbers
        }
        # On an exact match the step is 0, so the next cell is not read.
        offsets = {f"_step{n}": f"IF(_share{n} = 0, 0, {strides[n]})" for n in sides}
        offsets["_first"] = (
            " + ".join(f"_i{n} % {sides[n]} * {strides[n]}" for n in sides) or "0"
        )
        probes = self._spread(located.selectExpr("*", *named(join_keys | offsets)))
        joined = probes.join(
            blocks, [*join_keys, *(axis.name for axis in self.across)], "left"
        )
        results = {
            name: self._from_brick(name, v) if sides else v
            for name, v in zip(self.variables, self.values)
        }
        return joined.selectExpr(
            *quote_all(self._own_columns(located)),
            *self.free,
            pushdown_barrier(**results),
        )

    def _from_brick(self, variable: str, array_column: str) -> str:
        if self.blends[variable]:
            return _interpolate_block(array_column, "_first", self.linear)
        return f"get({array_column}, _first + {' + '.join(f'int(_share{n} > 0.5) * _step{n}' for n in self.linear)})"

    def _bricks(
        self, cells: DataFrame, sides: Mapping[int, int], strides: Mapping[int, int]
    ) -> DataFrame:
        """Return one row per block, indexed by ``_node<n>`` along the interpolated axes, with an array per variable."""
        for n, side in sides.items():
            cells = (
                self.axes[n].locate(cells, f"_node{n}", f"_cell{n}").drop(f"_node{n}")
            )
            block_indices = f"sequence(greatest(_cell{n}_index - 1, 0) DIV {side}, _cell{n}_index DIV {side})"
            cells = cells.selectExpr("*", f"explode({block_indices}) AS _node{n}")
        offset = " + ".join(
            f"(_cell{n}_index - _node{n} * {sides[n]}) * {strides[n]}" for n in sides
        )
        block_keys = [
            *(f"_node{n}" for n in self.numbers),
            *(axis.name for axis in self.across),
        ]
        block_size = math.prod(side + 1 for side in sides.values())
        return to_dense_blocks(
            cells,
            block_keys,
            offset,
            block_size,
            {column: column for column in self.values},
        )

    def _own_columns(self, located: DataFrame) -> list[str]:
        return [name for name in located.columns if name not in self.working]

    def _spread(self, df: DataFrame) -> DataFrame:
        for axis in self.across:
            df = axis.spread(df)
        return df


def _interpolate_block(array_column: str, offset: str, axes: Sequence[int]) -> str:
    """Return SQL that interpolates between a block's element at ``offset`` and its neighbours along ``axes``."""
    if not axes:
        return f"get({array_column}, {offset})"
    n, *rest = axes
    lower = _interpolate_block(array_column, offset, rest)
    upper = _interpolate_block(array_column, f"{offset} + _step{n}", rest)
    return f"({lower} * (1 - _share{n}) + IF(_share{n} = 0, 0D, {upper} * _share{n}))"
