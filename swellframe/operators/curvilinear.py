"""Sample a curvilinear grid, whose nodes are indexed by i and j and each have their own coordinates.

Four neighbouring nodes form a quadrilateral with straight edges. A spatial index finds the quadrilateral containing a
position, and the bilinear map from the unit square to that quadrilateral is inverted to get the corner weights. This
runs once per distinct position, regardless of how many times and levels are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swellframe.functions.positions import usable_position
from swellframe.functions.sql import pushdown_barrier, literal, quote, quote_all
from swellframe.model.geometry import FULL_TURN
from swellframe.operators.aggregate import grouped
from swellframe.operators.box_index import BoxIndex, bounding_box
from swellframe.operators.columns import named, nan_to_null_exprs, with_columns
from swellframe.operators.joins import fixed_row_bytes, weighed

# Corner n of a quadrilateral is offset by n % 2 nodes along i and n // 2 along j.
_CORNERS = range(4)

# Rounding tolerance for positions on an edge that fall just outside the unit square.
_TOLERANCE = 1e-12

_Vector = tuple[str, str]


@dataclass(frozen=True)
class Mesh:
    """Column names of a curvilinear grid. If ``geographic``, edges take the shorter way around the globe."""

    i: str
    j: str
    x: str
    y: str
    geographic: bool = True


def sample_mesh(
    grid: DataFrame,
    mesh: Mesh,
    points: DataFrame,
    position_cols: tuple[str, str],
    variables: Sequence[str],
    across: Sequence[str] = (),
    method: str = "linear",
) -> DataFrame:
    """Sample ``variables`` at each distinct position in ``position_cols``, per combination of ``across``.

    Positions outside the grid are dropped. ``linear`` interpolates the four corners, yielding null if any is absent or
    missing; ``nearest`` uses the highest-weight corner. A row with a null in ``across`` only defines a node's position.
    """
    return sample_located_points(
        grid,
        mesh,
        locate(grid, mesh, points, position_cols),
        position_cols,
        variables,
        across,
        method,
    )


def locate(
    grid: DataFrame, mesh: Mesh, points: DataFrame, position_cols: tuple[str, str]
) -> DataFrame:
    """Find the i and j of the quadrilateral containing each distinct position inside the grid.

    ``i_share`` and ``j_share`` are the position's fractional offsets within it. If two quadrilaterals contain the
    position, the one with the lower indices is returned. Quadrilaterals with an invalid corner position are ignored.
    """
    index = BoxIndex(
        _build_quadrilaterals(grid, mesh),
        "_box",
        str(fixed_row_bytes(22)),
        geographic=mesh.geographic,
    )
    matches_df = _with_bilinear_coordinates(
        index.join_points(grouped(points, position_cols, {}), *position_cols),
        "_local_x",
        quote(position_cols[1]),
    )
    fields = {mesh.i: "_i", mesh.j: "_j", "i_share": "_s", "j_share": "_t"}
    return grouped(
        matches_df,
        position_cols,
        {
            name: f"min(struct(_i, _j, _s, _t)).{field}"
            for name, field in fields.items()
        },
    )


def sample_located_points(
    grid: DataFrame,
    mesh: Mesh,
    located_df: DataFrame,
    position_cols: tuple[str, str],
    variables: Sequence[str],
    across: Sequence[str] = (),
    method: str = "linear",
) -> DataFrame:
    """Sample like `sample_mesh` using the output of `locate`, which can be reused for all data on the same mesh."""
    if method == "nearest":
        located_df = located_df.selectExpr(
            "*", "int(i_share > 0.5) + 2 * int(j_share > 0.5) AS _corner"
        )
    else:
        located_df = located_df.selectExpr("*", "explode(sequence(0, 3)) AS _corner")
    corners_df = located_df.selectExpr(
        *quote_all(position_cols),
        f"{quote(mesh.i)} + _corner % 2 AS _i",
        f"{quote(mesh.j)} + _corner DIV 2 AS _j",
        "IF(_corner % 2 = 0, 1 - i_share, i_share) * IF(_corner < 2, 1 - j_share, j_share) AS _weight",
    )
    join_keys = {"_i": quote(mesh.i), "_j": quote(mesh.j)}
    cells_df = grid.selectExpr(
        *quote_all(across), *named(join_keys | nan_to_null_exprs(grid, variables))
    )
    agg_template = (
        "max({0})"
        if method == "nearest"
        else "IF(count({0}) = 4, sum({0} * _weight), NULL)"
    )
    joined_df = cells_df.join(weighed(corners_df), list(join_keys))
    return grouped(
        joined_df,
        [*position_cols, *across],
        {name: agg_template.format(quote(name)) for name in variables},
    )


def _build_quadrilaterals(grid: DataFrame, mesh: Mesh) -> DataFrame:
    """Return one row per quadrilateral: ``_i``, ``_j``, corners ``_x<n>`` and ``_y<n>``, and bounding box ``_box``."""
    i, j, x, y = quote_all([mesh.i, mesh.j, mesh.x, mesh.y])
    valid_df = grid.where(usable_position(x, y, mesh.geographic))
    nodes_df = grouped(
        valid_df,
        [mesh.i, mesh.j],
        {"_x": f"double(min({x}))", "_y": f"double(min({y}))"},
    )
    corner_aggs = {
        f"_{axis}{n}": f"max(IF(_n = {n}, _{axis}, NULL))"
        for n in _CORNERS
        for axis in "xy"
    }
    group_keys = {"_i": f"{i} - _n % 2", "_j": f"{j} - int(_n DIV 2)"}
    quads_df = grouped(
        nodes_df.selectExpr("*", "explode(sequence(0, 3)) AS _n"),
        group_keys,
        corner_aggs,
    ).dropna()
    if mesh.geographic:
        unwrapped_lons = {
            f"_x{n}": f"_x{n} + rint((_x0 - _x{n}) / {FULL_TURN}D) * {FULL_TURN}D"
            for n in _CORNERS[1:]
        }
        quads_df = with_columns(quads_df, unwrapped_lons)
    return quads_df.selectExpr(
        "*", f"{bounding_box([(f'_x{n}', f'_y{n}') for n in _CORNERS])} AS _box"
    )


def _with_bilinear_coordinates(candidates_df: DataFrame, x: str, y: str) -> DataFrame:
    """Keep candidates whose quadrilateral contains the position, adding its bilinear coordinates ``_s`` and ``_t``.

    With h = s e + t f + s t g as the offset from the first corner, t solves a quadratic, in a form that stays exact for
    parallelograms. For a concave quadrilateral, the map folds over an exterior region where both roots are in range.
    """
    vectors = {}
    for axis, position in (("x", x), ("y", y)):
        a, b, c, d = (f"_{axis}{n}" for n in _CORNERS)
        vectors |= {
            f"_e{axis}": f"{b} - {a}",
            f"_f{axis}": f"{c} - {a}",
            f"_g{axis}": f"({d} - {c}) - ({b} - {a})",
        }
        vectors[f"_h{axis}"] = f"{position} - {a}"
    e, f, g, h = ((f"_{name}x", f"_{name}y") for name in "efgh")
    coeff_a = _cross(g, f)
    coeff_b = f"({_cross(e, f)} + {_cross(h, g)})"
    coeff_c = _cross(h, e)
    half_sum = f"-({coeff_b} + IF({coeff_b} < 0, -1, 1) * sqrt({coeff_b} * {coeff_b} - 4 * {coeff_a} * {coeff_c})) / 2"
    roots = pushdown_barrier(
        _t0=f"try_divide({coeff_c}, {half_sum})",
        _t1=f"try_divide({half_sum}, {coeff_a})",
    )

    def solve_for_s(t: str) -> str:
        offset = [f"({h[n]} - {t} * {f[n]})" for n in (0, 1)]
        direction = [f"({e[n]} + {t} * {g[n]})" for n in (0, 1)]
        return f"try_divide({_dot(offset, direction)}, {_dot(direction, direction)})"

    solved_df = candidates_df.selectExpr("*", pushdown_barrier(**vectors)).selectExpr(
        "*", roots
    )
    solved_df = solved_df.selectExpr(
        "*", pushdown_barrier(_s0=solve_for_s("_t0"), _s1=solve_for_s("_t1"))
    )
    max_offset = literal(0.5 + _TOLERANCE)
    root0_in_range, root1_in_range = (
        f"((abs(_s{n} - 0.5) <= {max_offset} AND abs(_t{n} - 0.5) <= {max_offset}) IS TRUE)"
        for n in (0, 1)
    )
    coordinate_exprs = (
        f"IF({root0_in_range}, _s0, _s1) AS _s",
        f"IF({root0_in_range}, _t0, _t1) AS _t",
    )
    on_edge = f"greatest(abs(_s0 - 0.5), abs(_t0 - 0.5), abs(_s1 - 0.5), abs(_t1 - 0.5)) >= {literal(0.5 - _TOLERANCE)}"
    return solved_df.where(
        f"{root0_in_range} != {root1_in_range} OR {root0_in_range} AND {on_edge}"
    ).selectExpr("*", *coordinate_exprs)


def _cross(u: _Vector, v: _Vector) -> str:
    return f"({u[0]} * {v[1]} - {u[1]} * {v[0]})"


def _dot(u: Sequence[str], v: Sequence[str]) -> str:
    return f"({u[0]} * {v[0]} + {u[1]} * {v[1]})"
