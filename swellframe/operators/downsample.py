"""Spatial downsampling: block means for grids, one representative row per cell for points."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from swellframe.functions.positions import east_longitude, usable_position
from swellframe.functions.sql import literal, quote, quote_all
from swellframe.operators.aggregate import grouped, means
from swellframe.operators.axes import Axis


def coarsen(
    grid: DataFrame,
    block_coords: Sequence[str],
    other_coords: Sequence[str],
    variables: Sequence[str],
    resolution: float | Sequence[str],
) -> DataFrame:
    """Average each variable over blocks, adding the cell count as ``n_cells``.

    ``block_coords`` are snapped to the block's lower corner, a multiple of ``resolution``. Empty blocks are omitted.
    The resolution may also be one SQL expression per coordinate; where it is null, the coordinate is unchanged.
    """
    block_sizes = (
        resolution
        if isinstance(resolution, Sequence)
        else [literal(float(resolution))] * len(block_coords)
    )
    corner_exprs = {
        name: f"coalesce(floor({quote(name)} / {size}) * {size}, {quote(name)})"
        for name, size in zip(block_coords, block_sizes)
    }
    group_keys = {name: quote(name) for name in other_coords} | corner_exprs
    return grouped(grid, group_keys, {"n_cells": "count(1)"} | means(grid, variables))


def get_axes_finer_than(resolution: float, axes: Iterable[Axis]) -> list[str]:
    """Return the names of axes finer than ``resolution``. Coarsening any other would only shift its coordinates."""
    return [axis.name for axis in axes if 0 < axis.step < resolution]


def thin_points(
    df: DataFrame,
    x: str,
    y: str,
    resolution: float | str,
    row_id: str | None = None,
    geographic: bool = True,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep one unmodified row per occupied cell, adding the cell's ``cell_x``, ``cell_y`` and ``n_rows``.

    Selects the row with the lowest ``row_id`` (rows sharing an ID must be exact duplicates), or the lexicographically
    smallest row if none is given. Either way, the result is independent of input order and partitioning. Each
    combination of ``group_cols`` is thinned separately and may have its own ``resolution``, given as SQL.
    """
    cell_size = (
        resolution if isinstance(resolution, str) else literal(float(resolution))
    )
    x_expr = east_longitude(quote(x)) if geographic else quote(x)
    group_keys = {
        "cell_x": f"floor({x_expr} / {cell_size})",
        "cell_y": f"floor({quote(y)} / {cell_size})",
    }
    group_keys |= {f"_apart{n}": quote(name) for n, name in enumerate(group_cols)}
    if row_id is None:
        agg_exprs = {
            name: f"min(struct({', '.join(quote_all(df.columns))})).{quote(name)}"
            for name in df.columns
        }
    else:
        agg_exprs = {
            name: f"min_by({quote(name)}, {quote(row_id)})" for name in df.columns
        }
    return grouped(
        df.where(usable_position(quote(x), quote(y), geographic)),
        group_keys,
        {"n_rows": "count(1)"} | agg_exprs,
    )
