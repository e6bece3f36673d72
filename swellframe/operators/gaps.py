"""Fill gaps in a grid from neighbouring cells so that points near land can be interpolated."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.functions.sql import quote, quote_all
from swellframe.operators.axes import read_axes, with_indices
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)


def fill_gaps(
    grid: DataFrame,
    x: str,
    y: str,
    other_coords: Sequence[str],
    variable: str,
    passes: int,
    tile_side: int = 256,
) -> DataFrame:
    """Fill missing cells from up to four neighbours in x and y, advancing one cell per pass.

    Each pass sets missing cells to the mean of their non-missing neighbours. Cells with no row are neither read nor
    filled. ``fill_round`` is 0 for original values, the pass number for filled cells, and null otherwise.

    Values propagate one cell per pass, so a tile with a halo of ``passes`` cells can be processed independently. All
    passes therefore share a single shuffle, and no task holds more than one tile.
    """
    coordinates = [*other_coords, y, x]
    axes = read_axes(grid, [y, x])
    cells_df = grid.selectExpr(
        *quote_all(coordinates), f"double({quote(variable)}) AS {quote(variable)}"
    )
    schema = cells_df.selectExpr("*", "int(NULL) AS fill_round").schema
    cells_df = with_indices(cells_df, [axes[y], axes[x]])
    for n, axis in enumerate([axes[y], axes[x]]):
        halo_start = f"greatest(_i{n} - {passes}, 0)"
        halo_end = f"least(_i{n} + {passes}, {axis.size - 1})"
        cells_df = cells_df.selectExpr(
            "*",
            f"explode(sequence({halo_start} DIV {tile_side}, {halo_end} DIV {tile_side})) AS _tile{n}",
        )
    cells_df = cells_df.selectExpr(
        "*", f"_i0 DIV {tile_side} = _tile0 AND _i1 DIV {tile_side} = _tile1 AS _is_own"
    )

    def fill_tile(tile: pa.Table) -> pa.Table:
        values, fill_rounds = _fill_from_neighbours(
            tile["_i0"].to_numpy(),
            tile["_i1"].to_numpy(),
            tile[variable].to_numpy(),
            passes,
        )
        results = [
            pa.array(column, mask=np.isnan(values)) for column in (values, fill_rounds)
        ]
        return pa.table(
            [*tile.select(coordinates).columns, *results], names=schema.names
        ).filter(tile["_is_own"])

    return cells_df.groupBy(*quote_all(other_coords), "_tile0", "_tile1").applyInArrow(
        fill_tile, schema
    )


def _fill_from_neighbours(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows - rows.min() + 1
    columns = columns - columns.min() + 1
    field = np.full((rows.max() + 2, columns.max() + 2), np.nan)
    field[rows, columns] = values
    fill_rounds = np.zeros(len(values), dtype=np.int32)
    for pass_number in range(1, passes + 1):
        gap_indices = np.flatnonzero(np.isnan(field[rows, columns]))
        r, c = rows[gap_indices], columns[gap_indices]
        neighbours = np.stack(
            [field[r - 1, c], field[r + 1, c], field[r, c - 1], field[r, c + 1]]
        )
        is_fillable = ~np.isnan(neighbours).all(axis=0)
        if not is_fillable.any():
            break
        field[r[is_fillable], c[is_fillable]] = np.nanmean(
            neighbours[:, is_fillable], axis=0
        )
        fill_rounds[gap_indices[is_fillable]] = pass_number
    return field[rows, columns], fill_rounds
