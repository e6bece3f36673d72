"""Conversion between long-format tables and the dense, fixed-shape chunks that array libraries use to store grids."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from swellframe.functions.sql import quote, quote_all
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis, with_indices
from swellframe.operators.columns import nan_to_null_exprs
from swellframe.operators.joins import weighed


def row_major_strides(shape: Sequence[int]) -> list[int]:
    """Return the stride of each dimension, in elements, with the last dimension varying fastest."""
    return [math.prod(shape[dim + 1 :]) for dim in range(len(shape))]


def to_dense_blocks(
    cells: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    offset: str,
    size: int,
    values: Mapping[str, str],
) -> DataFrame:
    """Group cells into blocks, collecting each of ``values`` into an array of length ``size``; absent cells are null.

    ``offset`` is the SQL expression for a cell's index within its block, so no group has more than ``size`` cells.
    """
    fields = ", ".join(
        [
            f"int({offset}) AS at",
            *(f"{value} AS v{i}" for i, value in enumerate(values.values())),
        ]
    )
    blocks = grouped(cells, keys, {"_cells": f"collect_list(struct({fields}))"})
    # array_union appends the missing offsets, arrays_zip pads their values with nulls, and sort_array orders by offset.
    arrays = [
        f"array_union(_cells.at, sequence(0, {size - 1}))",
        *(f"_cells.v{i}" for i in range(len(values))),
    ]
    dense_blocks = blocks.selectExpr(
        *quote_all(keys), f"sort_array(arrays_zip({', '.join(arrays)})) AS _cells"
    )
    return dense_blocks.selectExpr(
        *quote_all(keys),
        *(f"_cells.v{i} AS {quote(name)}" for i, name in enumerate(values)),
    )


def to_chunks(
    grid: DataFrame, axes: Sequence[Axis], variable: str, chunk_shape: Sequence[int]
) -> DataFrame:
    """Return one row per chunk with any cells: ``chunk_key`` (e.g. ``2.0.5``), ``n_values`` and the variable's array.

    The array always has the full chunk size, with nulls for missing values, absent cells and padding past an axis's end.
    """
    value = nan_to_null_exprs(grid, [variable])[variable]
    dimensions = list(enumerate(zip(chunk_shape, row_major_strides(chunk_shape))))
    chunk_indices = {
        f"_chunk{dim}": f"_i{dim} DIV {length}" for dim, (length, _) in dimensions
    }
    offset = " + ".join(
        f"_i{dim} % {length} * {stride}" for dim, (length, stride) in dimensions
    )
    chunks = to_dense_blocks(
        with_indices(grid, axes),
        chunk_indices,
        offset,
        math.prod(chunk_shape),
        {variable: value},
    )
    key_expr = f"concat_ws('.', {', '.join(chunk_indices)}) AS chunk_key"
    values_col = quote(variable)
    return chunks.selectExpr(
        key_expr, f"size(array_compact({values_col})) AS n_values", values_col
    )


def from_chunks(
    chunks: DataFrame,
    axes: Sequence[DataFrame],
    variable: str,
    chunk_shape: Sequence[int],
) -> DataFrame:
    """Explode chunks into one row per non-null element. Each of ``axes`` has ``index`` and a coordinate column."""
    elements = chunks.selectExpr(
        "split(chunk_key, '[.]') AS _key",
        f"posexplode({quote(variable)}) AS (_at, _value)",
    )
    cells = elements.where("_value IS NOT NULL")
    for dim, (axis, length, stride) in enumerate(
        zip(axes, chunk_shape, row_major_strides(chunk_shape))
    ):
        index_expr = (
            f"int(_key[{dim}]) * {length} + int(_at DIV {stride} % {length}) AS index"
        )
        cells = (
            cells.selectExpr("*", index_expr).join(weighed(axis), "index").drop("index")
        )
    return cells.selectExpr(
        *(quote(axis.columns[1]) for axis in axes), f"_value AS {quote(variable)}"
    )
