"""Connected-component labelling of grid cells, to find regions such as storms that move through space and time.

Tiles of bounded size are labelled independently. Only the edges between components in neighbouring tiles then remain
to be resolved, so the run time does not depend on the size or length of a region.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.functions.sql import any_of, quote, quote_all
from swellframe.limits import LINKS_PER_TASK
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import read_axes, with_indices
from swellframe.operators.columns import nan_to_null_exprs
from swellframe.operators.joins import join_summary
from swellframe.session import (
    checkpoint_frame,
    measured,
    register_pickle_by_value,
    written,
)

register_pickle_by_value(__name__)


def find_regions_above(
    grid: DataFrame,
    coordinates: Sequence[str],
    variable: str,
    threshold: float,
    tile_side: int = 64,
) -> DataFrame:
    """Return one row per connected region of cells in which ``variable`` is at least ``threshold``.

    Cells are adjacent if their indices differ by one on one axis and match on the others. ``first_<coordinate>`` is
    the region's first cell when ordered by ``coordinates``, and ``last_<coordinate>`` is its maximum along each.
    ``n_cells`` is its cell count and ``peak`` its maximum value.
    """
    axes = list(read_axes(grid, coordinates).values())
    # Pad every axis by one so that adding a stride never wraps to another row.
    strides = [
        math.prod(axis.size + 1 for axis in axes[n + 1 :]) for n in range(len(axes))
    ]
    value = quote(variable)
    above_threshold = grid.where(
        f"{value} >= {threshold} AND {nan_to_null_exprs(grid, [variable])[variable]} IS NOT NULL"
    )
    cells = with_indices(
        above_threshold.selectExpr(*quote_all(coordinates), value), axes
    ).selectExpr(
        "*",
        " + ".join(f"_i{n} * {stride}L" for n, stride in enumerate(strides))
        + " AS _cell",
        " + ".join(
            f"_i{n} DIV {tile_side} * {stride}L" for n, stride in enumerate(strides)
        )
        + " AS _tile",
    )

    def label_tile(tile: pa.Table) -> pa.Table:
        cell_ids = tile["_cell"].to_numpy()
        neighbour_ids = np.concatenate([cell_ids + stride for stride in strides])
        in_tile = np.isin(neighbour_ids, cell_ids)
        return tile.append_column(
            "node",
            [
                _min_connected_node(
                    cell_ids,
                    np.tile(cell_ids, len(strides))[in_tile],
                    neighbour_ids[in_tile],
                )
            ],
        )

    schema = cells.selectExpr("*", "_cell AS node").schema
    labelled = checkpoint_frame(cells.groupBy("_tile").applyInArrow(label_tile, schema))

    first_columns = {f"first_{name}": quote(name) for name in coordinates}
    max_columns = {f"last_{name}": quote(name) for name in coordinates} | {
        "peak": value
    }
    tile_regions = grouped(
        labelled, ["node"], _region_aggregates(first_columns, max_columns, "_cell", "1")
    )
    tile_regions = join_summary(
        tile_regions,
        connected_components(_find_cross_tile_edges(labelled, strides, tile_side)),
        ["node"],
    )
    merge_exprs = _region_aggregates(
        {name: quote(name) for name in first_columns},
        {n: quote(n) for n in max_columns},
        "node",
        "n_cells",
    )
    return grouped(
        tile_regions, {"_region": "coalesce(component, node)"}, merge_exprs
    ).drop("_region")


def _region_aggregates(
    first_columns: dict[str, str], max_columns: dict[str, str], order_by: str, size: str
) -> dict[str, str]:
    aggregates = {
        name: f"min_by({column}, {order_by})" for name, column in first_columns.items()
    }
    return (
        aggregates
        | {name: f"max({column})" for name, column in max_columns.items()}
        | {"n_cells": f"sum({size})"}
    )


def _find_cross_tile_edges(
    labelled: DataFrame, strides: Sequence[int], tile_side: int
) -> DataFrame:
    neighbour_exprs = [
        f"IF(_i{n} % {tile_side} = {tile_side - 1}, _cell + {stride}, NULL)"
        for n, stride in enumerate(strides)
    ]
    sources = labelled.selectExpr(
        "node AS a", f"explode(array({', '.join(neighbour_exprs)})) AS _cell"
    )
    targets = labelled.where(
        any_of(f"_i{n} % {tile_side} = 0" for n in range(len(strides)))
    )
    return sources.join(targets.selectExpr("node AS b", "_cell"), "_cell").select(
        "a", "b"
    )


def connected_components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Label every ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a representative node.

    While there are too many edges for one task, every node is contracted into the neighbour with the lowest hash, which
    removes a fixed fraction of the nodes on average (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). This uses only aggregations and joins, so it is safe for high-degree nodes.
    """
    distinct_edges = (
        links.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    links, metrics = measured(distinct_edges, n_links="count(1)")
    if metrics["n_links"] <= LINKS_PER_TASK.of(links):
        return links.groupBy().applyInArrow(
            _local_connected_components, "node bigint, component bigint"
        )

    neighbours = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    representatives = written(
        grouped(
            neighbours, ["node"], {"target": f"min_by(other, xxhash64(other, {seed}))"}
        )
    )
    for endpoint in "ab":
        joined = links.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        links = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    contracted_components = connected_components(links, seed + 1).withColumnRenamed(
        "node", "target"
    )
    resolved = representatives.join(contracted_components, "target", "left").selectExpr(
        "node", "coalesce(component, target) AS component"
    )
    return checkpoint_frame(resolved)


def _local_connected_components(links: pa.Table) -> pa.Table:
    src = links["a"].to_numpy()
    dst = links["b"].to_numpy()
    nodes = np.union1d(src, dst)
    return pa.table({"node": nodes, "component": _min_connected_node(nodes, src, dst)})


def _min_connected_node(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node connected to each of the distinct ``nodes``, given edges from ``src`` to ``dst``."""
    sorted_nodes = np.sort(nodes)
    root = np.arange(len(nodes))
    src = np.searchsorted(sorted_nodes, src)
    dst = np.searchsorted(sorted_nodes, dst)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return sorted_nodes[root[np.searchsorted(sorted_nodes, nodes)]]
