"""Aggregations over many bounding boxes at once, for saved query summaries and result size estimates.

Boxes are deduplicated first. When overlap is low, they are matched to cells with a binned join, which can avoid
shuffling the cells. When overlap is high, that join would scale with boxes times cells, so cells are instead
pre-aggregated into aligned blocks of 1, 4, 16, ... along each axis, and each box combines the few blocks that tile it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from swellframe.functions.positions import east_longitude, valid_position
from swellframe.functions.sql import all_of, pushdown_barrier, literal, quote, quote_all
from swellframe.functions.values import is_finite
from swellframe.limits import BOX_OVERLAP
from swellframe.model.geometry import Box
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis, read_axes, with_indices
from swellframe.operators.box_index import BoxIndex
from swellframe.operators.columns import named, nan_to_null_exprs
from swellframe.operators.joins import fixed_row_bytes, join_summary, weighed
from swellframe.session import measured

_WIDTH = "least(IF(xmin > xmax, xmax + 360, xmax) - xmin, 360)"
_HEIGHT = "(least(ymax, 90) - greatest(ymin, -90))"
_NOT_EMPTY = f"{is_finite('xmin')} AND {_WIDTH} >= 0 AND {_HEIGHT} >= 0"

# Overlap is total box area divided by the area of the boxes' extent; uniform values span 3.5 standard deviations.
_EXTENT_ESTIMATE = (
    f"avg({_WIDTH}) + 3.5 * least(stddev_pop(pmod(xmin, 360)), stddev_pop(pmod(xmin + 180, 360)))",
    f"avg({_HEIGHT}) + 3.5 * stddev_pop(greatest(ymin, -90))",
)
_OVERLAP_RATIO = f"try_divide(sum(IF({_NOT_EMPTY}, {_WIDTH} * {_HEIGHT}, 0)), ({_EXTENT_ESTIMATE[0]}) * ({_EXTENT_ESTIMATE[1]}))"

# Count estimates use a histogram with square bins of 2 ** -n degrees, where n is chosen from this range.
_HISTOGRAM_POWERS = range(4, 17)
_BINS_PER_SIDE = 64


def summarise_selections(
    requests: DataFrame, grid: DataFrame, x: str, y: str, time: str, variable: str
) -> DataFrame:
    """Add ``n_cells`` and the mean and maximum of ``variable`` over the cells that each request selects.

    Each request has a geographic box (``xmin``, ``ymin``, ``xmax``, ``ymax``) and a time range (``tstart``, ``tend``),
    where a null time is unbounded. All bounds are inclusive.
    """
    value = nan_to_null_exprs(grid, [variable])[variable]
    measures = {
        "_cells": "1L",
        "_values": f"bigint({value} IS NOT NULL)",
        "_sum": value,
        "_max": value,
    }
    cells = grid.selectExpr(
        *named(
            {"_x": east_longitude(quote(x)), "_y": quote(y), "_t": quote(time)}
            | measures
        )
    )
    requests, metrics = measured(requests, overlap=_OVERLAP_RATIO)
    agg_funcs = {"_cells": "sum", "_values": "sum", "_sum": "sum", "_max": "max"}
    output_exprs = {
        "n_cells": "coalesce(_cells, 0)",
        f"{variable}_mean": "try_divide(_sum, _values)",
        f"{variable}_max": "_max",
    }
    totals = _with_totals(requests, cells, agg_funcs, metrics["overlap"])
    return totals.selectExpr(*quote_all(requests.columns), *named(output_exprs))


def estimate_box_counts(
    requests: DataFrame, df: DataFrame, x: str, y: str
) -> DataFrame:
    """Add ``est_rows``, the estimated number of rows with a valid position inside each request's geographic box.

    Rows are aggregated into a histogram just fine enough that nearly every box either aligns with the bin edges,
    which makes its count exact, or spans many bins.
    """
    is_aligned = all_of(f"{side} * pow(2, _n) % 1 = 0" for side in Box._fields)
    spans_many_bins = f"least({_WIDTH}, {_HEIGHT}) * pow(2, _n) >= {_BINS_PER_SIDE}"
    min_power = _HISTOGRAM_POWERS[0]
    max_power = _HISTOGRAM_POWERS[-1]
    required_power = f"filter(sequence({min_power}, {max_power}), _n -> _n = {max_power} OR {is_aligned} OR {spans_many_bins})[0]"
    requests, metrics = measured(
        requests,
        overlap=_OVERLAP_RATIO,
        power=f"percentile_approx({required_power}, 0.99)",
    )

    def snap_to_grid(value: str) -> str:
        bins_per_degree = literal(2.0 ** (metrics["power"] or min_power))
        return f"(floor({value} * {bins_per_degree}) + ceil({value} * {bins_per_degree})) / (2 * {bins_per_degree})"

    bin_exprs = {
        "_x": f"{snap_to_grid(east_longitude(quote(x)))} % 360",
        "_y": snap_to_grid(quote(y)),
    }
    histogram = grouped(
        df.where(valid_position(quote(x), quote(y))), bin_exprs, {"_rows": "count(1)"}
    )
    totals = _with_totals(requests, histogram, {"_rows": "sum"}, metrics["overlap"])
    return totals.selectExpr(
        *quote_all(requests.columns), "coalesce(_rows, 0) AS est_rows"
    )


def _with_totals(
    requests: DataFrame,
    cells: DataFrame,
    agg_funcs: Mapping[str, str],
    overlap: float | None,
) -> DataFrame:
    """Aggregate cell measures per request with ``agg_funcs``, matching on ``_x``, ``_y`` and, if present, ``_t``."""
    keys = [*Box._fields, *(["tstart", "tend"] if "_t" in cells.columns else [])]
    boxes = grouped(requests.where(_NOT_EMPTY), keys, {})
    agg_exprs = {name: f"{func}({name})" for name, func in agg_funcs.items()}
    has_high_overlap = float(overlap or 0) > BOX_OVERLAP.of(requests)
    joined = (
        _join_blocks(boxes, cells, agg_exprs)
        if has_high_overlap
        else _join_cells(boxes, cells)
    )
    return join_summary(requests, grouped(joined, keys, agg_exprs), keys)


def _join_cells(boxes: DataFrame, cells: DataFrame) -> DataFrame:
    east = "least(IF(xmin > xmax, xmax + 360, xmax), xmin + 360)"
    box = f"named_struct('xmin', xmin, 'ymin', greatest(ymin, -90), 'xmax', {east}, 'ymax', least(ymax, 90))"
    index = BoxIndex(
        boxes.selectExpr("*", f"{box} AS _box"), "_box", str(fixed_row_bytes(20))
    )
    time_filters = (
        ["tstart IS NULL OR _t >= tstart", "tend IS NULL OR _t <= tend"]
        if "_t" in cells.columns
        else []
    )
    return index.join_points(
        cells, "_x", "_y", lambda x, _: all_of([f"{x} < xmin + 360", *time_filters])
    )


def _join_blocks(
    boxes: DataFrame, cells: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    axes = list(
        read_axes(
            cells, [name for name in ("_x", "_y", "_t") if name in cells.columns]
        ).values()
    )
    width_exprs = {f"w{dim}": f"max(_to{dim} - _from{dim})" for dim in range(len(axes))}
    ranges, max_widths = measured(_index_ranges(boxes, axes), **width_exprs)
    keys = [f"_i{dim}" for dim in range(len(axes))]
    blocks = with_indices(cells, axes)
    lookups = ranges.hint("rebalance")
    for dim, key in enumerate(keys):
        levels = range(((max_widths[f"w{dim}"] or 1).bit_length() + 1) // 2)
        enclosing_keys = ", ".join(
            _block_key(f"shiftright({key}, {2 * level})", level) for level in levels
        )
        other_cols = (name for name in [*keys, *agg_exprs] if name != key)
        blocks = grouped(
            blocks.selectExpr(
                *other_cols, f"explode(array({enclosing_keys})) AS {key}"
            ),
            keys,
            agg_exprs,
        )
        tiling = ", ".join(
            _covering_blocks(f"_from{dim}", f"_to{dim}", level) for level in levels
        )
        lookups = lookups.selectExpr("*", f"concat({tiling}) AS _tiling{dim}")
    for dim, key in enumerate(keys):
        lookups = lookups.selectExpr("*", f"explode(_tiling{dim}) AS {key}")
    # Coarse blocks match many boxes, which skews the join. Once materialised and sized, the blocks are broadcast if
    # small, and otherwise get a separate shuffle whose partitions adaptive query execution can split.
    return lookups.join(weighed(blocks), keys)


def _index_ranges(boxes: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Convert each box to axis index ranges [``_from<n>``, ``_to<n>``), split in two if it crosses longitude 0."""
    spans_globe = f"{_WIDTH} = 360"
    shift = "360 * (floor(xmin / 360) + _part)"
    bounds = {
        "_x": (
            f"IF({spans_globe}, NULL, xmin - {shift})",
            f"IF({spans_globe}, NULL, IF(xmin > xmax, xmax + 360, xmax) - {shift})",
        ),
        "_y": ("ymin", "ymax"),
        "_t": ("tstart", "tend"),
    }
    df = boxes.selectExpr(
        "*", f"explode(IF({spans_globe}, array(0), array(0, 1))) AS _part"
    )
    range_exprs = {}
    for dim, axis in enumerate(axes):
        low, high = bounds[axis.name]
        df = axis.locate(axis.locate(df, low, f"_low{dim}"), high, f"_high{dim}")
        range_exprs[f"_from{dim}"] = (
            f"coalesce(_low{dim}_index + IF(_low{dim}_lower = {low}, 0, 1), 0)"
        )
        range_exprs[f"_to{dim}"] = f"coalesce(_high{dim}_index + 1, {axis.size})"
    ranges = df.selectExpr(*boxes.columns, pushdown_barrier(**range_exprs))
    return ranges.where(all_of(f"_from{dim} < _to{dim}" for dim in range(len(axes))))


def _block_key(block_index: str, level: int) -> str:
    return f"bigint({block_index}) * 32 + {level}"


def _covering_blocks(start: str, stop: str, level: int) -> str:
    """Return SQL for the blocks at ``level`` that fit in the range but whose parent does not; up to three per end."""

    def is_contained(block_index: str, size: int) -> str:
        return f"({block_index} * {size}L >= {start} AND ({block_index} + 1) * {size}L <= {stop})"

    size = 4**level
    first = f"({start} + {size - 1}) DIV {size}"
    last = f"{stop} DIV {size} - 1"
    candidates = (
        f"array_union(sequence({first}, {first} + 2), sequence({last} - 2, {last}))"
    )
    maximal = f"filter({candidates}, _b -> {is_contained('_b', size)} AND NOT {is_contained('(_b DIV 4)', 4 * size)})"
    return f"transform({maximal}, _b -> {_block_key('_b', level)})"
