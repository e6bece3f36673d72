"""Statistics for many overlapping selections of one dataset, computed from hierarchical rollups.

Rows are pre-aggregated once into nested time periods and spatial tiles. Each selection then uses the largest blocks
that it fully contains, so it reads individual rows only along its spatial boundary and on its first and last day.
The cost scales with the row count plus the size of the selection boundaries, rather than rows times selections.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from swellframe.functions.sql import literal, quote, quote_all
from swellframe.functions.times import epoch_micros
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import named, with_columns
from swellframe.operators.joins import (
    fixed_row_bytes,
    join_summary,
    with_join_hint,
    union_all,
    weighed,
)
from swellframe.operators.moments import Moments
from swellframe.session import checkpoint_frame, measured

# Nested period lengths in microseconds: an instant, a day, and then 32 times the previous length at each level.
_WIDTHS = (1, *(86_400_000_000 * 32**n for n in range(3)))

# Ratio of a parent tile's width to the width of its children.
_GROWTH = 4


def _place(level: int, x: str = "0", y: str = "0") -> str:
    return f"named_struct('level', {level}, 'x', double({x}), 'y', double({y}))"


def _period(width: int, start: str = "0L") -> str:
    return f"named_struct('width', {width}L, 'start', {start})"


# Sentinel join keys for selections with no spatial filter: per-position aggregates, and aggregates over all positions.
_EACH_PLACE, _ALL_PLACES = _place(-1), _place(-2)

# Partial aggregates are keyed by parent period. These sentinels are the parents of the longest periods and all instants.
_ALL_TIME, _EACH_TIME = _period(-1), _period(-2)


def aggregate_selections(
    dataset: Dataset, selections: DataFrame, points: DataFrame | None, condition: str
) -> DataFrame:
    """Compute the mean, min, max, std and sum of every numeric variable per ``query_id`` and retained coordinates.

    Each row of ``selections`` flags whether it reduces over space (``_spatial``) and time (``_temporal``); reduced
    coordinates are null. If ``_timed`` is set, it covers ``_from`` to ``_to`` inclusive, where null is unbounded;
    otherwise it has no time filter. Unless ``_everywhere`` is set, it covers its distinct x and y listed in ``points``.
    ``condition`` can filter further on the selection's columns and on non-spatial, non-temporal coordinates.
    """
    keys = dataset.columns_without()
    moments = Moments(dataset.frame, dataset.numeric_variables, dataset.directions)
    space_cols = [
        name
        for name in keys
        if name not in dataset.columns_without(*dataset.space_keys)
    ]
    time_cols = [name for name in keys if name not in dataset.columns_without("t")]

    global_selections = selections.where("_everywhere")
    tile_lookups = [
        global_selections.selectExpr(
            "query_id", f"IF(_spatial, {_ALL_PLACES}, {_EACH_PLACE}) AS _place"
        )
    ]
    df = dataset.frame.selectExpr("*", "double(NULL) AS _x", "double(NULL) AS _y")
    tiles = []
    if points is not None:
        xy_cols = [dataset.column("x"), dataset.column("y")]
        points = points.selectExpr(
            "*",
            *(f"double({quote(name)}) AS _{axis}" for name, axis in zip(xy_cols, "xy")),
        )
        positions, tiles = _build_tile_hierarchy(
            grouped(points, [*xy_cols, "_x", "_y"], {})
        )
        df = join_summary(dataset.frame, positions, xy_cols)
        tile_lookups.append(
            _find_covering_tiles(points.join(selections, "query_id"), positions, tiles)
        )

    start = (
        epoch_micros(quote(dataset.column("t"))) if dataset.has("t") else "bigint(NULL)"
    )
    partials = df.selectExpr(
        *quote_all(keys), "_x", "_y", f"{start} AS _start", *named(moments.of_one_row())
    )
    partials = _with_time_rollups(
        partials, [name for name in keys if name not in time_cols], moments
    )
    partials = _with_spatial_rollups(
        partials, [name for name in keys if name not in space_cols], tiles, moments
    )

    time_bounds = {
        bound: epoch_micros(f"IF(_timed, {bound}, NULL)") for bound in ("_from", "_to")
    }
    ranges = selections.selectExpr(
        "query_id", "_timed", "_temporal", *named(time_bounds)
    )
    lookups = (
        union_all(tile_lookups)
        .join(ranges, "query_id")
        .selectExpr("*", f"explode({_boundary_periods()}) AS _period")
    )
    joined = partials.selectExpr(
        "*", f"explode({_enclosing_periods()}) AS _period"
    ).join(weighed(lookups.drop("_temporal")), ["_place", "_period"])
    is_maximal = f"_period.width < 0 OR NOT {_is_period_in_range('_period.start', '_period.width')}"
    joined = joined.where(
        f"{_is_period_in_range('_start', '_width')} AND ({is_maximal})"
    ).drop("_timed", "_from", "_to")

    reduce_flags = dict.fromkeys(space_cols, "_spatial") | dict.fromkeys(
        time_cols, "_temporal"
    )
    key_exprs = {
        name: f"IF({flag}, NULL, {quote(name)})" for name, flag in reduce_flags.items()
    }
    matched = with_columns(
        joined.join(selections, "query_id").where(condition), key_exprs
    )
    return grouped(
        matched,
        ["query_id", *keys],
        moments.statistics(sample=dataset.container != GRID),
    )


def _build_tile_hierarchy(positions: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the distinct positions with a join hint, and SQL for a position's tile per level, finest to root."""
    extent = "greatest(max(_x) - min(_x), max(_y) - min(_y))"
    positions, metrics = measured(
        positions,
        n_positions="count(1)",
        west="min(_x)",
        south="min(_y)",
        extent=extent,
    )
    n_positions = metrics["n_positions"] or 0
    n_levels = math.ceil(math.log(max(n_positions, 1), _GROWTH**2))
    tiles = []
    for level in range(1, n_levels + 1):
        width = literal(1.001 * metrics["extent"] / _GROWTH ** (n_levels - level))
        origins = zip(("_x", "_y"), (metrics["west"], metrics["south"]))
        tiles.append(
            _place(
                level,
                *(
                    f"floor(({coord} - {literal(origin)}) / {width})"
                    for coord, origin in origins
                ),
            )
        )
    return with_join_hint(positions, n_positions * fixed_row_bytes(4)), tiles


def _find_covering_tiles(
    points: DataFrame, positions: DataFrame, tiles: Sequence[str]
) -> DataFrame:
    """Return the fewest ``_place`` keys that exactly cover each selection; single positions unless it reduces space."""
    hierarchy = [_place(0, "_x", "_y"), *tiles]
    edges = ", ".join(
        f"struct({child} AS _place, {parent} AS _outer)"
        for child, parent in pairwise([*hierarchy, _ALL_PLACES])
    )

    def count_by_tile(df: DataFrame, *keys: str) -> DataFrame:
        return grouped(
            df.selectExpr(*keys, f"inline(array({edges}))"),
            [*keys, "_place", "_outer"],
            {"_n": "count(1)"},
        )

    selected_counts = count_by_tile(points.where("_spatial"), "query_id")
    covered = checkpoint_frame(
        selected_counts.join(count_by_tile(positions), ["_place", "_outer", "_n"])
    )
    maximal = covered.join(
        covered.selectExpr("query_id", "_place AS _outer"),
        ["query_id", "_outer"],
        "left_anti",
    )
    return maximal.select("query_id", "_place").union(
        points.where("NOT _spatial").selectExpr("query_id", hierarchy[0])
    )


def _with_time_rollups(
    df: DataFrame, keys: Sequence[str], moments: Moments
) -> DataFrame:
    """Union the input rows, as instants, with their per-period rollups, keyed by ``_start`` and ``_width``."""
    exploded = df.selectExpr(
        "*",
        f"explode(array({', '.join(f'{width}L' for width in _WIDTHS[1:])})) AS _width",
    )
    exploded = with_columns(exploded, {"_start": _floor_to_period("_start", "_width")})
    rollups = grouped(
        exploded, [*keys, "_x", "_y", "_start", "_width"], moments.merged()
    )
    return union_all([df.selectExpr("*", "1L AS _width"), checkpoint_frame(rollups)])


def _with_spatial_rollups(
    partials: DataFrame, keys: Sequence[str], tiles: Sequence[str], moments: Moments
) -> DataFrame:
    """Union the partial aggregates, keyed by ``_place``, with their rollups per tile and over all positions."""

    def explode_spatial_keys(sentinel: str, tile_keys: Sequence[str]) -> DataFrame:
        spatial_keys = f"IF(_x IS NULL, array({sentinel}), array({', '.join([sentinel, *tile_keys])}))"
        return partials.selectExpr("*", f"explode({spatial_keys}) AS _place").drop(
            "_x", "_y"
        )

    rollups = grouped(
        explode_spatial_keys(_ALL_PLACES, tiles),
        [*keys, "_place", "_start", "_width"],
        moments.merged(),
    )
    return union_all(
        [explode_spatial_keys(_EACH_PLACE, [_place(0, "_x", "_y")]), rollups]
    )


def _enclosing_periods() -> str:
    """Return SQL for the parent periods that serve as a partial aggregate's join keys."""
    branches = []
    for width, parent_width in pairwise(_WIDTHS):
        periods = [
            _period(parent_width, _floor_to_period("_start", f"{parent_width}L")),
            *([_EACH_TIME] if width == 1 else []),
        ]
        branches.append(f"WHEN {width}L THEN array({', '.join(periods)})")
    return f"CASE _width {' '.join(branches)} ELSE array({_ALL_TIME}) END"


def _boundary_periods() -> str:
    """Return SQL for the periods a selection probes. Only those containing a range bound can partially overlap it."""
    boundaries = (
        _period(width, _floor_to_period(bound, f"{width}L"))
        for width in _WIDTHS[1:]
        for bound in ("_from", "_to")
    )
    periods = f"filter(array({_ALL_TIME}, {', '.join(boundaries)}), _own -> _own.start IS NOT NULL)"
    return f"IF(_temporal, array_distinct({periods}), array({_EACH_TIME}))"


def _is_period_in_range(start: str, width: str) -> str:
    return f"(NOT _timed OR {start} IS NOT NULL AND ({start} < _from OR {start} + {width} - 1 > _to) IS NOT TRUE)"


def _floor_to_period(micros: str, width: str) -> str:
    return f"({micros} - pmod({micros}, {width}))"
