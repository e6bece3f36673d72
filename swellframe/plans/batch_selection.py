"""Select rows from one dataset for a batch of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from swellframe.functions.geojson import box_rings, parts_to_geojson
from swellframe.functions.projections import convert_rings
from swellframe.functions.sql import (
    all_of,
    any_of,
    pushdown_barrier,
    literal,
    quote,
    quote_all,
)
from swellframe.limits import BOX_OVERLAP, BROADCAST_BYTES
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID
from swellframe.model.query import AREA_INTERPOLATION, Query
from swellframe.operators import spatial
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import Axis, read_axes
from swellframe.operators.block_totals import aggregate_selections
from swellframe.operators.clip import (
    box_in_degrees,
    clip_to_box,
    reproject_clipped,
    should_clip_in_degrees,
)
from swellframe.operators.columns import (
    named,
    nan_to_null_exprs,
    try_cast_exact,
    with_columns,
)
from swellframe.operators.interpolate import fraction_of_step, nearest_node
from swellframe.operators.joins import (
    join_summary,
    row_bytes_expr,
    with_join_hint,
    spread,
    union_all,
)
from swellframe.operators.reproject import reproject
from swellframe.operators.simplify import simplify
from swellframe.plans.batch_areas import means_by_filter, squares_by_filter
from swellframe.plans.batch_settings import FILTER_SETTINGS
from swellframe.plans.batch_shapes import Layers, box_sides
from swellframe.plans.documents import WIDEST_RANGE
from swellframe.plans.places import reproject_dataset
from swellframe.plans.sampling import (
    sample_by_own_method,
    sample_in_time_ranges,
    sample_positions,
)
from swellframe.session import checkpoint_frame, measured, run_concurrently

# Queries without a geofilter use the day number modulo this value as their join key.
_CYCLE_DAYS = 128

# Number of salt buckets per day, used when the queries are too large to broadcast.
_SALT_BUCKETS = 64

_RESAMPLES_AT_TICKS = "_length IS NOT NULL AND _resample != 'mean'"
_IS_SUB_HOURLY = "(NOT _in_months AND _length < 3600000000)"
_TIME_RANGE = {
    name: f"IF(_t_listed, NULL, get(_t_values, {n}))"
    for n, name in enumerate(("_from", "_to"))
}
_GRID_TIMES_NEEDED = {
    name: f"IF(_t_listed AND _limit IS NULL, array_{agg}(_t_needed), {bound})"
    for (name, bound), agg in zip(_TIME_RANGE.items(), ("min", "max"))
}
_INTERPOLATION_METHOD = "IF(_interp = 'nearest', 'nearest', 'linear')"
_BOX_IN_DEGREES = ("_degrees[0]", "_degrees[1]", "_degrees[2]", "_degrees[3]")

# Maps each processing step to the condition under which a query needs it. These are added to the queries as
# boolean columns, and are the only columns that a condition on queries may reference.
STEP_CONDITIONS = {
    "_downsamples": "_is_coarser AND _masks <=> TRUE AND NOT _weighs",
    "_lists_levels": "_z_listed",
    "_lists_times": "_t_listed AND NOT _takes_whole_series",
    "_lists_times_everywhere": "_t_listed AND _takes_whole_series",
    "_takes_means": "_length IS NOT NULL AND _resample = 'mean'",
    "_reads_long_ticks": f"{_RESAMPLES_AT_TICKS} AND NOT {_IS_SUB_HOURLY}",
    "_reads_short_ticks": f"{_RESAMPLES_AT_TICKS} AND {_IS_SUB_HOURLY}",
    "_aggregates": "_spatial OR _temporal",
    "_only_aggregates": "(_spatial OR _temporal) AND _takes_positions AND NOT (_z_listed OR _t_listed)"
    " AND _length IS NULL",
    "_is_only_cut": "NOT (_spatial OR _temporal) AND _limit IS NOT NULL",
}

# Aggregate expressions that report which spatial operations the batch uses.
_USAGE_FLAGS = {
    "everywhere": "bool_or(_filter IS NULL)",
    "masks": "bool_or(_masks AND NOT _weighs)",
    "means": "bool_or(_weighs AND _box IS NULL)",
    "warps": "bool_or(_weighs AND _box IS NOT NULL)",
    "point_methods": f"collect_set(IF(NOT _masks, {_INTERPOLATION_METHOD}, NULL))",
}


class BatchSelection:
    """Joins dataset rows to ``queries`` that share a ``_shape`` and hold their settings in ``_``-prefixed columns.

    ``common`` holds the shared settings, and ``layers`` the geometries that geofilters can reference. Spatial lookups
    run once per distinct ``_filter``. ``steps`` contains the `STEP_CONDITIONS` keys that at least one query needs.
    ``is_crowded`` is true when the aggregate-only queries overlap enough that `block_statistics` is the cheaper plan.
    """

    def __init__(
        self, queries: DataFrame, dataset: Dataset, common: Query, layers: Layers
    ):
        spark = queries.sparkSession
        crs = Crs.parse(common.crs or dataset.crs)
        self._stored = dataset
        self.is_grid = dataset.container == GRID
        self._geographic = crs.is_geographic
        self.dataset = reproject_dataset(dataset.with_frame(spread(dataset.frame)), crs)
        self._is_converted = crs != dataset.crs
        self.common = common
        self._box = box_sides(crs)
        self._layers = layers
        self.is_crowded = False
        self._ranged = [key for key in "zt" if dataset.has(key)]
        self._selectable = dataset.columns_without("x", "y", "z", "t", "g")
        geofiltered = queries.where("_filter IS NOT NULL")
        self._filters = geofiltered.select("_filter", *FILTER_SETTINGS).dropDuplicates(
            ["_filter"]
        )
        axis_columns = dataset.columns_without(
            *(() if dataset.is_rectilinear else dataset.space_keys)
        )
        self.axes, shapes = run_concurrently(
            spark,
            lambda: read_axes(dataset.frame, axis_columns if self.is_grid else []),
            lambda: checkpoint_frame(self._shapes_in(crs)),
        )
        mask_flags = grouped(
            shapes, ["_filter"], {"_masks": "bool_or(geom_type = 'Polygon')"}
        )
        queries = with_columns(
            self._with_lookups(self._with_kinds(queries, mask_flags)), STEP_CONDITIONS
        )
        step_aggs = {step: f"bool_or({step})" for step in STEP_CONDITIONS}
        size_exprs = {"size": "TRUE", "placeless_size": "_filter IS NULL"}
        size_exprs = {
            name: f"sum(IF({condition}, {row_bytes_expr(queries)}, 0))"
            for name, condition in size_exprs.items()
        }
        queries, metrics = measured(queries, **size_exprs, **_USAGE_FLAGS, **step_aggs)
        self._queries = with_join_hint(queries, metrics["size"] or 0)
        self.steps = {step for step in STEP_CONDITIONS if metrics[step]}
        # Queries without a geofilter are few but match most rows. A separate hint avoids a shuffle in large batches.
        self._placeless = with_join_hint(
            queries.where("_filter IS NULL"), metrics["placeless_size"] or 0
        )
        # Rows already matched to a query, and deferred joins as (rows, join keys, queries by key).
        self._found = [
            self.dataset.frame.limit(0).selectExpr("*", "bigint(NULL) AS query_id")
        ]
        self._joins: list[tuple[DataFrame, list[str], DataFrame]] = []
        self._positions: DataFrame | None = None
        searches = self._place_searches(self._with_kinds(shapes, mask_flags), metrics)
        run_concurrently(
            spark,
            *searches,
            *(
                [lambda: self._find_everywhere(queries)]
                if metrics["everywhere"]
                else []
            ),
        )

    def block_sizes(self) -> list[str]:
        """Return SQL for a query's resolution along the grid's y and x axes, null unless coarser than the axis."""
        if self._is_converted or not self.dataset.is_rectilinear:
            return ["nullif(_spacing, 0)"] * 2
        axis_steps = (self.axes[self.dataset.column(key)].step or None for key in "yx")
        return [
            f"IF(_spacing > {literal(step)}, _spacing, NULL)" for step in axis_steps
        ]

    def block_statistics(self) -> DataFrame:
        """Compute all statistics for the aggregate-only queries from pre-aggregated blocks of rows."""
        setting_columns = [
            name
            for name in self._queries.columns
            if name.startswith(("_allowed", "_z_", "_limit"))
        ]
        flag_exprs = {
            "_everywhere": "_filter IS NULL",
            "_timed": f"{self.dataset.has('t')} AND _t_values IS NOT NULL",
        }
        aggregate_queries = self._queries.where("_only_aggregates").selectExpr(
            "query_id",
            "_spatial",
            "_temporal",
            *setting_columns,
            *named(flag_exprs | _TIME_RANGE),
        )
        return aggregate_selections(
            self.dataset, aggregate_queries, self._positions, self.takes_series
        )

    def of(self, df: DataFrame, condition: str) -> DataFrame:
        """Return the rows of ``df`` whose query satisfies ``condition``, joined to that query's settings."""
        return df.join(self._queries.where(condition), "query_id")

    def placeless(self, condition: str) -> DataFrame:
        """Return the queries that have no geofilter and satisfy ``condition``, with a join hint."""
        return self._placeless.where(condition)

    @property
    def takes_series(self) -> str:
        """SQL predicate that matches a row to a query on all coordinates except position and time."""
        return self._along_coordinates([key for key in self._ranged if key != "t"])

    def without_settings(self, df: DataFrame) -> DataFrame:
        return df.drop(*(name for name in self._queries.columns if name != "query_id"))

    def rows(self, condition: str) -> DataFrame:
        """Return each row once per matching query that satisfies ``condition``, with unrequested variables null."""
        time_column = (
            quote(self.dataset.column("t")) if self.dataset.has("t") else "NULL"
        )
        spatial_matches = []
        day_matches = []
        for df, join_keys, queries_by_key in self._joins:
            joined = df.join(
                queries_by_key.where(condition).drop(*STEP_CONDITIONS), join_keys
            )
            in_range = joined.where(
                f"({time_column} < _from OR {time_column} > _to) IS NOT TRUE"
            ).drop("_day", "_slice", "_from", "_to")
            if "_day" in join_keys:
                day_matches.append(in_range.join(self.placeless(condition), "query_id"))
            else:
                spatial_matches.append(in_range)
        selected = union_all(
            [
                self.of(union_all([*spatial_matches, *self._found]), condition),
                *day_matches,
            ]
        )
        selected = selected.where(self._along_coordinates(self._ranged))
        variable_exprs = {
            name: f"IF(_wants{n}, {quote(name)}, NULL)"
            for n, name in enumerate(self.dataset.variables)
        }
        return with_columns(selected, variable_exprs)

    def _with_kinds(self, df: DataFrame, mask_flags: DataFrame) -> DataFrame:
        """Add the flags ``_masks`` (the row's filter contains a polygon) and ``_weighs`` (it is area-weighted)."""
        is_area_weighted = f"{self.is_grid} AND _interp = '{AREA_INTERPOLATION}' AND _masks <=> TRUE AS _weighs"
        return join_summary(df, mask_flags, ["_filter"]).selectExpr(
            "*", is_area_weighted
        )

    def _with_lookups(self, queries: DataFrame) -> DataFrame:
        """Precompute per-query values to avoid evaluating them for every matched row."""
        for key in self._ranged if self.is_grid else ():
            queries = queries.join(
                _find_brackets(queries, key, self.axes[self.dataset.column(key)]),
                "query_id",
                "left",
            )
        lookups = {
            f"_wants{n}": f"size(_variables) = 0 OR array_contains(_variables, {literal(name)})"
            for n, name in enumerate(self.dataset.variables)
        }
        for n, name in enumerate(self._selectable):
            cast_values = f"transform(_s.values, _text -> {try_cast_exact('_text', dict(self.dataset.frame.dtypes)[name])})"
            value_lists = f"transform(filter(_selectors, _s -> _s.coord = {literal(name)}), _s -> {cast_values})"
            lookups[f"_allowed{n}"] = (
                f"aggregate({value_lists}, get({value_lists}, 0), (_all, _one) -> array_intersect(_all, _one))"
            )
        lookups["_is_coarser"] = (
            f"{self.dataset.has('x', 'y')} AND _spacing > 0 AND _box IS NOT NULL"
        )
        if self.is_grid and self.dataset.has("x", "y"):
            lookups["_is_coarser"] = any_of(
                f"{size} IS NOT NULL" for size in self.block_sizes()
            )
        lookups["_takes_positions"] = self._takes_positions(lookups["_is_coarser"])
        lookups["_takes_whole_series"] = (
            f"{not self.is_grid} AND _filter IS NULL AND NOT _z_listed"
        )
        return with_columns(queries.drop("_geometry", "_members"), lookups)

    def _takes_positions(self, is_coarser: str) -> str:
        """Return a SQL predicate for queries whose only spatial operation is selecting rows by position."""
        selects_rows = (
            f"{self.dataset.has('x', 'y')} AND (_masks <=> TRUE OR NOT {self.is_grid})"
        )
        non_spatial_columns = self.dataset.columns_without(*self.dataset.space_keys)
        is_spatial_selector = any_of(
            f"_s.coord = {literal(name)}"
            for name in self._selectable
            if name not in non_spatial_columns
        )
        is_simple_selection = (
            f"_filter IS NULL OR {selects_rows} AND NOT (_weighs OR {is_coarser})"
        )
        return all_of(
            [
                is_simple_selection,
                f"NOT exists(_selectors, _s -> {is_spatial_selector})",
            ]
        )

    def _along_coordinates(self, range_keys: Sequence[str]) -> str:
        conditions = [
            f"_allowed{n} IS NULL OR array_contains(_allowed{n}, {quote(name)})"
            for n, name in enumerate(self._selectable)
        ]
        for key in range_keys:
            (value,), bounds = (
                nan_to_null_exprs(
                    self.dataset.frame, [self.dataset.column(key)]
                ).values(),
                f"_{key}_values",
            )
            in_range = f"{value} >= coalesce(get({bounds}, 0), {value}) AND {value} <= coalesce(get({bounds}, 1), {value})"
            # A limit also counts rows with missing values, so all cells are needed to determine which rows exist.
            needs_all = f"_limit IS NOT NULL OR size(_{key}_needed) = 0"
            is_needed = (
                f"array_contains(_{key}_needed, {value}) OR {needs_all}"
                if self.is_grid
                else "TRUE"
            )
            conditions.append(
                f"{bounds} IS NULL OR IF(_{key}_listed, {is_needed}, {in_range})"
            )
        return all_of(conditions)

    def _add_join(
        self, df: DataFrame, join_keys: list[str], queries_by_key: DataFrame
    ) -> None:
        """Register a deferred join, attaching each query's time range so the join drops out-of-range rows."""
        settings = self._queries.selectExpr(
            "query_id", "_filter", *named(_TIME_RANGE), *STEP_CONDITIONS
        )
        has_geofilter = "_filter" in queries_by_key.columns
        queries_by_key = queries_by_key.join(
            settings, "_filter" if has_geofilter else "query_id"
        ).drop("_filter")
        n_keys = f"approx_count_distinct(IF(_only_aggregates, xxhash64({', '.join(quote_all(join_keys))}), NULL))"
        overlap = f"try_divide(count_if(_only_aggregates), {n_keys})"
        queries_by_key, metrics = measured(
            queries_by_key,
            size=f"coalesce(sum({row_bytes_expr(queries_by_key)}), 0)",
            overlap=overlap,
        )
        if (metrics["overlap"] or 0) > BOX_OVERLAP.of(df):
            self.is_crowded = True
        if has_geofilter:
            self._positions = queries_by_key.where("_only_aggregates").select(
                "query_id", *quote_all(join_keys)
            )
        # Position keys have high cardinality, so they distribute well without salting, which replicates the queries.
        if (size_bytes := metrics["size"] or 0) > BROADCAST_BYTES.of(
            df
        ) and not has_geofilter:
            salt_expr = f"pmod(hash({', '.join(quote_all(self.dataset.ordering))}), {_SALT_BUCKETS}) AS _slice"
            df = df.selectExpr("*", salt_expr)
            join_keys = [*join_keys, "_slice"]
            queries_by_key = queries_by_key.selectExpr(
                "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _slice"
            )
        self._joins.append(
            (
                df if size_bytes else df.limit(0),
                join_keys,
                with_join_hint(queries_by_key, size_bytes),
            )
        )

    def _find_everywhere(self, queries: DataFrame) -> None:
        row_day = f"hash({', '.join(quote_all(self.dataset.ordering))})"
        query_days = f"sequence(1, {_CYCLE_DAYS})"
        if self.dataset.has("t"):
            row_day = f"coalesce(unix_date(date({quote(self.dataset.column('t'))})), 0)"
            first, last = (f"unix_date(date(get(_t_values, {n})))" for n in (0, 1))
            query_days = f"IF(NOT _t_listed AND abs({last} - {first}) < {_CYCLE_DAYS}, sequence({first}, {last}), {query_days})"
        exploded = queries.where("_filter IS NULL").selectExpr(
            "query_id", f"explode({query_days}) AS _day"
        )
        queries_by_day = exploded.selectExpr(
            "query_id", f"pmod(_day, {_CYCLE_DAYS}) AS _day"
        )
        dataset = self.dataset
        node_columns = quote_all(self._stored.columns_without("t", "z"))
        if self.is_grid and node_columns:
            # Partition by grid node so that time and level steps can reduce rows before any further shuffle.
            df = self._stored.frame.repartition(
                queries.sparkSession.sparkContext.defaultParallelism, *node_columns
            )
            dataset = reproject_dataset(self._stored.with_frame(df), self.dataset.crs)
        self._add_join(
            dataset.frame.selectExpr("*", f"pmod({row_day}, {_CYCLE_DAYS}) AS _day"),
            ["_day"],
            queries_by_day,
        )

    def _shapes_in(self, crs: Crs) -> DataFrame:
        """Return the parsed geometries of each ``_filter`` in ``crs``, along with its settings."""
        settings = {
            "_reach": f"IF({self.is_grid} OR _box IS NOT NULL, 0, _spacing)",
            "_touched": f"{self.dataset.is_rectilinear} AND _touched AND _box IS NULL",
        }
        return with_columns(
            self._layers.shapes_of(self._filters, self.dataset.crs, crs), settings
        )

    def _place_searches(
        self, shapes: DataFrame, usage: Mapping[str, Any]
    ) -> Iterator[Callable[[], None]]:
        if self.is_grid:
            searches = {
                "masks": partial(
                    self._mask_grid, shapes.where("_masks AND NOT _weighs")
                ),
                "means": partial(self._average_grid, shapes),
                "warps": partial(self._warp_grid, shapes.where("_box IS NOT NULL")),
                "point_methods": partial(
                    self._sample_grid,
                    shapes.where("NOT _masks"),
                    usage["point_methods"],
                ),
            }
            yield from (search for flag, search in searches.items() if usage[flag])
        elif usage["masks"] or usage["point_methods"]:
            yield partial(
                self._mask_table if self.dataset.has("x", "y") else self._find_features,
                shapes,
            )

    def _mask_table(self, shapes: DataFrame) -> None:
        """Match table rows to shapes. For a trajectory, a row is matched once per nearby point."""
        track_points = shapes.where("_is_track").selectExpr(
            "*", "posexplode(rings[0]) AS (point_no, _p)"
        )
        shapes = union_all(
            [
                shapes.where("NOT _is_track"),
                with_columns(track_points, {"rings": "array(array(_p))"}),
            ]
        )
        if self.dataset.has("t"):
            shapes = shapes.join(self._spans("TRUE", _TIME_RANGE), "_filter")
        matches = _find_matching_positions(
            reproject_dataset(self._stored, self.dataset.crs),
            shapes,
            ["_filter", "point_no"],
        )
        self._add_join(self.dataset.frame, matches.columns[-2:], matches)

    def _mask_grid(self, shapes: DataFrame) -> None:
        grid, crs = self._stored, self.dataset.crs
        x, y = grid.column("x"), grid.column("y")
        half_cell = (
            (self.axes[x].step / 2, self.axes[y].step / 2)
            if grid.is_rectilinear
            else (0.0, 0.0)
        )
        if not self._is_converted:
            return self._add_join(
                self.dataset.frame,
                [x, y],
                _find_matching_positions(grid, shapes, ["_filter"], half_cell),
            )
        # Cells are rectangular only in the grid's native CRS, so reproject the all-touched shapes to it.
        all_touched_shapes = with_columns(
            shapes.where("_touched"), {"rings": convert_rings("rings", crs, grid.crs)}
        )
        touched = reproject(
            _find_matching_positions(grid, all_touched_shapes, ["_filter"], half_cell),
            x,
            y,
            grid.crs,
            crs,
        )
        covered = _find_matching_positions(
            reproject_dataset(grid, crs), shapes.where("NOT _touched"), ["_filter"]
        )
        self._add_join(self.dataset.frame, [x, y], covered.unionByName(touched))

    def _sample_grid(self, shapes: DataFrame, methods: Sequence[str]) -> None:
        grid, crs = self._stored, self.dataset.crs
        keep_columns = [
            name
            for name in ("_filter", "_interp", "_feature")
            if name in shapes.columns
        ]
        points = checkpoint_frame(
            spatial.explode_points(
                shapes, keep_columns, grid.column("x"), grid.column("y")
            ).distinct()
        )
        if grid.is_rectilinear and grid.has("t"):
            points_with_ranges = checkpoint_frame(
                points.join(self._spans("TRUE", _GRID_TIMES_NEEDED), "_filter")
            )
            return self._add_by_filter(
                sample_in_time_ranges(grid, points_with_ranges, crs, self.axes)
            )
        if grid.is_rectilinear:
            return self._add_by_filter(
                sample_by_own_method(grid, points, crs, self.axes)
            )
        for method in methods:
            method_points = points.where(
                f"{_INTERPOLATION_METHOD} = {literal(method)}"
            ).drop("_interp")
            self._add_by_filter(
                sample_positions(grid, method_points, crs, method, lambda _: self.axes)
            )

    def _average_grid(self, shapes: DataFrame) -> None:
        shapes = self._shapes_in(self._stored.crs) if self._is_converted else shapes
        polygons = self._weighing(
            shapes.where("_box IS NULL AND geom_type = 'Polygon'")
        )
        self._add_by_filter(means_by_filter(self._stored, polygons, self.axes))

    def _warp_grid(self, boxes: DataFrame) -> None:
        self._add_by_filter(
            squares_by_filter(
                self._stored, self._weighing(boxes), self.dataset.crs, self.axes
            )
        )

    def _weighing(self, shapes: DataFrame) -> DataFrame:
        """Return the shapes of area-weighted filters, with the time range covering each filter's queries."""
        return shapes.join(self._spans("_weighs", _TIME_RANGE), "_filter")

    def _spans(self, condition: str, bounds: Mapping[str, str]) -> DataFrame:
        """Return, per ``_filter``, the range covering the ``bounds`` of its queries that satisfy ``condition``."""
        return grouped(
            self._queries.where(condition).selectExpr("_filter", *named(bounds)),
            ["_filter"],
            WIDEST_RANGE,
        )

    def _add_by_filter(self, filter_results: Dataset) -> None:
        """Join the rows computed for each ``_filter`` to every query that uses it, and record the matches."""
        query_filters = self._queries.select("query_id", "_filter")
        self._found.append(
            checkpoint_frame(filter_results.frame)
            .join(query_filters, "_filter")
            .drop("_filter")
        )

    def _find_features(self, shapes: DataFrame) -> None:
        df = self.dataset.frame
        geom_column = self.dataset.column("g")
        crs_pair = (self._stored.crs, self.dataset.crs)
        if should_clip_in_degrees(*crs_pair):
            boxes = shapes.where("_box IS NOT NULL")
            boxes = boxes.selectExpr(
                "*", pushdown_barrier(_degrees=box_in_degrees(self._box, *crs_pair))
            )
            boxes = with_columns(boxes, {"rings": box_rings(*_BOX_IN_DEGREES)})
            clipped_in_degrees = clip_to_box(
                self._features_meeting(self._stored, boxes, ["_degrees"]),
                _BOX_IN_DEGREES,
            )
            clipped = reproject_clipped(clipped_in_degrees, self._box, *crs_pair)
            intersecting = self._features_meeting(
                self.dataset, shapes.where("_box IS NULL")
            )
        else:
            intersecting = self._features_meeting(self.dataset, shapes)
            clipped = clip_to_box(
                intersecting.where("_box IS NOT NULL"), self._box, self._geographic
            )
        modified = union_all(
            [clipped, intersecting.where("_box IS NULL AND _spacing > 0")]
        )
        modified = simplify(
            modified, "IF(geom_type = 'Polygon' AND _spacing > 0, _spacing, -1D)"
        )
        modified = with_columns(
            modified,
            {geom_column: parts_to_geojson("geom_type", "rings", "part_sizes")},
        )
        parts = [modified, intersecting.where("_box IS NULL AND _spacing = 0")]
        self._found.append(
            checkpoint_frame(
                union_all(
                    part.select("query_id", *quote_all(df.columns)) for part in parts
                )
            )
        )

    def _features_meeting(
        self, layer: Dataset, shapes: DataFrame, keep_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return each parsed feature once per query whose shapes it intersects, with that query's settings."""
        digest = f"sha2({quote(layer.column('g'))}, 224) AS _digest"
        features = checkpoint_frame(
            spatial.parse_dataset_geometries(layer).selectExpr("*", digest)
        )
        pairs = spatial.find_intersecting_pairs(
            shapes,
            ["_filter", *keep_columns],
            features,
            ["_digest"],
            layer.crs.is_geographic,
        )
        return checkpoint_frame(features.join(pairs, "_digest")).join(
            self._queries, "_filter"
        )


def _find_matching_positions(
    dataset: Dataset,
    shapes: DataFrame,
    keep_columns: list[str],
    half_cell: tuple[float, float] = (0.0, 0.0),
) -> DataFrame:
    """Spatially join shapes to dataset positions and return the distinct combinations of ``keep_columns``, x and y.

    Shapes with ``_from`` and ``_to`` columns skip positions whose rows are all before or all after that time range.
    """
    x = dataset.column("x")
    y = dataset.column("y")
    bound_columns = [name for name in WIDEST_RANGE if name in shapes.columns]
    index = spatial.index_selection_shapes(
        shapes, [*keep_columns, *bound_columns], half_cell, dataset.crs.is_geographic
    )
    time_aggs = {
        f"_{agg}": f"{agg}({quote(dataset.column('t'))})"
        for agg in ("min", "max")
        if bound_columns
    }
    positions = spread(
        grouped(dataset.frame.where(index.near(quote(x), quote(y))), [x, y], time_aggs)
    )

    def build_predicate(x_expr: str, y_expr: str) -> str:
        matches_shape = spatial.selection_predicate(half_cell)(x_expr, y_expr)
        return (
            f"IF(_max < _from OR _min > _to, FALSE, {matches_shape})"
            if bound_columns
            else matches_shape
        )

    return grouped(
        index.join_points(positions, x, y, build_predicate), [*keep_columns, x, y], {}
    )


def _find_brackets(queries: DataFrame, key: str, axis: Axis) -> DataFrame:
    """Return, per query, the interpolation brackets for its listed times or levels and the axis values they need."""
    targets = queries.where(f"_{key}_listed").selectExpr(
        "*", f"posexplode(_{key}_values) AS (_number, _target)"
    )
    uses_single_node = f"(_{key}_interp = 'nearest' OR _target = _target_lower)"
    bracket = f"""struct(_number, _target,
        IF({uses_single_node}, {nearest_node("_target", axis)}, _target_lower) AS _lower,
        IF({uses_single_node}, NULL, _target_upper) AS _upper,
        IF({uses_single_node}, 0D, {fraction_of_step("_target", axis)}) AS _fraction)"""
    brackets_column = f"_{key}_steps"
    located = axis.locate(targets, "_target", "_target")
    per_query = grouped(
        located, ["query_id"], {brackets_column: f"sort_array(collect_list({bracket}))"}
    )
    return per_query.selectExpr(
        "*",
        f"array_compact(array_union({brackets_column}._lower, {brackets_column}._upper)) AS _{key}_needed",
    )
