"""Evaluate a single query on a single dataset.

The steps are: filter by coordinate values and ranges; filter or interpolate in space; interpolate to target times and
levels; resample in time; apply functions; aggregate; reproject to the output CRS; limit. Each is a lazy DataFrame
operation, so Spark pushes the filters down to the scan and prunes unused variables.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence

from swellframe.errors import QueryError
from swellframe.functions.sql import all_of, quote, quote_all, in_range
from swellframe.model.crs import Crs
from swellframe.model.dataset import Dataset
from swellframe.model.datasource import GRID
from swellframe.model.query import AREA_INTERPOLATION, Aggregate, Query, TimeFilter
from swellframe.operators import series
from swellframe.operators.aggregate import summarise
from swellframe.operators.axes import AxisReader, make_axis_reader
from swellframe.operators.columns import is_in, nan_to_null_exprs
from swellframe.operators.directions import on_unit_vectors
from swellframe.operators.fields import interpolate_grid_at_values
from swellframe.operators.named_functions import apply_functions
from swellframe.plans.areas import apply_area_weighting
from swellframe.plans.places import reproject_dataset, is_point_filter, apply_geofilter
from swellframe.plans.sampling import InterpolationTargets, sample_at_points

POINTS_REQUIRED_MESSAGE = "A trajectory needs a geofilter of points, and as many times or levels as there are points"


def evaluate(
    query: Query,
    dataset: Dataset,
    now: dt.datetime,
    layer: Dataset | None = None,
    axes: AxisReader | None = None,
) -> Dataset:
    """Evaluate ``query`` on ``dataset``, resolving relative times against ``now``.

    ``layer`` holds the geometries if the geofilter references another datasource. ``axes`` supplies the full grid's
    axes when the frame is only a subset of it. Filters on a coordinate the dataset lacks are skipped with a warning.
    """
    source_df = dataset.frame
    axes = axes or make_axis_reader(lambda: source_df)
    if not query.functions:
        dataset = _select_variables(dataset, query.variables)
    crs = dataset.crs if query.crs is None else Crs.parse(query.crs)
    conditions, axis_targets = _along_coordinates(query, dataset, now)
    dataset = dataset.where(all_of(condition for _, condition in conditions))

    has_point_filter = query.geofilter is not None and is_point_filter(
        query.geofilter, layer
    )
    n_points = (
        len(query.geofilter.geom.positions)
        if has_point_filter and layer is None
        else None
    )
    if any(
        targets.per_point and len(targets.values) != n_points
        for targets in axis_targets
    ):
        raise QueryError(POINTS_REQUIRED_MESSAGE)
    is_grid = dataset.container == GRID
    if has_point_filter and dataset.is_rectilinear:
        dataset, axis_targets = (
            sample_at_points(
                dataset, query.geofilter, crs, layer, axis_targets, conditions, axes
            ),
            [],
        )
    elif has_point_filter and is_grid:
        dataset = sample_at_points(
            dataset, query.geofilter, crs, layer, [], conditions, axes
        )
    elif query.geofilter and query.geofilter.interp == AREA_INTERPOLATION and is_grid:
        non_spatial_cols = dataset.columns_without("x", "y")
        dataset = apply_area_weighting(dataset, query.geofilter, crs, layer, axes)
        dataset = dataset.where(
            all_of(
                condition
                for column, condition in conditions
                if column in non_spatial_cols
            )
        )
    elif query.geofilter:
        dataset = apply_geofilter(
            dataset, query.geofilter, crs, layer, axes, axis_targets
        )
    for targets in axis_targets:
        dataset = _at_listed_values(dataset, targets, axes)

    if query.timefilter and query.timefilter.frequency and dataset.has("t"):
        dataset = _resample(dataset, query.timefilter)
    if query.functions:
        dataset = apply_query_functions(dataset, query)
    if query.aggregate:
        dataset = _aggregate(dataset, query.aggregate)
    return apply_limit(reproject_dataset(dataset, crs), query.limit)


def apply_query_functions(dataset: Dataset, query: Query) -> Dataset:
    """Apply a query's functions, then select the requested and derived variables."""
    result = apply_functions(dataset, query.functions)
    derived = [name for name in result.variables if name not in dataset.variables]
    requested = [
        name
        for name in query.variables or ()
        if name in result.variables or name not in dataset.variables
    ]
    return _select_variables(result, query.variables and [*requested, *derived])


def apply_limit(dataset: Dataset, limit: int | None) -> Dataset:
    """Return the first ``limit`` rows (all if None), sorted by the dataset's ordering, then other sortable columns."""
    if limit is None:
        return dataset
    sortable_cols = [
        name
        for name, dtype in dataset.frame.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    order = [
        name
        for name in dict.fromkeys([*dataset.ordering, *sortable_cols])
        if name in sortable_cols
    ]
    return dataset.with_frame(dataset.frame.orderBy(*quote_all(order)).limit(limit))


def _select_variables(dataset: Dataset, variables: Sequence[str] | None) -> Dataset:
    if not variables:
        return dataset
    if unknown := [name for name in variables if name not in dataset.frame.columns]:
        raise QueryError(
            f"The datasource has no variables {unknown}; it has {dataset.variables}"
        )
    required_cols = [
        name for name in dataset.frame.columns if name not in dataset.variables
    ]
    return dataset.with_frame(
        dataset.frame.selectExpr(
            *quote_all(dict.fromkeys([*required_cols, *variables]))
        )
    )


def _along_coordinates(
    query: Query, dataset: Dataset, now: dt.datetime
) -> tuple[list[tuple[str, str]], list[InterpolationTargets]]:
    """Return the per-coordinate filters as ``(column, condition)`` pairs, and the interpolation targets."""
    dtypes = dict(dataset.frame.dtypes)
    conditions = []
    axis_targets = []
    for selector in query.coordfilter:
        column = (
            selector.coord
            if selector.coord in dtypes
            else dataset.column(selector.coord)
        )
        conditions.append((column, is_in(column, dtypes[column], selector.values)))

    filters = []
    if query.timefilter:
        is_nearest = (
            query.timefilter.type == "trajectory"
            and query.geofilter
            and query.geofilter.interp == "nearest"
        )
        method = "nearest" if is_nearest else "linear"
        filters.append(
            ("t", query.timefilter.type, query.timefilter.resolved(now), method)
        )
    if query.levelfilter:
        filters.append(
            (
                "z",
                query.levelfilter.type,
                query.levelfilter.levels,
                query.levelfilter.interp,
            )
        )
    for key, kind, values, method in filters:
        if not dataset.has(key):
            warnings.warn(
                f"The datasource has no {key!r} coordinate, so that filter selects everything",
                stacklevel=3,
            )
        elif kind == "range":
            column = dataset.column(key)
            not_null = (
                f"{nan_to_null_exprs(dataset.frame, [column])[column]} IS NOT NULL"
            )
            conditions.append(
                (column, all_of([in_range(quote(column), *values), not_null]))
            )
        else:
            axis_targets.append(
                InterpolationTargets(
                    key, values, method, per_point=kind == "trajectory"
                )
            )
    return conditions, axis_targets


@on_unit_vectors
def _at_listed_values(
    dataset: Dataset, listed: InterpolationTargets, axes: AxisReader
) -> Dataset:
    column = dataset.column(listed.key)
    group_cols = dataset.columns_without(listed.key)
    variables = dataset.variables
    if dataset.container == GRID:
        axis = axes([column])[column]
        df = interpolate_grid_at_values(
            dataset.frame,
            column,
            listed.values,
            group_cols,
            variables,
            listed.method,
            listed.ordinal,
            axis,
        )
        df = df.drop(f"grid_{column}")
    else:
        readings = series.current_readings(
            dataset.frame, group_cols, column, variables, dataset.row_id
        )
        df = series.interpolate_series_at_values(
            readings,
            group_cols,
            column,
            listed.values,
            variables,
            listed.method,
            listed.ordinal,
        )
    if listed.per_point:
        df = df.where(f"{listed.ordinal} = point_no").drop(listed.ordinal)
    return dataset.with_frame(
        df, companions={**dataset.companions, listed.ordinal: listed.key}
    )


@on_unit_vectors
def _resample(dataset: Dataset, timefilter: TimeFilter) -> Dataset:
    """Downsample each series. Interpolation fills gaps in readings, but missing grid cells stay missing."""
    df = dataset.frame
    time = dataset.column("t")
    group_cols = dataset.columns_without("t")
    if timefilter.resample == "mean":
        return dataset.with_frame(
            series.resample_by_mean(
                df, group_cols, time, dataset.numeric_variables, timefilter.frequency
            )
        )
    variables = dataset.variables
    is_grid = dataset.container == GRID
    if not is_grid:
        df = series.current_readings(df, group_cols, time, variables, dataset.row_id)
    df = series.resample_at_ticks(
        df,
        group_cols,
        time,
        variables,
        timefilter.frequency,
        timefilter.resample,
        not is_grid,
    )
    return dataset.with_frame(
        df.selectExpr(*quote_all([*group_cols, time, *variables]))
    )


def _aggregate(dataset: Dataset, aggregate: Aggregate) -> Dataset:
    reduced_keys = (
        *(dataset.space_keys if aggregate.spatial else ()),
        *(("t",) if aggregate.temporal else ()),
    )
    if not reduced_keys:
        return dataset
    if not (dataset.numeric_variables and aggregate.operations):
        raise QueryError(
            "An aggregate needs at least one numeric variable and one operation"
        )
    group_cols = dataset.columns_without(*reduced_keys)
    is_sample = dataset.container != GRID
    variables = dataset.numeric_variables
    operations = aggregate.operations
    return dataset.with_frame(
        summarise(
            dataset.frame,
            group_cols,
            variables,
            operations,
            is_sample,
            dataset.directions,
        )
    )
