"""Downsampling of irregular series, and interpolation at requested times or levels.

These operators never sort the raw readings of a series. They first aggregate to the first and last reading per period,
which distributes skewed stations across the cluster, and then apply window functions to the aggregated periods.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from swellframe.functions.sql import any_of, constant, quote, quote_all
from swellframe.functions.times import as_number, epoch_micros, period_start
from swellframe.functions.values import blend
from swellframe.model.times import Frequency
from swellframe.operators.aggregate import grouped, means, get_latest_records
from swellframe.operators.axes import InlineAxis, to_number
from swellframe.operators.columns import (
    is_numeric,
    named,
    nan_to_null,
    nan_to_null_exprs,
    with_columns,
)
from swellframe.operators.joins import join_summary
from swellframe.session import checkpoint_frame

# Window bucket size for sub-hourly periods. Longer periods need no bucketing: under 9,000 rows per series per year.
_PERIODS_PER_BUCKET = 65_536

# A frequency, or a function that maps a SQL timestamp expression to a SQL expression for its period start.
Periods = Frequency | str | Callable[[str], str]


def current_readings(
    readings: DataFrame,
    series_keys: Sequence[str],
    axis_col: str,
    variables: Sequence[str],
    revision: str | None = None,
) -> DataFrame:
    """Deduplicate to one reading per series and non-missing ``axis_col`` value, converting NaN to null.

    The reading with the highest ``revision`` is kept, even if its values are missing. Without a revision column,
    numeric variables are averaged and other variables take their maximum.
    """
    valid_df = readings.where(
        f"{nan_to_null_exprs(readings, [axis_col])[axis_col]} IS NOT NULL"
    )
    if revision is None:
        numeric_cols = [name for name in variables if is_numeric(readings, name)]
        agg_exprs = {name: f"max({quote(name)})" for name in variables} | means(
            readings, numeric_cols
        )
        return grouped(valid_df, [*series_keys, axis_col], agg_exprs)
    latest_df = get_latest_records(
        valid_df.selectExpr(*quote_all([*series_keys, axis_col, *variables, revision])),
        [*series_keys, axis_col],
        revision,
    )
    return nan_to_null(latest_df.drop(revision), variables)


def resample_by_mean(
    readings: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    variables: Sequence[str],
    frequency: Periods,
) -> DataFrame:
    """Average each variable per series and period, omitting empty periods. ``time_col`` becomes the period start."""
    keys = {name: quote(name) for name in series_keys} | {
        time_col: _start_of_period(time_col, frequency)
    }
    return grouped(
        readings.where(f"{quote(time_col)} IS NOT NULL"),
        keys,
        means(readings, variables),
    )


def resample_at_ticks(
    readings: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    variables: Sequence[str],
    frequency: Periods,
    method: str = "linear",
    skip_missing: bool = True,
) -> DataFrame:
    """Resample each series at the start (tick) of every non-empty period. ``time_col`` becomes the tick.

    ``linear`` interpolates between the readings around the tick and is null if there is none at or before it.
    ``nearest`` takes the closer reading, the earlier on a tie, and adds its timestamp as ``<variable>_time``. With
    ``skip_missing``, nulls are skipped per variable. The input must be deduplicated as by `current_readings`.
    """
    ticks, brackets = find_tick_neighbours(
        readings, series_keys, time_col, variables, frequency, skip_missing
    )
    output_exprs = {}
    for name, bracket in brackets.items():
        if method == "nearest":
            output_exprs[f"{name}_time"] = f"{bracket.nearest()}.at"
        output_exprs[name] = bracket.value(method)
    return ticks.selectExpr(*quote_all([*series_keys, time_col]), *named(output_exprs))


def find_tick_neighbours(
    readings: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    variables: Sequence[str],
    frequency: Periods,
    skip_missing: bool,
    short_period_micros: int | str | None = None,
) -> tuple[DataFrame, dict[str, InterpolationBracket]]:
    """Return the tick rows for `resample_at_ticks` and each variable's interpolation bracket around the tick.

    If ``frequency`` is a function for sub-hourly periods, ``short_period_micros`` is a SQL expression for their length.
    """
    boundaries = _aggregate_boundary_readings(
        readings,
        series_keys,
        time_col,
        variables,
        _start_of_period(time_col, frequency),
        skip_missing,
    )
    if not callable(frequency) and Frequency.parse(frequency).is_under_an_hour:
        short_period_micros = Frequency.parse(frequency).length
    if short_period_micros is None:
        neighbours_df = _with_neighbours(
            boundaries, _window(series_keys, "_period"), len(variables)
        )
    else:
        neighbours_df = _with_bucketed_neighbours(
            boundaries,
            series_keys,
            len(variables),
            f"({short_period_micros} * {_PERIODS_PER_BUCKET}L)",
        )
    brackets = {
        name: InterpolationBracket(
            f"_before{n}",
            f"coalesce(_first{n}, _after{n})",
            "_period",
            "timestamp_ntz",
            is_numeric(readings, name),
        )
        for n, name in enumerate(variables)
    }
    return neighbours_df.selectExpr("*", f"_period AS {quote(time_col)}"), brackets


def interpolate_series_at_values(
    readings: DataFrame,
    series_keys: Sequence[str],
    axis_col: str,
    targets: Sequence[Any],
    variables: Sequence[str],
    method: str = "linear",
    ordinal_col: str = "target_no",
) -> DataFrame:
    """Interpolate each series at the target times or levels. ``ordinal_col`` holds the index into ``targets``.

    Each variable uses its closest non-null readings, regardless of the gap between them. Series with no non-null
    values are omitted. ``linear`` returns null outside the range of a series. The input must be deduplicated as by
    `current_readings`.
    """
    axis_type = (
        "timestamp_ntz"
        if dict(readings.dtypes)[axis_col] == "timestamp_ntz"
        else "double"
    )
    targets = [
        None if target is None or math.isnan(to_number(target)) else target
        for target in targets
    ]
    target_axis = InlineAxis(axis_col, axis_type, set(targets) - {None})
    boundaries = _aggregate_boundary_readings(
        readings,
        series_keys,
        axis_col,
        variables,
        target_axis.index(quote(axis_col)),
        skip_missing=True,
    )
    window = _window(series_keys, "_period")
    neighbours_df = _with_neighbours(boundaries, window, len(variables)).selectExpr(
        "*", f"lag(_period) {window} AS _earlier", f"lead(_period) {window} AS _later"
    )

    # Each period emits a row for the target at its start and for those of the empty periods before it. The last period
    # also emits all later targets. Null targets are ordered last.
    ordinals_by_target: dict[Any, list[int]] = {
        target: [] for target in [*target_axis.values, None]
    }
    for ordinal, target in enumerate(targets):
        ordinals_by_target[target].append(ordinal)
    target_indices_expr = f"sequence(coalesce(_earlier + 1, -1), IF(_later IS NULL, {target_axis.size}, _period))"
    targets_df = neighbours_df.selectExpr(
        "*", f"explode({target_indices_expr}) AS _cut"
    ).selectExpr(
        "*",
        f"get({target_axis.array}, _cut) AS _target",
        f"explode(get({constant(list(ordinals_by_target.values()), 'array<array<int>>')}, _cut)) AS _number",
    )
    output_exprs = {ordinal_col: "_number", axis_col: "_target"}
    for n, name in enumerate(variables):
        before = f"IF(_cut > _period, coalesce(_last{n}, _before{n}), _before{n})"
        after = f"IF(_cut > _period, NULL, coalesce(_first{n}, _after{n}))"
        value = InterpolationBracket(
            before, after, "_target", axis_type, is_numeric(readings, name)
        ).value(method)
        output_exprs[name] = f"IF(_target IS NULL, NULL, {value})"
    return targets_df.selectExpr(*quote_all(series_keys), *named(output_exprs))


class InterpolationBracket:
    """Builds SQL to interpolate between two nullable ``struct<at, value>`` readings. Non-numeric values use nearest."""

    def __init__(
        self, before: str, after: str, target: str, data_type: str, is_number: bool
    ):
        self.before = before
        self.after = after
        self.is_number = is_number
        before_coord, target_coord, after_coord = (
            as_number(coord, data_type)
            for coord in (f"{before}.at", target, f"{after}.at")
        )
        self.back = f"({target_coord} - {before_coord})"
        self.ahead = f"({after_coord} - {target_coord})"

    def nearest(self) -> str:
        return f"IF({self.before} IS NULL OR {self.ahead} < {self.back}, {self.after}, {self.before})"

    def value(self, method: str) -> str:
        if method == "nearest" or not self.is_number:
            return f"{self.nearest()}.value"
        interpolated = blend(
            f"{self.before}.value",
            f"{self.after}.value",
            f"({self.back} / ({self.back} + {self.ahead}))",
        )
        return f"IF({self.ahead} = 0, {self.after}.value, {interpolated})"


def _start_of_period(time_col: str, frequency: Periods) -> str:
    return (
        frequency(quote(time_col))
        if callable(frequency)
        else period_start(quote(time_col), Frequency.parse(frequency))
    )


def boundary_reading(agg_func: str, coord: str, value: str) -> str:
    """Build an aggregate for the reading at the ``min`` or ``max`` of ``coord``, as a ``struct<at, value>`` or null."""
    return f"IF({agg_func}({coord}) IS NULL, NULL, named_struct('at', {agg_func}({coord}), 'value', {agg_func}_by({value}, {coord})))"


def _aggregate_boundary_readings(
    readings: DataFrame,
    series_keys: Sequence[str],
    axis_col: str,
    variables: Sequence[str],
    period_expr: str,
    skip_missing: bool,
) -> DataFrame:
    """Aggregate each variable's first and last reading per series and ``_period`` as ``_first<n>`` and ``_last<n>``."""
    conditions = [
        f"{value} IS NOT NULL" if skip_missing else "TRUE"
        for value in quote_all(variables)
    ]
    agg_exprs = {}
    for n, (value, condition) in enumerate(zip(quote_all(variables), conditions)):
        coord = f"IF({condition}, {quote(axis_col)}, NULL)"
        agg_exprs |= {
            f"_first{n}": boundary_reading("min", coord, value),
            f"_last{n}": boundary_reading("max", coord, value),
        }
    keys = {name: quote(name) for name in series_keys} | {"_period": period_expr}
    return grouped(readings.where(any_of(conditions or ["TRUE"])), keys, agg_exprs)


def _window(partition_cols: Sequence[str], order_by: str) -> str:
    return f"OVER (PARTITION BY {', '.join(quote_all(partition_cols)) or 0} ORDER BY {order_by})"


def _with_neighbours(boundaries: DataFrame, window: str, n_variables: int) -> DataFrame:
    """Add each variable's closest reading in an earlier and in a later period, as ``_before<n>`` and ``_after<n>``."""
    if n_variables == 1:
        # With a single variable, every period row has a reading, so there are no nulls to skip.
        return boundaries.selectExpr(
            "*", f"lag(_last0) {window} AS _before0", "_first0 AS _after0"
        )
    return boundaries.selectExpr(
        "*",
        *(
            f"lag(_last{n}) IGNORE NULLS {window} AS _before{n}"
            for n in range(n_variables)
        ),
        *(
            f"lead(_first{n}) IGNORE NULLS {window} AS _after{n}"
            for n in range(n_variables)
        ),
    )


def _with_bucketed_neighbours(
    boundaries: DataFrame,
    series_keys: Sequence[str],
    n_variables: int,
    bucket_micros: str,
) -> DataFrame:
    """Find neighbouring readings within time buckets and then across buckets, to bound the window partition size."""
    variable_indices = range(n_variables)
    bucket_keys = [*series_keys, "_run"]
    neighbour_cols = [
        f"{side}{n}" for side in ("_before", "_after") for n in variable_indices
    ]
    boundaries = checkpoint_frame(
        boundaries.selectExpr(
            "*", f"floor({epoch_micros('_period')} / {bucket_micros}) AS _run"
        )
    )
    agg_exprs = {f"_first{n}": f"min(_first{n})" for n in variable_indices} | {
        f"_last{n}": f"max(_last{n})" for n in variable_indices
    }
    buckets = _with_neighbours(
        grouped(boundaries, bucket_keys, agg_exprs),
        _window(series_keys, "_run"),
        n_variables,
    )
    buckets = buckets.selectExpr(
        *quote_all(bucket_keys), *(f"{name} AS _run{name}" for name in neighbour_cols)
    )
    joined_df = join_summary(
        _with_neighbours(boundaries, _window(bucket_keys, "_period"), n_variables),
        buckets,
        bucket_keys,
    )
    return with_columns(
        joined_df, {name: f"coalesce({name}, _run{name})" for name in neighbour_cols}
    )
