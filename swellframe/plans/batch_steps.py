"""Batched versions of the reduction steps in `evaluate`, for many queries on one dataset.

Each row is tagged with the ``query_id`` that selected it, and each step processes only the queries that request it.
Only reduced outputs are checkpointed; the selected rows, which can be many times larger than the dataset, are not.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from swellframe.functions.sql import any_of, literal, quote, quote_all
from swellframe.functions.times import epoch_micros, period_start
from swellframe.functions.values import blend, nearer
from swellframe.limits import LISTED_AXIS_VALUES
from swellframe.model.dataset import Dataset
from swellframe.model.query import OPERATIONS, Query
from swellframe.model.times import Frequency
from swellframe.operators import series
from swellframe.operators.aggregate import grouped, summarise
from swellframe.operators.columns import (
    is_numeric,
    named,
    nan_to_null_exprs,
    with_columns,
)
from swellframe.operators.directions import vectors_to_angles, angles_to_vectors
from swellframe.operators.downsample import coarsen, thin_points
from swellframe.operators.joins import join_summary, union_all, weighed
from swellframe.plans.batch_selection import BatchSelection
from swellframe.plans.batch_shapes import Layers
from swellframe.plans.evaluate import apply_query_functions
from swellframe.session import checkpoint_frame

_ORDINAL_COLUMNS = {"g": "point_no", "t": "time_no", "z": "level_no"}
_Step = Callable[[DataFrame], DataFrame]

# Limits are first applied within this many salt buckets, so no single task ranks a query's entire result.
_SALT_BUCKETS = 256


def to_long_format(
    dataset: Dataset, df: DataFrame, variables: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Unpivot rows of ``dataset`` tagged with a ``query_id`` into the result schema shared by all datasources.

    The output has one row per ``variable``, with a numeric ``value`` or a ``text`` (both null if missing); a feature's
    geometry counts as a variable. Each row has ``time_utc``, ``level``, ``x`` and ``y``, any remaining coordinates as
    JSON in ``others``, and a ``row_id`` and ``point_no``. For values sampled from a grid, the last two identify the
    geofilter's feature. Columns that do not apply are null. ``variables`` may map each name to a SQL condition that
    determines which rows include it.
    """

    def cast_or_null(name: str | None, data_type: str) -> str:
        return f"CAST({quote(name) if name in df.columns else 'NULL'} AS {data_type})"

    coords = {
        key: name for key, name in dataset.coordinates.items() if name in df.columns
    }
    other_coords = [
        quote(name)
        for key, name in coords.items()
        if key not in ("t", "z", "x", "y", "g")
    ]
    location_exprs = {
        "point_no": cast_or_null("point_no", "INT"),
        "time_utc": cast_or_null(coords.get("t"), "TIMESTAMP_NTZ"),
        "level": cast_or_null(coords.get("z"), "DOUBLE"),
        "x": cast_or_null(coords.get("x"), "DOUBLE"),
        "y": cast_or_null(coords.get("y"), "DOUBLE"),
        "others": (
            f"nullif(to_json(struct({', '.join(other_coords)})), '{{}}')"
            if other_coords
            else "string(NULL)"
        ),
        "row_id": (
            "_feature.id"
            if "_feature" in df.columns
            else cast_or_null(dataset.row_id, "STRING")
        ),
    }
    conditions = variables if isinstance(variables, Mapping) else {}
    stack_args = []
    geometry = (
        [coords["g"]] if "g" in coords and coords["g"] not in dataset.companions else []
    )
    for name, value in nan_to_null_exprs(df, [*variables, *geometry]).items():
        content = (
            f"double({value}), string(NULL)"
            if is_numeric(df, name)
            else f"double(NULL), string({value})"
        )
        stack_args.append(f"{conditions.get(name, 'TRUE')}, {literal(name)}, {content}")
    stack_args = stack_args or ["FALSE, string(NULL), double(NULL), string(NULL)"]
    stack = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (_is_asked, variable, value, text)"
    wide_df = df.selectExpr(
        "*", *named({f"_{name}_here": sql for name, sql in location_exprs.items()})
    )
    long_df = wide_df.selectExpr(
        "query_id", *(f"_{name}_here AS {name}" for name in location_exprs), stack
    )
    return long_df.where("_is_asked").drop("_is_asked")


def evaluate_query_batch(
    queries: DataFrame, dataset: Dataset, common_query: Query, layers: Layers
) -> DataFrame:
    """Return long-format results for ``queries``. Settings are columns, except those shared via ``common_query``."""
    return _BatchPipeline(
        BatchSelection(queries, dataset, common_query, layers)
    ).results()


class _BatchPipeline:
    def __init__(self, selection: BatchSelection):
        self.selection = selection
        self.dataset = selection.dataset
        self.is_grid = selection.is_grid
        self.common = selection.common
        self._stored: list[tuple[str, DataFrame]] = []

    def results(self) -> DataFrame:
        self._advance(
            {
                "_downsamples": (
                    self._blending(self._coarsen) if self.is_grid else self._thin
                )
            }
        )
        if self.dataset.has("z"):
            self._advance(
                {"_lists_levels": self._blending(partial(self._at_listed_values, "z"))}
            )
        if self.dataset.has("t"):
            temporal_steps = {
                "_lists_times": partial(self._at_listed_values, "t"),
                "_lists_times_everywhere": self._whole_series_at_listed_times,
                "_takes_means": self._resample_by_mean,
                "_reads_long_ticks": partial(self._resample_at_ticks, None),
                "_reads_short_ticks": partial(self._resample_at_ticks, "_length"),
            }
            self._advance(
                {name: self._blending(step) for name, step in temporal_steps.items()}
            )
        unreduced_df = self._with_functions(
            self._current("NOT (_aggregates OR _is_only_cut)")
        )
        conditions = {
            name: self._is_asked(name) for name in self._view(unreduced_df).variables
        }
        # Sort by query_id so readers of the written results can skip pages that belong to other queries.
        results = [
            (
                self.selection.without_settings(unreduced_df).sortWithinPartitions(
                    "query_id"
                ),
                conditions,
            )
        ]
        if reduced := self._reduced(conditions):
            results.append(reduced)
        return union_all(
            to_long_format(self.dataset, self.selection.of(df, "TRUE"), variables)
            for df, variables in results
        )

    def _reduced(
        self, conditions: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]] | None:
        """Return the rows of aggregated and limited queries with each variable's inclusion condition, or None."""
        parts, variables = [], {}
        if "_is_only_cut" in self.selection.steps:
            parts.append(
                self._early_rows(self._with_functions(self._current("_is_only_cut")))
            )
            variables |= {
                name: f"_is_only_cut AND {condition}"
                for name, condition in conditions.items()
            }
        if "_aggregates" in self.selection.steps:
            use_block_stats = self.selection.is_crowded and not self.common.functions
            df = self._with_functions(
                self._current(
                    f"_aggregates AND NOT (_only_aggregates AND {use_block_stats})"
                )
            )
            parts += (
                [self._aggregate(df)]
                if (numeric_variables := self._view(df).numeric_variables)
                else []
            )
            parts += (
                [self.selection.of(self.selection.block_statistics(), "TRUE")]
                if use_block_stats
                else []
            )
            variables |= {
                f"{name}_{op}": f"_aggregates AND {conditions[name]} AND array_contains(_operations, '{op}')"
                for name in numeric_variables
                for op in OPERATIONS
            }
        return (
            (checkpoint_frame(self._first_rows(union_all(parts))), variables)
            if parts
            else None
        )

    def _is_asked(self, name: str) -> str:
        """Build the condition for including a variable. Temporal and spatial means keep only numeric variables."""
        if name not in self.dataset.variables:
            return "TRUE"
        is_averaged = f"_takes_means OR _weighs OR _downsamples AND {self.is_grid}"
        is_retained = (
            "TRUE" if name in self.dataset.numeric_variables else f"NOT ({is_averaged})"
        )
        return f"_wants{self.dataset.variables.index(name)} AND {is_retained}"

    def _with_functions(self, df: DataFrame) -> DataFrame:
        if not self.common.functions:
            return df
        view = self._view(df)
        frame = df.selectExpr(*quote_all(view.frame.columns), "_arguments")
        view = view.with_frame(frame, companions={**view.companions, "_arguments": "t"})
        return self.selection.of(
            apply_query_functions(view, self.common).frame.drop("_arguments"), "TRUE"
        )

    def _blending(self, step: _Step) -> _Step:
        """Wrap an averaging or interpolation step so that it treats directions as unit vectors."""
        directions = self.dataset.directions
        return lambda df: vectors_to_angles(
            step(angles_to_vectors(df, directions)), directions
        )

    def _advance(self, steps: Mapping[str, _Step]) -> None:
        """Apply each step to the queries matching its `STEP_CONDITIONS` entry; the steps are mutually exclusive."""
        if active_steps := [name for name in steps if name in self.selection.steps]:
            transformed_df = union_all(
                steps[name](self._current(name)) for name in active_steps
            )
            self._stored.append(
                (any_of(active_steps), checkpoint_frame(transformed_df))
            )

    def _current(self, condition: str) -> DataFrame:
        """Return the latest step's output for each query matching ``condition``, with the query's settings."""
        parts = []
        for step_condition, df in reversed(self._stored):
            parts.append(self.selection.of(df, condition))
            condition = f"({condition}) AND NOT {step_condition}"
        return union_all([self.selection.rows(condition), *parts])

    def _view(self, df: DataFrame) -> Dataset:
        companions = {
            "query_id": "query",
            "_feature": "g",
            **{name: key for key, name in _ORDINAL_COLUMNS.items()},
        }
        return self.dataset.with_frame(
            self.selection.without_settings(df), companions=companions
        )

    def _coarsen(self, df: DataFrame) -> DataFrame:
        view = self._view(df)
        axis_cols = [self.dataset.column(key) for key in "yx"]
        group_cols = view.columns_without(*view.space_keys)
        return coarsen(
            df,
            axis_cols,
            group_cols,
            view.numeric_variables,
            self.selection.block_sizes(),
        ).drop("n_cells")

    def _thin(self, df: DataFrame) -> DataFrame:
        view = self._view(df)
        geographic = self.dataset.crs.is_geographic
        x, y = view.column("x"), view.column("y")
        cols = quote_all(view.frame.columns)
        return thin_points(
            df.select(*cols, "_spacing"),
            x,
            y,
            "_spacing",
            view.row_id,
            geographic,
            ["query_id"],
        ).select(*cols)

    def _at_listed_values(self, key: str, df: DataFrame) -> DataFrame:
        view = self._view(df)
        name = self.dataset.column(key)
        group_cols = view.columns_without(key)
        axis_col = quote(name)
        variables = view.variables
        if self.is_grid:
            point_steps = f"IF(_{key}_per_point, slice(_{key}_steps, point_no + 1, 1), _{key}_steps)"
            paired = df.selectExpr(
                "*",
                f"inline({point_steps if 'point_no' in df.columns else f'_{key}_steps'})",
            )
            paired = paired.where(
                f"{axis_col} IN (_lower, _upper) OR _target IS NULL OR _limit IS NOT NULL"
            )
            agg_exprs = {
                v: _interpolate_on_axis(axis_col, quote(v), is_numeric(df, v))
                for v in variables
            }
        else:
            readings = series.current_readings(
                df, group_cols, name, variables, view.row_id
            )
            readings = self.selection.of(
                readings.where(
                    any_of(f"{v} IS NOT NULL" for v in quote_all(variables))
                ),
                "TRUE",
            )
            paired = readings.selectExpr(
                "*", f"posexplode(_{key}_values) AS (_number, _target)"
            )
            paired = paired.where(
                f"NOT _{key}_per_point OR _number = point_no"
                if "point_no" in group_cols
                else "TRUE"
            )
            agg_exprs = {
                v: _interpolate_irregular_series(
                    key, axis_col, quote(v), is_numeric(df, v)
                )
                for v in variables
            }
        paired = with_columns(
            paired, {"_number": f"IF(_{key}_per_point, NULL, _number)"}
        )
        interpolated = grouped(paired, [*group_cols, "_number", "_target"], agg_exprs)
        return interpolated.withColumnsRenamed(
            {"_number": _ORDINAL_COLUMNS[key], "_target": name}
        )

    def _whole_series_at_listed_times(self, df: DataFrame) -> DataFrame:
        """Like `_at_listed_values` for queries on a table's entire series, interpolating once per distinct time."""
        table = self.dataset
        time = self.dataset.column("t")
        max_targets = LISTED_AXIS_VALUES.of(df)
        query_times = self.selection.placeless("_lists_times_everywhere").selectExpr(
            "*", f"posexplode(_t_values) AS (time_no, {quote(time)})"
        )
        targets = [
            target
            for (target,) in grouped(query_times, [time], {}).take(max_targets + 1)
        ]
        if not 0 < len(targets) <= max_targets or not table.variables:
            return self._at_listed_values("t", df)
        keys = table.columns_without("t")
        vector_table = table.with_frame(
            angles_to_vectors(table.frame, table.directions)
        )
        readings = checkpoint_frame(
            series.current_readings(
                vector_table.frame, keys, time, vector_table.variables, table.row_id
            )
        )
        raw_readings = series.current_readings(
            table.frame, keys, time, table.variables, table.row_id
        )
        has_data = {
            f"_has{n}": f"count({name}) > 0"
            for n, name in enumerate(quote_all(table.variables))
        }
        interpolated = series.interpolate_series_at_values(
            readings, keys, time, targets, vector_table.variables
        )
        interpolated = join_summary(
            interpolated,
            weighed(
                grouped(raw_readings if table.directions else readings, keys, has_data)
            ),
            keys,
        )
        joined = join_summary(interpolated, query_times, [time], "inner").where(
            self.selection.takes_series
        )
        non_empty = joined.where(
            any_of(f"_has{n} AND _wants{n}" for n in range(len(has_data)))
        )
        return non_empty.select(
            "query_id", "time_no", *quote_all([*keys, time, *vector_table.variables])
        )

    def _resample_by_mean(self, df: DataFrame) -> DataFrame:
        view = self._view(df)
        return series.resample_by_mean(
            df,
            view.columns_without("t"),
            view.column("t"),
            view.numeric_variables,
            _period,
        )

    def _resample_at_ticks(
        self, short_period_length: str | None, df: DataFrame
    ) -> DataFrame:
        view = self._view(df)
        time = self.dataset.column("t")
        keys = [
            *view.columns_without("t"),
            "_in_months",
            "_length",
            "_origin",
            "_is_nearest",
        ]
        df = df.selectExpr("*", "_resample = 'nearest' AS _is_nearest")
        if not self.is_grid:
            df = series.current_readings(df, keys, time, view.variables, view.row_id)
        ticks, brackets = series.find_tick_neighbours(
            df,
            keys,
            time,
            view.variables,
            _period,
            not self.is_grid,
            short_period_length,
        )
        values = {
            name: f"IF(_is_nearest, {bracket.value('nearest')}, {bracket.value('linear')})"
            for name, bracket in brackets.items()
        }
        return ticks.selectExpr(
            *quote_all([*view.columns_without("t"), time]), *named(values)
        )

    def _aggregate(self, df: DataFrame) -> DataFrame:
        view = self._view(df)
        retained_cols = {
            "_spatial": view.columns_without(*view.space_keys),
            "_temporal": view.columns_without("t"),
        }
        keys = {
            name: f"IF({any_of(flag for flag, cols in retained_cols.items() if name not in cols)}, NULL, {quote(name)})"
            for name in view.columns_without()
        }
        keyed_df = with_columns(df, keys)
        is_sample = not self.is_grid
        stats_df = summarise(
            keyed_df,
            list(keys),
            view.numeric_variables,
            OPERATIONS,
            is_sample,
            view.directions,
        )
        return self.selection.of(stats_df, "_aggregates")

    def _early_rows(self, df: DataFrame) -> DataFrame:
        """Prune rows after the hour in which each query reaches its limit, since they do not need to be ranked."""
        if not self.dataset.has("t"):
            return df
        hour = f"coalesce({epoch_micros(quote(self.dataset.column('t')))} DIV 3600000000, {-(2**62)})"
        counts = grouped(
            df,
            {"query_id": "query_id", "_limit": "_limit", "_hour": hour},
            {"_n": "count(1)"},
        )
        counts = counts.selectExpr(
            "*",
            "sum(_n) OVER (PARTITION BY query_id ORDER BY _hour) - _n AS _n_earlier",
        )
        cutoffs = grouped(
            counts.where("_n_earlier < _limit"),
            ["query_id"],
            {"_last_hour": "max(_hour)"},
        )
        return (
            df.join(weighed(cutoffs), "query_id")
            .where(f"{hour} <= _last_hour")
            .drop("_last_hour")
        )

    def _first_rows(self, df: DataFrame) -> DataFrame:
        view = self._view(df)
        order = ", ".join(quote_all(view.ordering))
        for salt in (f"pmod(hash({order}), {_SALT_BUCKETS})", "0"):
            window = f"PARTITION BY query_id, IF(_limit IS NULL, hash({order}), {salt}) ORDER BY {order}"
            ranked = df.selectExpr(
                *quote_all(view.frame.columns),
                "_limit",
                f"row_number() OVER ({window}) AS _rank",
            )
            df = ranked.where("_limit IS NULL OR _rank <= _limit")
        return df.drop("_limit", "_rank")


def _period(time: str) -> str:
    """Build SQL for the start of the period containing ``time``, using the frequency of each row's query."""
    months, fixed = (
        period_start(time, Frequency(unit, "_length", "_origin"))
        for unit in ("month", "microsecond")
    )
    return f"IF(_in_months, {months}, {fixed})"


def _interpolate_on_axis(axis_col: str, value: str, is_number: bool) -> str:
    """Build an aggregate that interpolates a grid between ``_lower`` and ``_upper`` (nearest if non-numeric)."""
    lower, upper = (
        f"max(IF({axis_col} = {bound}, {value}, NULL))"
        for bound in ("_lower", "_upper")
    )
    return (blend if is_number else nearer)(lower, upper, "max(_fraction)")


def _interpolate_irregular_series(
    key: str, axis_col: str, value: str, is_number: bool
) -> str:
    """Build an aggregate that interpolates an irregular series at ``_target``."""
    before = series.boundary_reading(
        "max",
        f"IF({axis_col} < _target AND {value} IS NOT NULL, {axis_col}, NULL)",
        value,
    )
    after = series.boundary_reading(
        "min",
        f"IF({axis_col} >= _target AND {value} IS NOT NULL, {axis_col}, NULL)",
        value,
    )
    bracket = series.InterpolationBracket(
        before, after, "_target", "timestamp_ntz" if key == "t" else "double", is_number
    )
    return f"IF(max(_{key}_interp = 'nearest'), {bracket.value('nearest')}, {bracket.value('linear')})"
