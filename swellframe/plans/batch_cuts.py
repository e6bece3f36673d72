"""Deduplicated storage for rows shared by the results of many queries.

A selection-only query without a geofilter returns much of its datasource, so storing a copy per query would scale as
queries times rows. Such queries instead share one stored *part* that covers all their ranges and variables. Each result
is a *slice* of that part, defined by its ``times``, ``levels`` and ``variables``. Any other result is its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from swellframe.functions.sql import literal
from swellframe.functions.times import epoch_micros
from swellframe.model.dataset import Dataset
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import named, with_columns
from swellframe.operators.joins import join_summary, union_all
from swellframe.session import written

SLICE_COLUMNS = {
    "result_id": "bigint",
    "part_id": "bigint",
    "times": "array<timestamp_ntz>",
    "levels": "array<double>",
    "variables": "array<string>",
}

# Predicate on query settings that is true when the result is a slice of a shared part.
IS_SELECTION_ONLY = """(_filter IS NULL AND _length IS NULL AND _limit IS NULL AND coalesce(array_size(_arguments), 0) = 0
    AND NOT (_t_listed OR _z_listed OR _spatial OR _temporal)) <=> TRUE"""

# Maps each digest metric to its aggregate over rows and the function that merges partial aggregates.
_DIGEST_METRICS = {
    "n_rows": ("count(1)", "sum"),
    "n_numbers": ("count(value)", "sum"),
    "n_texts": ("count(text)", "sum"),
    "value_sum": ("sum(value)", "sum"),
    "value_min": ("min(value)", "min"),
    "value_max": ("max(value)", "max"),
    "first_time": ("min(time_utc)", "min"),
    "last_time": ("max(time_utc)", "max"),
}
_MERGE_AGGREGATES = {
    name: f"{merge}({name})" for name, (_, merge) in _DIGEST_METRICS.items()
}
_HOUR_MICROS = 3_600_000_000


def plan_shared_parts(
    queries: DataFrame, dataset: Dataset
) -> tuple[DataFrame, DataFrame]:
    """Given ``queries`` of one shape, return the queries that produce the stored parts, and the slice definitions."""
    shareable = queries.where(IS_SELECTION_ONLY)
    merged_settings = {}
    for name in ("_t_values", "_z_values"):
        bounds = {"min": f"get({name}, 0)", "max": f"get({name}, 1)"}
        merged_bounds = (
            f"IF(every({bound} IS NOT NULL), {agg}({bound}), NULL)"
            for agg, bound in bounds.items()
        )
        merged_settings[name] = (
            f"IF(every({name} IS NOT NULL), array({', '.join(merged_bounds)}), NULL)"
        )
    variable_union = (
        "array_distinct(flatten(collect_set(sort_array(array_distinct(_variables)))))"
    )
    merged_settings["_variables"] = (
        f"IF(every(size(_variables) > 0), {variable_union}, array())"
    )
    parts = grouped(
        shareable, ["_selectors"], {"part_id": "min(query_id)", **merged_settings}
    )
    members = join_summary(
        shareable, parts.select("_selectors", "part_id"), ["_selectors"], "inner"
    )
    slices = members.selectExpr(
        "query_id AS result_id",
        "part_id",
        f"IF({dataset.has('t')}, _t_values, NULL) AS times",
        f"IF({dataset.has('z')}, _z_values, NULL) AS levels",
        "_variables AS variables",
    )
    # Include the feature geometry in every result.
    if dataset.has("g"):
        with_geometry = f"IF(size(variables) = 0, variables, array_append(variables, {literal(dataset.column('g'))}))"
        slices = with_columns(slices, {"variables": with_geometry})
    merged_queries = shareable.drop(*merged_settings).join(
        parts.selectExpr("part_id AS query_id", *merged_settings), "query_id"
    )
    return (
        queries.where(f"NOT ({IS_SELECTION_ONLY})").unionByName(merged_queries),
        slices,
    )


def slice_results(parts: DataFrame, slices: DataFrame) -> DataFrame:
    """Apply ``slices`` to the stored parts and return the rows of every result, keyed by ``result_id``."""
    pairs = parts.join(slices, "part_id", "left").where(
        f"{_is_within('time_utc', 'times')} AND {_is_asked()}"
    )
    return pairs.selectExpr(
        "coalesce(result_id, part_id) AS result_id", *parts.drop("part_id").columns
    )


def compute_result_digests(parts: DataFrame, slices: DataFrame) -> DataFrame:
    """Compute summary metrics per ``result_id`` and ``variable`` for the rows that `slice_results` returns.

    Each shared part is pre-aggregated once by timestamp and by hour. A slice joins the per-timestamp aggregates only
    for its first and last hour.
    """
    flagged = parts.join(
        slices.selectExpr("part_id", "TRUE AS _is_shared").distinct(), "part_id", "left"
    )
    keys = {name: name for name in ("part_id", "variable")}
    keys |= {
        "level": "IF(_is_shared, level, NULL)",
        "_time": "IF(_is_shared, time_utc, NULL)",
    }
    by_timestamp = written(
        grouped(
            flagged, keys, {name: expr for name, (expr, _) in _DIGEST_METRICS.items()}
        )
    )
    by_timestamp = by_timestamp.selectExpr("*", f"{_hour_bucket('_time')} AS _hour")
    by_hour = grouped(
        by_timestamp, ["part_id", "variable", "level", "_hour"], _MERGE_AGGREGATES
    )

    first_hour, last_hour = (_hour_bucket(f"get(times, {n})") for n in (0, 1))
    is_interior_hour = f"times IS NULL OR _hour IS NOT NULL AND (_hour <= {first_hour} OR _hour >= {last_hour}) IS NOT TRUE"
    boundary_hours = slices.selectExpr(
        "*", f"explode(array_distinct(array({first_hour}, {last_hour}))) AS _hour"
    )
    partials = [
        by_hour.join(slices, "part_id", "left").where(is_interior_hour),
        by_timestamp.join(boundary_hours, ["part_id", "_hour"]).where(
            _is_within("_time", "times")
        ),
    ]
    result_keys = {"result_id": "coalesce(result_id, part_id)", "variable": "variable"}
    derived = {
        "n_values": "n_numbers + n_texts",
        "value_mean": "try_divide(value_sum, n_numbers)",
    }
    return grouped(
        union_all(partials).where(_is_asked()), result_keys, _MERGE_AGGREGATES
    ).selectExpr("*", *named(derived))


def _hour_bucket(time_expr: str) -> str:
    return f"({epoch_micros(time_expr)} DIV {_HOUR_MICROS})"


def _is_within(value: str, bounds: str) -> str:
    low, high = (f"coalesce(get({bounds}, {n}), {value})" for n in (0, 1))
    return f"({bounds} IS NULL OR {value} >= {low} AND {value} <= {high})"


def _is_asked() -> str:
    is_requested_variable = (
        "coalesce(array_size(variables), 0) = 0 OR array_contains(variables, variable)"
    )
    return f"({is_requested_variable}) AND {_is_within('nanvl(level, NULL)', 'levels')}"
