"""Validation and upsert logic for appending along a coordinate while overwriting the overlap.

The *overlap* is the stored coordinate values between the first and last new value. An append is accepted if the
overlap is a prefix of the new values, so nothing is inserted between stored values and no stale values remain.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from swellframe.functions.sql import first_failed_rule, quote, quote_all
from swellframe.operators.aggregate import grouped
from swellframe.operators.axes import compute_range_boundaries
from swellframe.operators.joins import join_summary, union_all
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

ACCEPTED = "accepted"
REJECTION_REASONS = {
    "bad_id": "the datasource id is not valid",
    "no_series": "there is no series to append to",
    "empty": "there is nothing to append",
    "not_monotonic": "the new coordinate values must be present and must never fall",
    "non_contiguous": "the overlapping stored values do not follow one another",
    "too_short": "there are fewer new coordinate values than stored ones in their range",
    "mismatch": "the new coordinate values do not begin with the stored ones in their range",
    "late": "these rows came after a later cycle, or after their own cycle's cells had been changed again",
}


def validate_overlap(overlap: Sequence[Any], new: Sequence[Any]) -> str:
    """Check that ``overlap`` is a prefix of the ascending ``new`` values. Return `ACCEPTED` or a rejection code."""
    if len(overlap) > len(new):
        return "too_short"
    return ACCEPTED if list(overlap) == list(new[: len(overlap)]) else "mismatch"


def get_coordinate_steps(
    new: DataFrame,
    coordinate: str,
    series_keys: Sequence[str],
    order_col: str | None = None,
) -> DataFrame:
    """Return the distinct coordinate values of each series, as input for `validate_append`.

    DataFrame rows are unordered, so monotonicity can only be checked if ``order_col`` records the original
    input order.
    """
    agg_exprs = (
        {
            "_first_sent": f"min({quote(order_col)})",
            "_last_sent": f"max({quote(order_col)})",
        }
        if order_col
        else {}
    )
    return grouped(new, [*series_keys, coordinate], agg_exprs)


def validate_append(
    stored: DataFrame, steps_df: DataFrame, coordinate: str, series_keys: Sequence[str]
) -> str:
    """Validate an append of any size: the input must be ordered and all series must pass `validate_append_per_series`."""
    non_null_df = steps_df.dropna(subset=[quote(coordinate)])
    if "_first_sent" in steps_df.columns and not _is_input_ordered(
        non_null_df, coordinate, series_keys
    ):
        return "not_monotonic"
    results_df = validate_append_per_series(stored, steps_df, coordinate, series_keys)
    statuses = {
        status for (status,) in results_df.select("verdict").distinct().collect()
    }
    return next(
        (reason for reason in REJECTION_REASONS if reason in statuses), ACCEPTED
    )


def validate_append_per_series(
    stored: DataFrame, steps_df: DataFrame, coordinate: str, series_keys: Sequence[str]
) -> DataFrame:
    """Compute a validation status (``verdict``) per series by aggregating the output of `get_coordinate_steps`.

    ``stored`` holds the existing rows between the minimum and maximum new coordinate values, inclusive.
    """
    coord = quote(coordinate)
    keys = quote_all(series_keys)
    overlap_df = grouped(stored, [*series_keys, coordinate], {})
    if series_keys:
        bounds_df = grouped(
            steps_df, series_keys, {"_from": f"min({coord})", "_to": f"max({coord})"}
        )
        overlap_df = join_summary(overlap_df, bounds_df, series_keys).where(
            f"{coord} >= _from AND {coord} <= _to"
        )
    union_df = union_all(
        [
            overlap_df.selectExpr(*keys, coord, "1 AS _old"),
            steps_df.selectExpr(*keys, coord, "1 AS _new"),
        ]
    )
    flagged_df = grouped(
        union_df,
        [*series_keys, coordinate],
        {"_old": "count(_old) > 0", "_new": "count(_new) > 0"},
    )
    append_only_expr = (
        f"coalesce(min(IF(_old, NULL, {coord})) > max(IF(_old, {coord}, NULL)), TRUE)"
    )
    rules = [
        ("not_monotonic", f"count_if({coord} IS NULL) = 0"),
        ("too_short", "count_if(_old) <= count_if(_new)"),
        ("mismatch", f"count_if(NOT _new) = 0 AND {append_only_expr}"),
    ]
    return grouped(
        flagged_df, series_keys, {"verdict": first_failed_rule(rules, ACCEPTED)}
    )


def _is_input_ordered(
    steps_df: DataFrame, coordinate: str, series_keys: Sequence[str]
) -> bool:
    """Check input order by comparing adjacent values within each coordinate range, then adjacent ranges."""
    if steps_df.isEmpty():
        return True
    boundaries = compute_range_boundaries(
        steps_df, coordinate, steps_df.sparkSession.sparkContext.defaultParallelism
    )
    steps_df = steps_df.selectExpr(
        "*", f"{boundaries.index(quote(coordinate))} AS _range"
    )
    ranges_df = grouped(
        steps_df,
        [*series_keys, "_range"],
        {"_first_sent": "min(_first_sent)", "_last_sent": "max(_last_sent)"},
    )

    def find_out_of_order(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
        lag_expr = f"lag(_last_sent) OVER (PARTITION BY {', '.join([*quote_all(series_keys), partition_by])} ORDER BY {order_by})"
        return df.selectExpr(f"_first_sent < {lag_expr} AS falls").where("falls")

    return (
        find_out_of_order(steps_df, "_range", quote(coordinate))
        .union(find_out_of_order(ranges_df, "0", "_range"))
        .isEmpty()
    )


def merge_cells(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    rank: str = "0",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert cells from ``new``, overwriting the variables it contains even where the new values are missing.

    Other variables and cells are unchanged. New rows for the same cell are deduplicated by the highest ``rank``,
    a non-negative SQL expression, so any number of batches can be merged in one shuffle. ``columns`` restricts the
    columns selected from ``new``.
    """
    new = new.selectExpr(*quote_all(columns or new.columns), f"{rank} AS _rank")
    union_df = union_all([stored.selectExpr("*", "-1 AS _rank"), new])
    agg_exprs = {
        name: (
            f"max_by({quote(name)}, _rank)"
            if name in new.columns
            else f"any_value({quote(name)}, TRUE)"
        )
        for name in union_df.columns
        if name not in (*keys, "_rank")
    }
    return grouped(union_df, keys, agg_exprs).selectExpr(
        *quote_all(name for name in union_df.columns if name != "_rank")
    )


def replace_rows(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert table rows by ``keys``, returning all new rows plus the unmatched stored rows."""
    return union_all(
        [join_summary(stored, grouped(new, keys, {}), keys, "left_anti"), new]
    )
