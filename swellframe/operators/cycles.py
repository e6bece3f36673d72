"""Validate forecast cycles in issue order against the rules in `swellframe.operators.append`.

Spark aggregates each cycle to its list of timestamps, and tasks validate blocks of consecutive cycles. A block depends
on earlier blocks only for the timestamps they add to the archive within its time range. Blocks are therefore validated
in parallel, then revalidated with those additions until the verdicts converge. The first block is final after one pass
and each further pass finalises at least one more; in practice two or three passes are enough.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from swellframe.errors import WriteError
from swellframe.functions.sql import (
    any_of,
    constant,
    literal,
    quote,
    quote_all,
    in_range,
)
from swellframe.limits import CYCLES_PER_PIECE
from swellframe.operators.aggregate import grouped
from swellframe.operators.append import ACCEPTED, REJECTION_REASONS, validate_overlap
from swellframe.operators.axes import compute_range_boundaries
from swellframe.operators.joins import union_all
from swellframe.session import (
    checkpoint_frame,
    measured,
    observe_metrics,
    register_pickle_by_value,
    written,
)

register_pickle_by_value(__name__)

IS_ACCEPTED = f"verdict = {literal(ACCEPTED)}"

_VERDICT_SCHEMA = pa.schema(
    {"verdict": pa.string(), "n_replaced": pa.int32(), "n_appended": pa.int32()}
)
_CYCLE_SCHEMA = pa.schema(
    {
        "_block": pa.int32(),
        "issued": pa.timestamp("us"),
        "times": pa.list_(pa.timestamp("us")),
    }
)
_VALIDATED_CYCLE_SCHEMA = pa.schema(
    [
        *_CYCLE_SCHEMA,
        ("digest", pa.int64()),
        ("_was_accepted", pa.bool_()),
        *_VERDICT_SCHEMA,
    ]
)


def summarise_cycles(
    cycles_df: DataFrame, time_col: str, issued_col: str, step_col: str
) -> DataFrame:
    """Return one row per cycle with its ``issued`` time, its ``times`` in step order and a ``digest`` of its rows."""
    keys = [issued_col, step_col, time_col]
    step_hashes_df = grouped(
        cycles_df,
        keys,
        {"_sum": f"sum(hash({', '.join(quote_all(sorted(cycles_df.columns)))}))"},
    )
    agg_exprs = {
        "times": f"sort_array(collect_list(struct({quote(step_col)}, {quote(time_col)} AS at))).at",
        "digest": f"bit_xor(xxhash64({', '.join(quote_all(keys))}, _sum))",
        "_has_null": f"bool_or({any_of(f'{key} IS NULL' for key in quote_all(keys))})",
    }
    summaries_df, metrics = measured(
        grouped(step_hashes_df, {"issued": quote(issued_col)}, agg_exprs),
        has_null="bool_or(_has_null)",
    )
    if metrics["has_null"]:
        raise WriteError(f"The columns {keys} of a forecast cycle cannot be null")
    return summaries_df.drop("_has_null")


def validate_cycles(
    summaries_df: DataFrame,
    read_archive: Callable[[dt.datetime, dt.datetime], DataFrame],
    time_col: str,
) -> DataFrame:
    """Validate each cycle summary, adding ``verdict``, ``n_replaced`` and ``n_appended``.

    An accepted cycle's timestamps are visible to all later cycles. ``read_archive(start, end)`` must return at least
    the stored cells in that time range; only ``time_col`` is read.
    """
    n_cycles, *time_range = summaries_df.selectExpr(
        "count(1)", "min(array_min(times))", "max(array_max(times))"
    ).first()
    if not n_cycles:
        return refused(summaries_df, "empty")
    stored_df = read_archive(*time_range).where(in_range(quote(time_col), *time_range))
    stored_df = grouped(stored_df, {"_time": quote(time_col)}, {}).selectExpr(
        "_time", "-1 AS _since"
    )
    n_blocks = math.ceil(n_cycles / CYCLES_PER_PIECE.of(summaries_df))
    block_expr = (
        compute_range_boundaries(summaries_df, "issued", n_blocks).index("issued")
        if n_blocks > 1
        else "0"
    )
    stored_df = checkpoint_frame(stored_df) if n_blocks > 1 else stored_df

    validated_df = summaries_df.selectExpr(
        "*", f"{block_expr} AS _block", "'' AS verdict"
    )
    has_converged = False
    while not has_converged:
        cycles_df = validated_df.selectExpr(
            *_CYCLE_SCHEMA.names, "digest", f"{IS_ACCEPTED} AS _was_accepted"
        )
        known_times_df = (
            _get_known_times(stored_df, cycles_df)
            if n_blocks > 1
            else stored_df.selectExpr("_time", "0 AS _block")
        )
        blocks = union_all(
            [cycles_df, known_times_df.selectExpr("_block", "array(_time) AS times")]
        ).groupBy("_block")
        validated_df = blocks.applyInArrow(
            _validate_block,
            from_arrow_schema(_VALIDATED_CYCLE_SCHEMA, prefer_timestamp_ntz=True),
        )
        validated_df, get_metrics = observe_metrics(
            validated_df, n=f"count_if(_was_accepted != ({IS_ACCEPTED}))"
        )
        validated_df = written(validated_df)
        has_converged = n_blocks == 1 or not get_metrics()["n"]
    return validated_df.drop("_block", "_was_accepted")


def refused(summaries_df: DataFrame, verdict: str) -> DataFrame:
    """Mark all summaries as rejected with ``verdict``, using the output schema of `validate_cycles`."""
    return summaries_df.selectExpr(
        "*", f"{literal(verdict)} AS verdict", "0 AS n_replaced", "0 AS n_appended"
    )


def build_verdict_report(validated_df: DataFrame) -> DataFrame:
    """Report the effect of appending each validated cycle, or a human-readable ``reason`` for rejecting it."""
    reason_expr = f"try_element_at({constant(REJECTION_REASONS, 'map<string,string>')}, verdict) AS reason"
    return validated_df.selectExpr(
        "issued",
        "verdict",
        "size(times) AS n_times",
        "n_replaced",
        "n_appended",
        reason_expr,
        "digest",
    )


def _get_known_times(stored_df: DataFrame, cycles_df: DataFrame) -> DataFrame:
    """Return, per ``_block``, each ``_time`` in its range that is stored or provisionally added by an earlier block."""
    accepted_times_df = cycles_df.where("_was_accepted").selectExpr(
        "explode(times) AS _time", "_block AS _since"
    )
    times_df = grouped(
        stored_df.union(accepted_times_df), ["_time"], {"_since": "min(_since)"}
    ).selectExpr("*", "year(_time) AS _year")
    block_ranges_df = grouped(
        cycles_df,
        ["_block"],
        {"_from": "min(array_min(times))", "_to": "max(array_max(times))"},
    )
    block_years_df = block_ranges_df.selectExpr(
        "*", "explode(sequence(year(_from), year(_to))) AS _year"
    )
    return times_df.join(block_years_df.hint("merge"), "_year").where(
        "_since < _block AND _time BETWEEN _from AND _to"
    )


def _validate_block(block: pa.Table) -> pa.Table:
    """Validate a block's cycles in issue order. Rows with a null ``issued`` supply the initial time axis."""
    is_cycle = block["issued"].is_valid()
    time_axis = sorted(
        time for (time,) in block["times"].filter(block["issued"].is_null()).to_pylist()
    )
    cycles = block.filter(is_cycle).sort_by("issued")
    verdict_columns = zip(
        *(
            _validate_and_apply_cycle(times, time_axis)
            for times in cycles["times"].to_pylist()
        )
    )
    return pa.table(
        [*cycles.columns, *map(pa.array, verdict_columns)],
        _VALIDATED_CYCLE_SCHEMA.names,
    ).cast(_VALIDATED_CYCLE_SCHEMA)


def _validate_and_apply_cycle(
    times: list[dt.datetime], time_axis: list[dt.datetime]
) -> tuple[str, int, int]:
    """Return a cycle's verdict and its replaced and appended counts. If accepted, update ``time_axis`` in place."""
    start = bisect.bisect_left(time_axis, times[0])
    end = bisect.bisect_right(time_axis, times[-1])
    is_out_of_order = any(later < earlier for earlier, later in pairwise(times))
    verdict = (
        "not_monotonic"
        if is_out_of_order
        else validate_overlap(time_axis[start:end], times)
    )
    if verdict != ACCEPTED:
        return verdict, 0, 0
    time_axis[start:end] = sorted(set(times))
    return verdict, end - start, len(times) - (end - start)
