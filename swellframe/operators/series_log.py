"""Replay of a log of writes, overlapping appends and deletes across many time series.

Whether an append is valid depends on the preceding calls, so the calls of a series must be applied in order. This
sequential replay uses only timestamps, and runs only where an append may overlap: writes, deletes, invalid calls and
appends known not to overlap are resolved with window functions. Each outcome records the target offsets of its
payload, and joins then assign the readings to those offsets.

A series with very many calls is split into blocks that are replayed in parallel. Each block starts from the state
that earlier blocks produced in the previous iteration, and iterations repeat until convergence. The first block is
always correct and every iteration makes at least one more block correct, so the result is exact. Since a feed mostly
depends on its recent history, three iterations are typical.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from swellframe.functions.sql import first_failed_rule, matches
from swellframe.functions.times import epoch_micros
from swellframe.limits import CALLS_PER_BLOCK, LISTED_AXIS_VALUES
from swellframe.model.datasource import ID_PATTERN
from swellframe.operators.aggregate import grouped, get_latest_records
from swellframe.operators.append import ACCEPTED, validate_overlap
from swellframe.operators.axes import compute_range_boundaries
from swellframe.operators.joins import join_summary, union_all
from swellframe.session import (
    checkpoint_frame,
    measured,
    register_pickle_by_value,
    written,
)

register_pickle_by_value(__name__)

# Estimated cost of replaying a group of calls. A large payload counts as several calls.
_REPLAY_COST = "sum(1 + length DIV 16)"

_BLOCK_KEY = ["datasource_id", "block"]
_OUTCOME_FIELDS = {
    "datasource_id": "string",
    "block": "bigint",
    "request_id": "bigint",
    "verb": "string",
    "verdict": "string",
    "replace_at": "bigint",
    "n_replaced": "int",
    "append_at": "bigint",
    "n_appended": "int",
}

# Stored readings are joined to potentially overlapping appends on bins of 2 ** n microseconds (about a second and up).
_BIN_BITS = "array(20, 26, 32, 38, 44, 50, 56, 62)"


def replay_log(requests: DataFrame) -> DataFrame:
    """Return the outcome of each distinct ``write``, ``append`` and ``delete`` request. No series exists initially.

    ``verdict`` is ``accepted`` or the rule that rejected the call. The first ``n_replaced`` readings of an accepted
    payload overwrite those from offset ``replace_at``, and the remaining ``n_appended`` are appended at ``append_at``.
    """
    calls = _parse_calls(requests)
    block_size = CALLS_PER_BLOCK.of(requests)
    series_costs = grouped(calls, ["datasource_id"], {"n_calls": _REPLAY_COST})
    large_series, metrics = measured(
        series_costs.where(f"n_calls > {block_size}"), n_calls="sum(n_calls)"
    )
    if not metrics["n_calls"]:
        return _replay_small_series(calls).drop("block")
    small_series_outcomes = _replay_small_series(
        calls.join(large_series, "datasource_id", "left_anti")
    )
    blocks = _split_into_blocks(
        calls.join(large_series, "datasource_id", "left_semi"),
        metrics["n_calls"],
        block_size,
    )
    return small_series_outcomes.unionByName(
        _replay_until_converged(blocks, metrics["n_calls"] // block_size)
    ).drop("block")


def get_final_readings(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the readings stored after replay, each with its ``ordinal`` and the ``request_id`` that wrote it."""
    accepted_df = outcomes.where(f"verdict = '{ACCEPTED}'")
    restarts = grouped(
        accepted_df.where("verb != 'append'"),
        ["datasource_id"],
        {"_restart": "max(request_id)"},
    )
    active_df = join_summary(accepted_df, restarts, ["datasource_id"]).where(
        "request_id >= _restart AND verb != 'delete'"
    )
    exploded_df = active_df.join(
        requests.select("request_id", "payload"), "request_id"
    ).selectExpr("*", "posexplode(payload) AS (_n, _reading)")
    ordinal_expr = (
        "IF(_n < n_replaced, replace_at + _n, append_at + _n - n_replaced) AS ordinal"
    )
    readings = exploded_df.selectExpr(
        "datasource_id", ordinal_expr, "_reading.*", "request_id"
    )
    return get_latest_records(readings, ["datasource_id", "ordinal"], "request_id")


def get_last_written_readings(requests: DataFrame) -> DataFrame:
    """Return the readings of each series' latest ``write`` with their ``ordinal``, ignoring all other calls."""
    writes = requests.where("verb = 'write'")
    latest_write_ids = grouped(
        writes, ["datasource_id"], {"request_id": "max(request_id)"}
    ).select("request_id")
    payloads = writes.join(latest_write_ids, "request_id", "left_semi").select(
        "datasource_id", "request_id", "payload"
    )
    readings = payloads.dropDuplicates(["request_id"]).selectExpr(
        "*", "posexplode(payload) AS (_n, _reading)"
    )
    return readings.selectExpr(
        "datasource_id", "bigint(_n) AS ordinal", "_reading.*", "request_id"
    )


def _parse_calls(requests: DataFrame) -> DataFrame:
    """Extract each call's timestamps in microseconds, and record any stateless validation error in ``flaw``."""
    error_expr = first_failed_rule(
        [
            ("bad_id", matches("datasource_id", ID_PATTERN)),
            ("empty", "size(_times) > 0"),
            ("not_monotonic", "_times = sort_array(array_compact(_times))"),
        ]
    )
    times_expr = f"transform(coalesce(payload.time_utc, array()), _time -> {epoch_micros('_time')})"
    calls = requests.where("verb IN ('write', 'append', 'delete')")
    return calls.selectExpr("*", f"{times_expr} AS _times").selectExpr(
        "datasource_id",
        "request_id",
        "verb",
        f"{error_expr} AS flaw",
        "coalesce(array_size(payload.time_utc), 0L) AS length",
        "array_compact(_times) AS times",
        "array_compact(transform(_times, (_time, _n) -> IF(_time IS NULL, NULL, bigint(_n)))) AS positions",
    )


def _replay_small_series(calls: DataFrame) -> DataFrame:
    """Replay series that each fit in one task. A *run* is a write or delete plus the appends before the next one.

    A run is replayed sequentially only if one of its appends starts at or before a timestamp seen earlier in the run.
    """
    preceding_rows = (
        "ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    restart_expr = (
        "IF(verb != 'append' AND NOT flaw <=> 'bad_id', struct(request_id, verb), NULL)"
    )
    run_partition = "PARTITION BY datasource_id, _run"
    runs = (
        calls.repartition("datasource_id")
        .dropDuplicates(["datasource_id", "request_id"])
        .selectExpr(
            "*",
            "0L AS block",
            f"max({restart_expr}) OVER (PARTITION BY datasource_id ORDER BY request_id) AS _run",
        )
    )
    rejection_expr = """CASE WHEN flaw = 'bad_id' THEN flaw WHEN verb != 'append' THEN NULL
        WHEN _run.verb = 'write' THEN flaw ELSE 'no_series' END AS _refusal"""
    runs = runs.selectExpr(
        "*",
        rejection_expr,
        "IF(_refusal IS NULL AND verb != 'delete', length, 0) AS _added",
    ).selectExpr(
        "*",
        f"IF(_added > 0, coalesce(sum(_added) OVER ({run_partition} {preceding_rows}), 0), 0) AS _append_at",
        f"max(IF(_added > 0, array_max(times), NULL)) OVER ({run_partition} {preceding_rows}) AS _latest",
    )
    may_overlap = f"bool_or(_added > 0 AND get(times, 0) <= _latest) OVER ({run_partition}) IS TRUE"
    runs = checkpoint_frame(
        runs.selectExpr("*", f"_refusal IS NULL AND {may_overlap} AS _is_open")
    )
    resolved_df = runs.where("NOT _is_open").selectExpr(
        *_BLOCK_KEY,
        "request_id",
        "verb",
        f"coalesce(_refusal, '{ACCEPTED}') AS verdict",
        "0L AS replace_at",
        "0 AS n_replaced",
        "_append_at AS append_at",
        "int(_added) AS n_appended",
    )
    return resolved_df.unionByName(
        _replay_blocks(runs.where("_is_open").select(*calls.columns, "block"))
    )


class _SeriesState:
    """Replay state of a series: its length, its sorted timestamps and the storage position of each."""

    def __init__(self, length: int):
        self.length = length
        self.times = []
        self.positions = []

    def hold(self, times: list[int], positions: list[int]) -> None:
        for time, position in sorted(zip(times, positions)):
            insert_at = bisect.bisect_right(self.times, time)
            self.times.insert(insert_at, time)
            self.positions.insert(insert_at, position)

    def append(self, new_times: list[int]) -> tuple[str, int, int, int, int]:
        start = bisect.bisect_left(self.times, new_times[0])
        end = bisect.bisect_right(self.times, new_times[-1])
        overlap = self.positions[start:end]
        if overlap and max(overlap) - min(overlap) >= len(overlap):
            return _noop_outcome("non_contiguous")
        verdict = validate_overlap(
            [time for _, time in sorted(zip(overlap, self.times[start:end]))], new_times
        )
        if verdict != ACCEPTED:
            return _noop_outcome(verdict)
        appended_times = new_times[len(overlap) :]
        append_at = self.length
        self.length += len(appended_times)
        self.times[end:end], self.positions[end:end] = appended_times, range(
            append_at, self.length
        )
        return (
            ACCEPTED,
            min(overlap, default=0),
            len(overlap),
            append_at,
            len(appended_times),
        )


def _noop_outcome(verdict: str) -> tuple[str, int, int, int, int]:
    return verdict, 0, 0, 0, 0


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply sorted calls in order. A block may begin with ``resume`` and ``held`` rows that restore its prior state."""
    block_key = None
    state = None
    last_request_id = None
    for batch in batches:
        outcomes = []
        for call in batch.itertuples(index=False):
            if (call.datasource_id, call.block) != block_key:
                block_key = (call.datasource_id, call.block)
                state = None
                last_request_id = None
            if call.verb == "resume":
                state = _SeriesState(call.length)
            elif call.verb == "held":
                state.hold(call.times.tolist(), call.positions.tolist())
            elif call.request_id != last_request_id:
                state, outcome = _apply_call(state, call)
                outcomes.append((*block_key, call.request_id, call.verb, *outcome))
                last_request_id = call.request_id
        if outcomes:
            yield pd.DataFrame(outcomes, columns=list(_OUTCOME_FIELDS))


def _apply_call(
    state: _SeriesState | None, call: tuple
) -> tuple[_SeriesState | None, tuple[str, int, int, int, int]]:
    if call.flaw == "bad_id":
        return state, _noop_outcome(call.flaw)
    if call.verb == "delete":
        return None, _noop_outcome(ACCEPTED)
    if call.verb == "write":
        state = _SeriesState(call.length)
        state.hold(call.times.tolist(), call.positions.tolist())
        return state, (ACCEPTED, 0, 0, 0, call.length)
    if state is None:
        return None, _noop_outcome("no_series")
    return state, (
        state.append(call.times.tolist())
        if pd.isna(call.flaw)
        else _noop_outcome(call.flaw)
    )


def _replay_blocks(calls: DataFrame, n_partitions: int | None = None) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTCOME_FIELDS.items()
    )
    calls = calls.selectExpr("*", "verb != 'resume' AS is_later")
    calls = (
        calls.repartition(n_partitions, *_BLOCK_KEY)
        if n_partitions
        else calls.repartition(*_BLOCK_KEY)
    )
    return calls.sortWithinPartitions(
        *_BLOCK_KEY, "is_later", "request_id"
    ).mapInPandas(_replay_partition, schema)


def _split_into_blocks(calls: DataFrame, n_calls: int, block_size: int) -> DataFrame:
    """Assign block numbers from the cumulative cost per request ID range, so that no task sorts a whole series."""
    calls = checkpoint_frame(calls.dropDuplicates(["request_id"]))
    ranges = compute_range_boundaries(
        calls,
        "request_id",
        min(math.ceil(2 * n_calls / block_size), LISTED_AXIS_VALUES.default),
    )
    calls = calls.selectExpr("*", f"{ranges.index('request_id')} AS _range")
    prior_cost_expr = "sum(_n) OVER (PARTITION BY datasource_id ORDER BY _range) - _n"
    blocks = grouped(
        calls, ["datasource_id", "_range"], {"_n": _REPLAY_COST}
    ).selectExpr(
        "datasource_id", "_range", f"({prior_cost_expr}) DIV {block_size} AS block"
    )
    return checkpoint_frame(
        calls.join(blocks, ["datasource_id", "_range"]).drop("_range")
    )


def _replay_until_converged(calls: DataFrame, n_blocks: int) -> DataFrame:
    continuation_blocks = written(_find_continuation_blocks(calls))
    required_bins = written(
        _get_required_bins(calls).join(continuation_blocks, _BLOCK_KEY)
    )
    outcomes = written(_replay_blocks(calls, n_blocks))
    while True:
        previous_outcomes = outcomes.select("request_id", "n_appended")
        calls_with_state = union_all(
            [
                calls,
                *_compute_prior_state(
                    calls, outcomes, continuation_blocks, required_bins
                ),
            ]
        )
        outcomes = written(_replay_blocks(calls_with_state, n_blocks))
        if outcomes.join(
            previous_outcomes, previous_outcomes.columns, "left_anti"
        ).isEmpty():
            return outcomes


def _find_continuation_blocks(calls: DataFrame) -> DataFrame:
    """Return the blocks that continue an existing series, with the request ID of its latest write as ``written``."""
    restart_expr = (
        "IF(verb = 'append' OR flaw <=> 'bad_id', NULL, struct(request_id, verb))"
    )
    blocks = grouped(calls, _BLOCK_KEY, {"_restart": f"max({restart_expr})"})
    prior_restart_expr = (
        "lag(_restart) IGNORE NULLS OVER (PARTITION BY datasource_id ORDER BY block)"
    )
    continuation_blocks = blocks.selectExpr(
        *_BLOCK_KEY, f"{prior_restart_expr} AS _before"
    ).where("_before.verb = 'write'")
    return continuation_blocks.selectExpr(*_BLOCK_KEY, "_before.request_id AS written")


def _get_required_bins(calls: DataFrame) -> DataFrame:
    """Return the time bins that each block's appends overlap. Bins are sized so that an append spans at most two."""
    appends = calls.where("verb = 'append' AND flaw IS NULL")
    bits_expr = f"filter({_BIN_BITS}, _n -> shiftright(array_max(times) - array_min(times), _n) = 0)[0]"
    endpoints = appends.selectExpr(
        *_BLOCK_KEY,
        f"{bits_expr} AS _bits",
        "explode(array(array_min(times), array_max(times))) AS _end",
    )
    return endpoints.selectExpr(
        *_BLOCK_KEY, "_bits", "shiftright(_end, _bits) AS _bin"
    ).distinct()


def _compute_prior_state(
    calls: DataFrame,
    outcomes: DataFrame,
    continuation_blocks: DataFrame,
    required_bins: DataFrame,
) -> list[DataFrame]:
    """Compute each block's initial series length and the readings it may overlap, assuming ``outcomes`` is correct."""
    block_window = "OVER (PARTITION BY datasource_id, block ORDER BY request_id)"
    last_write_expr = f"coalesce(max(IF(verb = 'write', request_id, NULL)) {block_window}, written) AS written"
    append_counts = outcomes.join(continuation_blocks, _BLOCK_KEY, "left").selectExpr(
        *_BLOCK_KEY, "request_id", "n_appended", last_write_expr
    )
    run_key = [*_BLOCK_KEY, "written"]
    offsets = grouped(
        union_all([append_counts, continuation_blocks]),
        run_key,
        {"_n": "coalesce(sum(n_appended), 0)"},
    ).selectExpr(
        *run_key,
        "sum(_n) OVER (PARTITION BY datasource_id, written ORDER BY block) - _n AS _offset",
    )
    resume_df = continuation_blocks.join(offsets, run_key).selectExpr(
        *_BLOCK_KEY, "written AS request_id", "'resume' AS verb", "_offset AS length"
    )

    running_total_expr = "sum(n_appended) OVER (PARTITION BY datasource_id, block, written ORDER BY request_id)"
    append_offsets = (
        append_counts.selectExpr("*", f"{running_total_expr} AS _end")
        .where("n_appended > 0")
        .join(offsets, run_key)
    )
    readings = (
        append_offsets.join(
            calls.select("request_id", "length", "times", "positions"), "request_id"
        )
        .selectExpr("*", "inline(arrays_zip(times, positions)) AS (_time, _place)")
        .where("_place >= length - n_appended")
        .selectExpr(
            "datasource_id",
            "block AS _from",
            "request_id",
            "_time",
            "_offset + _end - length + _place AS _at",
        )
        .selectExpr("*", f"explode({_BIN_BITS}) AS _bits")
        .selectExpr("*", "shiftright(_time, _bits) AS _bin")
    )
    matched_df = readings.join(required_bins, ["datasource_id", "_bits", "_bin"]).where(
        "_from < block AND request_id >= written"
    )
    prior_readings = grouped(
        matched_df,
        [*_BLOCK_KEY, "request_id"],
        {"_held": "collect_set(struct(_time, _at))"},
    ).selectExpr(
        *_BLOCK_KEY,
        "request_id",
        "'held' AS verb",
        "0L AS length",
        "_held._time AS times",
        "_held._at AS positions",
    )
    return [resume_df, prior_readings]
