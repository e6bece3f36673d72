"""Tables derived from a stream of readings: the latest readings, and aggregates per period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swellframe.functions.sql import quote, quote_all
from swellframe.functions.times import period_start
from swellframe.model.dataset import Dataset
from swellframe.model.times import Frequency
from swellframe.operators.aggregate import grouped, get_latest_records
from swellframe.operators.columns import nan_to_null_exprs
from swellframe.session import checkpoint_frame, run_concurrently
from swellframe.sources.stored import StoredSource
from swellframe.store import Store
from swellframe.streaming.batches import AVAILABLE_NOW_TRIGGER, write_batches


def upsert_readings(
    readings_df: DataFrame,
    target: StoredSource,
    checkpoint_dir: str,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert readings by series and time, keeping the one with the highest ``row_id`` regardless of arrival order.

    The ``row_id`` column is defined by the target's catalog entry. Readings with a null time are quarantined.
    """
    entry = target.entry
    keys = Dataset(readings_df, entry.coordinates, entry.container).columns_without()
    has_time = f"{quote(entry.coordinates['t'])} IS NOT NULL"

    def write_batch(batch_df: DataFrame, marks: dict[str, int]) -> None:
        valid_df = batch_df.where(has_time)
        invalid_df = batch_df.where(f"NOT {has_time}").selectExpr(
            "*", "'no_time' AS reason"
        )
        partition_keys = target.touched_keys(valid_df)
        latest_df = get_latest_records(
            valid_df.unionByName(target.read_keys(partition_keys, like=valid_df)),
            keys,
            entry.row_id,
        )
        staged, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: target.stage(latest_df.selectExpr(*quote_all(batch_df.columns))),
            lambda: target.quarantine.put(str(marks), invalid_df),
        )
        target.commit(staged, partition_keys, marks=marks)

    return write_batches(readings_df, target, write_batch, checkpoint_dir, trigger)


def summarise_periods(
    readings_df: DataFrame,
    store: Store,
    datasource_id: str,
    series_cols: Sequence[str],
    time_col: str,
    variable: str,
    frequency: str,
    checkpoint_dir: str,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the count (``n_values``), sum, mean and maximum of a variable per series and period in a stored table.

    ``time_col`` becomes the start of the period. Counts and sums are additive, so each micro-batch is merged into the
    stored aggregates and the raw readings need not be kept.
    """
    value_expr = nan_to_null_exprs(readings_df, [variable])[variable]
    keys = {name: quote(name) for name in series_cols} | {
        time_col: period_start(quote(time_col), Frequency.parse(frequency))
    }
    sum_col = f"{variable}_sum"
    max_col = f"{variable}_max"

    def aggregate(df: DataFrame) -> DataFrame:
        aggs = {
            "n_values": f"count({value_expr})",
            sum_col: f"sum({value_expr})",
            max_col: f"max({value_expr})",
        }
        return grouped(df.where(f"{quote(time_col)} IS NOT NULL"), keys, aggs)

    def merge_partials(df: DataFrame) -> DataFrame:
        aggs = {
            "n_values": "sum(n_values)",
            sum_col: f"sum({quote(sum_col)})",
            max_col: f"max({quote(max_col)})",
        }
        return grouped(
            df,
            list(keys),
            aggs | {f"{variable}_mean": f"try_divide({aggs[sum_col]}, sum(n_values))"},
        )

    target = store.declare(
        datasource_id,
        merge_partials(aggregate(readings_df)).schema,
        "month",
        coordinates={"t": time_col},
    )

    def write_batch(batch_df: DataFrame, marks: dict[str, int]) -> None:
        updates_df = (
            checkpoint_frame(aggregate(batch_df))
            if target.keys
            else aggregate(batch_df)
        )
        partition_keys = target.touched_keys(updates_df)
        partials_df = updates_df.unionByName(
            target.read_keys(partition_keys, like=updates_df), allowMissingColumns=True
        )
        target.commit(
            target.stage(merge_partials(partials_df)), partition_keys, marks=marks
        )

    return write_batches(readings_df, target, write_batch, checkpoint_dir, trigger)
