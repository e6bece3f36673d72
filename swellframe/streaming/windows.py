"""Streaming time-window aggregations that are emitted exactly once, when each window closes.

Spark's watermark is the latest arrival time seen so far. A window closes when the watermark passes the window end plus
a grace period. A reading is on time if it arrives between its event time and that cutoff, so its *arrival time* falls
within the window extended by the grace period. Grouping by these extended, sliding arrival-time windows lets Spark's
state store hold the open windows and emit each one exactly when it closes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swellframe.errors import WriteError
from swellframe.functions.sql import (
    pushdown_barrier,
    first_failed_rule,
    literal,
    quote,
    quote_all,
)
from swellframe.functions.times import as_utc, epoch_micros, period_start
from swellframe.model.times import Frequency
from swellframe.operators.aggregate import grouped, get_latest_records, summarise
from swellframe.operators.joins import join_summary, union_all
from swellframe.session import checkpoint_frame, observe_metrics, run_concurrently
from swellframe.sources.stored import StoredSource
from swellframe.sources.versioned import StagedWrite
from swellframe.store import Store
from swellframe.streaming.batches import AVAILABLE_NOW_TRIGGER, write_batches

LATE = "late"
WINDOW_START = "window_start"


@dataclass(frozen=True)
class Windows:
    """A windowed aggregation spec: apply ``operations`` to ``variables`` per ``series`` and ``frequency`` period.

    ``time`` and ``received`` name the event-time and arrival-time columns. For each series and event time, only the
    reading with the highest ``revision`` is used; rows with the same revision are duplicates. A window stays open for
    ``grace`` after its end.
    """

    series: Sequence[str]
    time: str
    received: str
    revision: str
    variables: Sequence[str]
    frequency: str
    grace: dt.timedelta = dt.timedelta(0)
    operations: Sequence[str] = ("count", "mean", "max")

    def __post_init__(self) -> None:
        if self._periods.unit != "microsecond" or self.grace < dt.timedelta(0):
            raise WriteError(
                "Windows that close need a fixed length and a grace that is not negative"
            )
        if self._periods.length % 1000 or self._open_micros % 1000:
            raise WriteError(
                "The clock of a stream counts whole milliseconds, and so must its windows"
            )

    @property
    def _periods(self) -> Frequency:
        return Frequency.parse(self.frequency)

    @property
    def _open_micros(self) -> int:
        return self._periods.length + self.grace // dt.timedelta(microseconds=1)

    @property
    def start(self) -> str:
        """The SQL expression for the start of a reading's window."""
        return period_start(quote(self.time), self._periods)

    def refusal(self, closed_micros: int | None = None) -> str:
        """Return SQL for a reading's rejection reason, or null. ``closed_micros`` is the watermark already applied."""
        event_time = quote(self.time)
        arrival_time = quote(self.received)
        watermark = f"greatest({epoch_micros(arrival_time)}, {literal(closed_micros)})"
        return first_failed_rule(
            [
                ("no_time", f"{event_time} IS NOT NULL"),
                ("no_receipt", f"{arrival_time} IS NOT NULL"),
                ("after_receipt", f"{event_time} <= {arrival_time}"),
                (
                    LATE,
                    f"{watermark} < {epoch_micros(self.start)} + {self._open_micros}",
                ),
            ]
        )

    def closing(self, readings: DataFrame) -> DataFrame:
        """Return an append-mode stream of per-series aggregates for newly closed windows.

        State is one row per series, event time and open window, so a hot series is spread across all partitions.
        """
        timestamped_df = readings.selectExpr(
            "*", f"timestamp_micros({epoch_micros(quote(self.received))}) AS _clock"
        )
        # Every row must advance the watermark. The barrier stops filters on this column from being pushed below it.
        start_barrier = pushdown_barrier(
            _start=f"IF({self.refusal()} IS NULL, {self.start}, NULL)"
        )
        on_time_df = (
            timestamped_df.withWatermark("_clock", "0 seconds")
            .selectExpr("*", start_barrier)
            .where("_start IS NOT NULL")
        )
        durations = (self._open_micros, self._periods.length, self._periods.origin)
        arrival_window = f"window(_clock, {', '.join(literal(f'{micros} microseconds') for micros in durations)}) AS _window"
        keys = ["_window", *self.series]
        start = as_utc("_window.start", "timestamp")
        windowed_df = on_time_df.selectExpr("*", arrival_window).where(
            f"{start} = _start"
        )
        projected_df = windowed_df.select(
            *quote_all([*keys, self.time, self.revision, *self.variables])
        )
        latest_df = get_latest_records(projected_df, [*keys, self.time], self.revision)
        agg_df = summarise(
            latest_df, keys, self.variables, self.operations, sample=True
        )
        return agg_df.selectExpr(
            *quote_all(self.series),
            f"{start} AS {WINDOW_START}",
            *quote_all(agg_df.columns[len(keys) :]),
        )


class ClosedWindows:
    """A sink with two datasources: ``datasource_id`` for closed windows and ``<id>_refused`` for rejected readings."""

    def __init__(self, store: Store, datasource_id: str, windows: Windows):
        self.store, self.windows = store, windows
        self.datasource_id = datasource_id
        self.refused_id = f"{datasource_id}_refused"

    def feed(
        self,
        readings: DataFrame,
        checkpoint: str,
        trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start a query that appends each closed window and each rejected reading (with its ``reason``) exactly once.

        If readings are ingested in arrival-time order, batch boundaries and restarts do not affect the result. An
        out-of-order reading whose window has already been published is still recorded as late.
        """
        spec = self.windows
        closed_stream = self.windows.closing(readings)
        window_sink = self.store.declare(
            self.datasource_id,
            closed_stream.schema,
            "month",
            coordinates={"t": WINDOW_START},
        )
        rejected_schema = readings.selectExpr("*", "string(NULL) AS reason").schema
        rejected_sink = self.store.declare(
            self.refused_id, rejected_schema, "month", coordinates={"t": spec.received}
        )

        def write_batch(batch_df: DataFrame, marks: dict[str, int]) -> None:
            # Each micro-batch closes windows using the previous batch's watermark, which starts at the Unix epoch.
            watermark, closed_micros = (
                window_sink.marks.get(name, 0)
                for name in ("clock_micros", "closed_micros")
            )
            validated_df = batch_df.selectExpr("_closed", "_reading.*").selectExpr(
                "*",
                f"IF(_closed IS NULL, {spec.refusal(closed_micros)}, NULL) AS reason",
            )
            max_arrival = f"max({epoch_micros(quote(spec.received))})"
            validated_df, get_metrics = observe_metrics(
                validated_df,
                clock=max_arrival,
                n_closed="count(_closed)",
                n_refused="count(reason)",
            )
            # Run only one action on the batch, since each additional action would update the state again.
            output_df = checkpoint_frame(
                validated_df.where("_closed IS NOT NULL OR reason IS NOT NULL")
            )
            closed_df = output_df.where("reason IS NULL").select("_closed.*")
            rejected_df = output_df.where("reason IS NOT NULL")
            metrics = get_metrics()
            rejected_sink.table.refresh()
            has_new_rejects = metrics["n_refused"] and not rejected_sink.has_reached(
                marks
            )
            staged_windows, staged_rejects = run_concurrently(
                batch_df.sparkSession,
                lambda: window_sink.stage(closed_df) if metrics["n_closed"] else None,
                lambda: (
                    self._stage_unseen(rejected_df.drop("_closed"), rejected_sink)
                    if has_new_rejects
                    else None
                ),
            )
            if staged_rejects:
                rejected_sink.commit(staged_rejects, marks=marks)
            progress = {
                "closed_micros": watermark,
                "clock_micros": max(watermark, metrics["clock"] or 0),
            }
            window_sink.commit(staged_windows, marks=marks | progress)

        combined_stream = union_all(
            [
                closed_stream.selectExpr("struct(*) AS _closed"),
                readings.selectExpr("struct(*) AS _reading"),
            ]
        )
        return write_batches(
            combined_stream,
            window_sink,
            write_batch,
            checkpoint,
            trigger,
            has_state=True,
        )

    def refusals(self) -> DataFrame:
        """Return the rejected readings with their reason: ``no_time``, ``no_receipt``, ``after_receipt`` or ``late``."""
        return self.store.dataset(self.refused_id).frame

    def read(self) -> DataFrame:
        """Return the stored windows with a late-reading count (``n_late``), including windows with only late readings."""
        published_df = self.store.dataset(self.datasource_id).frame
        keys = [*self.windows.series, WINDOW_START]
        late_df = self.refusals().where(f"reason = '{LATE}'")
        late_df = late_df.selectExpr(
            *quote_all(self.windows.series),
            f"{self.windows.start} AS {WINDOW_START}",
            "TRUE AS _late",
        )
        count_columns = [f"{name}_count" for name in self.windows.variables]
        agg_exprs = {
            name: f"coalesce(max({quote(name)}), {0 if name in count_columns else 'NULL'})"
            for name in published_df.columns
            if name not in keys
        }
        return grouped(
            union_all([published_df, late_df]),
            keys,
            agg_exprs | {"n_late": "count(_late)"},
        )

    def _stage_unseen(self, df: DataFrame, rejected_sink: StoredSource) -> StagedWrite:
        """Deduplicate and stage rows not yet stored. Duplicates share an arrival time, so older files are skipped."""
        spec = self.windows
        dedup_keys = [*spec.series, spec.time, spec.received, spec.revision]
        df = df.dropDuplicates(dedup_keys)
        if partition_keys := rejected_sink.touched_keys(df):
            arrival_time = quote(spec.received)
            min_arrival = literal(df.selectExpr(f"min({arrival_time})").first()[0])
            existing_df = rejected_sink.read_keys(partition_keys, like=df).where(
                f"{arrival_time} >= {min_arrival} OR {arrival_time} IS NULL"
            )
            df = join_summary(
                df, existing_df.select(*quote_all(dedup_keys)), dedup_keys, "left_anti"
            )
        return rejected_sink.stage(df)
