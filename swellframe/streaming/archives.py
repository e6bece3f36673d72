"""Streaming ingestion into archives: a grid of forecast cycles, and a rolling table of readings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swellframe.errors import WriteError
from swellframe.functions.sql import quote
from swellframe.model.times import to_utc
from swellframe.sources.cycles import append_cycles
from swellframe.sources.stored import StoredSource
from swellframe.streaming.batches import AVAILABLE_NOW_TRIGGER, write_batches


def append_cycle_stream(
    cycles_df: DataFrame,
    archive: StoredSource,
    issued_col: str,
    step_col: str,
    checkpoint_dir: str,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append forecast cycles to a grid. They arrive in order and may span batches; each cell records its issue time."""
    archive.add_columns(cycles_df.drop(step_col).schema)

    def write_batch(batch_df: DataFrame, marks: dict[str, int]) -> None:
        append_cycles(
            archive,
            batch_df,
            archive.entry.coordinates.get("t"),
            issued_col,
            step_col,
            keep_issued=True,
            marks=marks,
        )

    return write_batches(cycles_df, archive, write_batch, checkpoint_dir, trigger)


def append_to_rolling_archive(
    readings_df: DataFrame,
    archive: StoredSource,
    received_col: str,
    checkpoint_dir: str,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append readings to an archive, enforcing its entry's archive period and forecast horizon.

    A reading is dropped if its time is null or later than ``received_col`` plus the horizon. The retention clock is the
    latest receive time seen so far and is committed with the rows. Rows more than the archive period before it are
    deleted.
    """
    entry = archive.entry
    if (
        entry.parchive is None
        or entry.pforecast is None
        or "t" not in entry.coordinates
    ):
        raise WriteError(
            f"A rolling archive needs a time coordinate, parchive and pforecast; {entry.id!r} lacks one"
        )
    horizon_expr = f"{quote(received_col)} + INTERVAL '{entry.pforecast.total_seconds():.0f}' SECOND"
    within_horizon = f"{quote(entry.coordinates['t'])} <= {horizon_expr}"

    def write_batch(batch_df: DataFrame, marks: dict[str, int]) -> None:
        received_times = [
            batch_df.selectExpr(f"max({quote(received_col)})").first()[0],
            archive.marks.get("clock"),
        ]
        if clock := max(
            (to_utc(time) for time in received_times if time), default=None
        ):
            archive.trim(
                clock - entry.parchive,
                None,
                batch_df.where(within_horizon),
                marks | {"clock": str(clock)},
            )

    return write_batches(readings_df, archive, write_batch, checkpoint_dir, trigger)
