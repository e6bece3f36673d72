"""Check that streaming results are unaffected by batching or a failure between a batch's write and its checkpoint."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swellframe import Store
from swellframe.errors import WriteError
from swellframe.jobs import streams_sql
from swellframe.jobs.streams import WAVE_WINDOWS
from swellframe.jobs.tables import (
    GRID_CELL_KEYS,
    READINGS_PROPERTIES,
    SCHEMAS,
    read_table,
)
from swellframe.sources.stored import StoredSource
from swellframe.streaming.archives import append_cycle_stream, append_to_rolling_archive
from swellframe.streaming.batches import read_parquet_stream
from swellframe.streaming.readings import summarise_periods, upsert_readings
from swellframe.streaming.windows import ClosedWindows
from tests.odd_tables import write_tables
from tests.support import NAN, assert_matches_sql, assert_rows, hours, read_table_rows


def as_stream(spark, folder, table_name, batches):
    """Write each batch to a Parquet file and return a stream that reads one file per micro-batch."""
    folder.mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch, folder / f"{batch_id}.parquet")
        os.utime(folder / f"{batch_id}.parquet", (1e9 + batch_id,) * 2)
    return read_parquet_stream(
        spark, str(folder), SCHEMAS[table_name], bytes_per_batch=1
    )


@pytest.fixture
def readings(spark, awkward_tables, tmp_path):
    table = pq.read_table(f"{awkward_tables}/observations.parquet")
    indices = sorted(
        range(len(table)), key=lambda n: n % 631 + random.Random(n).randrange(200)
    )
    batch_size = len(indices) // 3
    batch_indices = [
        indices[:batch_size],
        indices[2 * batch_size :],
        indices[batch_size : 2 * batch_size],
    ]
    return as_stream(
        spark, tmp_path / "in", "observations", map(table.take, batch_indices)
    )


@pytest.fixture
def run_with_a_stop(store, monkeypatch):
    """Return a runner that fails a stream after its first batch is written, then restarts it with a fresh Store."""

    def run(start_query, last_batch_id=2, failing_source_id=None):
        commit = StoredSource.commit
        checkpoint = f"{store.root}/progress"

        def commit_and_fail(self, *args, **kwargs):
            commit(self, *args, **kwargs)
            if kwargs.get("marks") and failing_source_id in (None, self.entry.id):
                raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patched.setattr(StoredSource, "commit", commit_and_fail)
            start_query(store, checkpoint).awaitTermination()
        resumed = start_query(Store(store.spark, store.root), checkpoint)
        resumed.awaitTermination()
        assert resumed.lastProgress["batchId"] == last_batch_id

    return run


def test_upsert_recovers_after_failure(
    store, readings, run_with_a_stop, awkward_tables
):
    run_with_a_stop(
        lambda target, checkpoint: upsert_readings(
            readings,
            target.declare("current", readings.schema, **READINGS_PROPERTIES),
            checkpoint,
        )
    )
    current_df = store.load_datasource("current").select(
        "station_id", "time_utc", "obs_id", "received", "hs", "u10", "v10"
    )
    assert_matches_sql(
        current_df, streams_sql.STREAM_OBSERVATION_UPSERT, awkward_tables
    )
    n_null_times = sum(
        row["time_utc"] is None
        for row in read_table_rows(awkward_tables, "observations")
    )
    assert store.quarantine("current").read().count() == n_null_times


def test_daily_aggregation_recovers_after_failure(
    store, readings, run_with_a_stop, awkward_tables
):
    run_with_a_stop(
        lambda target, checkpoint: summarise_periods(
            readings,
            target,
            "daily",
            ["station_id"],
            "time_utc",
            "hs",
            "1D",
            checkpoint,
        )
    )
    daily_df = store.load_datasource("daily").selectExpr(
        "station_id", "time_utc AS day_start", "n_values", "hs_mean", "hs_max"
    )
    assert_matches_sql(daily_df, streams_sql.STREAM_RESAMPLE_MEAN, awkward_tables)


def test_stream_deletes_replaced_files(store, readings):
    summarise_periods(
        readings, store, "daily", [], "time_utc", "hs", "1D", f"{store.root}/progress"
    ).awaitTermination()
    assert len(list(Path(store.root).rglob("*.parquet"))) == len(
        store.load_datasource("daily").inputFiles()
    )


def test_rolling_archive_recovers_after_failure(
    store, readings, run_with_a_stop, awkward_tables
):
    def start_query(target, checkpoint):
        archive = target.declare(
            "rolling",
            readings.schema,
            parchive="P14D",
            pforecast="P7D",
            **READINGS_PROPERTIES,
        )
        return append_to_rolling_archive(readings, archive, "received", checkpoint)

    run_with_a_stop(start_query)
    retained_df = store.load_datasource("rolling").select(
        "obs_id", "station_id", "time_utc", "hs"
    )
    assert_matches_sql(retained_df, streams_sql.STREAM_ROLLING_ARCHIVE, awkward_tables)


@pytest.mark.parametrize("in_whole_cycles", [True, False])
def test_cycle_append_recovers_after_failure(
    spark, store, run_with_a_stop, awkward_tables, tmp_path, in_whole_cycles
):
    table = pq.read_table(f"{awkward_tables}/forecast_grid.parquet")
    issued = table["issued"].unique().sort()
    batches = [
        table.filter(pc.is_in(table["issued"], times))
        for times in (issued[:2], issued[2:3], issued[3:])
    ]
    if not in_whole_cycles:
        batch_size = len(table) // 3 + 1
        sorted_table = table.sort_by(
            [("issued", "ascending"), ("step_no", "descending")]
        )
        batches = [sorted_table.slice(n * batch_size, batch_size) for n in range(3)]
    cycles = as_stream(spark, tmp_path / "in", "forecast_grid", batches)
    store.write_datasource(
        "waves", read_table(spark, awkward_tables, "wave_grid"), container="grid"
    )
    run_with_a_stop(
        lambda target, checkpoint: append_cycle_stream(
            cycles, target.stored("waves"), "issued", "step_no", checkpoint
        )
    )
    archive_df = store.load_datasource("waves").select(*GRID_CELL_KEYS, "hs", "issued")
    assert_matches_sql(archive_df, streams_sql.STREAM_APPEND_CYCLES, awkward_tables)


def write_observations(folder, readings):
    """Write and return observations from ``(station, event hour, received hour, hs)``; duplicates share an ID."""
    obs_ids = {reading: n for n, reading in enumerate(readings)}
    rows = [
        dict(
            obs_id=obs_ids[obs],
            station_id=obs[0],
            time_utc=obs[1] and hours(obs[1]),
            received=hours(obs[2]),
            hs=obs[3],
        )
        for obs in readings
    ]
    folder.mkdir()
    return pq.read_table(
        f"{write_tables(folder, {'observations': rows})}/observations.parquet"
    )


@pytest.mark.parametrize("last_stored", ["windows_refused", "windows"])
def test_closed_windows_are_unaffected_by_batching_or_restart(
    spark, store, run_with_a_stop, tmp_path, last_stored
):
    rng, readings = random.Random(3), []
    for _ in range(900):
        event_hour, delay = rng.randrange(1, 60), rng.choice([-1, 0, 0, 1, 2, 3, 8, 30])
        hs = rng.choice([None, NAN, 1.0, 2.5, 7.0])
        readings.append(
            (
                min(rng.randrange(9), 3),
                rng.choice([None, *[event_hour] * 9]),
                event_hour + delay,
                hs,
            )
        )
    # Slicing in arrival order splits some duplicates, and some readings received at the same time, across batches.
    table = write_observations(
        tmp_path / "tables", [*readings, *readings[::2]]
    ).sort_by("received")
    stream = as_stream(
        spark,
        tmp_path / "in",
        "observations",
        (table.slice(450 * n, 450) for n in range(3)),
    )
    run_with_a_stop(
        lambda target, checkpoint: ClosedWindows(target, "windows", WAVE_WINDOWS).feed(
            stream, checkpoint
        ),
        3,
        last_stored,
    )

    windows = ClosedWindows(store, "windows", WAVE_WINDOWS)
    result_df = windows.read().withColumnRenamed("hs_count", "n_values")
    assert_matches_sql(
        result_df, streams_sql.STREAM_CLOSED_WINDOWS, str(tmp_path / "tables")
    )
    stored_df = store.load_datasource("windows")
    assert (
        stored_df.count()
        == stored_df.select("station_id", "window_start").distinct().count()
    )
    rejected_counts_df = (
        windows.refusals().where("reason != 'late'").groupBy("reason").count()
    )
    n_null_times = sum(event_hour is None for _, event_hour, _, _ in set(readings))
    n_future_times = sum(
        (event_hour or 0) > received_hour
        for _, event_hour, received_hour, _ in set(readings)
    )
    assert_rows(
        rejected_counts_df,
        [("no_time", n_null_times), ("after_receipt", n_future_times)],
    )


def test_window_is_published_on_close_and_evicted_from_state(spark, store, tmp_path):
    readings = [
        (1, 1, 2, 1.0),
        (1, 1, 7.99, 3.0),
        (1, 7, 7.5, 9.0),
        (2, None, 8, None),
        (1, 2, 3, 5.0),
        (3, 5, 8, 1.0),
    ]
    table = write_observations(tmp_path / "tables", readings)
    windows = ClosedWindows(store, "windows", WAVE_WINDOWS)
    stream = as_stream(spark, tmp_path / "in", "observations", [])

    def process_batch(start, end):
        pq.write_table(table[start:end], tmp_path / "in" / f"{start}.parquet")
        query = windows.feed(stream, f"{store.root}/progress")
        query.awaitTermination()
        return sum(
            operator["numRowsTotal"]
            for operator in query.lastProgress["stateOperators"]
        )

    assert process_batch(0, 3) == 2 and windows.read().isEmpty()
    # A reading with a null event time still advances the watermark.
    assert process_batch(3, 4) == 1
    assert_rows(windows.read(), [(1, hours(0), 1, 3.0, 3.0, 0)])
    files = store.load_datasource("windows").inputFiles()
    # The first of these readings has an on-time received timestamp but arrives after its window was published.
    process_batch(4, 6)
    assert_rows(
        windows.read(), [(1, hours(0), 1, 3.0, 3.0, 1), (3, hours(0), 0, None, None, 1)]
    )
    assert store.load_datasource("windows").inputFiles() == files


def test_rejects_variable_length_windows():
    with pytest.raises(WriteError, match="fixed length"):
        replace(WAVE_WINDOWS, frequency="MS")
