"""Jobs that read a table as a stream, incrementally update a stored datasource, and read back the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from swellframe.jobs.tables import (
    GRID_CELL_KEYS,
    READINGS_PROPERTIES,
    open_store,
    read_table,
    stream_table,
)
from swellframe.model.datasource import GRID
from swellframe.streaming.archives import append_cycle_stream, append_to_rolling_archive
from swellframe.streaming.readings import summarise_periods, upsert_readings
from swellframe.streaming.windows import ClosedWindows, Windows

WAVE_WINDOWS = Windows(
    ["station_id"],
    "time_utc",
    "received",
    "obs_id",
    ["hs"],
    "6h",
    grace=dt.timedelta(hours=2),
)


def stream_append_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream forecast cycles into the wave archive and return each cell with the cycle that last updated it."""
    store = open_store(spark, data_dir)
    cycles_stream = stream_table(spark, data_dir, "forecast_grid")
    store.write_datasource(
        "wave_archive", read_table(spark, data_dir, "wave_grid"), container=GRID
    )
    archive = store.stored("wave_archive")
    append_cycle_stream(
        cycles_stream, archive, "issued", "step_no", f"{store.root}/progress"
    ).awaitTermination()
    return store.load_datasource("wave_archive").select(*GRID_CELL_KEYS, "hs", "issued")


def stream_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per station and time from a stream with duplicates, late data and corrections."""
    store = open_store(spark, data_dir)
    readings_stream = stream_table(spark, data_dir, "observations")
    target_table = store.declare(
        "current_readings", readings_stream.schema, **READINGS_PROPERTIES
    )
    upsert_readings(
        readings_stream, target_table, f"{store.root}/progress"
    ).awaitTermination()
    latest_df = store.load_datasource("current_readings")
    return latest_df.select(
        "station_id", "time_utc", "obs_id", "received", "hs", "u10", "v10"
    )


def stream_resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean and maximum wave height per station from a stream, allowing arbitrarily late data."""
    store = open_store(spark, data_dir)
    readings_stream = stream_table(spark, data_dir, "observations")
    checkpoint_dir = f"{store.root}/progress"
    summarise_periods(
        readings_stream,
        store,
        "daily_waves",
        ["station_id"],
        "time_utc",
        "hs",
        "1D",
        checkpoint_dir,
    ).awaitTermination()
    daily_df = store.load_datasource("daily_waves")
    return daily_df.selectExpr(
        "station_id", "time_utc AS day_start", "n_values", "hs_mean", "hs_max"
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish six-hour wave statistics per station after a two-hour grace period, and count the late readings."""
    store = open_store(spark, data_dir)
    readings_stream = stream_table(spark, data_dir, "observations")
    closed_windows = ClosedWindows(store, "wave_windows", WAVE_WINDOWS)
    closed_windows.feed(readings_stream, f"{store.root}/progress").awaitTermination()
    return closed_windows.read().withColumnRenamed("hs_count", "n_values")


def stream_rolling_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into an archive with 14-day retention, rejecting those more than 7 days in the future."""
    store = open_store(spark, data_dir)
    readings_stream = stream_table(spark, data_dir, "observations")
    archive = store.declare(
        "rolling_readings",
        readings_stream.schema,
        parchive="P14D",
        pforecast="P7D",
        **READINGS_PROPERTIES,
    )
    append_to_rolling_archive(
        readings_stream, archive, "received", f"{store.root}/progress"
    ).awaitTermination()
    return store.load_datasource("rolling_readings").select(
        "obs_id", "station_id", "time_utc", "hs"
    )
