"""Analysis jobs for the wave archive: gap filling, storm detection, model and forecast verification, and calibration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from swellframe.functions.sql import literal, in_range
from swellframe.jobs.interpolation import HAS_POSITION, at_position
from swellframe.jobs.tables import GRID_CELL_KEYS, read_table
from swellframe.operators.axes import read_axes
from swellframe.operators.calibration import fit_correction
from swellframe.operators.gaps import fill_gaps
from swellframe.operators.interpolate import SampleCoordinate, sample_grid
from swellframe.operators.regions import find_regions_above
from swellframe.operators.series import current_readings
from swellframe.operators.verification import (
    compute_error_by_lead_time,
    compute_skill_metrics,
)
from swellframe.session import checkpoint_frame, new_work_folder
from swellframe.sources.results import load_correction, save_correction

STORM_HEIGHT_METRES = 4.0
TRAINING_END = dt.datetime(2024, 2, 27)


def fill_coastal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate archived wave height up to five cells into land and gaps so that coastal points can be sampled."""
    return fill_gaps(
        read_table(spark, data_dir, "wave_grid"),
        "longitude",
        "latitude",
        ["time_utc"],
        "hs",
        passes=5,
    )


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms as connected components, in space and time, of cells with a wave height of at least 4 m."""
    return find_regions_above(
        read_table(spark, data_dir, "wave_grid"),
        GRID_CELL_KEYS,
        "hs",
        STORM_HEIGHT_METRES,
    ).selectExpr(
        "first_time_utc AS start_time",
        "first_latitude AS start_latitude",
        "first_longitude AS start_longitude",
        "last_time_utc AS end_time",
        "n_cells",
        "peak AS hs_max",
    )


def model_versus_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill metrics per station, sampling archived wave height at each corrected reading's position and time."""
    observations = read_table(spark, data_dir, "observations")
    value_columns = ["longitude", "latitude", "hs"]
    readings = current_readings(
        observations, ["station_id"], "time_utc", value_columns, revision="obs_id"
    )
    readings = readings.where(f"{HAS_POSITION} AND hs IS NOT NULL").withColumnRenamed(
        "hs", "observed_hs"
    )
    sample_coords = [*at_position("linear"), SampleCoordinate("time_utc", "time_utc")]
    pairs = sample_grid(
        read_table(spark, data_dir, "wave_grid"),
        readings,
        sample_coords,
        ["hs"],
        many_points=True,
    )
    return compute_skill_metrics(pairs, ["station_id"], "observed_hs", "hs")


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and RMSE of forecast wave height against the archive, by lead time."""
    forecasts, archive = (
        read_table(spark, data_dir, name) for name in ("forecast_grid", "wave_grid")
    )
    return compute_error_by_lead_time(
        forecasts, archive, GRID_CELL_KEYS, "time_utc", "issued", "hs"
    )


def calibrate_wave_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model-to-observed wave height correction on readings before `TRAINING_END` and apply it to the rest."""
    grid = read_table(spark, data_dir, "wave_grid")
    axes = read_axes(grid, GRID_CELL_KEYS)
    is_usable = f"{HAS_POSITION} AND NOT isnan(hs) AND hs IS NOT NULL AND {in_range('time_utc', *axes['time_utc'].ends)}"
    readings = read_table(spark, data_dir, "observations").where(is_usable)
    readings = readings.selectExpr(
        "obs_id", "station_id", *GRID_CELL_KEYS, "hs AS observed_hs"
    )
    sample_coords = [
        *at_position("nearest"),
        SampleCoordinate("time_utc", "time_utc", "nearest"),
    ]
    matched = sample_grid(
        grid, readings, sample_coords, ["hs"], axes=axes, many_points=True
    ).where("hs IS NOT NULL")
    is_training = f"time_utc < {literal(TRAINING_END)} AS is_training"
    pairs = checkpoint_frame(
        matched.selectExpr(
            "obs_id", "station_id", "observed_hs", "hs AS model_hs", is_training
        ).distinct()
    )
    train_pairs = pairs.where("is_training")
    test_pairs = pairs.where("NOT is_training").drop("is_training")

    station_categories = read_table(spark, data_dir, "stations").selectExpr(
        "station_id", "lower(trim(category)) AS kind"
    )
    model_dir = new_work_folder(spark, "wave-height-correction")
    save_correction(
        fit_correction(
            train_pairs, station_categories, "station_id", "observed_hs", "model_hs"
        ),
        model_dir,
    )
    return load_correction(spark, model_dir).predict(
        test_pairs, "station_id", "model_hs", "predicted_hs"
    )
